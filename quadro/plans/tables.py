"""Silver tables stored as Parquet, partitioned by census year.

Replace-by-key (delete every row whose key is in the batch, then append the
whole batch) works on the year partitions the batch touches only:

1. read the silver rows of the touched years (partition pruning);
2. mark the rows whose full key occurs in the batch (left join to the distinct
   batch keys) and count them while writing — these are the deleted rows;
3. write kept rows plus the typed batch to a staging folder;
4. publish by naming the staged folder as the place of those years.

Which folder holds each year is written in a small document that tables loaded
together share.  It is replaced in one step, so readers see all of a load or
nothing of it, and no row is written a second time.  Folders of replaced years stay
until their owner deletes them; readers that began earlier can finish.

NULL key parts never match, so such rows are never deleted.  Nothing is
de-duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quadro.plans import files
from quadro.spec import TableSpec

YEAR = "nu_ano_censo"

#: Years that a writing task keeps a file open for; it sorts its rows only if it meets more.
OPEN_YEARS = 60

#: Rows of a batch from which its keys are not sent to all tasks but dealt among them.
DEALT_ROWS = 1_000_000


@dataclass(frozen=True)
class SilverTable:
    """A silver table: its spec, its first folder, and the document that names its current ones.

    Tables that are to change together are given the same document.
    """

    spec: TableSpec
    path: str
    current: str = ""

    @property
    def document(self) -> str:
        return self.current or f"{self.path}.current.json"

    def moved_years(self, spark: SparkSession, folders: dict | None = None) -> dict:
        """Of each folder beside the first one the years it holds; ``folders`` is the document, if read already."""
        folders = current_folders(spark, self.document) if folders is None else folders
        held: dict[str, list] = {}
        for year, folder in folders.get(self.path, []):
            held.setdefault(folder, []).append(year)
        return held

    def read(self, spark: SparkSession, folders: dict | None = None) -> DataFrame:
        """The table's rows with columns in spec order (the year is not moved last)."""
        moved = self.moved_years(spark, folders)
        stored = lambda path: spark.read.schema(self.spec.silver_schema).parquet(path)
        gone = [year for years in moved.values() for year in years]
        parts = [stored(self.path).where(~of_years(gone)) if gone else stored(self.path)]
        parts += [stored(folder).where(of_years(years)) for folder, years in moved.items()]
        return reduce(DataFrame.unionByName, parts).select(*self.spec.silver_schema.fieldNames())

    def create_from(self, rows: DataFrame) -> "SilverTable":
        """(Re)create the table holding ``rows``; an empty frame gives an empty table."""
        ordered = rows.select(*self.spec.silver_schema.fieldNames())
        write_partitioned(ordered, self.path, mode="overwrite", dynamic=False)
        folders = current_folders(rows.sparkSession, self.document)
        if folders.pop(self.path, None):
            files.write_json(rows.sparkSession, self.document, folders)
        return self

    def create_empty(self, spark: SparkSession) -> "SilverTable":
        return self.create_from(spark.createDataFrame([], self.spec.silver_schema))


def silver_tables(folder: str, specs: list[TableSpec]) -> dict[str, SilverTable]:
    """Tables below ``folder`` that change together."""
    return {spec.name: SilverTable(spec, f"{folder}/{spec.name}", f"{folder}/_current.json") for spec in specs}


def current_folders(spark: SparkSession, document: str) -> dict:
    """What a document says: for each table's first folder, pairs of a year and the folder that now holds it."""
    return files.read_json(spark, document) if files.exists(spark, document) else {}


def read_together(spark: SparkSession, tables: dict[str, SilverTable]) -> dict[str, DataFrame]:
    """All ``tables`` as the same load left them: each document is read once."""
    found = {document: current_folders(spark, document) for document in {t.document for t in tables.values()}}
    return {name: table.read(spark, found[table.document]) for name, table in tables.items()}


def write_partitioned(df: DataFrame, path: str, mode: str = "overwrite", dynamic: bool = True) -> None:
    """Write ``df`` partitioned by year.

    Rows are not gathered per year first: one census year is a large share of
    the table, and gathering it would put that share into a single task.  Nor are
    they sorted: a task has a file open for each year, as stored rows pack so well
    that a sort of all that it reads would take gigabytes.
    """
    writer = df.write.mode(mode).partitionBy(YEAR)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_YEARS)
    try:
        writer.parquet(path)
    finally:
        conf.set(name, before)


def touched_years(typed: DataFrame) -> list:
    """Distinct years of a batch; one value per census year, so tiny."""
    return [r[0] for r in typed.select(YEAR).distinct().collect()]


def of_years(years: list) -> Column:
    """Whether a row is of one of ``years``, which may include NULL; never NULL itself."""
    known = [y for y in years if y is not None]
    return F.when(F.col(YEAR).isNull(), F.lit(None in years)).otherwise(F.col(YEAR).isin(known) if known else F.lit(False))


def rows_of_years(df: DataFrame, years: list) -> DataFrame:
    return df.where(of_years(years))


def replace_by_key(history: DataFrame, batch: DataFrame, keys: tuple[str, ...], marker: str = "_replaced") -> DataFrame:
    """History rows marked True in ``marker`` when their full key is in the batch.

    The batch keys are made distinct first, so a history row meets at most one
    batch key and the join never multiplies rows.  The keys of a large batch are
    dealt among the tasks, whatever size Spark expects them to have; history rows
    pass by them unsorted, so a key with very many rows takes no more memory.
    """
    complete = batch.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
    batch_keys = complete.select(*keys).distinct().withColumn(marker, F.lit(True))
    if batch.count() >= DEALT_ROWS:
        batch_keys = batch_keys.hint("shuffle_hash")
    marked = history.join(batch_keys, list(keys), "left")
    return marked.select(*history.columns, F.coalesce(F.col(marker), F.lit(False)).alias(marker))


def stage_replacement(
    spark: SparkSession, table: SilverTable, typed: DataFrame, stage_path: str
) -> dict:
    """Write the new content of every touched year partition to ``stage_path``.

    ``typed`` is the typed batch with its ``_loaded_at``.  Returns counts:
    deleted history rows, inserted rows and the touched years.
    """
    years = touched_years(typed)
    current = rows_of_years(table.read(spark), years)
    marked = replace_by_key(current, typed, table.spec.keys)
    obs = Observation(f"replace_{table.spec.name}")
    marked = marked.observe(obs, F.count_if(F.col("_replaced")).alias("deleted"))
    kept = marked.where(~F.col("_replaced")).drop("_replaced")
    names = table.spec.silver_schema.fieldNames()
    staged = kept.select(*names).unionByName(typed.select(*names))
    write_partitioned(staged, stage_path, mode="overwrite", dynamic=False)
    deleted = int(obs.get.get("deleted", 0) or 0)
    return {"deleted": deleted, "years": years}


def publish(spark: SparkSession, staged: list[tuple[SilverTable, str, list]]) -> None:
    """Name each staged folder as the place of its table's touched years, all tables of a document at once."""
    for document in {table.document for table, _, _ in staged}:
        folders = current_folders(spark, document)
        for table, stage_path, years in staged:
            if table.document == document:
                others = [x for x in folders.get(table.path, []) if x[0] not in years]
                folders[table.path] = [*others, *([year, stage_path] for year in years)]
        files.write_json(spark, document, folders)


def replay_landings(
    history: DataFrame, batch: DataFrame, keys: tuple[str, ...], landing: str = "_landed_at"
) -> DataFrame:
    """Apply several landed batches, in ascending ``landing`` order, in one pass.

    Applying batches one after another leaves, for every complete key that
    occurs in any batch, exactly the rows of the *last* batch holding it; keys
    in no batch keep their history rows, and batch rows with a NULL key part
    are never removed.  So the result is computed directly: the latest landing
    per key (a partial aggregation, safe for hot keys), its rows, plus history
    rows of keys no batch holds.
    """
    complete = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()
    full = batch.where(complete)
    latest = full.groupBy(*keys).agg(F.max(landing).alias("_latest"))
    winners = full.join(latest, list(keys)).where(F.col(landing) == F.col("_latest")).drop("_latest")
    kept = history.join(latest.select(*keys), list(keys), "left_anti")
    names = history.columns
    return kept.unionByName(winners.select(*names)).unionByName(batch.where(~complete).select(*names))
