"""Batch-load jobs over the stored history and landed batches.

Each job starts its silver tables from the stored history in a fresh work
folder under the shared folder, so runs never disturb each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.census import KEYS, SPECS, TABLE_ORDER
from quadro.functions.casts import integer_value
from quadro.operators import quality
from quadro.operators.gold import wide_table
from quadro.operators.typing import cast_violations as violations_of
from quadro.operators.typing import typed_batch
from quadro.plans import batch_load
from quadro.plans.tables import SilverTable, read_together, replay_landings, silver_tables
from quadro.session import load_time, new_work_dir, spread
from quadro.sources.stored import read_batches, read_history, read_table


def bootstrap_silver(spark: SparkSession, root: str, work: str, names=TABLE_ORDER) -> dict[str, SilverTable]:
    """Silver tables in ``work`` holding the stored history, partitioned by year."""
    history = read_history(spark, root)
    return {n: t.create_from(history[n]) for n, t in silver_tables(f"{work}/silver", [SPECS[n] for n in names]).items()}


def staged_typed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Type one landed batch into a staged table; written only if every row passes."""
    spec = SPECS[name]
    path = f"{new_work_dir(spark, 'typed')}/{name}"
    batch = read_batches(spark, root)[name]
    try:
        typed_batch(batch, spec).write.mode("overwrite").parquet(path)
    except Exception as err:
        raise batch_load.load_error(err, name) from err
    return spark.read.schema(spec.schema).parquet(path)


def typed_batch_escolas(spark: SparkSession, root: str) -> DataFrame:
    return staged_typed(spark, root, "escolas")


def typed_batch_turmas(spark: SparkSession, root: str) -> DataFrame:
    return staged_typed(spark, root, "turmas")


def typed_batch_matriculas(spark: SparkSession, root: str) -> DataFrame:
    return staged_typed(spark, root, "matriculas")


def cast_violations(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of the strict load: every rejected value per table and column, counted."""
    batches = read_batches(spark, root)
    return reduce(DataFrame.unionByName, [violations_of(batches[n], SPECS[n]) for n in TABLE_ORDER])


def _upsert_one(spark: SparkSession, root: str, name: str) -> DataFrame:
    work = new_work_dir(spark, f"upsert-{name}")
    tables = bootstrap_silver(spark, root, work, [name])
    batch_load.run_load(spark, tables, {name: read_batches(spark, root)[name]}, f"{work}/load-1")
    return tables[name].read(spark)


def upsert_escolas(spark: SparkSession, root: str) -> DataFrame:
    return _upsert_one(spark, root, "escolas")


def upsert_turmas(spark: SparkSession, root: str) -> DataFrame:
    return _upsert_one(spark, root, "turmas")


def upsert_matriculas(spark: SparkSession, root: str) -> DataFrame:
    return _upsert_one(spark, root, "matriculas")


def _load_all(spark: SparkSession, root: str) -> tuple[dict[str, SilverTable], dict]:
    work = new_work_dir(spark, "load")
    tables = bootstrap_silver(spark, root, work)
    manifest = batch_load.run_load(spark, tables, read_batches(spark, root), f"{work}/load-1")
    return tables, manifest


def load_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counts of applying all three landed batches to the history together."""
    _, manifest = _load_all(spark, root)
    return batch_load.load_stats(spark, manifest)


def quarantine_load(spark: SparkSession, root: str) -> DataFrame:
    """Apply the landed batches without their bad rows; per table, what was set aside and why, and what was loaded."""
    work = new_work_dir(spark, "quarantine")
    manifest, aside = batch_load.load_good_rows(
        spark, bootstrap_silver(spark, root, work), read_batches(spark, root), f"{work}/load-1")
    reasons = ["valor_invalido", "sem_escola", "ano_invalido"]
    bad = reduce(DataFrame.unionByName, [
        rows.agg(F.lit(name).alias("tabela"), F.count("*").alias("quarentena"),
                 *[F.count_if(F.array_contains("motivos", r)).alias(r) for r in reasons])
        for name, rows in aside.items()
    ])
    return batch_load.load_stats(spark, manifest).join(bad, "tabela").select(
        "tabela", (F.col("inserted") + F.col("quarentena")).alias("lidas"), *reasons, "quarentena",
        F.col("deleted").alias("removidas"), F.col("inserted").alias("inseridas"), "silver_rows")


def gold_after_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply the three batches, then the wide table over the updated silver tables."""
    tables, _ = _load_all(spark, root)
    silver = read_together(spark, tables)
    return wide_table(silver["escolas"], silver["turmas"], silver["matriculas"])


def replay_batch_twice(spark: SparkSession, root: str) -> DataFrame:
    """Apply the class-count batch twice, as a retried load would."""
    work = new_work_dir(spark, "replay")
    tables = bootstrap_silver(spark, root, work, ["turmas"])
    batch = {"turmas": read_batches(spark, root)["turmas"]}
    batch_load.run_load(spark, tables, batch, f"{work}/load-1")
    batch_load.run_load(spark, tables, batch, f"{work}/load-2")
    return tables["turmas"].read(spark)


def sequential_batch_replay(spark: SparkSession, root: str) -> DataFrame:
    """Apply each landing of the enrolment batch, in landing order, to the history.

    Each distinct ``_loaded_at`` of the batch is one landing; the result is
    computed in one pass (see :func:`replay_landings`).  A rejected value in
    any landing fails the job.  Batch rows keep their landing time.
    """
    spec = SPECS["matriculas"]
    history = read_history(spark, root)["matriculas"]
    batch = read_batches(spark, root)["matriculas"].withColumnRenamed("_loaded_at", "_landed_at")
    # written first, so that rows which a later landing replaces are checked too
    staged = f"{new_work_dir(spark, 'sequential')}/typed"
    typed_batch(batch, spec, keep=("_landed_at",)).write.parquet(staged)
    typed = spark.read.parquet(staged)
    landed = typed.withColumn("_loaded_at", F.col("_landed_at"))
    return replay_landings(history, landed, KEYS, "_landed_at")


def replaced_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per table, the history keys a batch replaces and how many rows each loses.

    Both sides are counted per key first (partial aggregation of the history, so a
    hot key costs one row per task) and then joined one row to one row.
    """
    history, batches = read_history(spark, root), read_batches(spark, root)
    parts = []
    for name in TABLE_ORDER:
        spec = SPECS[name]
        year = integer_value(F.col("nu_ano_censo"), spec.type_of("nu_ano_censo")).alias("nu_ano_censo")
        school = integer_value(F.col("co_entidade"), spec.type_of("co_entidade")).alias("co_entidade")
        incoming = spread(batches[name].select(year, school).dropna(), history[name].count(), *KEYS).groupBy(*KEYS).agg(
            F.count(F.lit(1)).alias("linhas_novas"))
        existing = history[name].select(*KEYS).dropna().groupBy(*KEYS).agg(
            F.count(F.lit(1)).alias("linhas_removidas"))
        parts.append(existing.join(incoming, list(KEYS)).select(
            F.lit(name).alias("tabela"), *KEYS, "linhas_removidas", "linhas_novas"))
    return reduce(DataFrame.unionByName, parts)


def resume_interrupted_load(spark: SparkSession, root: str) -> DataFrame:
    """A three-table load stopped after publishing one table, then resumed.

    The first run stages all tables and publishes only the school table, as
    if it had been told to; the restart publishes what is left from the
    kept staging data without applying any batch twice.
    """
    work = new_work_dir(spark, "resume")
    tables = bootstrap_silver(spark, root, work)
    load_dir = f"{work}/load-1"
    batch_load.stage_load(spark, tables, read_batches(spark, root), load_dir)
    batch_load.publish_load(spark, load_dir, only=["escolas"])
    batch_load.resume_load(spark, load_dir)
    rows = [(n, tables[n].read(spark).count()) for n in TABLE_ORDER]
    return spark.createDataFrame(rows, "tabela string, silver_rows bigint")


def dq_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One-pass quality metrics of each stored history table."""
    return quality.all_metrics(read_history(spark, root))


def _landed_counts(spark: SparkSession, root: str) -> DataFrame:
    batches = read_batches(spark, root)
    return reduce(DataFrame.unionByName, [
        b.agg(F.lit(n).alias("tabela"), F.count(F.lit(1)).alias("raw_rows")) for n, b in batches.items()])


def dq_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts on the history, the row count compared with the landed batch."""
    metrics = quality.all_metrics(read_history(spark, root))
    return quality.report(metrics.join(_landed_counts(spark, root), "tabela"))


def dq_after_load(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts after applying the batches, the row count scoped to this load."""
    tables, manifest = _load_all(spark, root)
    metrics = quality.all_metrics(read_together(spark, tables))
    inserted = spark.createDataFrame(
        [(n, e["inserted"]) for n, e in manifest["tables"].items()], "tabela string, inserted bigint")
    scoped = metrics.join(inserted, "tabela").withColumn("total_rows", F.col("inserted")).drop("inserted")
    return quality.report(scoped.join(_landed_counts(spark, root), "tabela"))


def keyed_layout(spark: SparkSession, root: str) -> DataFrame:
    """The school history stored by year, each file's rows ordered by state and dependency.

    Range partitioning on (year, state, dependency, school) gives each task a
    contiguous slice, so files stay few and sorted, and a dominant state can
    still be split between tasks by the school id.
    """
    schools = read_table(spark, root, "escola_hist")
    path = f"{new_work_dir(spark, 'layout')}/escolas"
    order = ["nu_ano_censo", "sg_uf", "tp_dependencia"]
    (schools.repartitionByRange(*order, "co_entidade")
     .sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("nu_ano_censo").parquet(path))
    stored = spark.read.schema(schools.schema).parquet(path)
    return stored.select(*schools.columns)


def silver_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """How many keys repeat in each silver table and year, and the rows that hold them."""
    return quality.repeated_keys(read_history(spark, root))
