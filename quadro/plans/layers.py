"""Layer set-up and the published wide-table view.

Silver tables are Parquet folders partitioned by year; the view is a
persistent catalog view over the folders, so every read of it reflects the
current files.  ``CREATE OR REPLACE`` makes publishing repeatable.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.census import BATCH_TABLE, GOLD_VIEW, HISTORY_TABLE, KEYS, SPECS, TABLE_ORDER
from quadro.plans.tables import YEAR, SilverTable, current_folders, silver_tables
from quadro.session import SPREAD_ROWS

VIEW_SQL = (Path(__file__).parents[1] / "operators" / "wide_table_view.sql").read_text()
LAYERS = ("raw", "silver", "gold")
# The view that says which state of the silver tables their names show.
STATE = "silver.estado_atual"


def setup_layers(spark: SparkSession, work: str, reset: bool = True) -> dict[str, SilverTable]:
    """Create the three namespaces and (re)create empty silver tables under ``work``.

    ``reset=True`` drops what the silver tables held, as a full refresh does.
    """
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{work}/warehouse/{layer}.db'")
    tables = silver_tables(f"{work}/silver", [SPECS[n] for n in TABLE_ORDER])
    if reset:
        for table in tables.values():
            table.create_empty(spark)
    return tables


def _release(spark: SparkSession, name: str) -> None:
    """Free a name that a view or a table over others' files has; one that owns its files is an error."""
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind not in ("EXTERNAL", "VIEW"):
            raise ValueError(f"{name} exists and owns its data")
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")


def register_raw(spark: SparkSession, folder: str) -> None:
    """Name the raw tables kept in ``folder`` ``raw.<table>``; those it lacks are made empty."""
    spark.sql("CREATE DATABASE IF NOT EXISTS raw")
    for name in TABLE_ORDER:
        _release(spark, f"raw.{name}")
        spark.catalog.createTable(f"raw.{name}", f"{folder}/{name}", source="parquet", schema=SPECS[name].raw_schema)


def _state_view(spark: SparkSession, table: SilverTable, folders: dict, view: str) -> None:
    """Make ``view`` show the rows that ``table`` has by what its document says in ``folders``."""
    moved, parts = table.moved_years(spark, folders), []
    gone = [year for years in moved.values() for year in years]
    for k, (folder, years) in enumerate([(table.path, gone), *moved.items()]):
        part = f"{view}_parte_{k}"
        spark.catalog.createTable(part, folder, source="parquet", schema=table.spec.silver_schema)
        known = ", ".join(str(y) for y in years if y is not None) or "NULL"
        held = f"coalesce({YEAR} IN ({known}), false) OR ({YEAR} IS NULL AND {str(None in years).lower()})"
        parts.append(f"SELECT {', '.join(table.spec.silver_schema.fieldNames())} FROM {part} WHERE {'' if k else 'NOT '}({held})")
    spark.sql(f"CREATE VIEW {view} AS {' UNION ALL '.join(parts)}")


def register_silver(spark: SparkSession, tables: dict[str, SilverTable]) -> dict[str, str]:
    """Let queries find the rows that ``tables`` hold now as ``silver.<table>``; returns these names.

    To be called again after a load.  Each call makes views of the tables' new
    state beside those of the state before.  The names choose between the two by
    ``silver.estado_atual``, which is replaced last and in one step: until then
    all names show the old state, from then on all show the new one.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS silver")
    names = {name: f"silver.{name}" for name in tables}
    is_view = lambda name: spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW"
    old = spark.table(STATE).first()[0] if is_view(STATE) else None
    if not all(is_view(n) and is_view(f"{n}_estado_{old}") for n in names.values()):
        old = None
    new = uuid.uuid4().hex[:12]
    documents = {d: current_folders(spark, d) for d in {t.document for t in tables.values()}}
    for name, table in tables.items():
        _state_view(spark, table, documents[table.document], f"{names[name]}_estado_{new}")
    if old is None:
        spark.sql(f"CREATE OR REPLACE VIEW {STATE} AS SELECT '{new}' AS estado")
    for name in names.values():
        if not is_view(name):
            _release(spark, name)
        shown = [f"SELECT * FROM {name}_estado_{s} WHERE (SELECT estado FROM {STATE}) = '{s}'" for s in (old, new) if s]
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(shown)}")
    spark.sql(f"CREATE OR REPLACE VIEW {STATE} AS SELECT '{new}' AS estado")
    _forget_states(spark, tables, {old, new})
    return names


def _forget_states(spark: SparkSession, tables: dict[str, SilverTable], kept: set) -> None:
    """Drop the views of states that no name shows any more; no file goes with them."""
    for entry in spark.catalog.listTables("silver"):
        found = re.fullmatch(rf"({'|'.join(tables)})_estado_([0-9a-f]{{12}})(_parte_\d+)?", entry.name)
        if found and found[2] not in kept:
            _release(spark, f"silver.{entry.name}")


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make the Parquet data at ``path`` a table that queries find by ``name``.

    An earlier registration is replaced; its files stay, as the table never
    owns them.  A table that does own its files is not touched: that is an error.
    """
    _release(spark, name)
    return spark.catalog.createTable(name, path, source="parquet", schema=spark.read.parquet(path).schema)


def describe_table(table: DataFrame) -> DataFrame:
    """One row per column: coluna, ordem, tipo, linhas of the table and preenchidas (not NULL)."""
    counts = table.agg(F.count("*").alias("linhas"), *[F.count(c).alias(f"n{k}") for k, c in enumerate(table.columns)])
    rows = [
        F.struct(
            F.lit(c).alias("coluna"), F.lit(k + 1).alias("ordem"), F.lit(kind.removesuffix("_ntz")).alias("tipo"),
            F.col("linhas"), F.col(f"n{k}").alias("preenchidas"),
        )
        for k, (c, kind) in enumerate(table.dtypes)
    ]
    return counts.select(F.inline(F.array(*rows)))


def layer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register the stored batches as raw tables and the history as silver tables; describe their columns."""
    parts = []
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    for layer, stored in (("raw", BATCH_TABLE), ("silver", HISTORY_TABLE)):
        for name in TABLE_ORDER:
            table = register_table(spark, f"{layer}.{name}", f"{root.rstrip('/')}/{stored[name]}.parquet")
            parts.append(describe_table(table).select(F.lit(layer).alias("camada"), F.lit(name).alias("tabela"), "*"))
    return reduce(DataFrame.unionByName, parts)


def _path_table(path: str) -> str:
    return f"parquet.`{path}`" if "/" in path else path


def publish_gold_view(spark: SparkSession, escolas: str, turmas: str, matriculas: str,
                      name: str = GOLD_VIEW) -> DataFrame:
    """Create or replace the wide-table view over three silver tables, given by name or folder."""
    database = name.split(".")[0] if "." in name else None
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    many = spark.sql(f"SELECT count(*) FROM {_path_table(escolas)}").first()[0] >= SPREAD_ROWS
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    body = VIEW_SQL.format(
        escolas=_path_table(escolas), turmas=_path_table(turmas), matriculas=_path_table(matriculas),
        partes=f"/*+ REPARTITION({parts}, {', '.join(KEYS)}) */" if many else "",
    )
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {body}")
    return spark.table(name)
