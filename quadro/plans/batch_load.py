"""Three-table batch load: type every batch, stage every table, then publish.

The silver tables change together or not at all:

* every batch is typed and written first; one bad value anywhere fails the
  load before any silver table is touched;
* then every table's replacement is staged; a manifest records the counts;
* only then are all tables published, by replacing the one document that names
  their current folders.  A load stopped before that is finished by
  :func:`resume_load` from what is staged.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadro.census import SPECS, TABLE_ORDER
from quadro.functions.casts import REJECTED
from quadro.operators.typing import row_faults, typed_batch
from quadro.plans import files
from quadro.plans.tables import SilverTable, publish, stage_replacement
from quadro.session import load_time

STATS_SCHEMA = T.StructType(
    [
        T.StructField("tabela", T.StringType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("deleted", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("silver_rows", T.LongType()),
    ]
)


class LoadFailed(RuntimeError):
    """A batch value failed its cast or a constraint; no silver table changed."""


def load_error(err: Exception, table: str) -> Exception:
    """A failed typed write as LoadFailed if a value was rejected; any other error as it is."""
    return LoadFailed(f"batch for {table} rejected: {err}") if REJECTED in str(err) else err


def stamp(typed: DataFrame, when: _dt.datetime) -> DataFrame:
    """Add this run's load time as ``_loaded_at``."""
    text = when.strftime("%Y-%m-%d %H:%M:%S.%f")
    return typed.withColumn("_loaded_at", F.lit(text).cast(T.TimestampNTZType()))


def write_typed(spark: SparkSession, batch: DataFrame, table: SilverTable, path: str, when: _dt.datetime) -> int:
    """Type and stamp a batch into ``path``; returns its row count.  Raises LoadFailed."""
    obs = Observation(f"typed_{table.spec.name}")
    typed = stamp(typed_batch(batch, table.spec), when).observe(obs, F.count(F.lit(1)).alias("rows"))
    try:
        typed.write.mode("overwrite").parquet(path)
    except Exception as err:  # the typed write fails on the first rejected value
        raise load_error(err, table.spec.name) from err
    return int(obs.get.get("rows", 0) or 0)


def stage_load(
    spark: SparkSession,
    tables: dict[str, SilverTable],
    batches: dict[str, DataFrame],
    load_dir: str,
    when: _dt.datetime | None = None,
) -> dict:
    """Type and stage every batch; publish nothing.  Returns the manifest."""
    when = when or load_time()
    names = [t for t in TABLE_ORDER if t in batches] + [t for t in batches if t not in TABLE_ORDER]
    raw_rows = {}
    for name in names:
        raw_rows[name] = write_typed(spark, batches[name], tables[name], f"{load_dir}/typed/{name}", when)
    manifest = {"loaded_at": when.isoformat(), "tables": {}}
    for name in names:
        table = tables[name]
        typed = spark.read.schema(table.spec.silver_schema).parquet(f"{load_dir}/typed/{name}")
        counts = stage_replacement(spark, table, typed, f"{load_dir}/stage/{name}")
        manifest["tables"][name] = {
            "path": table.path,
            "document": table.current,
            "raw_rows": raw_rows[name],
            "deleted": counts["deleted"],
            "inserted": raw_rows[name],
            "years": counts["years"],
            "published": False,
        }
    files.write_json(spark, f"{load_dir}/_manifest.json", manifest)
    return manifest


def publish_load(spark: SparkSession, load_dir: str, only: list[str] | None = None) -> dict:
    """Publish the staged tables not yet published (or just ``only``)."""
    manifest = files.read_json(spark, f"{load_dir}/_manifest.json")
    chosen = {n: e for n, e in manifest["tables"].items() if not e["published"] and (only is None or n in only)}
    publish(spark, [(loaded_table(n, e), f"{load_dir}/stage/{n}", e["years"]) for n, e in chosen.items()])
    for entry in chosen.values():
        entry["published"] = True
    files.write_json(spark, f"{load_dir}/_manifest.json", manifest)
    return manifest


def loaded_table(name: str, entry: dict) -> SilverTable:
    """The table that a manifest's ``entry`` is about."""
    return SilverTable(SPECS[name], entry["path"], entry["document"])


def resume_load(spark: SparkSession, load_dir: str) -> dict:
    """Finish a load that stopped while publishing."""
    return publish_load(spark, load_dir)


def run_load(
    spark: SparkSession,
    tables: dict[str, SilverTable],
    batches: dict[str, DataFrame],
    load_dir: str,
    when: _dt.datetime | None = None,
) -> dict:
    """Stage then publish every table; returns the manifest."""
    stage_load(spark, tables, batches, load_dir, when)
    return publish_load(spark, load_dir)


def load_good_rows(
    spark: SparkSession,
    tables: dict[str, SilverTable],
    batches: dict[str, DataFrame],
    load_dir: str,
    when: _dt.datetime | None = None,
) -> tuple[dict, dict[str, DataFrame]]:
    """Load every good row of the batches, all tables together, and set the bad ones aside.

    Bad rows neither delete nor insert.  They are written below ``load_dir`` with
    their original text and all their reasons (see ``row_faults``) and returned by
    table, next to the load's manifest.
    """
    good, aside = {}, {}
    for name, batch in batches.items():
        checked = row_faults(batch, tables[name].spec)
        path = f"{load_dir}/quarantine/{name}"
        checked.where(F.size("motivos") > 0).write.mode("overwrite").parquet(path)
        aside[name] = spark.read.schema(checked.schema).parquet(path)
        good[name] = checked.where(F.size("motivos") == 0).select(*batch.columns)
    return run_load(spark, tables, good, load_dir, when), aside


def load_stats(spark: SparkSession, manifest: dict) -> DataFrame:
    """Per table: rows landed, deleted, inserted and silver rows afterwards."""
    rows = []
    for name, entry in manifest["tables"].items():
        silver = loaded_table(name, entry).read(spark).count()
        rows.append((name, entry["raw_rows"], entry["deleted"], entry["inserted"], silver))
    return spark.createDataFrame(rows, STATS_SCHEMA)
