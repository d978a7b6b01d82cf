"""End-to-end jobs: the command-line load, the full refresh and the gold refresh."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quadro.census import SPECS, TABLE_ORDER
from quadro.operators import quality, report
from quadro.operators.gold import GOLD_COLUMNS, wide_table
from quadro.plans import batch_load, files
from quadro.plans.discovery_jobs import discover_release
from quadro.plans.layers import publish_gold_view, register_silver, setup_layers
from quadro.plans.load_jobs import bootstrap_silver
from quadro.plans.tables import SilverTable, read_together, rows_of_years, write_partitioned
from quadro.session import load_time, new_work_dir
from quadro.sources import archives, csv_lines
from quadro.sources.csv_files import landed_files
from quadro.sources.stored import read_batches, read_history, read_table

log = logging.getLogger(__name__)


def land_raw(spark: SparkSession, landed: dict[str, DataFrame], work: str) -> dict[str, int]:
    """Empty all raw tables, then append the ``landed`` text rows of each table given.

    Returns the rows landed per table, counted while writing.
    """
    landed_at = load_time()
    for name in TABLE_ORDER:
        spark.createDataFrame([], SPECS[name].raw_schema).write.mode("overwrite").parquet(f"{work}/raw/{name}")
    counts = {}
    for name, rows in landed.items():
        path = f"{work}/raw/{name}"
        rows = rows.select(*SPECS[name].columns)
        rows = rows.withColumn("_loaded_at", F.lit(landed_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))
        obs = Observation(f"raw_{name}")
        rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
        counts[name] = int(obs.get.get("rows", 0) or 0)
    return counts


def load_landed(spark: SparkSession, landed: dict[str, DataFrame], tables: dict[str, SilverTable], work: str) -> dict:
    """Land text rows into raw, then replace silver rows by key, all tables together."""
    land_raw(spark, landed, work)
    batches = {n: spark.read.schema(SPECS[n].raw_schema).parquet(f"{work}/raw/{n}") for n in landed}
    return batch_load.run_load(spark, tables, batches, f"{work}/load")


def load_files(spark: SparkSession, lines: DataFrame, routes: DataFrame,
               tables: dict[str, SilverTable], work: str) -> dict:
    """Load the routed members from their lines."""
    return load_landed(spark, {n: csv_lines.landed_rows(lines, routes, SPECS[n]) for n in TABLE_ORDER}, tables, work)


def load_csv_paths(spark: SparkSession, paths: dict[str, str], tables: dict[str, SilverTable], work: str) -> DataFrame:
    """Load CSV files, given as ``{table name: file or folder}``, into the silver ``tables``.

    A delivery may bring only some tables; the others keep their rows.  Unknown
    names are skipped with a warning.  Returns the load's counts for all tables.
    """
    for name in paths.keys() - SPECS.keys():
        log.warning("unknown table %s is skipped", name)
    landed = {n: landed_files(spark, paths[n], SPECS[n]) for n in TABLE_ORDER if n in paths}
    manifest = load_landed(spark, landed, tables, work)
    untouched = {n: {"path": tables[n].path, "document": tables[n].current, "raw_rows": 0, "deleted": 0, "inserted": 0} for n in TABLE_ORDER if n not in landed}
    return batch_load.load_stats(spark, {"tables": manifest["tables"] | untouched})


def incremental_load_files(spark: SparkSession, root: str) -> DataFrame:
    """The command-line load over the stored member lines, starting from the history."""
    work = new_work_dir(spark, "files")
    tables = bootstrap_silver(spark, root, work)
    routes = archives.route_members(read_table(spark, root, "zip_membros")).cache()
    manifest = load_files(spark, read_table(spark, root, "csv_linhas"), routes, tables, work)
    return batch_load.load_stats(spark, manifest)


def scoped_quality(spark: SparkSession, tables: dict[str, SilverTable], manifest: dict) -> DataFrame:
    """Quality verdicts with the row count scoped to this load's inserted rows."""
    metrics = quality.all_metrics(read_together(spark, tables))
    counts = spark.createDataFrame(
        [(n, e["inserted"], e["raw_rows"]) for n, e in manifest["tables"].items()],
        "tabela string, inserted bigint, raw_rows bigint",
    )
    scoped = metrics.join(counts, "tabela").withColumn("total_rows", F.col("inserted")).drop("inserted")
    return quality.report(scoped)


def full_census_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The one-shot run: set up, discover, route, land, load afresh, check, publish, sample."""
    work = new_work_dir(spark, "refresh")
    tables = setup_layers(spark, work, reset=True)
    url, year = discover_release(spark, root)
    log.info("release %s: %s", year, url)
    routes = archives.route_members(read_table(spark, root, "zip_membros")).cache()
    archives.require_complete(routes)
    manifest = load_files(spark, read_table(spark, root, "csv_linhas"), routes, tables, work)
    verdicts = scoped_quality(spark, tables, manifest)
    for row in verdicts.collect():
        log.info("quality %s/%s: %s", row.tabela, row.verificacao, "ok" if row.passou else "FAILED")
    view = publish_gold_view(spark, **register_silver(spark, tables))
    sample = report.top_k(view, report.with_tiebreak(report.view_order()), 3).collect()
    for row in sample:
        log.info("sample %s: %s", row.posicao, row.asDict())
    silver = read_together(spark, tables)
    return wide_table(silver["escolas"], silver["turmas"], silver["matriculas"])


def gold_view_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the wide-table view over the stored history and read it back."""
    paths = {n: f"{root.rstrip('/')}/{t}.parquet" for n, t in
             {"escolas": "escola_hist", "turmas": "turma_hist", "matriculas": "matricula_hist"}.items()}
    return publish_gold_view(spark, paths["escolas"], paths["turmas"], paths["matriculas"])


GOLD_YEAR = "nu_ano_censo"


def refresh_gold_years(spark: SparkSession, gold_path: str, tables: dict[str, SilverTable], years: list) -> None:
    """Rebuild the stored wide table for ``years`` only, from the silver tables."""
    silver = {n: rows_of_years(t, years) for n, t in read_together(spark, tables).items()}
    fresh = wide_table(silver["escolas"], silver["turmas"], silver["matriculas"])
    present = {r[0] for r in fresh.select(GOLD_YEAR).distinct().collect()}
    for year in years:
        if year not in present:  # every group of that year is gone: drop its partition
            label = "__HIVE_DEFAULT_PARTITION__" if year is None else year
            files.remove_tree(spark, f"{gold_path}/{GOLD_YEAR}={label}")
    write_partitioned(fresh, gold_path, mode="overwrite", dynamic=True)


def gold_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Keep a stored wide table current after a batch by rebuilding only touched years."""
    work = new_work_dir(spark, "gold-refresh")
    history = read_history(spark, root)
    gold_path = f"{work}/gold"
    write_partitioned(wide_table(history["escolas"], history["turmas"], history["matriculas"]),
                      gold_path, mode="overwrite", dynamic=False)
    tables = bootstrap_silver(spark, root, work)
    manifest = batch_load.run_load(spark, tables, read_batches(spark, root), f"{work}/load-1")
    touched = sorted({y for e in manifest["tables"].values() for y in e["years"]}, key=lambda y: (y is None, y))
    log.info("rebuilding wide-table years %s", touched)
    refresh_gold_years(spark, gold_path, tables, touched)
    return spark.read.parquet(gold_path).select(*GOLD_COLUMNS)
