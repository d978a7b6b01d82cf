"""Lasting raw and silver tables that queries find by name, whatever load ran last.

``raw.<table>`` holds the text rows of the last delivery only; ``silver.<table>``
and the wide-table view over it show what the last successful load left.  The
tables live in a folder of the caller's choice and outlast the session's run:
open the folder again to go on with them.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.census import GOLD_VIEW, SPECS, TABLE_ORDER
from quadro.plans import batch_load, files
from quadro.plans.layers import publish_gold_view, register_raw, register_silver
from quadro.plans.load_jobs import bootstrap_silver
from quadro.plans.tables import SilverTable, silver_tables
from quadro.session import load_time, new_work_dir
from quadro.sources import archives, csv_lines
from quadro.sources.stored import read_batches, read_table

log = logging.getLogger(__name__)

# What a summary of the layers adds up, by name.
TOTALS = {"silver.turmas": "qt_tur_bas", "silver.matriculas": "qt_mat_bas", GOLD_VIEW: "total_matriculas"}


def open_layers(spark: SparkSession, folder: str) -> dict[str, SilverTable]:
    """Name the tables kept in ``folder``; those it lacks are made empty.  Returns the silver ones."""
    tables = silver_tables(f"{folder}/silver", [SPECS[n] for n in TABLE_ORDER])
    for table in tables.values():
        if not files.exists(spark, table.path):
            table.create_empty(spark)
    register_raw(spark, f"{folder}/raw")
    publish_gold_view(spark, **register_silver(spark, tables))
    return tables


def fill_raw(spark: SparkSession, landed: dict[str, DataFrame]) -> None:
    """Leave the rows of ``landed`` in the raw tables and nothing else; a table not given is emptied."""
    stamp = F.lit(load_time().strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz").alias("_loaded_at")
    for name in TABLE_ORDER:
        if name in landed:
            rows = landed[name].select(*SPECS[name].columns, stamp)
        else:
            rows = spark.createDataFrame([], SPECS[name].raw_schema)
        rows.write.insertInto(f"raw.{name}", overwrite=True)


def load_delivery(spark: SparkSession, landed: dict[str, DataFrame], tables: dict[str, SilverTable], load_dir: str) -> bool:
    """Load text rows through the raw tables into silver, all tables together.

    A delivery with a rejected value is reported in the log and changes no silver
    table; the result says whether it was loaded.
    """
    fill_raw(spark, landed)
    try:
        batch_load.run_load(spark, tables, {n: spark.table(f"raw.{n}") for n in landed}, load_dir)
    except batch_load.LoadFailed as err:
        log.error("delivery %s changes nothing: %s", load_dir, err)
        return False
    register_silver(spark, tables)
    return True


def summary(spark: SparkSession) -> DataFrame:
    """One row per named table and the wide-table view: nome, linhas and total (see ``TOTALS``)."""
    names = [f"{layer}.{n}" for layer in ("raw", "silver") for n in TABLE_ORDER] + [GOLD_VIEW]
    total = lambda name: F.sum(TOTALS[name]) if name in TOTALS else F.lit(None)
    return reduce(DataFrame.unionByName, [
        spark.table(n).agg(F.lit(n).alias("nome"), F.count("*").alias("linhas"), total(n).cast("long").alias("total"))
        for n in names
    ])


def named_layer_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed batches, then the routed CSV members, and sum up the named tables after each load."""
    folder = new_work_dir(spark, "layers")
    bootstrap_silver(spark, root, folder)
    tables = open_layers(spark, folder)
    lines, routes = read_table(spark, root, "csv_linhas"), archives.route_members(read_table(spark, root, "zip_membros")).cache()
    deliveries = [read_batches(spark, root), {n: csv_lines.landed_rows(lines, routes, SPECS[n]) for n in TABLE_ORDER}]
    # seven rows a load; they are kept here because the names show the next load later
    states = [(0, *r) for r in summary(spark).collect()]
    for number, landed in enumerate(deliveries, 1):
        load_delivery(spark, landed, tables, f"{folder}/load-{number}")
        states += [(number, *r) for r in summary(spark).collect()]
    return spark.createDataFrame(states, "carga int, nome string, linhas bigint, total bigint")
