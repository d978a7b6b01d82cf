"""Streaming jobs over stored tables read as append-only file streams.

A stored table ``<name>.parquet`` may be one file or a folder of part files; new
part files are picked up as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadro.census import HISTORY_TABLE, SPECS, TABLE_ORDER
from quadro.plans.load_jobs import bootstrap_silver
from quadro.session import new_work_dir
from quadro.sources import archives
from quadro.sources.stored import read_table
from quadro.streaming import gold as gold_stream
from quadro.streaming import landing, quality, upsert


def table_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """Stream the stored table ``name`` of ``folder``.

    The file source takes a single file only by a pattern, so the last letter is
    written as one.
    """
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def history_streams(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: table_stream(spark, folder, HISTORY_TABLE[n], SPECS[n].silver_schema) for n in TABLE_ORDER}


def streaming_dq_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Running quality metrics per history table over everything arrived so far."""
    work = new_work_dir(spark, "stream-dq")
    return quality.run_metrics(spark, history_streams(spark, root), f"{work}/metrics", f"{work}/checkpoint")


def streaming_gold(spark: SparkSession, root: str) -> DataFrame:
    """The wide table kept current while history rows arrive."""
    work = new_work_dir(spark, "stream-gold")
    return gold_stream.run_gold(spark, history_streams(spark, root), work, f"{work}/checkpoint")


def streaming_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply the enrolment batch as it streams in, landing by landing, to the history."""
    work = new_work_dir(spark, "stream-upsert")
    table = bootstrap_silver(spark, root, work, ["matriculas"])["matriculas"]
    stream = table_stream(spark, root, "matricula_lote", SPECS["matriculas"].raw_schema)
    return upsert.run_upsert(spark, table, stream, f"{work}/loads", f"{work}/checkpoint")


def run_landing_into(spark: SparkSession, root: str, inbox: str, work: str) -> DataFrame:
    """Land the routed member files that have arrived in ``inbox`` (state kept in ``work``)."""
    routes = archives.route_members(read_table(spark, root, "zip_membros")).cache()
    specs = [SPECS[t] for t in TABLE_ORDER]
    return landing.run_landing(spark, inbox, routes, specs, f"{work}/landed", f"{work}/checkpoint")
