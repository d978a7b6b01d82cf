"""Stored Parquet tables of a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadro.census import BATCH_TABLE, HISTORY_TABLE, TABLE_ORDER


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_history(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The typed history of the three census tables, by table name."""
    return {t: read_table(spark, root, HISTORY_TABLE[t]) for t in TABLE_ORDER}


def read_batches(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The landed text batch of the three census tables, by table name."""
    return {t: read_table(spark, root, BATCH_TABLE[t]) for t in TABLE_ORDER}
