"""Landing jobs: routed CSV members to raw text rows and header reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadro.census import SPECS, TABLE_ORDER
from quadro.sources import archives, csv_lines
from quadro.sources.stored import read_table

SPEC_LIST = [SPECS[t] for t in TABLE_ORDER]


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    # The routing is a few rows per archive; keeping it cached spares every
    # branch of the landing plan from recomputing it.
    routes = archives.route_members(read_table(spark, root, "zip_membros")).cache()
    return read_table(spark, root, "csv_linhas"), routes


def csv_landing_scan(spark: SparkSession, root: str) -> DataFrame:
    """Raw text values of every kept line of the routed members, per table column."""
    lines, routes = _inputs(spark, root)
    return csv_lines.landed_values(lines, routes, SPEC_LIST)


def csv_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines the landing scan skips because they have more fields than the header."""
    lines, routes = _inputs(spark, root)
    return csv_lines.bad_lines(lines, routes)


def header_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Expected, missing and extra columns of every routed header."""
    lines, routes = _inputs(spark, root)
    return csv_lines.header_conformance(lines, routes, SPEC_LIST)


def landing_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Landing audit: lines read, kept, blank and over-long in every routed member."""
    lines, routes = _inputs(spark, root)
    return csv_lines.landing_summary(lines, routes)


def unrouted_members(spark: SparkSession, root: str) -> DataFrame:
    """What a release loses because one member feeds each table: regional splits and supplements."""
    lines, routes = _inputs(spark, root)
    matching = archives.matching_members(read_table(spark, root, "zip_membros"))
    return csv_lines.unrouted_members(lines, matching, routes, SPEC_LIST)
