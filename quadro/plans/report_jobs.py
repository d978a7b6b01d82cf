"""Reports over the stored history, beside the wide table, and reviews of a landed batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.census import KEYS, SPECS, TABLE_ORDER
from quadro.operators import school_reports
from quadro.plans.load_jobs import staged_typed
from quadro.sources.stored import read_history


def municipality_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Where operating schools lack internet, water, electricity or accessibility."""
    h = read_history(spark, root)
    return school_reports.municipality_gaps(h["escolas"], h["matriculas"])


def school_turnover(spark: SparkSession, root: str) -> DataFrame:
    """How many schools stayed, opened or stopped from one census year to the next."""
    h = read_history(spark, root)
    return school_reports.school_turnover(h["escolas"], h["matriculas"])


def stage_enrolment(spark: SparkSession, root: str) -> DataFrame:
    """Classes and pupils by teaching stage, which the wide table leaves out."""
    h = read_history(spark, root)
    return school_reports.stage_enrolment(h["escolas"], h["turmas"], h["matriculas"])


def school_profile(spark: SparkSession, root: str) -> DataFrame:
    """Single schools behind the wide table: size, change since the year before, place among peers."""
    h = read_history(spark, root)
    return school_reports.school_profile(h["escolas"], h["turmas"], h["matriculas"])


def gold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Why the wide table's totals differ from those of the silver tables."""
    h = read_history(spark, root)
    return school_reports.gold_reconciliation(h["escolas"], h["turmas"], h["matriculas"])


def correction_impact(spark: SparkSession, root: str) -> DataFrame:
    """Before a load: how many of the keys a batch replaces would change, column by column.

    A value that the load would reject fails this job too.
    """
    history, parts = read_history(spark, root), []
    for name in TABLE_ORDER:
        columns = [c for c in SPECS[name].columns if c not in KEYS]
        changed = school_reports.changed_columns(history[name], staged_typed(spark, root, name), columns)
        parts.append(changed.select(F.lit(name).alias("tabela"), "nu_ano_censo", "coluna", "chaves", "alteradas"))
    return reduce(DataFrame.unionByName, parts)
