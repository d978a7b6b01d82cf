"""Wide-table reports over the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.operators import report
from quadro.operators.gold import wide_table
from quadro.sources.stored import read_history, read_table


def history_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """The flagship wide table over the school, class and enrolment history."""
    h = read_history(spark, root)
    return wide_table(h["escolas"], h["turmas"], h["matriculas"])


def gold_sample(spark: SparkSession, root: str) -> DataFrame:
    """The first three wide-table rows in the published order, numbered from 1."""
    order = report.with_tiebreak(report.view_order())
    return report.top_k(history_wide_table(spark, root), order, 3)


def top_groups(spark: SparkSession, root: str) -> DataFrame:
    """The three groups with the most pupils per school, over all years."""
    order = report.with_tiebreak(report.dashboard_order())
    return report.top_k(history_wide_table(spark, root), order, 3)


def gold_report_cards(spark: SparkSession, root: str) -> DataFrame:
    """The three top groups as the dashboard shows them: display names, formatted text, no NULLs."""
    return report.report_cards(top_groups(spark, root))


def gold_ordered(spark: SparkSession, root: str) -> DataFrame:
    """The whole wide table in the published order, numbered 1..n as ``ordem``."""
    order = report.with_tiebreak(report.view_order())
    return report.number_rows(history_wide_table(spark, root), order, "ordem")


def approx_school_counts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct operating schools per year and state (HyperLogLog++).

    With a relative standard deviation of 1 % the estimate stays within 5 % of
    the exact count; small groups are counted almost exactly.  The sketch has
    a fixed size per group, so the cost does not grow with repeated rows.
    """
    schools = read_table(spark, root, "escola_hist")
    active = schools.where(F.col("tp_situacao_funcionamento") == 1)
    return active.groupBy("nu_ano_censo", "sg_uf").agg(
        F.approx_count_distinct("co_entidade", rsd).alias("escolas_aprox")
    )
