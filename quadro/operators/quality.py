"""Data-quality metrics and verdicts for the silver tables.

Per table one aggregate pass gives the row count, rows without a school id
and rows with a year outside the valid range.  Three checks compare them with
what is expected; failures are reported as rows, never raised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadro.census import VALID_YEARS

METRICS_SCHEMA = "tabela string, total_rows bigint, null_co_entidade bigint, invalid_ano bigint"


def invalid_year(year: Column) -> Column:
    low, high = VALID_YEARS
    return (year < low) | (year > high)


def metrics(df: DataFrame, table: str) -> DataFrame:
    """One row: total rows, NULL school ids and out-of-range years (NULL years pass)."""
    return df.agg(
        F.lit(table).alias("tabela"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("co_entidade").isNull()).alias("null_co_entidade"),
        F.count_if(F.coalesce(invalid_year(F.col("nu_ano_censo")), F.lit(False))).alias("invalid_ano"),
    )


def all_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [metrics(df, name) for name, df in tables.items()])


def report(metrics_with_expected: DataFrame) -> DataFrame:
    """Verdicts from rows of (tabela, total_rows, null_co_entidade, invalid_ano, raw_rows).

    One row per table and check, one 'all' row per table and one overall row;
    observado/esperado are NULL on the summary rows.
    """
    m = metrics_with_expected
    checks = F.array(
        F.struct(F.lit("row_count").alias("verificacao"), F.col("total_rows").alias("observado"),
                 F.col("raw_rows").cast("bigint").alias("esperado")),
        F.struct(F.lit("not_null").alias("verificacao"), F.col("null_co_entidade").alias("observado"),
                 F.lit(0).cast("bigint").alias("esperado")),
        F.struct(F.lit("year_range").alias("verificacao"), F.col("invalid_ano").alias("observado"),
                 F.lit(0).cast("bigint").alias("esperado")),
    )
    per_check = m.select("tabela", F.inline(checks)).withColumn(
        "passou", F.coalesce(F.col("observado") == F.col("esperado"), F.lit(False))
    )
    nothing = F.lit(None).cast(T.LongType())
    per_table = per_check.groupBy("tabela").agg(
        F.lit("all").alias("verificacao"), nothing.alias("observado"), nothing.alias("esperado"),
        F.bool_and("passou").alias("passou"),
    )
    overall = per_check.agg(
        F.lit("all").alias("tabela"), F.lit("all").alias("verificacao"), nothing.alias("observado"),
        nothing.alias("esperado"), F.coalesce(F.bool_and("passou"), F.lit(True)).alias("passou"),
    )
    return per_check.unionByName(per_table).unionByName(overall)


def repeated_keys(history: dict[str, DataFrame]) -> DataFrame:
    """Per table and year: keys that more than one row holds, and how many rows hold them.

    Loads replace by key but never drop repeated rows, so these are to be watched.
    """
    parts = []
    for name, df in history.items():
        rows = df.where(F.col("nu_ano_censo").isNotNull()).groupBy("nu_ano_censo", "co_entidade").agg(F.count(F.lit(1)).alias("n"))
        again = (F.col("n") > 1) & F.col("co_entidade").isNotNull()
        parts.append(
            rows.groupBy("nu_ano_censo").agg(
                F.count_if(again).alias("chaves_repetidas"),
                F.coalesce(F.sum(F.when(again, F.col("n"))), F.lit(0).cast("long")).alias("linhas_repetidas"),
            ).select(F.lit(name).alias("tabela"), "nu_ano_censo", "chaves_repetidas", "linhas_repetidas")
        )
    return reduce(DataFrame.unionByName, parts)
