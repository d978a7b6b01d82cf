"""Ordering, top-k, numbering and display formatting of the wide table.

Two different "top 3" exist: the console sample keeps the view's own order
(earliest year first), while the dashboard re-sorts every year together by
pupils per school.  Both sort explicitly and break remaining ties on every
output column, so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.operators.gold import DISPLAY_NAMES, GOLD_COLUMNS


def view_order() -> list[Column]:
    """The published order: year ascending, then three measures descending, NULLs last."""
    return [
        F.col("nu_ano_censo").asc_nulls_last(),
        F.col("media_alunos_escola").desc_nulls_last(),
        F.col("pct_escolas_conectadas").desc_nulls_last(),
        F.col("pct_com_acessibilidade").desc_nulls_last(),
    ]


def dashboard_order() -> list[Column]:
    """The dashboard order: pupils per school descending over all years."""
    return [F.col("media_alunos_escola").desc_nulls_last()]


def with_tiebreak(order: list[Column], columns: list[str] = GOLD_COLUMNS) -> list[Column]:
    """Append every output column as a tie-breaker so ranks are repeatable."""
    return order + [F.col(c).asc_nulls_last() for c in columns]


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "posicao") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 in column ``position``.

    ``orderBy().limit()`` plans as a single top-k step (``TakeOrderedAndProject``):
    each task keeps only its best ``k`` rows, so nothing but ``k`` rows per
    task is moved; numbering then runs over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(position, *df.columns)


def number_rows(df: DataFrame, order: list[Column], position: str = "ordem") -> DataFrame:
    """Number every row 1..n in ``order`` without moving the table into one task.

    Rows are range-partitioned and sorted within partitions; each row's
    partition and place inside it are stamped and the result is checkpointed
    (so the partitioning is fixed).  A per-partition row count, one row per
    partition, gives each partition its offset.
    """
    from quadro.session import shared_dir

    shared_dir(df.sparkSession)
    mask = (1 << 33) - 1
    staged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row_id"), 33))
        .withColumn("_local", F.col("_row_id").bitwiseAND(F.lit(mask)))
        .checkpoint()
    )
    sizes = staged.groupBy("_part").agg((F.max("_local") + 1).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the size of this table is bounded by the partition count.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = staged.join(F.broadcast(offsets), "_part")
    return numbered.select((F.col("_offset") + F.col("_local") + 1).alias(position), *df.columns)


def fill_nulls(df: DataFrame) -> DataFrame:
    """Show NULL as 0 in numbers and as '0' in text, as the report does."""
    numeric = [f.name for f in df.schema.fields if f.dataType.typeName() not in ("string", "boolean")]
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    filled = df.na.fill(0, subset=numeric) if numeric else df
    return filled.na.fill("0", subset=text) if text else filled


def display_labels(df: DataFrame) -> DataFrame:
    """Rename the wide-table columns to their display names."""
    return df.withColumnsRenamed({c: DISPLAY_NAMES[c] for c in df.columns if c in DISPLAY_NAMES})


def thousands(value: Column) -> Column:
    """Whole number with '.' between thousands: 1234567 -> '1.234.567'."""
    return F.translate(F.format_number(value.cast("double"), 0), ",", ".")


def one_place(value: Column) -> Column:
    """Ratio to one place, as Python formats a binary float: 22.25 -> '22.2'."""
    return F.regexp_replace(F.format_number(value.cast("double"), 1), ",", "")


def compact_number(value: Column) -> Column:
    """Up to two places without trailing zeros: 12.50 -> '12.5', 100.00 -> '100'."""
    return F.regexp_replace(F.call_function("format_number", value.cast("double"), F.lit("0.##")), ",", "")


def report_cards(groups: DataFrame) -> DataFrame:
    """Numbered wide-table rows as text for display, under their display names."""
    filled = fill_nulls(groups)
    counts = {"total_escolas", "total_turmas", "total_matriculas"}

    def shown(column: str) -> Column:
        value = F.col(column)
        if column in counts:
            return thousands(value)
        if column == "razao_alunos_turma":
            return one_place(value)
        return compact_number(value) if column.startswith(("pct_", "media_")) else value

    return display_labels(filled.select(*[shown(c).alias(c) for c in groups.columns]))
