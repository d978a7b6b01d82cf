"""Typing a landed text batch: strict casts, constraints and a dry run of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.census import VALID_YEARS
from quadro.functions.casts import blank_to_null, checked_value, integer_value, typed_value
from quadro.spec import TableSpec


def typed_batch(batch: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """The batch with every data column typed by ``spec`` (plus the ``keep`` columns).

    A violation makes the computation of that row raise, so writing the
    result either succeeds for every row or writes nothing.  Columns the batch
    lacks are NULL.
    """
    present = set(batch.columns)
    cols = []
    for name in spec.columns:
        text = F.col(name).cast("string") if name in present else F.lit(None).cast("string")
        cols.append(checked_value(spec, name, text).alias(name))
    return batch.select(*cols, *keep)


def cast_violations(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Every distinct landed value that the typed load would reject, with its count.

    One scan of the batch: per row the failing (column, value) pairs are
    exploded and counted, so only violations are shuffled.
    """
    present = set(batch.columns)
    checks = []
    for name in spec.columns:
        text = F.col(name).cast("string") if name in present else F.lit(None).cast("string")
        _, bad = typed_value(spec, name, text)
        shown = F.when(F.nullif(text, F.lit("")).isNull(), F.lit(None).cast("string")).otherwise(text)
        checks.append(F.struct(F.lit(name).alias("coluna"), shown.alias("valor"), bad.alias("bad")))
    failing = F.filter(F.array(*checks), lambda c: c["bad"])
    exploded = batch.select(F.explode(failing).alias("v")).select("v.coluna", "v.valor")
    return exploded.groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(spec.name).alias("tabela"), "coluna", "valor", "n"
    )


def row_faults(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """The batch's rows with ``motivos``, why each should not be loaded, and ``colunas_invalidas``.

    Reasons are ``valor_invalido`` (a value the typed load would reject, named in
    ``colunas_invalidas``), ``sem_escola`` (no school id) and ``ano_invalido`` (a year
    out of range, or a missing one where the table requires it).  Good rows have none.
    """
    year, school = spec.keys
    missing = lambda name: blank_to_null(F.col(name)).isNull()
    rejected = []
    for name in [c for c in spec.columns if c in batch.columns]:
        _, bad = typed_value(spec, name, F.col(name))
        rejected.append(F.when(bad & ~missing(name) if name in spec.keys else bad, F.lit(name)))
    invalid = F.array_compact(F.array(*rejected))
    outside = ~integer_value(F.col(year), spec.type_of(year)).between(*VALID_YEARS)
    wrong_year = F.coalesce(outside, F.lit(False)) | (missing(year) & F.lit(year in spec.required))
    reasons = {"valor_invalido": F.size(invalid) > 0, "sem_escola": missing(school), "ano_invalido": wrong_year}
    return batch.select(
        "*", F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in reasons.items()])).alias("motivos"),
        invalid.alias("colunas_invalidas"))
