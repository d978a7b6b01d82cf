"""The wide table: school infrastructure and enrolment indicators per group.

Groups are (year, state, dependency code, location code) over operating
schools (status 1).  Each school row is left-joined to every class-count and
enrolment-count row of its key, and the measures count *joined rows*: a school
with two class rows has its flags and enrolment counted twice, so a
percentage may pass 100.  ``total_escolas`` counts distinct schools.

The join fan-out is computed without materialising it.  A school row with
``t`` class rows and ``m`` enrolment rows stands for ``max(t,1) * max(m,1)``
joined rows, so per key it is enough to know the fact row counts and sums:

* a flag numerator adds ``max(t,1) * max(m,1)`` when the flag passes;
* the class total adds ``sum(qt_tur_bas) * max(m,1)`` (NULL if no value);
* the enrolment total adds ``sum(qt_mat_bas) * max(t,1)``.

Both fact tables are therefore aggregated per key first.  Partial (map-side)
aggregation collapses a hot key, such as one distance-learning centre that
reports a tenth of all enrolment rows, before any shuffle, and the joins that
follow are one row per key on each side.  Results equal the plain
join-then-aggregate query exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.census import (
    ACCESSIBILITY_FLAGS,
    DEPENDENCY_LABELS,
    KEYS,
    LOCATION_LABELS,
    UNKNOWN_LABEL,
)
from quadro.functions.decimals import percentage, ratio
from quadro.session import spread

DIMENSIONS = ["nu_ano_censo", "sg_uf", "tp_dependencia", "tp_localizacao"]

GOLD_COLUMNS = [
    "nu_ano_censo",
    "sg_uf",
    "ds_dependencia",
    "ds_localizacao",
    "total_escolas",
    "total_turmas",
    "total_matriculas",
    "pct_com_internet",
    "pct_com_banda_larga",
    "pct_com_agua_potavel",
    "pct_com_energia",
    "pct_com_acessibilidade",
    "pct_escolas_conectadas",
    "media_turmas_escola",
    "media_alunos_escola",
    "razao_alunos_turma",
]

# Display names of the wide-table columns in reports, in column order.
DISPLAY_NAMES = {
    "nu_ano_censo": "Ano",
    "sg_uf": "UF",
    "ds_dependencia": "Dependência",
    "ds_localizacao": "Localização",
    "total_escolas": "Total Escolas",
    "total_turmas": "Total Turmas",
    "total_matriculas": "Total Matrículas",
    "pct_com_internet": "% Internet",
    "pct_com_banda_larga": "% Banda Larga",
    "pct_com_agua_potavel": "% Água",
    "pct_com_energia": "% Energia",
    "pct_com_acessibilidade": "% Acessibilidade",
    "pct_escolas_conectadas": "% Conectadas",
    "media_turmas_escola": "Turmas/Escola",
    "media_alunos_escola": "Alunos/Escola",
    "razao_alunos_turma": "Alunos/Turma",
}


def _is(column: str, value: int) -> Column:
    """True when the flag equals ``value``; a NULL flag fails."""
    return F.coalesce(F.col(column) == value, F.lit(False))


def infrastructure_conditions() -> dict[str, Column]:
    """The six per-school conditions behind the percentage columns."""
    internet = _is("in_internet", 1)
    broadband = _is("in_banda_larga", 1)
    energy = _is("in_energia_inexistente", 0)  # the flag means "no electricity"
    accessible = reduce(lambda a, b: a | b, [_is(f, 1) for f in ACCESSIBILITY_FLAGS])
    return {
        "internet": internet,
        "banda_larga": broadband,
        "agua_potavel": _is("in_agua_potavel", 1),
        "energia": energy,
        "acessibilidade": accessible,
        "conectada": internet & broadband & energy,
    }


def fact_weights(facts: DataFrame, value: str, prefix: str) -> DataFrame:
    """Per key: number of fact rows and the sum of ``value``.

    Rows with a NULL key part can never join a school, so they are dropped
    before the shuffle.
    """
    keyed = facts.where(F.col("nu_ano_censo").isNotNull() & F.col("co_entidade").isNotNull())
    return keyed.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
        F.sum(value).alias(f"{prefix}_sum"),
    )


def decode(code: Column, labels: dict[int, str]) -> Column:
    """Map a code to its label; any other code, NULL included, reads as unknown."""
    expr = None
    for key, label in labels.items():
        expr = F.when(code == key, label) if expr is None else expr.when(code == key, label)
    return expr.otherwise(UNKNOWN_LABEL)


def school_contributions(schools: DataFrame) -> DataFrame:
    """Operating school rows as (key, dimensions, e_rows=1, n_<condition>=0/1)."""
    conditions = infrastructure_conditions()
    active = schools.where(F.col("tp_situacao_funcionamento") == 1)
    return active.select(
        *KEYS,
        *DIMENSIONS[1:],
        F.lit(1).cast("long").alias("e_rows"),
        *[F.when(cond, 1).otherwise(0).cast("long").alias(f"n_{name}") for name, cond in conditions.items()],
    )


def combine(schools: DataFrame, class_weights: DataFrame, enrolment_weights: DataFrame) -> DataFrame:
    """The wide table from school contributions and per-key fact weights.

    ``schools`` rows may stand for several school rows of one key and
    dimension set (``e_rows``, ``n_<condition>`` counts), so pre-aggregated
    partial results combine exactly like raw rows.
    """
    joined = spread(schools, schools.count(), *KEYS).join(class_weights, list(KEYS), "left").join(enrolment_weights, list(KEYS), "left")
    class_rows = F.coalesce(F.col("t_rows"), F.lit(1))
    enrolment_rows = F.coalesce(F.col("m_rows"), F.lit(1))
    weight = class_rows * enrolment_rows
    names = list(infrastructure_conditions())
    grouped = joined.groupBy(*DIMENSIONS).agg(
        F.count_distinct("co_entidade").alias("total_escolas"),
        F.sum(F.col("e_rows") * F.col("t_sum") * enrolment_rows).alias("total_turmas"),
        F.sum(F.col("e_rows") * F.col("m_sum") * class_rows).alias("total_matriculas"),
        *[F.sum(F.col(f"n_{name}") * weight).alias(f"n_{name}") for name in names],
    )
    n = F.col("total_escolas")
    return grouped.select(
        "nu_ano_censo",
        "sg_uf",
        decode(F.col("tp_dependencia"), DEPENDENCY_LABELS).alias("ds_dependencia"),
        decode(F.col("tp_localizacao"), LOCATION_LABELS).alias("ds_localizacao"),
        "total_escolas",
        "total_turmas",
        "total_matriculas",
        percentage(F.col("n_internet"), n).alias("pct_com_internet"),
        percentage(F.col("n_banda_larga"), n).alias("pct_com_banda_larga"),
        percentage(F.col("n_agua_potavel"), n).alias("pct_com_agua_potavel"),
        percentage(F.col("n_energia"), n).alias("pct_com_energia"),
        percentage(F.col("n_acessibilidade"), n).alias("pct_com_acessibilidade"),
        percentage(F.col("n_conectada"), n).alias("pct_escolas_conectadas"),
        ratio(F.col("total_turmas"), n).alias("media_turmas_escola"),
        ratio(F.col("total_matriculas"), n).alias("media_alunos_escola"),
        ratio(F.col("total_matriculas"), F.col("total_turmas")).alias("razao_alunos_turma"),
    )


def wide_table(schools: DataFrame, classes: DataFrame, enrolments: DataFrame) -> DataFrame:
    """The 16-column wide table over silver schools, class and enrolment counts."""
    return combine(
        school_contributions(schools),
        fact_weights(classes, "qt_tur_bas", "t"),
        fact_weights(enrolments, "qt_mat_bas", "m"),
    )
