"""Reports on schools beside the wide table.

A fact table is always summed per key (year and school) before it is joined, so
a key that holds a large share of its rows reaches the join as one row, and
repeated school rows never count a fact twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.census import KEYS
from quadro.functions.decimals import ratio
from quadro.operators.gold import fact_weights, infrastructure_conditions, wide_table

YEAR, SCHOOL = KEYS
STAGES = ("inf", "fund", "med", "prof", "eja")
PEERS = (YEAR, "sg_uf", "tp_dependencia", "tp_localizacao")


def operating(schools: DataFrame) -> DataFrame:
    return schools.where(F.col("tp_situacao_funcionamento") == 1)


def or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast("long")


def municipality_gaps(schools: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Per year and municipality, operating schools that lack a basic service, and their pupils.

    A school has a service if one of its rows in the municipality shows it.
    """
    shown = infrastructure_conditions()
    services = {"internet": "internet", "agua": "agua_potavel", "energia": "energia", "acessibilidade": "acessibilidade"}
    per_school = operating(schools).groupBy(YEAR, "co_municipio", SCHOOL).agg(
        F.max("no_municipio").alias("no_municipio"), *[F.bool_or(shown[c]).alias(s) for s, c in services.items()]
    )
    joined = per_school.join(fact_weights(enrolments, "qt_mat_bas", "m"), list(KEYS), "left")
    return joined.groupBy(YEAR, "co_municipio").agg(
        F.max("no_municipio").alias("no_municipio"),
        F.count("*").alias("escolas"),
        *[F.count_if(~F.col(s)).alias(f"sem_{s}") for s in services],
        or_zero(F.sum("m_sum")).alias("alunos"),
        or_zero(F.sum(F.when(~F.col("internet"), F.col("m_sum")))).alias("alunos_sem_internet"),
    )


def school_turnover(schools: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Per year and state, schools that stayed, opened and stopped since the year before.

    Only years whose previous year is in ``schools`` too are compared.  A school
    meets itself of the year before in one aggregation, not in a join.
    """
    following = (F.col(YEAR) + 1).alias(YEAR)
    active = operating(schools)
    sides = active.select(YEAR, SCHOOL, F.lit(True).alias("now")).unionByName(active.select(following, SCHOOL, F.lit(False).alias("now")))
    met = sides.groupBy(*KEYS).agg(F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before"))
    # one row for each census year
    years = schools.select(YEAR).distinct()
    compared = met.join(years.join(years.select(following), YEAR), YEAR, "left_semi")
    pupils = fact_weights(enrolments, "qt_mat_bas", "m").select(following, SCHOOL, "m_sum")
    stopped = F.col("before") & ~F.col("now")
    state = F.substring(F.col(SCHOOL).cast("string"), 1, 2).cast("int").alias("co_uf")
    return compared.join(pupils, list(KEYS), "left").groupBy(YEAR, state).agg(
        F.count_if(F.col("before") & F.col("now")).alias("mantidas"),
        F.count_if(~F.col("before")).alias("abertas"),
        F.count_if(stopped).alias("encerradas"),
        or_zero(F.sum(F.when(stopped, F.col("m_sum")))).alias("alunos_afetados"),
    )


def stage_enrolment(schools: DataFrame, classes: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Per year, state and teaching stage: schools with pupils, classes, pupils and their ratio."""
    keyed = lambda facts: facts.dropna(subset=list(KEYS)).groupBy(*KEYS)
    class_sums = keyed(classes).agg(*[F.sum(f"qt_tur_{s}").alias(f"t_{s}") for s in STAGES])
    pupil_sums = keyed(enrolments).agg(
        *[F.sum(f"qt_mat_{s}").alias(f"m_{s}") for s in STAGES],
        *[F.max(f"qt_mat_{s}").alias(f"most_{s}") for s in STAGES],
    )
    joined = operating(schools).select(YEAR, "sg_uf", SCHOOL).distinct().join(class_sums, list(KEYS), "left").join(pupil_sums, list(KEYS), "left")
    grouped = joined.groupBy(YEAR, "sg_uf").agg(
        *[F.count_if(F.col(f"most_{s}") > 0).alias(f"n_{s}") for s in STAGES],
        *[F.sum(f"{side}_{s}").alias(f"{side}_{s}") for side in "tm" for s in STAGES],
    )
    stages = [
        F.struct(
            F.lit(s).alias("etapa"), F.col(f"n_{s}").alias("escolas"), F.col(f"t_{s}").alias("total_turmas"),
            F.col(f"m_{s}").alias("total_matriculas"), ratio(F.col(f"m_{s}"), F.col(f"t_{s}")).alias("razao_alunos_turma"),
        )
        for s in STAGES
    ]
    return grouped.select(YEAR, "sg_uf", F.inline(F.array(*stages)))


def gold_reconciliation(schools: DataFrame, classes: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Per fact table and year, how its total becomes the wide table's.

    The total splits into rows without a school, rows of schools that don't
    operate, and rows that count; repeated keys then multiply what counts.
    """
    status = schools.groupBy(*KEYS).agg(F.bool_or(F.coalesce(F.col("tp_situacao_funcionamento") == 1, F.lit(False))).alias("active"))
    gold = wide_table(schools, classes, enrolments).groupBy(YEAR).agg(
        F.sum("total_turmas").alias("turmas"), F.sum("total_matriculas").alias("matriculas")
    )
    parts = []
    for name, facts, value in (("turmas", classes, "qt_tur_bas"), ("matriculas", enrolments, "qt_mat_bas")):
        sums = facts.groupBy(*KEYS).agg(or_zero(F.sum(value)).alias("n")).join(status, list(KEYS), "left")
        part = lambda condition, label: or_zero(F.sum(F.when(condition, F.col("n")))).alias(label)
        split = sums.groupBy(YEAR).agg(
            F.sum("n").alias("total_silver"), part(F.col("active").isNull(), "sem_escola"),
            part(~F.col("active"), "inativas"), part(F.col("active"), "contadas"),
        )
        total = or_zero(F.col(name))
        parts.append(split.join(gold, YEAR, "left").select(
            F.lit(name).alias("tabela"), YEAR, "total_silver", "sem_escola", "inativas", "contadas",
            total.alias("total_gold"), (total - F.col("contadas")).alias("multiplicado"),
        ))
    return parts[0].unionByName(parts[1])


def changed_columns(history: DataFrame, batch: DataFrame, columns: list[str]) -> DataFrame:
    """Per year and column: keys in both tables, and those whose distinct values differ.

    Values are compared as rows, never gathered into sets, so a key with very
    many rows is reduced before the shuffle like any other.
    """
    shared = history.select(*KEYS).dropna().distinct().join(batch.select(*KEYS).dropna().distinct(), list(KEYS))
    values = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).cast("string").alias("valor")) for c in columns])
    side = lambda rows, old: rows.join(shared, list(KEYS), "left_semi").select(*KEYS, F.inline(values), F.lit(old).alias("old"))
    found = side(history, True).unionByName(side(batch, False)).groupBy(*KEYS, "coluna", "valor").agg(
        (F.bool_and("old") | ~F.bool_or("old")).alias("one_sided")
    )
    per_key = found.groupBy(*KEYS, "coluna").agg(F.bool_or("one_sided").alias("changed"))
    return per_key.groupBy(YEAR, "coluna").agg(F.count("*").alias("chaves"), F.count_if("changed").alias("alteradas"))


def school_profile(schools: DataFrame, classes: DataFrame, enrolments: DataFrame) -> DataFrame:
    """One row per operating school and year: its size, its change and its place among its peers.

    Peers are ranked by pupils per class.  Schools are counted per distinct ratio
    first and places are taken from these counts, so a large group of peers is
    never sorted school by school in one task.
    """
    profile = operating(schools).groupBy(*KEYS).agg(*[F.min(c).alias(c) for c in PEERS[1:]])
    for facts, value, prefix, name in ((classes, "qt_tur_bas", "t", "turmas"), (enrolments, "qt_mat_bas", "m", "alunos")):
        sums = fact_weights(facts, value, prefix).select(*KEYS, F.col(f"{prefix}_sum").alias(name))
        profile = profile.join(sums, list(KEYS), "left")
    year_before = Window.partitionBy(SCHOOL).orderBy(YEAR).rangeBetween(-1, -1)
    profile = profile.withColumn("alunos_turma", ratio(F.col("alunos"), F.col("turmas"))).withColumn(
        "variacao", F.col("alunos") - F.max("alunos").over(year_before))

    group = Window.partitionBy(*PEERS)
    above = group.orderBy(F.desc("alunos_turma")).rowsBetween(Window.unboundedPreceding, -1)
    places = profile.dropna(subset=["alunos_turma"]).groupBy(*PEERS, "alunos_turma").agg(F.count("*").alias("n")).select(
        *[F.col(c).alias(f"p_{c}") for c in (*PEERS, "alunos_turma")],
        F.sum("n").over(group).alias("pares"), (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("posicao"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"p_{c}")) for c in PEERS[1:]]
    met = [F.col(c) == F.col(f"p_{c}") for c in (YEAR, "alunos_turma")]
    return profile.join(places, [*met, *same], "left").select(
        *KEYS, *PEERS[1:], "turmas", "alunos", "alunos_turma", "variacao", "pares", "posicao")
