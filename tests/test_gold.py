"""The wide table: golden rows, the DuckDB join-then-aggregate check and plans."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from pathlib import Path

import pytest

from quadro.census import ESCOLAS, MATRICULAS, TURMAS
from quadro.operators import report
from quadro.operators.gold import GOLD_COLUMNS, wide_table
from quadro.plans import gold_jobs
from tests.helpers import duck, multiset, spark_rows

WIDE_SQL = (Path(gold_jobs.__file__).parents[1] / "operators" / "wide_table.sql").read_text()
T0 = dt.datetime(2025, 3, 1)


def _schools(spark, rows):
    cols = ["nu_ano_censo", "co_entidade", "sg_uf", "tp_dependencia", "tp_localizacao",
            "tp_situacao_funcionamento", "in_internet", "in_banda_larga", "in_agua_potavel",
            "in_energia_inexistente", "in_acessibilidade_rampas"]
    full = []
    for r in rows:
        d = dict(zip(cols, r))
        full.append(tuple(d.get(c) for c in ESCOLAS.columns) + (T0,))
    return spark.createDataFrame(full, ESCOLAS.silver_schema)


def _facts(spark, spec, rows):
    return spark.createDataFrame([(y, k, v, None, None, None, None, None, T0) for y, k, v in rows],
                                 spec.silver_schema)


@pytest.fixture(scope="module")
def golden(spark):
    schools = _schools(spark, [
        (2025, 1, "SP", 2, 1, 1, 1, 1, 1, 0, 1),
        (2025, 2, "SP", 2, 1, 1, 1, 0, 1, 0, 0),
        (2025, 3, "SP", 2, 1, 1, None, None, 0, None, None),
        (2025, 4, "SP", 2, 1, 2, 1, 1, 1, 0, 1),
        (2025, 5, "BA", 3, 2, 1, 1, 1, 1, 0, 1),
        (2025, 6, "AM", 9, None, 1, 0, 0, 0, 1, 0),
        (2025, 7, "AM", None, None, 1, 1, 1, 0, 1, 0),
        (2024, 1, "SP", 2, 1, 1, 1, 0, 1, 0, 0),
    ])
    classes = _facts(spark, TURMAS, [(2025, 1, 10), (2025, 2, 5), (2025, 4, 99), (2025, 5, 3),
                                     (2025, 5, 4), (2025, 7, 0), (2025, 99, 7), (2024, 1, 200)])
    enrol = _facts(spark, MATRICULAS, [(2025, 1, 300), (2025, 2, 101), (2025, 3, 20), (2025, 4, 999),
                                       (2025, 5, 70), (2025, 7, 12), (2024, 1, 201)])
    return wide_table(schools, classes, enrol)


def p(*values):
    return tuple(D(x) if x is not None else None for x in values)


def test_golden_rows(golden):
    rows = sorted(spark_rows(golden), key=lambda r: (r[0], str(r[1]), r[2], r[5] is None))
    expected = sorted([
        (2024, "SP", "Estadual", "Urbana", 1, 200, 201) + p("100.00", "0.00", "100.00", "100.00", "0.00", "0.00", "200.00", "201.00", "1.01"),
        (2025, "SP", "Estadual", "Urbana", 3, 15, 421) + p("66.67", "33.33", "66.67", "66.67", "33.33", "33.33", "5.00", "140.33", "28.07"),
        (2025, "BA", "Municipal", "Rural", 1, 7, 140) + p("200.00", "200.00", "200.00", "200.00", "200.00", "200.00", "7.00", "140.00", "20.00"),
        (2025, "AM", "Não Informado", "Não Informado", 1, 0, 12) + p("100.00", "100.00", "0.00", "0.00", "0.00", "0.00", "0.00", "12.00", None),
        (2025, "AM", "Não Informado", "Não Informado", 1, None, None) + p("0.00", "0.00", "0.00", "0.00", "0.00", "0.00", None, None, None),
    ], key=lambda r: (r[0], str(r[1]), r[2], r[5] is None))
    assert rows == expected


def test_golden_top_groups(golden):
    top = report.top_k(golden, report.with_tiebreak(report.dashboard_order()), 3)
    got = [(r.posicao, r.nu_ano_censo, r.sg_uf) for r in top.collect()]
    assert got == [(1, 2024, "SP"), (2, 2025, "SP"), (3, 2025, "BA")]


def test_schema(golden):
    assert golden.columns == GOLD_COLUMNS
    types = dict(golden.dtypes)
    assert types["total_escolas"] == "bigint" and types["total_turmas"] == "bigint"
    assert types["pct_com_internet"] == "decimal(23,2)"
    assert types["razao_alunos_turma"] == "decimal(23,2)"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_join_then_aggregate(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = gold_jobs.history_wide_table(spark, root)
    assert multiset(spark_rows(got)) == multiset(duck(root, WIDE_SQL))


def test_odd_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    got = gold_jobs.history_wide_table(spark, root)
    assert multiset(spark_rows(got)) == multiset(duck(root, WIDE_SQL))


def test_plan_has_no_python_and_pushes_filter(spark, small):
    plan = gold_jobs.history_wide_table(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(tp_situacao_funcionamento), EqualTo(tp_situacao_funcionamento,1)]" in plan


def test_sample_and_ordering(spark, medium):
    whole = gold_jobs.gold_ordered(spark, medium).orderBy("ordem").collect()
    assert [r.ordem for r in whole] == list(range(1, len(whole) + 1))
    sample = gold_jobs.gold_sample(spark, medium).orderBy("posicao").collect()
    assert [tuple(r)[1:] for r in sample] == [tuple(r)[1:] for r in whole[:3]]
    years = [r.nu_ano_censo for r in whole]
    assert years == sorted(years)
    for a, b in zip(whole, whole[1:]):
        if a.nu_ano_censo == b.nu_ano_censo and a.media_alunos_escola is not None and b.media_alunos_escola is not None:
            assert a.media_alunos_escola >= b.media_alunos_escola


def test_approx_counts_within_bounds(spark, medium):
    got = {(r[0], r[1]): r[2] for r in gold_jobs.approx_school_counts(spark, medium).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(medium, "SELECT nu_ano_censo, sg_uf, count(DISTINCT co_entidade) FROM escola_hist WHERE tp_situacao_funcionamento = 1 GROUP BY 1, 2")}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)
