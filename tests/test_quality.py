"""Quality metrics and verdicts."""

from __future__ import annotations

from pyspark.sql import functions as F

from quadro.operators import quality
from quadro.plans import load_jobs
from tests.helpers import duck


def test_metrics_edge_rows(spark):
    df = spark.createDataFrame([(2020, 1), (2030, 2), (2019, 3), (2031, 4), (None, 5), (2025, None)],
                               "nu_ano_censo int, co_entidade bigint")
    row = quality.metrics(df, "turmas").first()
    assert (row.total_rows, row.null_co_entidade, row.invalid_ano) == (6, 1, 2)
    verdicts = {(r.tabela, r.verificacao): r for r in
                quality.report(quality.metrics(df, "turmas").withColumn("raw_rows", F.lit(6))).collect()}
    assert verdicts[("turmas", "row_count")].passou
    assert not verdicts[("turmas", "not_null")].passou
    assert not verdicts[("turmas", "year_range")].passou
    assert not verdicts[("turmas", "all")].passou and not verdicts[("all", "all")].passou


def test_empty_table_gives_zeros(spark):
    df = spark.createDataFrame([], "nu_ano_censo int, co_entidade bigint")
    row = quality.metrics(df, "escolas").first()
    assert (row.total_rows, row.null_co_entidade, row.invalid_ano) == (0, 0, 0)


def test_dq_metrics_match_duckdb(spark, medium):
    got = sorted(tuple(r) for r in load_jobs.dq_metrics(spark, medium).collect())
    parts = []
    for name, table in (("escolas", "escola_hist"), ("turmas", "turma_hist"), ("matriculas", "matricula_hist")):
        parts.append(f"SELECT '{name}', count(*), count(CASE WHEN co_entidade IS NULL THEN 1 END), "
                     f"count(CASE WHEN nu_ano_censo < 2020 OR nu_ano_censo > 2030 THEN 1 END) FROM {table}")
    assert got == sorted(duck(medium, " UNION ALL ".join(parts)))


def test_report_has_every_verdict(spark, medium):
    rows = load_jobs.dq_report(spark, medium).collect()
    assert len(rows) == 13
    assert {(r.tabela, r.verificacao) for r in rows} >= {("all", "all"), ("escolas", "row_count")}


def test_replaced_keys_match_duckdb(spark, medium):
    from pathlib import Path

    sql = (Path(load_jobs.__file__).parent / "replaced_keys.sql").read_text()
    got = sorted(tuple(r) for r in load_jobs.replaced_keys(spark, medium).collect())
    assert got == sorted(duck(medium, sql))


def test_metrics_sql_matches(spark, medium):
    from pathlib import Path

    sql = (Path(quality.__file__).parent / "quality_metrics.sql").read_text()
    assert sorted(tuple(r) for r in load_jobs.dq_metrics(spark, medium).collect()) == sorted(duck(medium, sql))
