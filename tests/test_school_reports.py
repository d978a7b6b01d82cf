"""Reports on schools against SQL, and loading CSV files by path."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quadro.census import SPECS, TABLE_ORDER, TURMAS
from quadro.operators import report, school_reports
from quadro.plans import gold_jobs, landing_jobs, layers, load_jobs, pipeline, report_jobs
from quadro.session import new_work_dir
from tests.helpers import duck, multiset, spark_rows

SQL = Path(school_reports.__file__).parent


@pytest.mark.parametrize(
    ("job", "left_out"),
    [
        (report_jobs.municipality_gaps, ["no_municipio"]),
        (report_jobs.school_turnover, []),
        (report_jobs.stage_enrolment, ["razao_alunos_turma"]),
        (report_jobs.gold_reconciliation, ["total_gold", "multiplicado"]),
        (report_jobs.school_profile, []),
    ],
)
def test_reports_equal_sql(spark, small, job, left_out):
    found = job(spark, small).drop(*left_out)
    assert multiset(spark_rows(found)) == multiset(duck(small, (SQL / f"{job.__name__}.sql").read_text()))


def test_repeated_school_rows_leave_the_profile_as_it_is(spark):
    schools = spark.createDataFrame(
        [(y, k, uf, 2, None, 1) for y in (2023, 2024) for k, uf in ((1, "SP"), (2, "SP"), (3, "SP"), (4, None))],
        "nu_ano_censo int, co_entidade long, sg_uf string, tp_dependencia short, tp_localizacao short, tp_situacao_funcionamento short")
    classes = spark.createDataFrame([(2024, k, 8) for k in (1, 2, 4)] + [(2024, 3, 0)], "nu_ano_censo int, co_entidade long, qt_tur_bas int")
    pupils = spark.createDataFrame([(2024, 1, 100), (2024, 1, 1), (2024, 2, 101), (2024, 3, 9), (2023, 1, 90)], "nu_ano_censo int, co_entidade long, qt_mat_bas int")
    once, twice = (school_reports.school_profile(s, classes, pupils) for s in (schools, schools.union(schools)))
    assert multiset(spark_rows(once)) == multiset(spark_rows(twice))
    found = {r.co_entidade: (str(r.alunos_turma), r.variacao, r.pares, r.posicao) for r in once.where("nu_ano_censo = 2024").collect()}
    assert found == {1: ("12.63", 11, 2, 1), 2: ("12.63", None, 2, 1), 3: ("None", None, None, None), 4: ("None", None, None, None)}


def test_reconciled_totals_reach_the_wide_table(spark, small):
    found = {(r.tabela, r.nu_ano_censo): r for r in report_jobs.gold_reconciliation(spark, small).collect()}
    gold = gold_jobs.history_wide_table(spark, small).groupBy("nu_ano_censo").agg(F.sum("total_matriculas").alias("n")).collect()
    assert gold and all(found["matriculas", r.nu_ano_censo].total_gold == r.n for r in gold)
    assert all(r.contadas + r.multiplicado == r.total_gold for r in found.values())


def test_changed_columns_compare_distinct_values(spark):
    schema = "nu_ano_censo int, co_entidade long, a int, b string"
    history = spark.createDataFrame([(2024, 1, 5, "x"), (2024, 1, 5, None), (2024, 2, 7, "x"), (2024, None, 1, "x")], schema)
    batch = spark.createDataFrame([(2024, 1, 5, None), (2024, 1, 5, "x"), (2024, 2, 7, "x "), (2024, 3, 1, "x")], schema)
    found = school_reports.changed_columns(history, batch, ["a", "b"])
    assert sorted(spark_rows(found)) == [(2024, "a", 2, 0), (2024, "b", 2, 1)]


def test_a_loaded_batch_changes_nothing_more(spark, small):
    columns = [c for c in TURMAS.columns if c.startswith("qt")]
    batch = load_jobs.typed_batch_turmas(spark, small)
    after = school_reports.changed_columns(load_jobs.upsert_turmas(spark, small), batch, columns)
    assert after.agg(F.sum("alteradas")).first()[0] == 0


def test_layers_describe_registered_tables(spark, small):
    for _ in range(2):
        found = layers.layer_tables(spark, small).where("camada = 'silver' AND coluna = 'qt_tur_bas'").collect()
    rows = spark.table("silver.turmas")
    assert [(r.tabela, r.ordem, r.tipo, r.linhas, r.preenchidas) for r in found] == [
        ("turmas", 3, "int", rows.count(), rows.where("qt_tur_bas IS NOT NULL").count())
    ]


def test_landing_summary_accounts_for_every_line(spark, small):
    found = {(r.zip_id, r.posicao): r for r in landing_jobs.landing_file_summary(spark, small).collect()}
    assert all(r.linhas_mantidas + r.linhas_vazias + r.linhas_longas == max(r.linhas_lidas - 1, 0) for r in found.values())
    kept = landing_jobs.csv_landing_scan(spark, small).groupBy("zip_id", "posicao").agg(F.count_distinct("n_linha").alias("n")).collect()
    assert {(r.zip_id, r.posicao): r.n for r in kept} == {k: r.linhas_mantidas for k, r in found.items() if r.linhas_mantidas}


def test_report_cards_show_text_and_no_nulls(spark):
    row = (1, 2024, None, "Privada", "Urbana", 1234567, None, 12.5, 21.66)
    names = "posicao int, nu_ano_censo int, sg_uf string, ds_dependencia string, ds_localizacao string, total_escolas long, total_turmas long"
    groups = spark.createDataFrame([row], f"{names}, pct_com_energia double, razao_alunos_turma double")
    card = report.report_cards(groups).first().asDict()
    assert card == {
        "posicao": 1, "Ano": 2024, "UF": "0", "Dependência": "Privada", "Localização": "Urbana", "Total Escolas": "1.234.567",
        "Total Turmas": "0", "% Energia": "12.5", "Alunos/Turma": "21.7",
    }


def test_a_delivery_may_lack_tables_or_name_unknown_ones(spark, small, tmp_path, caplog):
    (tmp_path / "t.csv").write_text("NU_ANO_CENSO;CO_ENTIDADE;QT_TUR_BAS\n2024;1;5\n2024;1;6\n")
    work = new_work_dir(spark, "paths")
    tables = load_jobs.bootstrap_silver(spark, small, work)
    before = {n: tables[n].read(spark).count() for n in TABLE_ORDER}
    paths = {"turmas": str(tmp_path / "t.csv"), "docentes": str(tmp_path / "none")}
    found = {r.tabela: tuple(r)[1:] for r in pipeline.load_csv_paths(spark, paths, tables, f"{work}/first").collect()}
    assert "docentes" in caplog.text and set(SPECS) == set(found)
    assert found["turmas"] == (2, 0, 2, before["turmas"] + 2)
    assert found["escolas"] == (0, 0, 0, before["escolas"])
