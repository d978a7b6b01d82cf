"""Typed casts, replace-by-key loads, staging, rollback, resume and replays."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quadro.census import SPECS
from quadro.functions.casts import typed_value
from quadro.operators.typing import cast_violations, typed_batch
from quadro.plans import batch_load, files, load_jobs, pipeline
from quadro.plans.tables import SilverTable, read_together, replay_landings
from quadro.session import new_work_dir
from quadro.sources.stored import read_batches
from tests.helpers import duck, multiset, spark_rows

T0 = dt.datetime(2025, 3, 1)


def _turmas(spark, rows):
    spec = SPECS["turmas"]
    return spark.createDataFrame([(y, k, v, None, None, None, None, None, T0) for y, k, v in rows], spec.silver_schema)


def _raw_turmas(spark, rows, landed=T0):
    spec = SPECS["turmas"]
    return spark.createDataFrame([(y, k, v, None, None, None, None, None, landed) for y, k, v in rows], spec.raw_schema)


def test_integer_text_rules(spark):
    spec = SPECS["escolas"]
    df = spark.createDataFrame([(v,) for v in ["", " 12 ", "+7", "007", "1.0", "1e3", " ", "40000", None]], "v string")
    value, bad = typed_value(spec, "tp_dependencia", F.col("v"))
    got = [(r[0], r[1]) for r in df.select(value, bad).collect()]
    assert got == [(None, False), (12, False), (7, False), (7, False), (None, True), (None, True),
                   (None, True), (None, True), (None, False)]


def test_text_limits_and_required(spark):
    spec = SPECS["escolas"]
    df = spark.createDataFrame([("SP  ",), ("SPX",), ("S   ",), ("",)], "v string")
    value, bad = typed_value(spec, "sg_uf", F.col("v"))
    assert [(r[0], r[1]) for r in df.select(value, bad).collect()] == [
        ("SP", False), ("SPX", True), ("S ", False), (None, False)]
    key, key_bad = typed_value(spec, "co_entidade", F.col("v"))
    assert [r[0] for r in df.select(key_bad).collect()] == [True, True, True, True]


def test_cast_violations_lists_each_bad_value(spark):
    batch = spark.createDataFrame(
        [("2025", "1", "1.0"), ("2025", "2", "1.0"), ("2025", "3", " "), ("2025", "4", "12"), ("x", "5", "")],
        "nu_ano_censo string, co_entidade string, qt_tur_bas string")
    got = sorted(tuple(r) for r in cast_violations(batch, SPECS["turmas"]).collect())
    assert got == [("turmas", "nu_ano_censo", "x", 1), ("turmas", "qt_tur_bas", " ", 1),
                   ("turmas", "qt_tur_bas", "1.0", 2)]


def test_typed_batch_matches_duckdb(spark, medium):
    got = spark_rows(load_jobs.typed_batch_turmas(spark, medium))
    sql = """SELECT CAST(nullif(trim(nu_ano_censo), '') AS INT), CAST(nullif(trim(co_entidade), '') AS BIGINT),
                    CAST(nullif(trim(qt_tur_bas), '') AS INT), CAST(nullif(trim(qt_tur_inf), '') AS INT),
                    CAST(nullif(trim(qt_tur_fund), '') AS INT), CAST(nullif(trim(qt_tur_med), '') AS INT),
                    CAST(nullif(trim(qt_tur_prof), '') AS INT), CAST(nullif(trim(qt_tur_eja), '') AS INT)
             FROM turma_lote"""
    assert multiset(got) == multiset(duck(medium, sql))


def test_bad_value_fails_the_whole_batch(spark):
    bad = _raw_turmas(spark, [("2025", "1", "10"), ("2025", "2", "1.0")])
    with pytest.raises(Exception):
        typed_batch(bad, SPECS["turmas"]).write.mode("overwrite").format("noop").save()


def _silver(spark, rows):
    work = new_work_dir(spark, "test-silver")
    return SilverTable(SPECS["turmas"], f"{work}/silver").create_from(_turmas(spark, rows)), work


def _values(table, spark):
    return Counter((r.nu_ano_censo, r.co_entidade, r.qt_tur_bas) for r in table.read(spark).collect())


def test_replace_by_key_and_replay(spark):
    table, work = _silver(spark, [(2024, 1, 5), (2025, 1, 6), (2025, 1, 7), (2025, 2, 8), (2025, None, 9)])
    batch = _raw_turmas(spark, [("2025", "1", "10"), ("2025", "3", "11"), ("2025", "3", "11"), ("2025", None, "12")])
    first = batch_load.run_load(spark, {"turmas": table}, {"turmas": batch}, f"{work}/l1")
    assert (first["tables"]["turmas"]["deleted"], first["tables"]["turmas"]["inserted"]) == (2, 4)
    assert sum(_values(table, spark).values()) == 7
    second = batch_load.run_load(spark, {"turmas": table}, {"turmas": batch}, f"{work}/l2")
    assert (second["tables"]["turmas"]["deleted"], second["tables"]["turmas"]["inserted"]) == (3, 4)
    assert _values(table, spark) == Counter({(2024, 1, 5): 1, (2025, 2, 8): 1, (2025, None, 9): 1,
                                             (2025, 1, 10): 1, (2025, 3, 11): 2, (2025, None, 12): 2})


def test_failed_load_changes_no_table(spark):
    table, work = _silver(spark, [(2025, 1, 6)])
    schools_before = spark.createDataFrame([], SPECS["escolas"].silver_schema)
    schools = SilverTable(SPECS["escolas"], f"{work}/schools").create_from(schools_before)
    good_schools = spark.createDataFrame([("2025",) + ("1",) + (None,) * 20 + (T0,)], SPECS["escolas"].raw_schema)
    bad = _raw_turmas(spark, [("2025", "1", "1.0")])
    with pytest.raises(batch_load.LoadFailed):
        batch_load.run_load(spark, {"escolas": schools, "turmas": table},
                            {"escolas": good_schools, "turmas": bad}, f"{work}/l1")
    assert schools.read(spark).count() == 0
    assert _values(table, spark) == Counter({(2025, 1, 6): 1})


def test_resume_publishes_the_rest_once(spark):
    table, work = _silver(spark, [(2025, 1, 6), (2024, 9, 1)])
    other, _ = _silver(spark, [(2025, 1, 6)])
    tables = {"turmas": table, "matriculas": SilverTable(SPECS["matriculas"], other.path)}
    batch = {"turmas": _raw_turmas(spark, [("2025", "1", "10"), ("2025", None, "3")]),
             "matriculas": spark.createDataFrame([("2025", "1", "50", None, None, None, None, None, T0)],
                                                 SPECS["matriculas"].raw_schema)}
    load_dir = f"{work}/l1"
    batch_load.stage_load(spark, tables, batch, load_dir)
    batch_load.publish_load(spark, load_dir, only=["turmas"])
    batch_load.resume_load(spark, load_dir)
    batch_load.resume_load(spark, load_dir)
    assert _values(table, spark) == Counter({(2024, 9, 1): 1, (2025, 1, 10): 1, (2025, None, 3): 1})
    assert tables["matriculas"].read(spark).count() == 1


def test_landings_in_one_pass_equal_one_after_another(spark):
    table, work = _silver(spark, [(2025, 1, 1), (2025, 2, 2), (2024, 3, 3), (2025, None, 4)])
    l1, l2, l3 = (dt.datetime(2026, 11, d) for d in (1, 2, 3))
    landings = [
        [("2025", "1", "10", l1), ("2025", "2", "20", l1), ("2025", "2", "21", l1)],
        [("2025", "2", "22", l2), ("2026", "5", "50", l2), ("2025", None, "7", l2)],
        [("2025", "1", "11", l3), ("2026", "5", "51", l3), ("2026", "5", "52", l3)],
    ]
    for i, rows in enumerate(landings):
        raw = _raw_turmas(spark, [(y, k, v) for y, k, v, _ in rows], rows[0][3])
        batch_load.run_load(spark, {"turmas": table}, {"turmas": raw}, f"{work}/seq{i}")
    expected = _values(table, spark)

    history = _turmas(spark, [(2025, 1, 1), (2025, 2, 2), (2024, 3, 3), (2025, None, 4)])
    spec = SPECS["turmas"]
    all_rows = [(y, k, v, None, None, None, None, None, when) for rows in reversed(landings) for y, k, v, when in rows]
    raw = spark.createDataFrame(all_rows, spec.raw_schema).withColumnRenamed("_loaded_at", "_landed_at")
    typed = typed_batch(raw, spec, keep=("_landed_at",)).withColumn("_loaded_at", F.col("_landed_at"))
    one_pass = replay_landings(history, typed, spec.keys, "_landed_at")
    got = Counter((r.nu_ano_censo, r.co_entidade, r.qt_tur_bas) for r in one_pass.collect())
    assert got == expected


def test_upsert_matches_duckdb(spark, medium):
    got = load_jobs.upsert_turmas(spark, medium).drop("_loaded_at")
    sql = """WITH b AS (SELECT CAST(nullif(trim(nu_ano_censo), '') AS INT) AS nu_ano_censo,
                               CAST(nullif(trim(co_entidade), '') AS BIGINT) AS co_entidade,
                               CAST(nullif(trim(qt_tur_bas), '') AS INT) a, CAST(nullif(trim(qt_tur_inf), '') AS INT) b2,
                               CAST(nullif(trim(qt_tur_fund), '') AS INT) c, CAST(nullif(trim(qt_tur_med), '') AS INT) d,
                               CAST(nullif(trim(qt_tur_prof), '') AS INT) e, CAST(nullif(trim(qt_tur_eja), '') AS INT) f
                        FROM turma_lote)
             SELECT nu_ano_censo, co_entidade, qt_tur_bas, qt_tur_inf, qt_tur_fund, qt_tur_med, qt_tur_prof, qt_tur_eja
             FROM turma_hist h WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.nu_ano_censo = h.nu_ano_censo
                                                                AND b.co_entidade = h.co_entidade)
             UNION ALL SELECT * FROM b"""
    assert multiset(spark_rows(got)) == multiset(duck(medium, sql))


def test_load_stats_law_and_replaced_keys(spark, medium):
    stats = {r.tabela: r for r in load_jobs.load_stats(spark, medium).collect()}
    history = {r[0]: r[1] for r in duck(medium, "SELECT 'escolas', count(*) FROM escola_hist UNION ALL "
                                                "SELECT 'turmas', count(*) FROM turma_hist UNION ALL "
                                                "SELECT 'matriculas', count(*) FROM matricula_hist")}
    replaced = {}
    for r in load_jobs.replaced_keys(spark, medium).collect():
        replaced[r.tabela] = replaced.get(r.tabela, 0) + r.linhas_removidas
    for name, row in stats.items():
        assert row.inserted == row.raw_rows
        assert row.silver_rows == history[name] - row.deleted + row.inserted
        assert replaced.get(name, 0) == row.deleted


def test_publishing_writes_no_row_again_and_switches_all_tables_at_once(spark, small, monkeypatch):
    work = new_work_dir(spark, "test-switch")
    tables = load_jobs.bootstrap_silver(spark, small, work)
    before = {n: t.read(spark).count() for n, t in tables.items()}
    batch_load.stage_load(spark, tables, read_batches(spark, small), f"{work}/l1")
    assert {n: t.read(spark).count() for n, t in tables.items()} == before
    replaced, write = [], files.write_json
    monkeypatch.setattr(files, "write_json", lambda spark, path, payload: (replaced.append(path.split("/")[-1]), write(spark, path, payload)))
    monkeypatch.setattr(DataFrameWriter, "parquet", None)  # no rows are written from here on
    batch_load.publish_load(spark, f"{work}/l1")
    assert replaced == ["_current.json", "_manifest.json"]
    after = {n: t.count() for n, t in read_together(spark, tables).items()}
    manifest = files.read_json(spark, f"{work}/l1/_manifest.json")["tables"]
    assert after == {n: before[n] - e["deleted"] + e["inserted"] for n, e in manifest.items()} != before


def test_only_rejected_values_count_as_a_failed_load(spark):
    assert isinstance(batch_load.load_error(RuntimeError("x: value rejected by the typed load: '1.0'"), "turmas"), batch_load.LoadFailed)
    full = OSError("No space left on device")
    assert batch_load.load_error(full, "turmas") is full


def test_full_refresh_registers_what_it_loaded(spark, small):
    wide = pipeline.full_census_refresh(spark, small)
    lines = duck(small, "SELECT count(*) FROM csv_linhas")[0][0]
    assert 0 < spark.table("silver.escolas").count() < lines
    assert multiset(spark_rows(spark.table("gold.vw_censo_escolar_agregado"))) == multiset(spark_rows(wide))
    # the view follows the silver tables without being published again
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in SPECS["turmas"].silver_schema)
    spark.sql(f"CREATE OR REPLACE VIEW silver.turmas AS SELECT {nothing} WHERE false")
    assert spark.table("gold.vw_censo_escolar_agregado").agg({"total_turmas": "sum"}).first()[0] in (None, 0)
