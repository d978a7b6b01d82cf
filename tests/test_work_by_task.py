"""What tasks and the driver are given: few scans, no collected lines, spread keys."""

from __future__ import annotations

import pytest

from quadro import session
from quadro.plans import gold_jobs, layers, load_jobs, pipeline, tables
from quadro.session import new_work_dir
from quadro.sources.stored import read_table


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def no_small_tables(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_many_keys_use_all_partitions(spark, small, capsys, monkeypatch):
    usual = [sorted(map(str, job(spark, small).collect())) for job in (gold_jobs.history_wide_table, load_jobs.replaced_keys)]
    monkeypatch.setattr(session, "SPREAD_ROWS", 10)
    monkeypatch.setattr(layers, "SPREAD_ROWS", 10)
    jobs = gold_jobs.history_wide_table, load_jobs.replaced_keys, pipeline.gold_view_publish
    for job, expected in zip(jobs, [*usual, usual[0]], strict=True):
        result = job(spark, small)
        assert "REPARTITION_BY_NUM" in plan(result, capsys)
        assert sorted(map(str, result.collect())) == expected


def test_keys_of_a_large_batch_are_dealt_among_tasks(spark, capsys, monkeypatch):
    history = spark.createDataFrame([(2025, 1, "a"), (2025, 1, "b"), (2025, 2, "c"), (None, 1, "d")], "year int, school long, name string")
    batch = spark.createDataFrame([(2025, 1), (2025, 1), (None, 1)], "year int, school long")
    monkeypatch.setattr(tables, "DEALT_ROWS", 3)
    marked = tables.replace_by_key(history, batch, ("year", "school"))
    shown = plan(marked, capsys)
    assert "ShuffledHashJoin" in shown and "Broadcast" not in shown
    assert {(r.name, r._replaced) for r in marked.collect()} == {("a", True), ("b", True), ("c", False), ("d", False)}


def test_years_are_written_without_a_sort(spark):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    folder = new_work_dir(spark, "years-test")
    tables.write_partitioned(spark.range(1000).selectExpr("CAST(2000 + id % 7 AS int) AS nu_ano_censo", "id"), folder, dynamic=False)
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    assert "Sort" not in runs.last().physicalPlanDescription()
    assert spark.read.parquet(folder).where("nu_ano_censo = 2003").count() == 143
    assert spark.conf.get(setting) == before
