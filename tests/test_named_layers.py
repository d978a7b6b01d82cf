"""Named raw and silver tables over several loads, and loads that set bad rows aside."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quadro.census import GOLD_VIEW, SPECS, TABLE_ORDER
from quadro.operators.gold import wide_table
from quadro.operators.typing import row_faults
from quadro.plans import batch_load, layers, load_jobs, named_layers
from quadro.session import new_work_dir
from tests.helpers import multiset, spark_rows


def text_rows(spark, name, rows):
    """Landed rows of (year, school id); all other columns are NULL."""
    frame = spark.createDataFrame(rows, "nu_ano_censo string, co_entidade string")
    others = [F.lit(None).cast("string").alias(c) for c in SPECS[name].columns if c not in frame.columns]
    return frame.select("*", *others)


def named_rows(spark, layer):
    return {n: spark.table(f"{layer}.{n}").count() for n in TABLE_ORDER}


def test_names_show_what_the_last_load_left(spark):
    folder = new_work_dir(spark, "names")
    tables = named_layers.open_layers(spark, folder)
    assert named_rows(spark, "raw") == named_rows(spark, "silver") == dict.fromkeys(TABLE_ORDER, 0)

    first = {n: text_rows(spark, n, [("2024", "1"), ("2024", "2"), ("2025", "1")]) for n in TABLE_ORDER}
    assert named_layers.load_delivery(spark, first, tables, f"{folder}/a")
    assert named_rows(spark, "silver") == dict.fromkeys(TABLE_ORDER, 3)

    # raw keeps the rows of the last delivery only, also for a table that it lacks
    second = {"turmas": text_rows(spark, "turmas", [("2024", "2"), ("2024", "2")])}
    assert named_layers.load_delivery(spark, second, tables, f"{folder}/b")
    assert named_rows(spark, "raw") == {"escolas": 0, "turmas": 2, "matriculas": 0}
    assert named_rows(spark, "silver") == {"escolas": 3, "turmas": 4, "matriculas": 3}

    # a rejected value leaves every silver table as it was
    rejected = {"escolas": text_rows(spark, "escolas", [("2024", "9")]), "turmas": text_rows(spark, "turmas", [("2024", "1.0")])}
    assert not named_layers.load_delivery(spark, rejected, tables, f"{folder}/c")
    assert named_rows(spark, "silver") == {"escolas": 3, "turmas": 4, "matriculas": 3}

    named_layers.open_layers(spark, folder)
    assert named_rows(spark, "silver") == {"escolas": 3, "turmas": 4, "matriculas": 3}
    assert named_rows(spark, "raw") == {"escolas": 1, "turmas": 1, "matriculas": 0}


def test_names_switch_together_or_not_at_all(spark, monkeypatch):
    folder = new_work_dir(spark, "switch")
    tables = named_layers.open_layers(spark, folder)
    batches = {n: text_rows(spark, n, [("2024", "1")]) for n in TABLE_ORDER}
    batch_load.run_load(spark, tables, batches, f"{folder}/a")
    made, make = [], layers._state_view

    def stop_at_the_last(spark, table, folders, view):
        if len(made) == 2:
            raise KeyboardInterrupt
        made.append(view)
        make(spark, table, folders, view)

    monkeypatch.setattr(layers, "_state_view", stop_at_the_last)
    with pytest.raises(KeyboardInterrupt):
        layers.register_silver(spark, tables)
    assert named_rows(spark, "silver") == dict.fromkeys(TABLE_ORDER, 0)
    monkeypatch.undo()
    layers.register_silver(spark, tables)
    assert named_rows(spark, "silver") == dict.fromkeys(TABLE_ORDER, 1)
    left = {t.name for t in spark.catalog.listTables("silver")}
    assert not left & {view.split(".")[1] for view in made}


def test_the_view_equals_the_wide_table_after_all_loads(spark, small):
    found = {(r.carga, r.nome): (r.linhas, r.total) for r in named_layers.named_layer_load(spark, small).collect()}
    assert len(found) == 21
    stats = {r.tabela: r for r in load_jobs.load_stats(spark, small).collect()}
    assert all(found[1, f"silver.{n}"][0] == stats[n].silver_rows and found[1, f"raw.{n}"][0] == stats[n].raw_rows for n in TABLE_ORDER)
    expected = wide_table(*[spark.table(f"silver.{n}") for n in TABLE_ORDER])
    assert multiset(spark_rows(spark.table(GOLD_VIEW))) == multiset(spark_rows(expected))


def test_rows_are_set_aside_for_all_their_reasons(spark):
    keys = [("2024", "1"), ("2019", None), ("", ""), ("x", "2"), (" 2031 ", "2"), ("2024", " ")]
    reasons = lambda name: [(r.motivos, r.colunas_invalidas) for r in row_faults(text_rows(spark, name, keys), SPECS[name]).collect()]
    common = [(["valor_invalido"], ["nu_ano_censo"]), (["ano_invalido"], []), (["valor_invalido"], ["co_entidade"])]
    assert reasons("turmas") == [([], []), (["sem_escola", "ano_invalido"], []), (["sem_escola"], []), *common]
    assert reasons("escolas") == [([], []), (["sem_escola", "ano_invalido"], []), (["sem_escola", "ano_invalido"], []), *common]


def test_good_rows_load_without_the_bad_ones(spark):
    folder = new_work_dir(spark, "aside")
    tables = named_layers.open_layers(spark, folder)
    batch_load.run_load(spark, tables, {"turmas": text_rows(spark, "turmas", [("2024", "1"), ("2024", "2")])}, f"{folder}/a")
    bad = text_rows(spark, "turmas", [("2024", "2")]).withColumn("qt_tur_bas", F.lit("1e3"))
    batch = text_rows(spark, "turmas", [("2024", "1"), ("2025", "3")]).union(bad).union(bad)
    manifest, aside = batch_load.load_good_rows(spark, tables, {"turmas": batch}, f"{folder}/b")
    entry = manifest["tables"]["turmas"]
    assert (entry["deleted"], entry["inserted"], tables["turmas"].read(spark).count()) == (1, 2, 3)
    assert [(r.co_entidade, r.qt_tur_bas, r.colunas_invalidas) for r in aside["turmas"].collect()] == [("2", "1e3", ["qt_tur_bas"])] * 2


def test_quarantined_and_loaded_rows_add_up(spark, small):
    stats = {r.tabela: r for r in load_jobs.load_stats(spark, small).collect()}
    for r in load_jobs.quarantine_load(spark, small).collect():
        before = stats[r.tabela].silver_rows - stats[r.tabela].inserted + stats[r.tabela].deleted
        assert r.lidas == stats[r.tabela].raw_rows == r.quarentena + r.inseridas
        assert r.silver_rows == before - r.removidas + r.inseridas
