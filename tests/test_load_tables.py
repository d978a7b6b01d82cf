"""The typed batch and the load of each table against SQL made from its spec."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from quadro.census import SPECS, VALID_YEARS
from quadro.plans import load_jobs
from tests.helpers import duck, multiset, spark_rows

STORED = {"escolas": "escola", "turmas": "turma", "matriculas": "matricula"}


def typed_sql(name: str) -> str:
    """Each landed text as its column's type; spaces around numbers and beyond a text's limit do not count."""
    spec = SPECS[name]
    text = {c for c in spec.columns if isinstance(spec.type_of(c), T.StringType)}
    cut = {c: f"left({c}, {spec.max_length[c]})" if c in spec.max_length else c for c in text}
    value = {c: f"nullif({cut[c]}, '')" if c in text else f"CAST(nullif(trim({c}), '') AS BIGINT)" for c in spec.columns}
    return f"SELECT {', '.join(f'{v} AS {c}' for c, v in value.items())} FROM {STORED[name]}_lote"


def loaded_sql(name: str) -> str:
    """The history without the keys of the batch, and the batch."""
    columns = ", ".join(SPECS[name].columns)
    same = " AND ".join(f"b.{k} = h.{k}" for k in SPECS[name].keys)
    return f"""WITH b AS ({typed_sql(name)})
               SELECT {columns} FROM {STORED[name]}_hist h WHERE NOT EXISTS (SELECT 1 FROM b WHERE {same})
               UNION ALL SELECT {columns} FROM b"""


@pytest.mark.parametrize("name", ["escolas", "matriculas"])
def test_typed_batch_and_load_equal_sql(spark, small, name):
    typed = getattr(load_jobs, f"typed_batch_{name}")(spark, small).select(*SPECS[name].columns)
    assert multiset(spark_rows(typed)) == multiset(duck(small, typed_sql(name)))
    loaded = getattr(load_jobs, f"upsert_{name}")(spark, small).select(*SPECS[name].columns)
    assert multiset(spark_rows(loaded)) == multiset(duck(small, loaded_sql(name)))


def test_a_batch_applied_twice_counts_once(spark, small):
    keyless = " OR ".join(f"{k} IS NULL" for k in SPECS["turmas"].keys)
    # rows without a key replace nothing, so they alone come twice
    sql = f"{loaded_sql('turmas')} UNION ALL SELECT * FROM ({typed_sql('turmas')}) WHERE {keyless}"
    twice = load_jobs.replay_batch_twice(spark, small).select(*SPECS["turmas"].columns)
    assert multiset(spark_rows(twice)) == multiset(duck(small, sql))


def test_quality_after_a_load_counts_the_loaded_rows(spark, small):
    low, high = VALID_YEARS
    expected = []
    for name, stored in STORED.items():
        landed = duck(small, f"SELECT count(*) FROM {stored}_lote")[0][0]
        no_school, bad_year = duck(small, f"""SELECT count(*) FILTER (co_entidade IS NULL), count(*) FILTER (nu_ano_censo NOT BETWEEN {low} AND {high})
                                              FROM ({loaded_sql(name)})""")[0]
        checks = [("row_count", landed, landed), ("not_null", no_school, 0), ("year_range", bad_year, 0)]
        expected += [(name, check, seen, wanted, seen == wanted) for check, seen, wanted in checks]
        expected.append((name, "all", None, None, all(seen == wanted for _, seen, wanted in checks)))
    expected.append(("all", "all", None, None, all(passed for *_, passed in expected)))
    found = load_jobs.dq_after_load(spark, small).select("tabela", "verificacao", "observado", "esperado", "passou")
    assert multiset(spark_rows(found)) == multiset(expected)
