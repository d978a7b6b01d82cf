"""What is left to load: years offered on portal pages, and members that no table is fed from."""

from __future__ import annotations

import datetime as dt
from quadro.sources import  links
from tests.helpers import spark_rows


def test_backlog_compares_offered_and_held_years(spark):
    # made-up portal pages
    link = lambda year, n="": f"<a href='/microdados_censo_{year}{n}.zip'>dados</a>"
    day = lambda d: dt.datetime(2026, 1, d)
    pages = spark.createDataFrame(
        [(1, link(2025) + link(2025, "b"), day(2)), (2, link(2025, "c") + link(2026), day(2)), (3, link(2025, "d"), day(1))],
        "page_id long, html string, coletada_em timestamp_ntz")
    held = lambda *rows: spark.createDataFrame(rows, "nu_ano_censo int, co_entidade long")
    silver = {"escolas": held((2025, 1), (2025, 1), (2024, 1)), "turmas": held((2025, None), (None, 1)), "matriculas": held((2025, 1), (2025, 2))}
    found = {r[0]: r[1:] for r in spark_rows(links.release_backlog(pages, silver, "http://p"))}
    assert found == {
        2024: (0, None, None, 1, 0, 0, "parcial"),
        2025: (4, day(1), "http://p/microdados_censo_2025.zip", 1, 0, 2, "carregado"),
        2026: (1, day(2), "http://p/microdados_censo_2026.zip", 0, 0, 0, "pendente"),
    }
