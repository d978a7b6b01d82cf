"""Anchors, release choice, member routing, CSV landing and the ZIP reader."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from collections import Counter

import duckdb

from quadro.census import SPECS, TABLE_ORDER
from quadro.operators.report import compact_number, one_place, thousands
from quadro.plans import discovery_jobs, landing_jobs
from quadro.sources import  links
from quadro.sources.zip_source import read_member_lines
from tests.anchor_bruteforce import anchors
from tests.csv_bruteforce import land_member


def test_anchors_match_html_parser(spark, data_dir):
    for scale in ("sf0.001", "sf0.01", "odd"):
        root = f"{data_dir}/{scale}"
        got = sorted(tuple(r) for r in discovery_jobs.page_anchors(spark, root).collect())
        expected = []
        for pid, html in duckdb.sql(f"SELECT page_id, html FROM '{root}/portal_paginas.parquet'").fetchall():
            expected += [(pid, i + 1, h, t) for i, (h, t) in enumerate(anchors(html))]
        assert got == sorted(expected)


def test_release_choice_takes_first_year_and_allows_documents(spark):
    html = ("<!-- <a href='/microdados_censo_2029.zip'>x</a> -->"
            "<a href=/microdados_censo_2023.zip>a</a><A HREF='https://h/censo_microdados_2024.pdf'>b</A>"
            '<a href="https://h/microdados_censo_2024.zip">c &amp; d</a><a href="/microdados_enem_2025.zip">e</a>'
            "<a href='/microdados_censo_2009.zip'>f</a><script>var s='<a href=\"/microdados_censo_2028.zip\">'</script>")
    pages = spark.createDataFrame([(1, html)], "page_id bigint, html string")
    cands = links.release_candidates(pages, "https://base")
    assert [(r.posicao, r.ano) for r in cands.orderBy("posicao").collect()] == [(1, 2023), (2, 2024), (3, 2024)]
    best = links.release_per_page(cands).first()
    assert (best.url, best.ano) == ("https://h/censo_microdados_2024.pdf", 2024)
    texts = [r.texto for r in links.page_anchors(pages).orderBy("posicao").collect()]
    assert texts[2] == "c & d"


def _lines_frame(spark, members: dict[tuple[int, int], list[str]]):
    rows = [(z, p, i + 1, line) for (z, p), lines in members.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "zip_id bigint, posicao int, n_linha int, linha string")


def test_landing_matches_pandas(spark, medium):
    got = Counter(tuple(r) for r in landing_jobs.csv_landing_scan(spark, medium).collect())
    expected = Counter()
    for r in discovery_jobs.archive_member_routing(spark, medium).collect():
        lines = [x[0] for x in duckdb.sql(f"SELECT linha FROM '{medium}/csv_linhas.parquet' WHERE zip_id = {r.zip_id} "
                                          f"AND posicao = {r.posicao} ORDER BY n_linha").fetchall()]
        spec = SPECS[r.tabela]
        for n, values in land_member(lines, spec.columns, spec.aliases):
            for c in spec.columns:
                expected[(r.zip_id, r.posicao, n, r.tabela, c, values[c])] += 1
    assert got == expected


def test_zip_reader_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="zip-test-")
    path = os.path.join(folder, "a.zip")
    text = "\r\n".join(["H1;H2", "ação;1", "", "x;2"]).encode("latin-1")
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as z:
        z.writestr("docs/readme.pdf", b"\0" * 100)
        z.writestr("dados/Tabela_Turma.CSV", text)
    lines = read_member_lines(spark, [{"archive": path, "zip_id": 7, "posicao": 2, "membro": "dados/Tabela_Turma.CSV"}])
    assert sorted(tuple(r) for r in lines.collect()) == [(7, 2, 1, "H1;H2"), (7, 2, 2, "ação;1"), (7, 2, 3, ""),
                                                          (7, 2, 4, "x;2")]


def test_report_formats(spark):
    df = spark.createDataFrame([(1234567, 22.25, 12.50), (0, 1.15, 100.00), (5, 0.0, 0.05)], "n long, r double, c double")
    got = [tuple(r) for r in df.select(thousands(df.n), one_place(df.r), compact_number(df.c)).collect()]
    assert got == [("1.234.567", "22.2", "12.5"), ("0", "1.1", "100"), ("5", "0.0", "0.05")]
