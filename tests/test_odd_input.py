"""Input that used to be cut, lost or refused: spread landings, long quotes, odd anchors."""

from __future__ import annotations

import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from quadro.functions.html import anchors, page_links
from quadro.plans import load_jobs, stream_jobs
from quadro.session import new_work_dir
from quadro.sources.stored import read_history, read_table


def test_one_landing_in_many_files_keeps_all_rows(spark, small):
    root = new_work_dir(spark, "test-landing")
    for table in ("escola_hist", "turma_hist", "matricula_hist"):
        read_table(spark, small, table).limit(0).write.parquet(f"{root}/{table}.parquet")
    landed = read_table(spark, small, "matricula_lote")
    times = landed.agg(F.min("_loaded_at")).first()[0]
    row = landed.where("trim(co_entidade) != '' AND trim(nu_ano_censo) = '2026'").limit(1)
    rows = row.withColumn("_loaded_at", F.lit(times)).withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(20)))).drop("k")
    rows.repartition(20).write.parquet(f"{root}/matricula_lote.parquet")
    assert stream_jobs.streaming_upsert(spark, root).count() == 20


def test_later_rows_of_a_landing_join_it(spark, small):
    from quadro.streaming.upsert import run_upsert

    work = new_work_dir(spark, "test-late")
    table = load_jobs.bootstrap_silver(spark, small, work, ["matriculas"])["matriculas"]
    landed = read_table(spark, small, "matricula_lote")
    for part in range(2):
        landed.where(F.pmod(F.xxhash64("co_entidade", "qt_mat_bas"), F.lit(2)) == part).write.mode("append").parquet(f"{work}/inbox")
        stream = spark.readStream.schema(landed.schema).parquet(f"{work}/inbox")
        found = run_upsert(spark, table, stream, f"{work}/loads", f"{work}/checkpoint")
    expected = load_jobs.sequential_batch_replay(spark, small)
    rows = lambda df: Counter(map(tuple, df.drop("_loaded_at").collect()))
    assert rows(found) == rows(expected)


def test_metrics_stream_reads_folders_and_empty_tables(spark, small):
    root = new_work_dir(spark, "test-folders")
    history = read_history(spark, small)
    history["escolas"].repartition(3).write.parquet(f"{root}/escola_hist.parquet")
    for name, table in (("turmas", "turma_hist"), ("matriculas", "matricula_hist")):
        history[name].limit(0).write.parquet(f"{root}/{table}.parquet")
    found = {r.tabela: r.total_rows for r in stream_jobs.streaming_dq_metrics(spark, root).collect()}
    assert found == {"escolas": history["escolas"].count(), "turmas": 0, "matriculas": 0}


def test_odd_anchors(spark):
    page = (
        "<a href='a?x=1&amp;y'>rock&apos;n&#9999999;</a><a href=b>foo<!-- c -->bar</a>"
        "<a title='see href=foo' href='c'>t</a><a href>empty</a><a class='k'href='d'>u</a>"
        f"<a data-x={'y' * 20_000} href=e>v</a>"
    )
    found = spark.createDataFrame([(page,)], "html string").select(F.inline(anchors(F.col("html")))).collect()
    assert [tuple(r) for r in found] == [("a?x=1&y", "rock'n�"), ("b", "foobar"), ("c", "t"), ("", "empty"), ("d", "u"), ("e", "v")]


def test_repeated_keys(spark, small):
    found = {(r.tabela, r.nu_ano_censo): (r.chaves_repetidas, r.linhas_repetidas) for r in load_jobs.silver_key_duplicates(spark, small).collect()}
    expected = {}
    for name, df in read_history(spark, small).items():
        keys = Counter((r.nu_ano_censo, r.co_entidade) for r in df.select("nu_ano_censo", "co_entidade").collect())
        for (year, school), n in keys.items():
            if year is not None:
                a, b = expected.get((name, year), (0, 0))
                expected[name, year] = (a + (n > 1), b + n) if n > 1 and school is not None else (a, b)
    assert found == expected


@pytest.mark.parametrize(
    ("html", "links"),
    [
        ("<a href='x'>one <a href='y'>two</a>", [("x", "onetwo"), ("y", "two")]),
        ("<a href='x'>never closed", [("x", "never closed")]),
        ("<p><a href='x'>closed by its parent</p>rest", [("x", "closed by its parent")]),
        ("<a href=it's>k</a>", [("it's", "k")]),
        ("<a href=x>&copy b &eacute c</a>", [("x", "© b é c")]),
        ("<a href='?a=1&copy=2&amp;b'>2020&#150;2021</a>", [("?a=1&copy=2&b", "2020–2021")]),
        ("<a href='&#0000000233;'>&#0000000233;&#x00000000E9;</a>", [("é", "éé")]),
        ("<A HREF=a/b/>t</A><a name=n>u</a><a\nhref\n=\n'c'\n>v<br>w</a >", [("a/b/", "t"), ("c", "vw")]),
        ("<style>a > b {} <a href=s></style><!-- <a href=c> --><script><a href=j></script>x<a href=r>", [("r", "")]),
        ("a < b <a href=x>1 < 2 > 0</a> <!-- <a href=y>open", [("x", "1 < 2 > 0")]),
        ("", []),
    ],
)
def test_anchors_in_odd_markup(html, links):
    assert [(x["href"], x["texto"]) for x in page_links(html)] == links


def test_long_white_space_and_unclosed_tags_take_little_time():
    started = time.perf_counter()
    assert page_links(f"<a href=x>{' ' * 1_000_000}a{' ' * 1_000_000}</a>")[0]["texto"] == "a"
    assert page_links("<a " * 300_000) == []
    assert len(page_links("<b>" * 100_000 + "</i>" * 100_000 + "<a href=x>")) == 1
    assert time.perf_counter() - started < 10
