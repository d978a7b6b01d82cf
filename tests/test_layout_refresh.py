"""Stored layout and the per-year wide-table refresh."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq

from quadro.plans import load_jobs, pipeline
from quadro.session import shared_dir
from tests.helpers import multiset, spark_rows


def test_keyed_layout_keeps_rows_and_sorts_files(spark, small):
    stored = load_jobs.keyed_layout(spark, small)
    original = spark.read.parquet(f"{small}/escola_hist.parquet")
    assert stored.columns == original.columns
    assert multiset(spark_rows(stored)) == multiset(spark_rows(original))
    root = shared_dir(spark).replace("file:", "")
    folders = sorted(glob.glob(f"{root}/quadro/layout-*/escolas"), key=os.path.getmtime)
    files = glob.glob(f"{folders[-1]}/nu_ano_censo=*/*.parquet")
    assert files
    for path in files:
        rows = pq.read_table(path, columns=["sg_uf", "tp_dependencia"]).to_pylist()
        # ascending, NULLs first (Spark's default order)
        keys = [(r["sg_uf"] is not None, r["sg_uf"] or "", r["tp_dependencia"] is not None, r["tp_dependencia"] or 0)
                for r in rows]
        assert keys == sorted(keys)


def test_incremental_refresh_equals_full_recompute(spark, small):
    refreshed = pipeline.gold_incremental_refresh(spark, small)
    recomputed = load_jobs.gold_after_upsert(spark, small)
    assert multiset(spark_rows(refreshed)) == multiset(spark_rows(recomputed))
