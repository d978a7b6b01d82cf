"""Streaming jobs equal their batch counterparts, across arrivals and restarts."""

from __future__ import annotations

from quadro.census import HISTORY_TABLE, SPECS, TABLE_ORDER
from quadro.operators.gold import wide_table
from quadro.operators.quality import all_metrics
from quadro.plans import stream_jobs
from quadro.session import new_work_dir
from quadro.sources.stored import read_history
from quadro.streaming import gold as gold_stream
from quadro.streaming import quality as quality_stream
from tests.helpers import multiset, spark_rows


def _arrive(spark, history, inbox, part, parts):
    """Write the ``part``-th slice of every history table into the inbox as new files."""
    for name in TABLE_ORDER:
        df = history[name]
        slice_ = df.where((df.co_entidade.isNull() & (part == 0)) | (df.co_entidade % parts == part))
        slice_.coalesce(1).write.mode("append").parquet(f"{inbox}/{HISTORY_TABLE[name]}")


def _streams(spark, inbox):
    return {n: spark.readStream.schema(SPECS[n].silver_schema).parquet(f"{inbox}/{HISTORY_TABLE[n]}")
            for n in TABLE_ORDER}


def test_streams_equal_batch_after_restarts(spark, small):
    history = read_history(spark, small)
    work = new_work_dir(spark, "test-stream")
    inbox = f"{work}/inbox"
    parts = 3
    for part in range(parts):
        _arrive(spark, history, inbox, part, parts)
        # every run starts a new query on the same checkpoint: a restart
        metrics = quality_stream.run_metrics(spark, _streams(spark, inbox), f"{work}/metrics", f"{work}/ck-dq")
        gold = gold_stream.run_gold(spark, _streams(spark, inbox), f"{work}/gold", f"{work}/ck-gold")
    assert sorted(spark_rows(metrics)) == sorted(spark_rows(all_metrics(history)))
    expected = wide_table(history["escolas"], history["turmas"], history["matriculas"])
    assert multiset(spark_rows(gold)) == multiset(spark_rows(expected))


def test_streaming_upsert_equals_one_pass_replay(spark, small):
    from quadro.plans import load_jobs

    streamed = stream_jobs.streaming_upsert(spark, small).drop("_loaded_at")
    replayed = load_jobs.sequential_batch_replay(spark, small).drop("_loaded_at")
    assert multiset(spark_rows(streamed)) == multiset(spark_rows(replayed))
