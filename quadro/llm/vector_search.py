"""Exact top-k search by inner product with Fagin's threshold algorithm.

Candidates are dealt into blocks of bounded size, and each block is indexed by
one sorted list a dimension.  A block of queries reads the lists from the ends
that matter, scores whatever it meets, and lets a query go as soon as the best
score that unread vectors could still reach is below its kth result.  Every query
meets every candidate block, so the result is exact.

Candidates are shuffled once and then stay where they are: queries come to them, a
bounded number at a time, and each task hands on only the k best of all its blocks.

With many even dimensions no bound stops early, and a block is scored whole by
one matrix product; skewed or sparse vectors stop after a fraction of the lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadro.llm.common import written

#: Vectors in a block of candidates on average, and queries that are compared with it at a time.
CANDIDATES, QUERIES = 8192, 1024
#: Components of the queries that are sent to all tasks at a time, on average: 32 MB.
SENT = 1 << 22
#: List entries read in the first round; each round reads four times as many.
FIRST_DEPTH = 32


def threshold_top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its k best ``vectors``, itself excepted.

    ``vectors`` are in ascending order of ``ids``; ties go to the smaller id.
    """
    n = len(ids)
    lists = np.argsort(vectors, axis=0, kind="stable")
    # beyond this range sums of products may not be exact in floating point
    exact = np.abs(queries).max(initial=0).astype(float) * np.abs(vectors).max(initial=0) * max(1, vectors.shape[1]) * (n + 1) < 2.0**52
    kind = np.float64 if exact else object
    left, right = queries.astype(kind), vectors.astype(kind)
    best = [np.zeros(0, np.int64)] * len(queries)
    scores = [np.zeros(0, kind)] * len(queries)
    live, read, depth = np.arange(len(queries)), np.zeros(n, bool), min(FIRST_DEPTH, n)
    while len(live):
        met = np.zeros(n, bool)
        met[lists[:depth]] = met[lists[n - depth :]] = True
        new = np.flatnonzero(met & ~read)
        read |= met
        products = left[live] @ right[new].T
        for row, q in enumerate(live):
            own = np.flatnonzero(ids[new] != query_ids[q])
            found, score = np.concatenate([best[q], new[own]]), np.concatenate([scores[q], products[row][own]])
            if len(found) > k:
                # the id's rank breaks ties, so that the order is total
                top = np.argpartition(found - score * n, k - 1)[:k] if exact else np.lexsort((found, -score))[:k]
                found, score = found[top], score[top]
            best[q], scores[q] = found, score
        if depth == n:
            break
        # what an unread vector can reach at most: each list goes on from here, high or low
        high, low = right[lists[n - depth - 1], np.arange(right.shape[1])], right[lists[depth], np.arange(right.shape[1])]
        bound = np.maximum(left[live], 0) @ high + np.minimum(left[live], 0) @ low
        live = live[[len(best[q]) < k or limit >= scores[q].min() for q, limit in zip(live, bound, strict=True)]]
        depth = min(4 * depth, n)
    return [(ids[b], s) for b, s in zip(best, scores, strict=True)]


def nearest_vectors(vectors: DataFrame, is_query, k: int, scale: int = 64) -> DataFrame:
    """The k best inner products of each query among all other rows of ``vectors`` (vec_id, embedding).

    Components become floor(scale * x).  Vectors that are null or hold null or
    non-finite components take no part; shorter vectors count as filled up with
    zeros.  Rows repeated under one vec_id are candidates each, but never of
    their own id, and are asked once, with the smallest vector.  Columns: query_id, rank, vec_id, score.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    table = written(usable.select(F.col("vec_id").cast("long"), whole.alias("v"), is_query.alias("is_query")), "vectors")
    rows, asked, width = table.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("v"))).first()
    blocks, passes = max(1, -(-rows // CANDIDATES)), max(1, -(-asked * (width or 0) // SENT))

    def dense(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block in ascending order, and their vectors."""
        block = block.sort_by("vec_id").combine_chunks()
        out = np.zeros((block.num_rows, width or 0), np.int64)
        if block.num_rows:
            lists = block.column("v").chunk(0)
            out[np.arange(width or 0) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
        return block.column("vec_id").to_numpy(), out

    def pack(block: pa.Table) -> pa.Table:
        ids, vectors = dense(block)
        return pa.table({"ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})

    dealt = table.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    candidates = written(dealt.groupBy("block").applyInArrow(pack, "ids binary, vectors binary"), "candidates")
    # more tasks than can run at once would only hand on more rows
    candidates = candidates.coalesce(2 * vectors.sparkSession.sparkContext.defaultParallelism)
    once = table.where("is_query").groupBy("vec_id").agg(F.min("v").alias("v"))
    queries = written(once.withColumn("pass", F.pmod(F.xxhash64("vec_id"), F.lit(passes))).repartition("pass"), "queries")
    found = None
    for number in range(passes):
        sent = vectors.sparkSession.sparkContext.broadcast(dense(queries.where(F.col("pass") == number).select("vec_id", "v").toArrow()))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            asked_ids, left = sent.value
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked_ids)
            for block in (x for batch in batches for at in range(batch.num_rows) for x in batch.slice(at, 1).to_pylist()):
                ids = np.frombuffer(block["ids"], np.int64)
                right = np.frombuffer(block["vectors"], np.int64).reshape(len(ids), -1)
                for at in range(0, len(asked_ids), QUERIES):
                    part = slice(at, at + QUERIES)
                    for q, (near, score) in enumerate(threshold_top_k(left[part], asked_ids[part], right, ids, k), at):
                        near, score = np.concatenate([best[q][0], near]), np.concatenate([best[q][1], score.astype(np.int64)])
                        first = np.lexsort((near, -score))[:k]
                        best[q] = near[first], score[first]
            for at in range(0, len(asked_ids), QUERIES):
                near, score = zip(*best[at : at + QUERIES], strict=True)
                of = np.repeat(asked_ids[at : at + QUERIES], [len(x) for x in near])
                yield pa.RecordBatch.from_pydict({"query_id": of, "vec_id": np.concatenate(near), "score": np.concatenate(score)})

        part = written(candidates.mapInArrow(search, "query_id long, vec_id long, score long"), "nearest")
        sent.destroy()
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
