"""Linking near-equal rows that share hash buckets, without emitting all pairs of a bucket.

A bucket of m near copies would give m * m / 2 pairs.  Instead every row is first
compared with the two ends of each of its buckets, which joins nearly all of a
group through its many buckets.  Afterwards only rows of a bucket that are still
in different components are compared, all of them, so no component is missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """The connected components of ``links`` (a, b): one row (id, component) for each linked id.

    A component is named by its smallest id.  Two steps alternate until nothing
    changes: each id's larger neighbours are hung onto its smallest neighbour,
    then its smaller ones are.  A hub's neighbours are met by joins and
    aggregations, never gathered.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = written(edges, "links"), None
    while True:
        found = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if found == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        state = found
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = written(large, "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")


def in_shared_buckets(entries: DataFrame) -> DataFrame:
    """The distinct rows (bucket, id) of buckets with more than one id; all others link nothing.

    Entries are brought together by bucket once, for all three steps.
    """
    entries = entries.repartition("bucket")
    ends = entries.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    return written(entries.join(ends.where("low < high").select("bucket"), "bucket").distinct(), "shared-entries")


def link_buckets(
    members: DataFrame, near: Callable[[Column, Column], Column], verified: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Components of rows that share a bucket and are near each other.

    ``members`` has a row (bucket, id, mark) for each bucket of each id; ``near``
    compares two marks cheaply, and ``verified`` keeps the true links of a table
    of pairs (a, b).  Returns (id, component) for the linked ids only.
    """
    ends = members.groupBy("bucket").agg(
        F.min("id").alias("low"), F.min_by("mark", "id").alias("low_mark"),
        F.max("id").alias("high"), F.max_by("mark", "id").alias("high_mark"),
    )
    shared = written(members.join(ends.where("low < high"), "bucket"), "shared-buckets")
    low = shared.where((F.col("id") != F.col("low")) & near(F.col("mark"), F.col("low_mark"))).selectExpr("id AS a", "low AS b")
    high = shared.where((F.col("id") != F.col("high")) & near(F.col("mark"), F.col("high_mark"))).selectExpr("id AS a", "high AS b")
    order = (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    tried = written(low.unionByName(high).select(*order).distinct(), "pairs")
    links = written(verified(tried), "verified")
    known = components(links)

    label = F.coalesce("component", "id")
    rows = shared.select("bucket", "id", "mark").join(known, "id", "left").select("bucket", "id", "mark", label.alias("label"))
    sizes = rows.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("labels"))
    apart = written(rows.join(mixed.where("labels > 1").select("bucket", "main"), "bucket"), "apart")
    # rows outside a bucket's largest component meet all rows of other components
    left = apart.where("label != main").select("bucket", F.col("id").alias("a"), F.col("mark").alias("a_mark"), F.col("label").alias("a_label"))
    right = apart.select("bucket", F.col("id").alias("b"), F.col("mark").alias("b_mark"), F.col("label").alias("b_label"))
    open_pairs = left.join(right, "bucket").where((F.col("a_label") != F.col("b_label")) & near(F.col("a_mark"), F.col("b_mark")))
    untried = open_pairs.select(*order).distinct().join(tried, ["a", "b"], "left_anti")
    more = written(verified(written(untried, "pairs")), "verified")
    return components(links.unionByName(more)) if not more.isEmpty() else known
