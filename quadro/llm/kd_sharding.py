"""Shards of near-equal size by a k-d tree over document metadata.

A node of the tree is split at the weighted median of its widest dimension,
until each leaf holds the target bytes.  All nodes of a level are split
together: one distributed sort gives every point the bytes before it in its
node, which says on which side of the median it lies.

The dimensions come from the text, so equal texts are one point and share a
shard.  Only a group of copies too heavy for that is cut into slices, which lie
side by side and part only where a median falls between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.llm.common import written

#: Slices of copies weigh at most a leaf's share divided by this.
FINENESS = 1000


def with_total_before(rows: DataFrame, node: str, order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the same node in ``order``.

    Rows are dealt by ranges and summed within each range.  Ranges are then
    joined to the totals of the ranges before them, a table of about as many
    rows as there are ranges and nodes, so no node is gathered in one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, total = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            nodes, values = batch.column(node).to_numpy(), batch.column(value).to_numpy()
            first = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
            before = np.cumsum(values) - values
            start = before[first] - np.where((np.arange(len(first)) == 0) & (nodes[0] == last), total, 0)
            before = before - np.repeat(start, np.diff(np.append(first, len(nodes))))
            last, total = nodes[-1], before[-1] + values[-1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(before, pa.int64()), pa.array(np.full(len(nodes), part), pa.int64())],
                names=[*batch.schema.names, "_within", "_range"],
            )

    ranged = rows.repartitionByRange(node, *order).sortWithinPartitions(node, *order)
    schema = ", ".join(f"`{n}` {t}" for n, t in rows.dtypes)
    summed = written(ranged.mapInArrow(run, f"{schema}, _within long, _range long"), "running-totals")
    earlier = Window.partitionBy(node).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = summed.groupBy(node, "_range").agg(F.sum(value).alias("_sum"))
    offsets = totals.select(node, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    placed = summed.join(offsets, [node, "_range"]).withColumn("before", F.col("_offset") + F.col("_within"))
    return placed.select(*rows.columns, "before")


def kd_leaves(points: DataFrame, dimensions: list[str], weight: str, order: list[str], leaves: int) -> DataFrame:
    """Give every point its ``leaf``, from 0 to ``leaves`` - 1, of near-equal total weight.

    ``order`` tells points apart whose coordinates are equal.  Columns of the
    result: those of ``points`` and leaf.
    """
    spans = points.agg(*(F.coalesce(F.max(d) - F.min(d), F.lit(0.0)).alias(d) for d in dimensions)).first()
    # a node is named by its first leaf; _leaves tells how many it still holds
    table = points.withColumns({"_node": F.lit(0).cast("long"), "_leaves": F.lit(leaves).cast("long")})
    depth = 0
    while 1 << depth < leaves:
        depth += 1
        width = [(F.max(d) - F.min(d)) / (spans[d] or 1.0) for d in dimensions]
        widest = F.array_position(F.array(*width), F.greatest(*width, F.lit(0.0))).cast("int")
        nodes = written(table.groupBy("_node").agg(F.sum(weight).alias("_total"), widest.alias("_widest")), "nodes")
        chosen = F.coalesce(F.element_at(F.array(*dimensions), F.greatest("_widest", F.lit(1))), F.lit(0.0))
        along = table.join(nodes, "_node").withColumn("_along", chosen)
        summed = with_total_before(along, "_node", ["_along", *order], weight)
        low = F.floor(F.col("_leaves") / 2)
        # a point belongs to the side that holds its middle
        left = (F.col("before") + F.col(weight) / 2) * F.col("_leaves") < F.col("_total") * low
        table = summed.select(
            *points.columns,
            F.when(left | (F.col("_leaves") == 1), F.col("_node")).otherwise(F.col("_node") + low).alias("_node"),
            F.when(F.col("_leaves") == 1, 1).when(left, low).otherwise(F.col("_leaves") - low).cast("long").alias("_leaves"),
        )
    return table.select(*points.columns, F.col("_node").cast("int").alias("leaf"))


def shard_documents(documents: DataFrame, target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, size, text_crc32, shard and slot.

    The size is the text's UTF-8 bytes plus one.  There are as many shards as
    ``target_bytes`` asks for, or ``shards``.  Slots number a shard's rows from
    0 without gaps, by doc_id.  A null text counts as empty.
    """
    text: Column = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long")
    table = written(
        documents.select(
            F.col("doc_id").cast("long"),
            (size + 1).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("_text"),
            F.log1p(size).alias("_length"),
            ((size - F.length(text)) / F.greatest(size, F.lit(1))).alias("_accents"),
            ((size - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))) / F.greatest(size, F.lit(1))).alias("_breaks"),
        ),
        "document-sizes",
    )
    total = table.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    leaves = shards or max(1, -(-total // target_bytes))
    copies = ["text_crc32", "_text"]
    groups = table.groupBy(*copies).agg(
        F.sum("size").alias("_weight"), *(F.first(d).alias(d) for d in ("_length", "_accents", "_breaks"))
    )
    slices = F.greatest(F.lit(1), F.ceil(F.col("_weight") * leaves * FINENESS / max(total, 1)))
    heavy = groups.select(*copies, slices.alias("_slices")).where("_slices > 1")
    slice_of = F.pmod(F.xxhash64("doc_id"), F.coalesce("_slices", F.lit(1)))
    sliced = written(table.join(heavy, copies, "left").withColumn("_slice", slice_of).drop("_slices"), "document-slices")
    key = [*copies, "_slice"]
    points = sliced.groupBy(*key).agg(
        F.sum("size").alias("_weight"), *(F.first(d).alias(d) for d in ("_length", "_accents", "_breaks"))
    )
    placed = kd_leaves(points, ["_length", "_accents", "_breaks"], "_weight", key, leaves)
    dealt = sliced.join(placed.select(*key, F.col("leaf").alias("shard")), key)
    counted = dealt.select("doc_id", "size", "text_crc32", "shard", F.lit(1).cast("long").alias("_one"))
    return with_total_before(counted, "shard", ["doc_id"], "_one").drop("_one").withColumnRenamed("before", "slot")
