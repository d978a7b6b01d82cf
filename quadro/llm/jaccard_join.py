"""Documents whose sets of three-word shingles are nearly equal, by a size-aware join.

Small sets are light: each enumerates the subsets that a near-equal set must share
with it, all of fixed sizes, and sets meet in equal subsets.  Large sets are heavy:
each is entered in the lists of its rarest shingles, of which near-equal sets share
at least one, and meets the others in those lists.  The size at which sets become
heavy is where both together cost least.

How common a shingle is need only be known well enough to tell the very common ones,
so shingles are counted together in a fixed number of counters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.llm.common import RunHasher, mixed, segment_sums, text_steps, utf8_bytes, written
from quadro.llm.linking import components, in_shared_buckets, link_buckets

#: Words of a shingle, and the least similarity of linked documents in hundredths.
SHINGLE, SIMILAR = 3, 90
#: Counters that all shingles share.
COUNTERS = 1 << 18
#: Sets from this size on are always heavy: their subsets are thousands.
HEAVY = 40
#: Longs of the sketch that spares most comparisons of whole sets, and of the part of it that lists carry.
_SKETCH, _CARRIED = 16, 4
#: Parts of a set that are counted to spare comparisons of long sets, whose sketches are full.
_PARTS = 512


def shingle_sets(texts: pa.Array, hasher: RunHasher) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as ascending hashes, and each text's bounds among them.

    A word is a run of characters other than ASCII white space; A to Z count as
    a to z.  A text of one or two words has them as its one shingle.
    """
    raw, bounds = utf8_bytes(texts)
    lower = raw + np.where((raw >= 65) & (raw <= 90), np.uint8(32), np.uint8(0))
    starts, hashes = hasher.runs(lower, bounds, (raw != 32) & ((raw < 9) | (raw > 13)), np.zeros(len(raw), bool))
    cuts = np.searchsorted(starts, bounds)
    words, count = hashes[:, 0], np.diff(cuts)
    size = np.maximum(count - SHINGLE + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), size)
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + cuts[:-1][text]
    words, value = np.append(words, np.zeros(SHINGLE, np.uint64)), np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        value = mixed(value + np.where(at + k < cuts[1:][text], words[at + k], np.uint64(k)))
    order = np.lexsort((value, text))
    value = value[order]
    new = np.append(True, (value[1:] != value[:-1]) | (text[1:] != text[:-1]))[: len(value)]
    return value[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def needed(size: int | np.ndarray) -> int | np.ndarray:
    """The least overlap with a set of ``size`` shingles that can make a link."""
    return -(-SIMILAR * size // 100)


def count_shingles(documents: DataFrame) -> np.ndarray:
    """In how many sets a shingle of each counter may be, beyond what chance puts into every counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = RunHasher(), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for step in text_steps(batch):
                total += np.bincount((shingle_sets(step.column("text"), hasher)[0] % COUNTERS).astype(np.int64), minlength=COUNTERS)
        held = np.flatnonzero(total)
        for at in range(0, len(held), 50_000):
            part = held[at : at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], names=["counter", "n"])

    found = documents.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found.column("counter").to_numpy()] = found.column("n").to_numpy()
    return np.maximum(counts - int(counts.mean() + 4 * counts.mean() ** 0.5), 1)


def set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each set, by which equal sets are recognised."""
    return mixed(segment_sums(mixed(shingles), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


_MARKS = [f"s{k}" for k in range(_CARRIED)]
_SIGNED = f"doc_id long, id long, size int, rare array<long>, scanned long, all array<long>, sketch array<long>, {', '.join(f'{c} long' for c in _MARKS)}"


def signed_sets(documents: DataFrame, counts: np.ndarray) -> DataFrame:
    """Per row of ``documents``: doc_id and what is needed to find the partners of its set.

    ``id`` is a hash of the set, ``rare`` has its rarest shingles, ``scanned`` is how
    long their lists are together, ``all`` has the shingles of a small set, and the
    bits of ``sketch`` are the parity of the shingles with each remainder; ``s0`` and
    so on are the same for a smaller divisor.
    """
    table = documents.sparkSession.sparkContext.broadcast(counts)
    bits = 64 * _SKETCH

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = RunHasher(), table.value
        for batch in batches:
            for step in text_steps(batch):
                shingles, bounds = shingle_sets(step.column("text"), hasher)
                size = np.diff(bounds)
                text = np.repeat(np.arange(len(size)), size)
                odd = np.bincount(text * bits + (shingles >> np.uint64(20)).astype(np.int64) % bits, minlength=len(size) * bits) % 2
                sketch = np.packbits(odd.astype(bool)).view(np.int64).reshape(-1, _SKETCH)
                carried = np.bitwise_xor.reduce(sketch.reshape(-1, _SKETCH // _CARRIED, _CARRIED), axis=1)
                sketches = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1, dtype=np.int32) * _SKETCH), pa.array(sketch.ravel()))
                common = known[(shingles % COUNTERS).astype(np.int64)]
                order = np.lexsort((shingles, common, text))
                rank = np.arange(len(text)) - bounds[:-1][text]
                rare = rank < (size - needed(size) + 1)[text]
                small = size[text] < HEAVY
                lists = [
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(np.bincount(text[kept], minlength=len(size)))]), pa.int32()),
                        pa.array(values[kept].view(np.int64)),
                    )
                    for values, kept in ((shingles[order], rare), (shingles, small))
                ]
                scanned = segment_sums(np.where(rare, common[order], 0), bounds)
                columns = [step.column("doc_id"), pa.array(set_ids(shingles, bounds)), pa.array(size, pa.int32()), lists[0], pa.array(scanned), lists[1], sketches]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *(pa.array(np.ascontiguousarray(carried[:, k])) for k in range(_CARRIED))], names=[c.split()[0] for c in _SIGNED.split(", ")]
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, _SIGNED)


def subset_sizes(size: int) -> range:
    """Sizes of the subsets that a light set of ``size`` shingles enumerates."""
    return range(needed(size), size + 1)


def heavy_from(sizes: dict[int, tuple[int, int]]) -> int:
    """The size from which sets are heavy, given the number and the scanned list entries of the sets of each size."""
    costs = []
    for start in range(1, HEAVY + 1):
        light = sum(n * sum(comb(size, k) for k in subset_sizes(size)) for size, (n, _) in sizes.items() if size < start)
        # sets a little smaller can be partners of heavy ones
        costs.append((light + sum(scanned for size, (_, scanned) in sizes.items() if size >= needed(start)), start))
    return min(costs)[1]


def light_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect ``sets`` (id, size, all) as all links between them do.

    Two sets that share a subset of k shingles are linked if k is enough for their
    sizes.  Then each is also linked to the smallest set with that subset.
    """

    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 50):
                found = []
                for id_, size, shingles in zip(*(c.to_pylist() for c in batch.slice(at, 50).columns), strict=True):
                    # the hash of a tuple of numbers is the same in all processes
                    found += [(k, hash(chosen), id_, size) for k in subset_sizes(size) for chosen in combinations(shingles, k)]
                columns = map(pa.array, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([*columns], names=["k", "subset", "id", "size"])

    ordered = sets.select("id", F.col("size").cast("long").alias("size"), F.sort_array("all").alias("all"))
    held = written(ordered.mapInArrow(subsets, "k long, subset long, id long, size long"), "subsets")
    least = held.groupBy("k", "subset").agg(F.min(F.struct("size", "id")).alias("least"), F.count("*").alias("n")).where("n > 1")
    near = F.expr(f"id != least.id AND 100 * k >= {SIMILAR} * (size + least.size - k)")
    return held.join(least, ["k", "subset"]).where(near).select(F.col("id").alias("a"), F.col("least.id").alias("b"))


def few_flipped(flipped: Column, sizes: Column) -> Column:
    """Whether sets of so many shingles together can be linked if so many bits of their sketches differ.

    Each shingle that only one set has flips one bit, and linked sets differ in at
    most (100 - SIMILAR) of (100 + SIMILAR) of their shingles together.
    """
    return flipped * (100 + SIMILAR) <= sizes * (100 - SIMILAR)


def least_apart(a: Column, b: Column) -> Column:
    """How many shingles at least only one of two sets has, from the sizes of their parts.

    Long sets with little in common differ in nearly every part, so few are compared whole.
    """
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x.cast("int") - y)), F.lit(0), lambda x, y: x + y)


def may_be_near(a: Column, b: Column) -> Column:
    """Whether two sets can be linked by their sizes and carried sketches; true for all that are."""
    flipped = sum((F.bit_count(a[c].bitwiseXOR(b[c])) for c in _MARKS), F.lit(0))
    close = 100 * F.least(a["size"], b["size"]) >= SIMILAR * F.greatest(a["size"], b["size"])
    return close & few_flipped(flipped, a["size"] + b["size"])


def similar_documents(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_shingles and component_id.

    Documents are linked if their sets of three-word shingles have a Jaccard
    similarity of 0.9 or more, and ``component_id`` is the smallest doc_id that
    links lead to, its own included.  A text without words, null or empty, has no
    shingles and no links.  Rows that repeat a doc_id are linked by their own
    texts; a null doc_id names no component but can connect others.
    """
    signed = written(signed_sets(documents, count_shingles(documents)), "shingle-sets")
    worded = signed.where("size > 0")
    same = worded.groupBy("id").agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("size", "rare", "scanned", "all", "sketch", *_MARKS)))
    sets = written(same.withColumn("mark", F.struct("size", *_MARKS)).drop(*_MARKS), "distinct-sets")
    sizes = sets.where(F.col("size") < HEAVY).groupBy("size").agg(F.count("*"), F.sum("scanned")).collect()
    start = heavy_from({size: (n, scanned) for size, n, scanned in sizes})
    entries = sets.where(F.col("size") >= needed(start)).select(F.explode("rare").alias("bucket"), "id")
    members = in_shared_buckets(entries).join(sets.select("id", "mark"), "id").select("bucket", "id", "mark")

    def similar(pairs: DataFrame) -> DataFrame:
        """Pairs whose whole sets are near enough; these are made again from the texts, unless the sketches differ too much."""
        left, right = (sets.select(F.col("id").alias(x), F.col("size").alias(f"{x}_size"), F.col("sketch").alias(f"{x}_sketch")) for x in "ab")
        each = F.zip_with("a_sketch", "b_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        flipped = F.aggregate(each, F.lit(0), lambda x, y: x + y)
        close = pairs.join(left, "a").join(right, "b").where(few_flipped(flipped, F.col("a_size") + F.col("b_size")))
        pairs = written(close.select("a", "b", (F.col("a_size") + F.col("b_size")).alias("sizes")), "close-pairs")
        ids = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(sets, "id").select("id", "doc_id"), "compared")
        texts = documents.select(F.col("doc_id").cast("long"), "text")
        chosen = texts.join(ids.select("doc_id").distinct().withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
        # rows that repeat a doc_id have sets of their own
        whole = written(whole_sets(chosen).join(ids.select("id"), "id", "left_semi").dropDuplicates(["id"]), "compared-sets")
        left, right = (whole.select(F.col("id").alias(x), F.col("parts").alias(f"{x}_parts")) for x in "ab")
        even = pairs.join(left, "a").join(right, "b").where(few_flipped(least_apart(F.col("a_parts"), F.col("b_parts")), F.col("sizes")))
        left, right = (whole.select(F.col("id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
        common = F.size(F.array_intersect("a_set", "b_set"))
        every = F.size("a_set") + F.size("b_set") - common
        return even.select("a", "b").join(left, "a").join(right, "b").where(100 * common >= SIMILAR * every).select("a", "b")

    linked = link_buckets(members, may_be_near, similar)
    light = written(light_links(sets.where(F.col("size") < start)), "light-links")
    if not light.isEmpty():
        linked = components(linked.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(light))
    placed = signed.select("doc_id", "size", "id").join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = written(placed.select("doc_id", F.col("size").cast("long").alias("n_shingles"), "component"), "placed-sets")
    named = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")
    return placed.join(named, "component", "left").select("doc_id", "n_shingles", component_id)


def whole_sets(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` the hash of its set, as in :func:`signed_sets`, its shingles as 32-bit hashes, and how many fall into each part."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for batch in batches:
            for step in text_steps(batch):
                shingles, bounds = shingle_sets(step.column("text"), hasher)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array((shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                n = len(bounds) - 1
                text = np.repeat(np.arange(n), np.diff(bounds))
                sizes = np.bincount(text * _PARTS + (shingles % _PARTS).astype(np.int64), minlength=n * _PARTS)
                # a size that is cut off never makes two parts look further apart
                parts = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * _PARTS), pa.array(np.minimum(sizes, 32767).astype(np.int16)))
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(shingles, bounds)), lists, parts], names=["id", "shingles", "parts"])

    return documents.select("text").mapInArrow(cut, "id long, shingles array<int>, parts array<short>")
