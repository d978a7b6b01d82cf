"""Near-duplicate documents by DartMinHash signatures and banding.

A document is a weighted set: its shingles of five words, weighted by how often
each occurs.  Hashed darts fall on every element's region, whose width is the
weight, at random times.  Of the darts that a document's regions catch, the
earliest for each coordinate makes the signature.  Documents catch the same
darts where their regions overlap, so two coordinates agree with a probability
equal to the weighted Jaccard similarity.  A document throws about as many darts
whatever its length.

Documents that agree in a whole band of coordinates are compared by a few bits of
all coordinates, and exactly if enough of these agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.llm.common import RunHasher, mixed, segment_sums, text_steps, written
from quadro.llm.linking import in_shared_buckets, link_buckets

#: Words of a shingle, and the least similarity of near duplicates.
SHINGLE, SIMILAR = 5, 0.8
#: 20 bands of 6 coordinates: at a similarity of 0.8 a pair is missed once in 400.
BANDS, ROWS = 20, 6
_COORDINATES = BANDS * ROWS
#: Coordinates whose four kept bits may differ in near duplicates.  At a similarity of 0.8
#: 22.5 differ on average, and more than this in one pair of 10,000.
DIFFERENT = 39
_MARKS = [f"m{k}" for k in range(-(-_COORDINATES // 16))]
#: Expected darts of a document, enough to reach nearly every coordinate.
_DARTS = _COORDINATES * (np.log(_COORDINATES) + 2)


def shingle_cells(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hashed cell for each occurrence of a shingle, and each text's bounds among them.

    The second occurrence of a shingle is another cell than the first, so sets
    of cells compare as weighted sets of shingles do.  A text of fewer than five
    words has one shingle of all its words; one without words has none.
    """
    count = np.diff(bounds)
    weights = np.cumprod(np.full(SHINGLE, 0x9E3779B97F4A7C15, np.uint64))
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    starts = np.maximum(count - SHINGLE + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), starts)
    at = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts) + bounds[:-1][text]
    value = np.zeros(len(at), np.uint64)
    for j in range(SHINGLE):
        value += np.where(at + j < bounds[1:][text], padded[at + j] * weights[j], np.uint64(j))
    # sorted by text and shingle, equal shingles stand together
    keyed = np.sort((text.astype(np.uint64) << np.uint64(42)) | (mixed(value) >> np.uint64(22)))
    first = np.flatnonzero(np.append(True, keyed[1:] != keyed[:-1]))[: len(keyed)]
    repeat = np.arange(len(keyed)) - np.repeat(first, np.diff(np.append(first, len(keyed))))
    cells = mixed((keyed & np.uint64((1 << 42) - 1)) + (repeat.astype(np.uint64) << np.uint64(42)))
    return cells, np.concatenate([[0], np.cumsum(starts)])


def dart_signatures(cells: np.ndarray, bounds: np.ndarray, darts: float = _DARTS) -> np.ndarray:
    """The earliest dart for each coordinate of each text; all ones for a text without cells."""
    count = np.diff(bounds)
    best = np.full(len(count) * _COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    text = np.repeat(np.arange(len(count)), count)
    until = np.repeat(darts / np.maximum(count, 1), count)
    time, seed = np.zeros(len(cells)), cells
    while len(seed):
        # the time to a cell's next dart is exponential, drawn from its hash
        seed = mixed(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        hit = time < until
        text, until, time, seed = text[hit], until[hit], time[hit], seed[hit]
        dart = mixed(seed ^ np.uint64(0xD1B54A32D192ED03))
        # ordered by time, told apart by the dart's own hash
        when = np.minimum(time * 2.0**20, 2.0**40 - 1).astype(np.uint64) << np.uint64(24)
        place = text * _COORDINATES + (dart % np.uint64(_COORDINATES)).astype(np.int64)
        np.minimum.at(best, place, when | (dart >> np.uint64(40)))
    best = best.reshape(len(count), _COORDINATES)
    missed = np.flatnonzero((best == np.iinfo(np.uint64).max).any(1) & (count > 0))
    if len(missed):
        parts = [cells[bounds[k] : bounds[k + 1]] for k in missed]
        best[missed] = dart_signatures(np.concatenate(parts), np.concatenate([[0], np.cumsum(count[missed])]), 2 * darts)
    return best


def document_signatures(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, two hashes of its words, a hash for each band, and four bits of each coordinate.

    The band hashes are null for a text without words.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        band = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in batches:
            for step in text_steps(batch):
                hashes, bounds = hasher.words(step.column("text"))
                words = hashes[:, 0]
                signed = dart_signatures(*shingle_cells(words, bounds)).reshape(-1, BANDS, ROWS)
                nibbles = np.zeros((len(signed), 16 * len(_MARKS)), np.uint64)
                nibbles[:, :_COORDINATES] = signed.reshape(-1, _COORDINATES) & np.uint64(15)
                marks = (nibbles.reshape(-1, len(_MARKS), 16) << np.arange(0, 64, 4, dtype=np.uint64)).sum(2, dtype=np.uint64).view(np.int64)
                buckets = np.broadcast_to(band, signed.shape[:2])
                for row in range(ROWS):
                    buckets = mixed(buckets + signed[:, :, row])
                order = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
                placed = mixed(words + order.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
                whole = [segment_sums(x, bounds).view(np.int64) for x in (placed, mixed(placed))]
                empty = np.diff(bounds) == 0
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(empty) + 1, dtype=np.int32) * BANDS, mask=np.append(empty, False)),
                    pa.array(buckets.view(np.int64).ravel()),
                )
                columns = [step.column("doc_id"), *map(pa.array, whole), lists, *(pa.array(np.ascontiguousarray(m)) for m in marks.T)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "w1", "w2", "bands", *_MARKS])

    ids = documents.select(F.col("doc_id").cast("long"), "text")
    return ids.mapInArrow(sign, f"doc_id long, w1 long, w2 long, bands array<long>, {', '.join(f'{m} long' for m in _MARKS)}")


def may_be_near(a: Column, b: Column) -> Column:
    """Whether few enough coordinates of two marks differ."""

    def different(x: Column) -> Column:
        for shift in (1, 2):  # the lowest bit of each four tells whether any is set
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))

    return sum((different(a[m].bitwiseXOR(b[m])) for m in _MARKS), F.lit(0)) <= DIFFERENT


def document_cells(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (id, text): id and the set of its shingle cells, as 32-bit hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for batch in batches:
            for step in text_steps(batch):
                hashes, bounds = hasher.words(step.column("text"))
                cells, cuts = shingle_cells(hashes[:, 0], bounds)
                small = (cells >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [step.column("id"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(small))], names=["id", "cells"]
                )

    return documents.select("id", "text").mapInArrow(cut, "id long, cells array<int>")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, class_id, class_size and kept.

    A class is connected by links of similarity 0.8 or more and named by its
    smallest doc_id, which is the one kept.  Texts with the same words in the
    same order are one text.  A text without words, null or empty, is a class of
    its own.  Rows that repeat a doc_id count as one document, so all or none of
    them are kept; a row with a null doc_id is kept, with a null class.
    """
    signed = written(document_signatures(documents), "signatures")
    worded = signed.where("bands IS NOT NULL AND doc_id IS NOT NULL")
    texts = written(worded.groupBy("w1", "w2").agg(F.min("doc_id").alias("id")), "distinct-texts")
    chosen = worded.join(texts.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    chosen = written(chosen.select(F.col("doc_id").alias("id"), "bands", F.struct(*_MARKS).alias("mark")), "distinct-signatures")
    entries = in_shared_buckets(chosen.select(F.explode("bands").alias("bucket"), "id"))
    members = entries.join(chosen.select("id", "mark"), "id").select("bucket", "id", "mark")

    def similar(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        compared = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi").dropDuplicates(["id"])
        sets = written(document_cells(compared), "shingles")
        left, right = (sets.select(F.col("id").alias(x), F.col("cells").alias(f"{x}_cells")) for x in "ab")
        common = F.size(F.array_intersect("a_cells", "b_cells"))
        both = F.size("a_cells") + F.size("b_cells")
        return pairs.join(left, "a").join(right, "b").where(common >= SIMILAR * (both - common)).select("a", "b")

    linked = link_buckets(members, may_be_near, similar)
    classes = texts.join(linked, "id", "left").select("w1", "w2", F.coalesce("component", "id").alias("class_id"))
    placed = signed.join(classes, ["w1", "w2"], "left")
    class_id = F.when(F.col("bands").isNull() | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    placed = written(placed.select("doc_id", class_id.alias("class_id")), "classes")
    sizes = placed.groupBy("class_id").agg(F.count("*").alias("class_size"))
    kept = F.col("doc_id").isNull() | (F.col("doc_id") == F.col("class_id"))
    size = F.coalesce("class_size", F.lit(1).cast("long")).alias("class_size")
    return placed.join(sizes, "class_id", "left").select("doc_id", "class_id", size, kept.alias("kept"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are kept of each class; of rows that repeat a doc_id, one."""
    found = written(near_duplicates(documents), "near-duplicates")
    dropped = found.where("NOT kept").select("doc_id")
    rows = documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
    again = written(found.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if again.isEmpty():
        return rows
    single = rows.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*documents.columns)
    return rows.join(again, "doc_id", "left_anti").select(*documents.columns).unionByName(single)
