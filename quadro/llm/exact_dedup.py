"""Exact deduplication of whole texts by Grace hash partitioning.

Texts are equal when the same characters remain after white space is removed.

1. Every task collapses the equal texts it reads, so that a text with very many
   copies leaves each task once.
2. The remaining records are dealt by their hash.  A task compares complete
   contents in an open-addressing table; records that no longer fit go to spill
   files by the next bits of their hash, and each file is treated the same way.
3. The outcome of each group returns to its documents by a join on the record,
   which has no more rows than one task had documents.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.llm.common import text_steps, written

#: Bytes of distinct content that a task holds in its table.
TABLE_BYTES = 64_000_000
#: Rows whose groups a task holds before it passes them on.
HELD_ROWS = 100_000
#: Spill files that each pass deals its overflow to.
FAN_OUT = 16
_BLANK = b" \t\n\x0b\x0c\r"


@dataclass(slots=True)
class Group:
    """Equal texts: their digest and content, the best row so far, and how many rows."""

    digest: bytes
    content: bytes
    best: tuple  # fewer characters, no id, id, row: the smallest stays
    size: int = 1
    rows: list[int] = field(default_factory=list)


class ContentTable:
    """Open-addressing table with linear probing; equality means equal content."""

    def __init__(self, limit: int) -> None:
        self.limit, self.bytes = limit, 0
        self.groups: list[Group] = []
        self._slots = [-1] * 1024

    def merge(self, group: Group) -> Group | None:
        """Add ``group`` to its equal in the table, or to a free slot; None if that exceeds the limit."""
        slots, groups = self._slots, self.groups
        at = int.from_bytes(group.digest[:8], "big") % len(slots)
        while (k := slots[at]) >= 0:
            found = groups[k]
            if found.digest == group.digest and found.content == group.content:
                found.best = min(found.best, group.best)
                found.size += group.size
                found.rows += group.rows
                return found
            at = (at + 1) % len(slots)
        if groups and self.bytes + len(group.content) > self.limit:
            return None
        slots[at] = len(groups)
        groups.append(group)
        self.bytes += len(group.content) + 200
        if 2 * len(groups) > len(slots):
            self._grow()
        return group

    def _grow(self) -> None:
        size = 4 * len(self._slots)
        self._slots = slots = [-1] * size
        for k, group in enumerate(self.groups):
            at = int.from_bytes(group.digest[:8], "big") % size
            while slots[at] >= 0:
                at = (at + 1) % size
            slots[at] = k


def grace_groups(records: Iterator[Group], limit: int = TABLE_BYTES, depth: int = 0) -> Iterator[Group]:
    """All groups of equal content among ``records``, each once and complete.

    A record whose equal is in the table never spills, so a pass finishes every
    group it holds and the files shrink from pass to pass.  Spill files have no
    name and last no longer than the task, as Spark's own do.
    """
    table, files = ContentTable(limit), []
    try:
        for record in records:
            if table.merge(record) is None:
                files = files or [tempfile.TemporaryFile() for _ in range(FAN_OUT)]
                pickle.dump(record, files[record.digest[8 + depth % 24] % FAN_OUT])
        yield from table.groups
        del table
        for file in files:
            file.seek(0)
            yield from grace_groups(_spilled(file), limit, depth + 1)
    finally:
        for file in files:
            file.close()


def _spilled(file) -> Iterator[Group]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


_GROUPS = pa.schema([*((c, pa.int64()) for c in ("record", "keep_id", "keep_row", "group_size")), ("text_sha256", pa.string())])


def exact_duplicates(documents: DataFrame, limit: int = TABLE_BYTES) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the most characters in its original text stays,
    then the smallest doc_id (null last), then the first such row: of repeated
    rows one is kept.  A null text counts as empty; all empty texts are equal.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, table = TaskContext.get().partitionId() << 40, ContentTable(limit)
        members: list[tuple[int | None, int, Group]] = []

        def rows() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(members), 2000):
                part = members[at : at + 2000]
                # the first row of a group carries its record
                heads = [g if r == g.rows[0] else None for _, r, g in part]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([d for d, _, _ in part], pa.int64()),
                        "row": pa.array([r for _, r, _ in part], pa.int64()),
                        "record": pa.array([g.rows[0] for _, _, g in part], pa.int64()),
                        "digest": pa.array([g and g.digest for g in heads], pa.binary()),
                        "content": pa.array([g and g.content for g in heads], pa.binary()),
                        "chars": pa.array([g and -g.best[0] for g in heads], pa.int64()),
                        "best_id": pa.array([g and (None if g.best[1] else g.best[2]) for g in heads], pa.int64()),
                        "best_row": pa.array([g and g.best[3] for g in heads], pa.int64()),
                        "size": pa.array([g and g.size for g in heads], pa.int64()),
                    }
                )

        for batch in batches:
            for step in text_steps(batch):
                chars = pc.fill_null(pc.utf8_length(step.column("text")), 0).to_pylist()
                texts = pc.fill_null(step.column("text"), "").cast(pa.binary()).to_pylist()
                for doc, text, length in zip(step.column("doc_id").to_pylist(), texts, chars, strict=True):
                    if len(members) >= HELD_ROWS:  # equal rows may be many though their text is short
                        yield from rows()
                        members, table = [], ContentTable(limit)
                    content = text.translate(None, _BLANK)
                    new = Group(hashlib.sha256(content).digest(), content, (-length, doc is None, doc or 0, row), 1, [])
                    group = table.merge(new)
                    if group is None:
                        yield from rows()
                        members, table = [], ContentTable(limit)
                        group = table.merge(new)
                    if group is new:
                        new.rows.append(row)
                    members.append((doc, row, group))
                    row += 1
        yield from rows()

    collapsed = written(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            collapse,
            "doc_id long, row long, record long, digest binary, content binary, chars long, best_id long, best_row long, size long",
        ),
        "exact-records",
    )

    def regroup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            Group(x["digest"], x["content"], (-x["chars"], x["best_id"] is None, x["best_id"] or 0, x["best_row"]), x["size"], [x["record"]])
            for batch in batches
            for at in range(0, batch.num_rows, 500)
            for x in batch.slice(at, 500).to_pylist()
        )
        done: list[dict] = []
        for group in grace_groups(records, limit):
            (_, no_id, keep, keep_row), digest = group.best, group.digest.hex()
            same = {"keep_id": None if no_id else keep, "keep_row": keep_row, "group_size": group.size, "text_sha256": digest}
            for record in group.rows:
                done.append({"record": record, **same})
                if len(done) >= 5000:
                    yield pa.RecordBatch.from_pylist(done, _GROUPS)
                    done = []
        yield pa.RecordBatch.from_pylist(done, _GROUPS)

    records = collapsed.where("content IS NOT NULL").drop("doc_id", "row").repartition("digest")
    groups = records.mapInArrow(regroup, "record long, keep_id long, keep_row long, group_size long, text_sha256 string")
    kept = F.col("row") == F.col("keep_row")
    joined = collapsed.select("doc_id", "row", "record").join(groups, "record")
    return joined.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
