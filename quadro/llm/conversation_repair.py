"""Repair of conversations whose turns are lost, repeated, cut off or under a wrong role.

A whole conversation is a system turn, if any, and then user and assistant turns
in pairs.  Each turn can be kept, given another role or deleted, and empty turns
can be inserted.  The edits span a lattice: a node is the number of turns dealt
with and the role that came last.  Dijkstra's search runs from both ends of it
until no cheaper or equally cheap path can be left, and of the cheapest paths the
one with the least audit, the string of its edits' initials, is taken.

A long conversation is repaired in blocks, each between all roles that may stand
at its ends, so that memory does not grow with the number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Costs of the edits, and of leaving a turn that is cut off.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Turns and characters of a block at most, but for a longer single turn.
BLOCK_TURNS, BLOCK_CHARS = 512, 4_000_000

#: What may follow each role's initial; '' is the start.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_NAMES = {"u": "user", "a": "assistant"}
#: Where a conversation may end.
_ENDS = ("", "a")
_SPACE = " \t\n\v\f\r"


def _edits(turn: str | None, last: str) -> Iterator[tuple[int, str, str]]:
    """Cost, initial and following role of each edit after the role ``last``; with no ``turn``, of inserting.

    ``turn`` is its role's initial (``x``: none of the three), upper case if it is cut off, or ``-`` if it has to go.
    """
    other = [r for r in _NEXT[last] if r in _NAMES]
    if turn is None:
        yield from ((INSERT, "I", r) for r in other)
        return
    yield DELETE, "D", last
    if turn != "-":
        more = CUT_OFF if turn.isupper() else 0
        if turn.lower() in _NEXT[last]:
            yield more, "K", turn.lower()
        yield from ((REROLE + more, "R", r) for r in other)


@lru_cache(maxsize=None)
def _steps(turn: str | None) -> tuple[dict, dict]:
    """The edits of a turn by the role before it, and by the role after it."""
    ahead: dict[str, list] = {q: [] for q in _NEXT}
    back: dict[str, list] = {q: [] for q in _NEXT}
    for last in _NEXT:
        for cost, initial, role in _edits(turn, last):
            ahead[last].append((cost, initial, role))
            back[role].append((cost, initial, last))
    return ahead, back


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, start: str = "", ends: tuple[str, ...] = _ENDS) -> tuple[int, str] | None:
    """Cost and audit of the cheapest repair of ``turns`` from the role ``start`` to one of ``ends``.

    Deleting a pair is always cheaper than completing it, so a cheapest repair of
    a whole conversation inserts nothing and equally cheap audits are equally
    long.  The least one then has the least parts, and a node needs only one.
    """
    n = len(turns)
    # labels: cost and audit up to a node, and from it to the end
    ahead, back = {(0, start): (0, "")}, {(n, q): (0, "") for q in ends}
    heaps = [[(0, 0, "", start)], [(0, 0, "", q) for q in sorted(ends)]]
    settled: tuple[set, set] = (set(), set())
    best = min((0 for node in ahead if node in back), default=None)
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        mine, others = (back, ahead) if side else (ahead, back)
        cost, done, audit, last = heappop(heaps[side])
        at = n - done if side else done
        if (at, last) in settled[side]:
            continue
        settled[side].add((at, last))
        turn = at - 1 if side else at
        moves = [(0, x) for x in _steps(None)[side][last]]
        if 0 <= turn < n:
            moves += [(1, x) for x in _steps(turns[turn])[side][last]]
        for taken, (more, initial, role) in moves:
            node = (at - taken if side else at + taken, role)
            label = (cost + more, initial + audit if side else audit + initial)
            if node not in mine or label < mine[node]:
                mine[node] = label
                heappush(heaps[side], (label[0], done + taken, label[1], role))
                if node in others and (best is None or label[0] + others[node][0] < best):
                    best = label[0] + others[node][0]
    if best is None:
        return None
    return best, min(a + back[x][1] for x, (cost, a) in ahead.items() if x in back and cost + back[x][0] == best)


def repaired_roles(turns: Iterable[tuple[str, str]], audit: str, last: str = "") -> Iterator[tuple[str, str]]:
    """Role and text of each turn that stands after the edits of ``audit``."""
    turns = iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = _NAMES[_NEXT[last][-1]]
        last = role[0]
        yield role, text


@dataclass
class _Path:
    """A cheapest way through the blocks so far that ends with a certain role."""

    cost: int = 0
    place: int = 0  # among the audits of all ways that are kept
    audit: tuple = ()  # the audit before the last block, and that of the last block
    digest: object = field(default_factory=hashlib.sha256)
    empty: bool = True


@dataclass
class _Conversation:
    """What is known of a conversation while its turns pass by in order."""

    conv_id: int | None
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0))
    lowest: int | None = None
    highest: int | None = None
    distinct: int = 0
    before: tuple | None = None
    block: list[tuple[str, str]] = field(default_factory=list)
    kinds: list[str] = field(default_factory=list)
    chars: int = 0
    paths: dict[str, _Path] = field(default_factory=lambda: {"": _Path()})

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        if turn is not None and turn != self.highest:
            self.lowest = turn if self.lowest is None else self.lowest
            self.highest, self.distinct = turn, self.distinct + 1
        if self.before and self.before[1][:1] + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        said = text.rstrip(_SPACE)
        kind = role[:1] if role[:1] in ("s", "u", "a") else "x"
        if not said:
            fault, kind = "blank", "-"
        elif seen or self.before == (turn, role, text):
            fault, kind = "duplicate", "-"
        elif said[-1] not in ".!?":
            fault, kind = "truncated", kind.upper()
        else:
            fault = None
        if fault:
            self.counts[fault] += 1
        self.before = (turn, role, text)
        self.block.append((role, text))
        self.kinds.append(kind)
        self.chars += len(text)
        if len(self.block) >= BLOCK_TURNS or self.chars >= BLOCK_CHARS:
            self.pass_block(tuple(_NEXT))

    def pass_block(self, ends: tuple[str, ...]) -> None:
        """Take the cheapest ways on through the turns of the block, to each of ``ends``."""
        kinds, found = "".join(self.kinds), []
        for end in ends:
            ways = []
            for last, path in self.paths.items():
                if edits := cheapest_edits(kinds, last, (end,)):
                    ways.append((path.cost + edits[0], path.place, edits[1], last))
            if ways:
                found.append((end, *min(ways)))
        order = sorted({(place, audit) for _, _, place, audit, _ in found})
        paths = {}
        for end, cost, place, audit, last in found:
            path = self.paths[last]
            digest, empty = path.digest.copy(), path.empty
            for role, text in repaired_roles(self.block, audit, last):
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
            paths[end] = _Path(cost, order.index((place, audit)), (path.audit, audit), digest, empty)
        self.paths, self.block, self.kinds, self.chars = paths, [], [], 0

    def repaired(self) -> dict:
        self.pass_block(_ENDS)
        best = min(self.paths.values(), key=lambda x: (x.cost, x.place))
        parts, rest = [], best.audit
        while rest:
            rest, part = rest
            parts.append(part)
        gaps = 0 if self.lowest is None else self.highest - self.lowest + 1 - self.distinct
        return {
            "conv_id": self.conv_id, "gaps": gaps, **self.counts, "cost": best.cost,
            "audit": "".join(reversed(parts)), "repaired_sha256": best.digest.hexdigest(),
        }


_COUNTS = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
_RESULT = f"conv_id long, {_COUNTS}, audit string, repaired_sha256 string"
_ARROW = pa.schema(
    [(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in _RESULT.split(", ")]
)

_TURNS = pa.schema([(c, pa.int64()) for c in ("conv_id", "place", "turn")] + [(c, pa.string()) for c in ("role", "text")])


def _in_order(turns: DataFrame) -> DataFrame:
    """All turns of a conversation in one task, one after another."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, done = None, []
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            for conv_id, turn, role, text, seen in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if now is None or conv_id != now.conv_id:
                    if now:
                        done.append(now.repaired())
                    now = _Conversation(conv_id)
                if role is not None:
                    now.add(turn, role, text, seen)
            if len(done) >= 1000:
                yield pa.RecordBatch.from_pylist(done, _ARROW)
                done = []
    if now:
        yield pa.RecordBatch.from_pylist([*done, now.repaired()], _ARROW)


def repair_conversations(turns: DataFrame, lost: Column | None = None) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    Columns: conv_id, gaps (missing turn numbers), blank, duplicate and truncated
    (each turn counts for its first fault), illegal (neighbours whose roles may not
    follow each other), cost, audit (an initial for each edit: Keep, Rerole, Delete,
    Insert) and repaired_sha256, of the repaired ``role:text`` lines.

    Turns are taken by number, nulls first, and equal numbers by role and text.  A
    null role or text counts as one space; a role other than system, user and
    assistant has to be changed.  Rows that are ``lost`` take no part, yet their
    conversation is listed; one without turns has no edits and cost 0.  Null
    conversation ids are one conversation.

    Since a digest can only be taken in order, one task goes through a
    conversation's turns, but holds only one block of them at a time.
    """
    lost = F.lit(False) if lost is None else F.coalesce(lost, F.lit(False))
    filled = [F.when(~lost, F.coalesce(c, F.lit(" "))).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)
    # where a turn's words were said first; only those of repeated turns are joined back
    said = rows.where("role IS NOT NULL").select("conv_id", "turn", F.xxhash64("role", "text").alias("said"))
    first = said.groupBy("conv_id", "said").agg(
        F.count("*").alias("times"), F.min("turn").alias("first"), F.count_if(F.col("turn").isNull()).alias("unnumbered")
    )
    first = first.where("times > 1").select(F.col("conv_id").alias("_conv_id"), F.col("said").alias("_said"), "first", "unnumbered")
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.xxhash64("role", "text") == F.col("_said"))
    later = F.col("turn").isNotNull() & ((F.col("unnumbered") > 0) | (F.col("turn") > F.col("first")))
    marked = rows.join(first, same, "left").select("conv_id", "turn", "role", "text", F.coalesce(later, F.lit(False)).alias("seen"))
    return _in_order(marked).mapInArrow(_repair, _RESULT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), turn, role and text.

    ``turns`` is read as by :func:`repair_conversations`.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    # a conversation's audit has no role and so comes before its turns
    audits = repair_conversations(turns).select("conv_id", "audit")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, place, last = iter(""), 0, ""
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = []
                for conv_id, turn, role, text, audit in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True):
                    if role is None:
                        edits, place, last = iter(audit), 0, ""
                        continue
                    for new_role, _ in repaired_roles([(role, text)], next(edits), last):
                        out.append({"conv_id": conv_id, "place": place, "turn": turn, "role": new_role, "text": text})
                        place, last = place + 1, new_role[0]
                yield pa.RecordBatch.from_pylist(out, _TURNS)

    both = rows.unionByName(audits, allowMissingColumns=True)
    return _in_order(both).mapInArrow(apply, "conv_id long, place long, turn long, role string, text string")
