"""Alignment of the tokens that two tokenizers give for the same texts.

Both tokenizers' tokens end somewhere in the text's bytes.  Where a token of each
ends is a shared cut.  An interval is split by divide and conquer: the end nearest
its middle that both have, found by bisection, cuts it in two; an interval without
one is a group, whose tokens belong together.

Neither tokenizer joins a word to the space after it, so a stretch of text from one
space to the next has the same tokens and groups everywhere.  A worker aligns each
distinct stretch once.

How often two tokens are linked is counted over all documents.  The counts return
to the documents in slices of a fixed size, one at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quadro.llm.common import segment_sums, text_steps, written
from quadro.llm.tokens import RememberedTokens, gathered

#: Id pairs whose counts are sent to the executors at a time: 17 bytes each.
SLICE = 2_000_000
#: Characters of new stretches that are tokenized at a time, and ids or stretches whose digits are hashed at a time.
JOINED, HASHED = 200_000, 50_000
#: An id pair is one number: the first tokenizer's id times this, plus the second's.
_WIDE = 1 << 31
#: Bytes that may end white space beyond ASCII begin with these.
_MAYBE_BLANK = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Which of the ascending ends ``a_ends`` are also in ``b_ends``, by divide and conquer.

    All open intervals take their next step at once.
    """
    shared = np.zeros(len(a_ends), bool)
    low, high, step = np.array([0]), np.array([len(a_ends)]), np.array([0])
    while True:
        some = (step < high - low) & (len(b_ends) > 0)
        low, high, step = low[some], high[some], step[some]
        if not len(low):
            return shared
        # outwards from the middle: middle, middle - 1, middle + 1, ...
        k = (low + high) // 2 + np.where(step % 2, -1, 1) * ((step + 1) // 2)
        at = np.minimum(np.searchsorted(b_ends, a_ends[k]), len(b_ends) - 1)
        hit = b_ends[at] == a_ends[k]
        shared[k[hit]] = True
        low, high = (np.concatenate(x) for x in ((low[~hit], low[hit], k[hit] + 1), (high[~hit], k[hit], high[hit])))
        step = np.concatenate([step[~hit] + 1, np.zeros(2 * hit.sum(), np.int64)])


def merged(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """All ends of both sequences in order, each once."""
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    return ends[np.append(True, ends[1:] != ends[:-1])[: len(ends)]]


def links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens of both sequences whose byte ranges overlap; each overlap ends where one of them does."""
    ends = merged(a_ends, b_ends)
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class _Spelled:
    """The bytes of all tokens of a vocabulary."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.at = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def text(self, ids: np.ndarray) -> bytes:
        return gathered(self.bytes, self.at[ids], self.size[ids]).tobytes()


class AlignedStretches(RememberedTokens):
    """Tokens, groups and links of every stretch met so far; a text is a sequence of their numbers."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        self._a = Tokenizer.from_file(byte_level)
        self._a.encode_special_tokens = True
        letters = byte_letters()
        size = self._a.get_vocab_size()
        self._a_spelled = _Spelled([bytes(letters.get(c, 0) for c in self._a.id_to_token(k)) for k in range(size)])
        self._b = model = SentencePieceProcessor(model_file=pieces)
        spelled = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        self._b_spelled = _Spelled(
            [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(spelled)]
        )
        #: Each id in digits, and what stands after it: the next id, the other tokenizer's ids, the next group, or nothing.
        most = max(size, len(spelled))
        self.digits = _Spelled([b"%d%s" % (k, mark) for k in range(most) for mark in (b",", b"|", b";", b"")])
        super().__init__()

    def _forget(self) -> None:
        super()._forget()
        #: Of each stretch: whether the bytes agree, and the numbers of tokens of each kind, groups and links.
        self.whole, self.counts = np.zeros(0, bool), np.zeros((0, 4), np.int32)
        #: The ids of its groups as places in ``digits``, and its linked pairs.
        self.items, self.pairs = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.item_at, self.pair_at = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def prepared(self, texts: pa.Array) -> pa.Array:
        """A space goes before each text that is not empty."""
        texts = pc.fill_null(texts, "")
        return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise("", texts, " "))

    def stretches(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A stretch begins at a space after a character that is certainly not white space."""
        first = raw == 32
        first[1:] &= raw[:-1] > 32
        for back in (2, 3):  # the first byte of a character of two or three bytes
            first[back:] &= ~(_MAYBE_BLANK[raw[:-back]] & (raw[back - 1 : -1] >= 0x80))
        return np.ones(len(raw), bool), first

    def encode_new(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        number = len(self.whole) + np.arange(len(stretches))
        # side by side, stretches have the tokens they have alone; one that ends a text with white space may not
        alone = [s[-1].isspace() for s in stretches]
        joined = np.flatnonzero(~np.array(alone))
        step = np.cumsum([len(stretches[k]) for k in joined]) // JOINED
        parts = np.split(joined, np.flatnonzero(np.diff(step)) + 1) if len(joined) else []
        parts += [np.array([k]) for k in np.flatnonzero(alone)]
        found = [x for part in parts for x in self._aligned([stretches[k] for k in part])]
        order = np.argsort(np.concatenate(parts), kind="stable")
        counts, items, pairs = (np.concatenate([x[k] for x in found]) for k in range(3))
        sizes = counts[:, 0] + counts[:, 1], counts[:, 3]
        for name, pool, size in (("item", items, sizes[0]), ("pair", pairs, sizes[1])):
            held = getattr(self, f"{name}s")
            at = len(held) + np.cumsum(size, dtype=np.int64) - size
            setattr(self, f"{name}s", np.concatenate([held, pool]))
            setattr(self, f"{name}_at", np.concatenate([getattr(self, f"{name}_at"), at[order]]))
        self.counts = np.concatenate([self.counts, counts[order].astype(np.int32)])
        self.whole = np.concatenate([self.whole, counts[order, 0] > 0])
        return number.astype("<u4"), np.ones(len(number), np.int64)

    def digests(self, numbers: np.ndarray, bounds: np.ndarray) -> list[str]:
        """SHA-256 of the groups of each text, a sequence of stretches; '' for one without any."""
        found = []
        for start, end in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
            digest = hashlib.sha256()
            for at in range(start, end, HASHED):
                part = numbers[at : min(at + HASHED, end)]
                items = gathered(self.items, self.item_at[part], self.counts[part, :2].sum(1, dtype=np.int64))
                if at + HASHED >= end:
                    items[-1] += 1  # nothing stands after the last id
                for k in range(0, len(items), HASHED):
                    digest.update(self.digits.text(items[k : k + HASHED]))
            found.append(digest.hexdigest() if end > start else "")
        return found

    def _aligned(self, stretches: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Counts, items and pairs of neighbouring ``stretches``; none for one whose bytes a tokenizer changes."""
        text = "".join(stretches)
        raw = text.encode()
        a = np.array(self._a.encode(text, add_special_tokens=False).ids, np.int64)
        if text.strip(" "):  # the library adds the space that the text begins with
            b = np.array(self._b.encode(text[1:]), np.int64)
        else:
            b = np.array(self._b.encode("a" + text)[len(self._b.encode("a")) :], np.int64)
        same = self._a_spelled.text(a) == raw == self._b_spelled.text(b)
        a_ends, b_ends = np.cumsum(self._a_spelled.size[a]), np.cumsum(self._b_spelled.size[b])
        ends = np.cumsum([len(s) if s.isascii() else len(s.encode()) for s in stretches])
        if not same or not (np.isin(ends, a_ends) & np.isin(ends, b_ends)).all():
            if len(stretches) == 1:
                return [(np.zeros((1, 4), np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64))]
            half = len(stretches) // 2
            return self._aligned(stretches[:half]) + self._aligned(stretches[half:])
        cut = shared_cuts(a_ends, b_ends)
        cuts = a_ends[cut]
        last = np.isin(b_ends, cuts)
        # a group has the first tokenizer's ids and then the second's
        a_place = np.arange(len(a)) + np.searchsorted(b_ends, np.append(0, cuts)[np.searchsorted(cuts, a_ends)], "right")
        b_place = np.arange(len(b)) + np.searchsorted(a_ends, cuts[np.searchsorted(cuts, b_ends)], "right")
        items = np.zeros(len(a) + len(b), np.int32)
        items[a_place], items[b_place] = 4 * a + cut, 4 * b + 2 * last
        a_link, b_link = links(a_ends, b_ends)
        every = (a_ends, b_ends, cuts, merged(a_ends, b_ends))
        counts = np.stack([np.diff(np.searchsorted(x, ends, "right"), prepend=0) for x in every], 1)
        return [(counts, items, a[a_link] * _WIDE + b[b_link])]


_WORKER: dict[tuple[str, str], AlignedStretches] = {}
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def align_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per row of ``documents`` (doc_id, text) how its tokens by two vocabulary files align.

    ``byte_level`` is a byte-level BPE file, which gets a space before the text;
    ``pieces`` is a SentencePiece model, which adds one.  Columns: doc_id, n_a, n_b
    (tokens), n_groups, n_links (tokens of both that overlap), groups_sha256 (of
    the groups' ids, ``a1,a2|b1;a3|b2``), pairs (the distinct linked id pairs) and
    times (how often each is linked).  A null or empty text, and one that either
    tokenizer does not give back byte by byte, has no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (byte_level, pieces) not in _WORKER:
            _WORKER[byte_level, pieces] = AlignedStretches(byte_level, pieces)
        known = _WORKER[byte_level, pieces]
        for batch in batches:
            for step in text_steps(batch):
                numbers, bounds = known.encode(step.column("text"))
                numbers = numbers.astype(np.int64)
                broken = np.concatenate([[0], np.cumsum(~known.whole[numbers])])
                good = np.diff(broken[bounds]) == 0
                numbers = numbers[np.repeat(good, np.diff(bounds))]
                size = np.where(good, np.diff(bounds), 0)
                bounds = np.concatenate([[0], np.cumsum(size)])
                counts = known.counts[numbers].astype(np.int64)
                digests = known.digests(numbers, bounds)
                linked = gathered(known.pairs, known.pair_at[numbers], counts[:, 3])
                sums = [segment_sums(counts[:, k], bounds) for k in range(4)]
                document = np.repeat(np.arange(len(size)), sums[3])
                order = np.lexsort((linked, document))
                linked, document = linked[order], document[order]
                new = np.flatnonzero(np.append(True, (linked[1:] != linked[:-1]) | (document[1:] != document[:-1]))[: len(linked)])
                times = np.diff(np.append(new, len(linked))).astype(np.int32)
                cuts = pa.array(np.searchsorted(document[new], np.arange(len(size) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (linked[new], times)]
                columns = [step.column("doc_id"), *map(pa.array, sums), pa.array(digests, pa.string()), *lists]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _ALIGNED.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Per linked id pair: a (the first tokenizer's id), pair, documents, and whether none of that id's pairs has more."""
    found = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    found = found.withColumn("a", F.expr(f"pair div {_WIDE}"))
    most = F.max("documents").over(Window.partitionBy("a"))
    return found.select("a", "pair", "documents", (F.col("documents") == most).alias("best"))


def score_links(aligned: DataFrame, slice_pairs: int = SLICE) -> DataFrame:
    """``aligned``, as :func:`align_tokens` returns it, with n_best and count_sum instead of its pairs.

    ``count_sum`` adds up, over a document's links, how many documents hold the
    same id pair linked; ``n_best`` counts the links whose pair is the commonest
    of its first id.
    """
    spark = aligned.sparkSession
    aligned = written(aligned, "aligned")
    pairs = written(count_pairs(aligned), "pair-counts")
    # slices of whole ids; an id has no more pairs than the other vocabulary has ids
    cuts, held = [0], 0
    for a, n in pairs.groupBy("a").count().orderBy("a").collect():
        if held and held + n > slice_pairs:
            cuts, held = [*cuts, a], 0
        held += n
    scored = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k, low in enumerate(cuts):
        part = pairs.where(F.col("a") >= low)
        part = (part.where(F.col("a") < cuts[k + 1]) if k + 1 < len(cuts) else part).select("pair", "documents", "best").toArrow()
        part = part.sort_by("pair")
        table = spark.sparkContext.broadcast([part.column(c).to_numpy() for c in ("pair", "documents", "best")])

        def add(batches: Iterator[pa.RecordBatch], table=table) -> Iterator[pa.RecordBatch]:
            known, documents, best = table.value
            for whole in batches:
                for at in range(0, whole.num_rows, 1000):
                    batch = whole.slice(at, 1000)
                    lists, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
                    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64)])
                    linked = lists.flatten().to_numpy()
                    place = np.minimum(np.searchsorted(known, linked), max(len(known) - 1, 0))
                    hit = known[place] == linked if len(known) else np.zeros(len(linked), bool)
                    more = [np.where(hit, times * x[place], 0) if len(known) else times for x in (best, documents)]
                    for name, values in zip(("n_best", "count_sum"), more, strict=True):
                        old = batch.column(name).to_numpy()
                        batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(old + segment_sums(values, bounds)))
                    yield batch

        scored = scored.mapInArrow(add, scored.schema)
        if k + 1 < len(cuts):
            scored = written(scored, "scored")
    return scored.drop("pairs", "times")
