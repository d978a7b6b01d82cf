"""Packing tokenised documents into training windows by the sum-of-squares rule.

Each document's whole windows are cut off first.  The rest is placed online: of
all open windows, grouped by how full they are, it goes into the fill level (or
an empty window) after which the sum of squared counts of partly filled windows
is smallest.  The rule keeps windows of many levels open, so that later rests
find one they fill exactly.  What is open when a partition of the table ends is
topped up by cutting the emptiest windows' pieces into the fullest ones' gaps;
the last window is cut at powers of two, whose lengths need no padding.

Every partition packs its own documents: no token is shuffled, memory is
bounded by the open windows, and a task that is run again packs alike.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quadro.llm.common import text_steps
from quadro.llm.tokens import RememberedTokens, gathered, remembered

#: Tokens of a window.
WINDOW = 2048
#: Id that ends each document.
END_ID = 1

_WIDTH = 4  # bytes of a token id
_SPACE = np.isin(np.arange(256), [10, 32])
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_SIGN = (np.arange(256) < 128) & ~_LETTER & ~_SPACE


class WordTokens(RememberedTokens):
    """Token ids for a tokenizer that drops white space and never joins words.

    Such a tokenizer gives a stretch between white space the same ids wherever it
    stands, and one of ASCII letters ends at the next ASCII sign.  Only added tokens,
    such as an end-of-text mark, go across; texts that have one are encoded whole.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = "|".join(added) or r"[^\s\S]"
        ends = [k for token, k in self._tokenizer.get_vocab().items() if token.endswith("</w>")]
        self._ends = np.isin(np.arange(self._tokenizer.get_vocab_size()), ends)

    def prepared(self, texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    def stretches(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        after = np.zeros(len(raw), bool)
        after[1:] = _LETTER[raw[:-1]] & _SIGN[raw[1:]]
        return ~_SPACE[raw], after

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        whole = pc.fill_null(pc.match_substring_regex(texts, self._added, ignore_case=True), False)
        at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if not len(at):
            return super().encode(texts)
        ids, cuts = super().encode(pc.if_else(whole, pa.scalar("", texts.type), texts))
        found, size = self._apart(texts.take(pa.array(at)).to_pylist())
        sizes = np.diff(cuts)
        sizes[at] = size
        return np.insert(ids, np.repeat(cuts[at], size), found), np.concatenate([[0], np.cumsum(sizes)])

    def encode_new(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [s.strip(" \n") for s in stretches]
        plain = np.array([w.isalpha() for w in words], bool)
        letters = [w for w, p in zip(words, plain, strict=True) if p]
        found = [self._together(letters[at : at + 200]) for at in range(0, len(letters), 200)]
        found.append(self._apart([w for w, p in zip(words, plain, strict=True) if not p]))
        ids, size = (np.concatenate(x) for x in zip(*found, strict=True))
        place = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        at = np.empty_like(size)
        at[place] = np.cumsum(size) - size
        size[place] = size.copy()
        return gathered(ids, at, size), size

    def _apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` and how many each has."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([k for ids in found for k in ids], "<u4"), np.array([len(ids) for ids in found], np.int64)

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_apart``, for letter-only words in one call, told apart by the tokens that end a word."""
        ids = np.array(self._tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        cuts = np.flatnonzero(self._ends[ids]) + 1
        return (ids, np.diff(cuts, prepend=0)) if len(cuts) == len(words) else self._apart(words)


Piece = tuple[int, int, bytes, int]  # document, first token, ids, the document's tokens


def cut(piece: Piece, tokens: int) -> tuple[Piece, Piece]:
    doc, start, ids, whole = piece
    return (doc, start, ids[: tokens * _WIDTH], whole), (doc, start + tokens, ids[tokens * _WIDTH :], whole)


def tokens_of(pieces: list[Piece]) -> int:
    return sum(len(p[2]) for p in pieces) // _WIDTH


class SumOfSquares:
    """Open windows by fill level; ``levels`` counts them."""

    def __init__(self, window: int = WINDOW) -> None:
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self._open: dict[int, list[list[Piece]]] = {}

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece shorter than a window into its best level; the window if that fills it."""
        size, last = len(piece[2]) // _WIDTH, self.window
        # growth of the sum of squares for levels 0 (a new window) to last - size
        growth = 2 * (self.levels[size:] - self.levels[: last + 1 - size]) + 2
        growth[-1] -= 1  # a full window is no longer counted
        growth[self.levels[: last + 1 - size] == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * self.levels[size] + 1
        level = int(growth.argmin())
        pieces = []
        if level:
            self.levels[level] -= 1
            pieces = self._open[level].pop()
        pieces.append(piece)
        if level + size == last:
            return pieces
        self.levels[level + size] += 1
        self._open.setdefault(level + size, []).append(pieces)
        return None

    def rest(self) -> Iterator[list[Piece]]:
        """Close all open windows, topping up the fullest with pieces of the emptiest."""
        windows = [w for level in sorted(self._open, reverse=True) for w in self._open[level]]
        self._open, low, spare = {}, len(windows), []
        for k, pieces in enumerate(windows):
            if k >= low:
                break
            gap = self.window - tokens_of(pieces)
            while gap:
                if not spare:
                    low -= 1
                    if low <= k:
                        break
                    spare = windows[low]
                piece = spare.pop()
                if len(piece[2]) > gap * _WIDTH:
                    piece, left = cut(piece, gap)
                    spare.append(left)
                pieces.append(piece)
                gap -= len(piece[2]) // _WIDTH
            yield from [pieces] if not gap else powers_of_two(pieces)
        if spare:
            yield from powers_of_two(spare)
        self.levels[:] = 0


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut the pieces of a partly filled window into sequences whose lengths are powers of two."""
    pieces = pieces[::-1]
    left = tokens_of(pieces)
    while left:
        room, taken = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            piece = pieces.pop()
            if len(piece[2]) > room * _WIDTH:
                piece, after = cut(piece, room)
                pieces.append(after)
            taken.append(piece)
            room -= len(piece[2]) // _WIDTH
        yield taken


PIECES = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
)


def pack_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per piece of each document in ``documents`` (doc_id, text).

    Columns: doc_id, start (the document's tokens before the piece), length,
    ids_crc32, doc_tokens, sequence_id and offset in the sequence.  A null or
    empty text is a document of the end id alone; repeated rows are packed each.
    The tokenizer file must be readable on every executor.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = remembered(WordTokens, tokenizer_path), SumOfSquares()
        number = TaskContext.get().partitionId() << 40
        out: list[tuple[int, ...]] = []

        def close(pieces: list[Piece]) -> None:
            nonlocal number
            at = 0
            for doc, start, ids, whole in pieces:
                out.append((doc, start, len(ids) // _WIDTH, zlib.crc32(ids), whole, number, at))
                at += len(ids) // _WIDTH
            number += 1

        def rows() -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)] or [pa.array([], pa.int64())] * len(PIECES)
            out.clear()
            return pa.RecordBatch.from_arrays(columns, schema=PIECES)

        for batch in batches:
            for step in text_steps(batch):
                encoded, cuts = tokens.encode(step.column("text"))
                for doc, first, last in zip(step.column("doc_id").to_pylist(), cuts, cuts[1:], strict=False):
                    ids = encoded[first:last].tobytes() + END_ID.to_bytes(_WIDTH, "little")
                    whole, start = len(ids) // _WIDTH, 0
                    while whole - start >= WINDOW:
                        close([(doc, start, ids[start * _WIDTH : (start + WINDOW) * _WIDTH], whole)])
                        start += WINDOW
                    if start < whole and (full := packer.place((doc, start, ids[start * _WIDTH :], whole))):
                        close(full)
                yield rows()
        for pieces in packer.rest():
            close(pieces)
        yield rows()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, ", ".join(f"{n} long" for n in PIECES.names))
