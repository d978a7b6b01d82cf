"""Encoding and decoding with a SentencePiece BPE model by suffix-array matching.

The new words of a batch are written into one text and all its suffixes are
sorted.  Binary search finds for every piece of the vocabulary the range of
suffixes that begin with it: each is an edge from the piece's start to its end.
The edges are sorted by position and then relaxed: starting from single
characters, the best-ranked edge over two neighbours joins them, until no edge
does.  That is the order in which BPE merges, so the ids equal the library's.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quadro.llm.common import text_steps
from quadro.llm.tokens import RememberedTokens, gathered, remembered

_BLANK = "▁"  # stands for a space in pieces
#: Characters of new words indexed at a time, and of a word that is relaxed on its own.
INDEXED, LONG = 200_000, 64
_NONE = np.iinfo(np.int32).max


class Pieces(RememberedTokens):
    """The vocabulary of a BPE model with byte fallback, as a table of piece strings."""

    def __init__(self, path: str) -> None:
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        odd = [model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k) for k in every]
        usable = [k for k in every if not odd[k]]
        order = sorted(usable, key=lambda k: -model.get_score(k))
        self._piece_of_rank = np.array(order, "<u4")
        words = [model.id_to_piece(k) for k in order]
        self._length = np.array([len(w) for w in words], np.int32)
        self._width = int(self._length.max())
        # characters are numbered from 1; 0 ends a word or is in no piece
        alphabet = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), "<u4"))
        self._alphabet = alphabet
        coded = self._coded("\0".join(words))
        table = np.zeros((len(words), self._width + 1), ">u2")
        ends = np.cumsum(self._length + 1)
        for j in range(self._width):
            has = self._length > j
            table[has, j] = coded[(ends - self._length - 1)[has] + j]
        self._low = self._keys(table.copy())
        table[np.arange(len(words)), self._length] = 0xFFFF
        self._high = self._keys(table)
        self._bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "<u4")
        # what each id stands for when decoding
        text = [b"" if model.is_control(k) else model.id_to_piece(k).replace(_BLANK, " ").encode() for k in every]
        for b, k in enumerate(self._bytes):
            text[k] = bytes([b])
        self._text = np.frombuffer(b"".join(text), np.uint8)
        self._text_size = np.array([len(t) for t in text], np.int64)

    def _coded(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        at = np.minimum(np.searchsorted(self._alphabet, points), len(self._alphabet) - 1)
        return np.where(self._alphabet[at] == points, at + 1, 0)

    @staticmethod
    def _keys(table: np.ndarray) -> np.ndarray:
        """Rows of character numbers as byte strings, which compare in the same order."""
        return np.ascontiguousarray(table).view(f"S{2 * table.shape[1]}")[:, 0]

    def prepared(self, texts: pa.Array) -> pa.Array:
        """The model puts a space before each text that is not empty, and reads its own sign for a space as one."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), _BLANK, " ")
        return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise("", texts, " "))

    def stretches(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """No piece goes on with a space after another character."""
        first = raw == 32
        first[1:] &= raw[:-1] != 32
        return np.ones(len(raw), bool), first

    def encode_new(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [s.replace(" ", _BLANK) for s in stretches]
        step = np.cumsum([len(w) for w in words]) // INDEXED
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(words)]
        found = [self._encode_words(words[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])

    def edges(self, text: str) -> np.ndarray:
        """For each position and length the rank of the piece that stands there, if any."""
        coded = np.append(self._coded(text), np.zeros(self._width)).astype(">u2")
        suffixes = self._keys(np.lib.stride_tricks.sliding_window_view(coded, self._width + 1))
        order = np.argsort(suffixes, kind="stable")
        ordered = suffixes[order]
        low, high = np.searchsorted(ordered, self._low), np.searchsorted(ordered, self._high)
        rank = np.repeat(np.arange(len(low)), high - low)
        start = order[gathered(np.arange(len(order)), low, high - low)]
        edges = np.full((len(text) + 1, self._width + 1), _NONE, np.int32)
        edges[start, self._length[rank]] = rank
        return edges

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = "\0".join(words) + "\0"
        edges = self.edges(text)
        size = np.array([len(w) for w in words], np.int64)
        first = np.cumsum(size + 1) - size - 1
        after = np.arange(1, len(text) + 1)  # the end of the piece that starts here
        for k in np.flatnonzero(size > LONG):
            relax_long(edges, after, int(first[k]), int(first[k] + size[k]))
        short = size <= LONG
        self._relax(edges, after, first[short], size[short])
        starts = np.ones(len(text), bool)
        starts[first + size] = False
        covered = np.zeros(len(text) + 1, np.int64)
        joined = np.flatnonzero(after != np.arange(1, len(text) + 1))
        joined = joined[after[joined] > 0]
        np.add.at(covered, joined + 1, 1)
        np.add.at(covered, after[joined], -1)
        starts &= np.cumsum(covered[:-1]) == 0
        at = np.flatnonzero(starts)
        rank = edges[at, after[at] - at]
        known = rank != _NONE
        ids = np.zeros(len(at), "<u4")
        ids[known] = self._piece_of_rank[rank[known]]
        count = np.ones(len(at), np.int64)
        # a character without a piece becomes its UTF-8 bytes
        spelled = [self._bytes[list(text[k].encode())] for k in at[~known]]
        count[~known] = [len(s) for s in spelled]
        out = np.repeat(ids, count)
        if spelled:
            out[np.repeat(~known, count)] = np.concatenate(spelled)
        total = np.concatenate([[0], np.cumsum(count)])
        return out, total[np.searchsorted(at, first + size)] - total[np.searchsorted(at, first)]

    @staticmethod
    def _relax(edges: np.ndarray, after: np.ndarray, first: np.ndarray, size: np.ndarray) -> None:
        """Join neighbours in all words at once, one best edge of each word a round."""
        at = gathered(np.arange(len(after)), first, size)
        word = np.repeat(np.arange(len(first)), size)
        while len(at) > 1:
            reach = after[np.minimum(after[at], len(after) - 1)]
            rank = np.full(len(at), _NONE, np.int32)
            two = np.flatnonzero((np.append(word[1:], -1) == word) & (reach - at < edges.shape[1]))
            rank[two] = edges[at[two], reach[two] - at[two]]
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(at))))
            hits = np.flatnonzero((rank == best) & (best != _NONE))
            if not len(hits):
                return
            hits = hits[np.append(True, word[hits[1:]] != word[hits[:-1]])]
            after[at[hits]] = reach[hits]
            kept = best != _NONE
            kept[hits + 1] = False
            at, word = at[kept], word[kept]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts that sequences of ids stand for; broken UTF-8 gives U+FFFD."""
        size = self._text_size[ids]
        text = gathered(self._text, (np.cumsum(self._text_size) - self._text_size)[ids], size).tobytes()
        cuts = np.concatenate([[0], np.cumsum(size)])[bounds].tolist()
        return [text[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(cuts, cuts[1:], strict=False)]


def relax_long(edges: np.ndarray, after: np.ndarray, first: int, end: int) -> None:
    """Join neighbours in one long word, with a heap of the edges that may come next."""
    width = edges.shape[1]
    before = {k + 1: k for k in range(first, end)}  # start of the piece that ends here

    def candidate(a: int) -> list[tuple[int, int, int]]:
        b = int(after[a])
        if b < end and (c := int(after[b])) - a < width and edges[a, c - a] != _NONE:
            return [(int(edges[a, c - a]), a, c)]
        return []

    heap = [x for a in range(first, end) for x in candidate(a)]
    heapq.heapify(heap)
    while heap:
        _, a, c = heapq.heappop(heap)
        b = int(after[a])
        # the pair may be gone: a joined to its left, or either side has grown
        if b <= 0 or b >= c or after[b] != c:
            continue
        after[a], after[b], before[c] = c, -1, a
        del before[b]
        for x in (a, before.get(a)):
            for found in candidate(x) if x is not None else ():
                heapq.heappush(heap, found)


def encode_texts(documents: DataFrame, model_path: str) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id and ids; a null or empty text has no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = remembered(Pieces, model_path)
        for batch in batches:
            for step in text_steps(batch):
                ids, bounds = pieces.encode(step.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([step.column("doc_id"), lists], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """Per row of ``encoded`` (doc_id, ids): doc_id, ids and the text they stand for; null ids give ''."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = remembered(Pieces, model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = part.column("ids")
                size = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
                bounds = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
                texts = pieces.decode(ids.flatten().to_numpy(), bounds)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
