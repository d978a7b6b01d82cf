"""Tokenizing by remembered stretches of text.

Many tokenizers give a stretch, such as a word, the same ids wherever it stands.
Each distinct stretch is then encoded once in a Python worker and found again by
its 64-bit hash; whole texts are put together with numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quadro.llm.common import RunHasher, utf8_bytes

#: Stretches that a worker remembers at most; then it starts anew.
REMEMBERED = 1_000_000


def gathered(pool: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The parts of ``pool`` that begin ``at`` and have ``size`` entries, one after another."""
    before = np.cumsum(size) - size
    return pool[np.repeat(at - before, size) + np.arange(size.sum())]


class RememberedTokens:
    """Encodes texts by stretches; subclasses say what a stretch is and encode new ones."""

    def __init__(self) -> None:
        self._hasher = RunHasher()
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)  # sorted hashes, and where their ids lie
        self._at, self._size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, "<u4")

    def prepared(self, texts: pa.Array) -> pa.Array:
        """``texts`` as they are to be cut into stretches."""
        return texts

    def stretches(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which bytes belong to stretches, and at which a new one begins in any case."""
        raise NotImplementedError

    def encode_new(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``stretches``, in order, and how many each has.

        What lies between a stretch and the next one is still at its end.
        """
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` and each text's bounds among them; none for a null text."""
        raw, bounds = utf8_bytes(self.prepared(texts))
        starts, hashes = self._hasher.runs(raw, bounds, *self.stretches(raw))
        distinct, example, word = np.unique(hashes[:, 0], return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED:
            self._forget()
        new = ~np.isin(distinct, self._known, assume_unique=True)
        if new.any():
            at = starts[example[new]]
            ends = np.minimum(np.append(starts[1:], len(raw))[example[new]], bounds[np.searchsorted(bounds, at, "right")])
            text = raw.tobytes()
            self._learn(distinct[new], [text[a:b].decode() for a, b in zip(at, ends, strict=True)])
        place = np.searchsorted(self._known, distinct)
        size, at = self._size[place][word], self._at[place][word]
        cuts = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(starts, bounds)]
        return gathered(self._ids, at, size), cuts

    def _learn(self, hashes: np.ndarray, stretches: list[str]) -> None:
        ids, size = self.encode_new(stretches)
        at = len(self._ids) + np.cumsum(size) - size
        self._ids = np.concatenate([self._ids, ids])
        known = np.concatenate([self._known, hashes])
        order = np.argsort(known, kind="stable")
        self._known = known[order]
        self._at, self._size = np.concatenate([self._at, at])[order], np.concatenate([self._size, size])[order]


_TABLES: dict[tuple, RememberedTokens] = {}


def remembered(kind: type[RememberedTokens], path: str) -> RememberedTokens:
    """The table of this Python worker for a tokenizer file; later tasks in it go on using it."""
    if (kind, path) not in _TABLES:
        _TABLES[kind, path] = kind(path)
    return _TABLES[kind, path]
