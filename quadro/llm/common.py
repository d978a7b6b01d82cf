"""Helpers shared by the operators: written intermediate tables and Arrow text views."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quadro.session import new_work_dir

#: Text bytes that one numpy step takes at a time, so that a task's memory does
#: not depend on the rows of an Arrow batch.  A longer text is a step of its own.
STEP_BYTES = 2_000_000


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into the cluster's shared folder and read it back.

    This cuts the lineage: what follows reads files that outlive any executor.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_steps(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` holding about ``STEP_BYTES`` of text each, in row order."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    step = np.cumsum(sizes.astype(np.int64)) // STEP_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` in one array, and each text's bounds in it.

    A null text counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (rows) between neighbouring ``bounds``; 0 for empty segments."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    full = bounds[1:] > bounds[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, bounds[:-1][full])
    return out


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


class RunHasher:
    """64-bit hashes of runs of bytes in many texts, without a Python loop over them.

    Each run's bytes, plus one so that NUL counts, are read as digits of a number in an odd base; dividing by
    the base's power at its start makes the value independent of where it stands.
    """

    def __init__(self) -> None:
        self._grow(STEP_BYTES)

    def _grow(self, n: int) -> None:
        self._up, self._down = _powers(_BASE, n), _powers(_INVERSE, n)

    def runs(
        self, raw: np.ndarray, bounds: np.ndarray, inside: np.ndarray, first: np.ndarray, stem: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of bytes that are ``inside``.

        A run also begins at each byte marked in ``first`` and at each text.
        With ``stem`` a second column hashes each run's first ``stem`` bytes.
        """
        if len(raw) > len(self._up):
            self._grow(len(raw))
        first = first & inside
        first[bounds[:-1][bounds[:-1] < len(raw)]] = True
        first[1:] |= ~inside[:-1]
        first &= inside
        starts = np.flatnonzero(first)
        if not len(starts):
            return starts, np.zeros((0, 1 + (stem > 0)), np.uint64)
        digits = np.where(inside, raw + np.uint64(1), np.uint64(0)) * self._up[: len(raw)]
        sums = [np.add.reduceat(digits, starts)]
        if stem:
            short, going = digits[starts], np.ones(len(starts), bool)
            for j in range(1, stem):
                at = np.minimum(starts + j, len(raw) - 1)
                going &= (starts + j < len(raw)) & inside[at] & ~first[at]
                short = short + np.where(going, digits[at], 0)
            sums.append(short + _BASE * self._up[starts])
        return starts, mixed(np.stack(sums, 1) * self._down[starts][:, None])

    def words(self, texts: pa.Array, stem: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all lower-cased words in order, and each text's bounds among them.

        A word is a run of ASCII letters and digits and of any other characters
        beyond ASCII.
        """
        raw, bounds = utf8_bytes(pc.utf8_lower(texts))
        starts, hashes = self.runs(raw, bounds, _WORD_BYTE[raw], np.zeros(len(raw), bool), stem)
        return hashes, np.searchsorted(starts, bounds)
