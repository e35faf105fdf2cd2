"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than space and the ASCII controls 9 to 13.
Equal words get equal 64-bit hashes on every machine, so hashes can be
shuffled and compared in place of the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in pieces of about this many bytes, which keeps the
# working arrays inside the processor's cache and bounds a task's memory.
# A single longer text stays whole.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

INK = np.ones(256, dtype=bool)
INK[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that their order looks random."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
# The same with A to Z valued as a to z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


@lru_cache(maxsize=2)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        table = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            table.append(np.multiply.accumulate(steps))
    return table[0], table[1]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = CHUNK_BYTES * 2
    while size < n + 1:
        size *= 2
    return _power_table(size)


class Spans:
    """Hashes of any runs of a sequence of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray):
        self._up, self._down = _powers(len(values))
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self._up[: len(values)], out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


@dataclass
class Words:
    """The words of a run of texts; word i is ``data[start[i]:end[i]]``."""

    data: np.ndarray  # UTF-8 bytes of all texts, one after the other
    texts: np.ndarray  # where each text starts in data, and the end
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # number of each text's first word, and the word count
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts in them; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, fold_case: bool = False, inside: np.ndarray = INK) -> Words:
    """Find and hash the words; ``fold_case`` hashes A to Z like a to z, ``inside`` tells which bytes words are made of."""
    data, at = utf8(texts)
    ink = inside[data]
    begins, ends = ink.copy(), ink.copy()
    begins[1:] &= ~ink[:-1]
    ends[:-1] &= ~ink[1:]
    edges = at[(at > 0) & (at < len(data))]
    begins[edges] = ink[edges]
    ends[edges - 1] = ink[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    values = (FOLDED_VALUES if fold_case else BYTE_VALUES)[data]
    return Words(data, at, start, end, np.searchsorted(start, at), Spans(values).hash(start, end))


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about ``limit`` bytes; no row is cut."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
