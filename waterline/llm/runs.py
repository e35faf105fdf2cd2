"""Periodic runs: stretches of a text in which the same words come again and again.

A run with period q repeats a stretch of q words at least MIN_TIMES times, over
at least MIN_WORDS words.  Blocks of 8, 16, 32, ... words are looked for again
in the words that follow them.  A block stands where the squared differences
between its words and the following ones add up to zero; a convolution over the
integers modulo a prime gives these sums for all distances at once.  Each
distance found is then extended both ways for as long as words that far apart
are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waterline.llm.storage import unused
from waterline.llm.text import Spans, Words, mix, pieces, split_words

MIN_WORDS = 24
MIN_TIMES = 3
# Any run of MIN_WORDS words holds a whole block of this size that comes again inside the run.
SMALLEST_BLOCK = 8
# 15 * 2**27 + 1, which has roots of unity for blocks of up to 2**26 words; 31 is a primitive root.
PRIME = np.uint64(2013265921)
ROOT = 31
# Blocks are compared in groups of about this many words.
COMPARED_WORDS = 1 << 18


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """Powers 0 to size / 2 - 1 of a primitive root of unity of order ``size``."""
    p = int(PRIME)
    step = pow(ROOT, (p - 1) // size, p)
    step = pow(step, -1, p) if inverse else step
    out = np.ones(1, np.uint64)
    while len(out) < size // 2:
        out = np.concatenate([out, out * np.uint64(pow(step, len(out), p)) % PRIME])
    return out


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; the length is a power of two.

    The inverse is not divided by the length.
    """
    count, size = rows.shape
    out = rows.reshape(count, size, 1)
    while out.shape[1] > 1:
        half = out.shape[1] // 2
        a, b = out[:, :half], out[:, half:]
        turned = (a + PRIME - b) % PRIME * _roots(out.shape[1], inverse)[None, :, None] % PRIME
        out = np.concatenate([(a + b) % PRIME, turned], axis=2).reshape(count, half, -1)
    return out.reshape(count, size)


def block_distances(values: np.ndarray, start: np.ndarray, size: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` values come again, ``nearest`` to ``nearest + size`` places on.

    Returns the number of the block and the distance.  ``values`` are below
    PRIME; sums that are zero only modulo PRIME are returned as well.
    """
    block = values[start[:, None] + np.arange(size)]
    window = values[start[:, None] + nearest + np.arange(2 * size)]
    squares = np.zeros((len(start), 2 * size + 1), np.uint64)
    np.cumsum(window * window % PRIME, axis=1, out=squares[:, 1:])
    both = (block * block % PRIME).sum(axis=1)[:, None] + squares[:, size:] - squares[:, : size + 1]
    padded = np.zeros_like(window)
    padded[:, 0] = block[:, 0]
    padded[:, size + 1 :] = block[:, :0:-1]
    products = transform(transform(padded) * transform(window) % PRIME, inverse=True)[:, : size + 1]
    scale = np.uint64(2 * pow(2 * size, -1, int(PRIME)) % int(PRIME))
    number, distance = np.nonzero(both % PRIME == products * scale % PRIME)
    return number, distance + nearest


def _common(spans: Spans, a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """How many words are equal from places ``a`` and ``b`` on, or before them; at most ``room``."""
    low, high = np.zeros_like(a), room.copy()
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        x, y = (a - middle, b - middle) if back else (a, b)
        same = spans.hash(x, x + middle) == spans.hash(y, y + middle)
        low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
    return low


def find_runs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """All runs in texts given by their words' hashes, text after text: rows of (start, end, period).

    ``owner`` numbers the text of each word; a run never leaves its text.
    Sorted by start, then period.
    """
    none = np.zeros((0, 3), np.int64)
    n = len(words)
    if n < MIN_WORDS:
        return none
    own = mix(words + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    again = np.full(n, n, np.int64)  # how far on each word comes again
    equal = own[order[1:]] == own[order[:-1]]
    again[order[:-1][equal]] = np.diff(order)[equal]
    spans = Spans(own)
    found = [none]
    size = SMALLEST_BLOCK
    longest = int(np.bincount(owner).max())
    # The numbers at the end only fill up the last windows.
    values = np.concatenate([own % PRIME, np.arange(2 * max(SMALLEST_BLOCK, longest // MIN_TIMES), dtype=np.uint64)])
    while size * MIN_TIMES <= longest or size == SMALLEST_BLOCK:
        start = np.arange(0, n - size + 1, size)
        # Only a block whose every word comes again soon enough can come again as a whole.
        start = start[again[: len(start) * size].reshape(-1, size).max(axis=1) < 2 * size]
        for nearest in (0, size) if size == SMALLEST_BLOCK else (size,):
            for i in range(0, len(start), max(1, COMPARED_WORDS // size)):
                part = start[i : i + max(1, COMPARED_WORDS // size)]
                number, period = block_distances(values, part, size, nearest)
                at = part[number]
                fits = (period > 0) & (at + period + size <= n)
                at, period = at[fits], period[fits]
                right = _common(spans, at, at + period, n - at - period, back=False)
                left = _common(spans, at, at + period, at, back=True)
                begin, end = at - left, at + period + right
                long = (end - begin >= np.maximum(MIN_WORDS, MIN_TIMES * period)) & (right > 0)
                if long.any():
                    found.append(np.unique(np.stack([begin, end, period], axis=1)[long], axis=0))
        size *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also has the multiples of its period.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept(runs: np.ndarray, n: int) -> np.ndarray:
    """The words that no run repeats: all but those after a run's first period."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 1], -1)
    return np.cumsum(edge[:-1]) == 0


def _joined(words: Words, first: int, kept: np.ndarray) -> bytes:
    at = np.flatnonzero(kept) + first
    text = words.data
    return b" ".join([text[a:b].tobytes() for a, b in zip(words.start[at].tolist(), words.end[at].tolist())])


RUN = "start: bigint, end: bigint, period: bigint"


def collapse_runs(docs: DataFrame, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with all periodic runs of each text and the text without their repetitions.

    ``runs`` lists (start, end, period) in words from 0, ``end`` not included, by
    start and then period.  ``collapsed`` holds the words outside the repetitions, joined by
    one space; it is empty for a null text or one without words.  A column of that
    name in ``docs`` stays, and the new one gets a longer name.
    """
    runs, collapsed = unused(docs, runs), unused(docs, collapsed)
    names = [*docs.columns, runs, collapsed]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = split_words(batch.column("text"))
            found = find_runs(words.hash, words.owner())
            at = np.searchsorted(found[:, 0], words.first)
            own = found.copy()
            own[:, :2] -= np.repeat(words.first[:-1], np.diff(at))[:, None]
            kept = _kept(found, len(words.hash))
            texts = [_joined(words, a, kept[a:b]).decode() for a, b in zip(words.first, words.first[1:])]
            fields = [pa.field(name, pa.int64()) for name in ("start", "end", "period")]
            lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.StructArray.from_arrays([pa.array(c) for c in own.T], fields=fields))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(texts, pa.string())], names)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(run, f"{schema}, `{runs}` array<struct<{RUN}>>, `{collapsed}` string")
