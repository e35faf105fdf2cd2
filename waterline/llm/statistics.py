"""Counts that describe a text: its words, symbols, repeated lines and repeated phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from waterline.llm.text import BYTE_VALUES, INK, Spans, Words, split_words

SYMBOLS = b"#*$%&|<>"
PHRASE_WORDS = 5


def _table(members: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[np.frombuffer(members, np.uint8)] = True
    return out


IS_SYMBOL = _table(SYMBOLS)
# A code point has one byte that does not continue another.
STARTS_CODE_POINT = (np.arange(256) & 0xC0) != 0x80

# Byte classes whose shares describe how a text is written.
BYTE_CLASSES = {
    "upper": _table(bytes(range(65, 91))),
    "digit": _table(b"0123456789"),
    "symbol": IS_SYMBOL,
    "stress": _table(b"!?"),
    "pause": _table(b".,;:"),
    "bracket": _table(b"()[]{}=/\\_\"'@+-~^`"),
    "line": _table(b"\n"),
    "foreign": np.arange(256) >= 128,
}


def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    where = np.flatnonzero(flags)
    return np.diff(np.searchsorted(where, at))


def _seen(value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurred earlier, and whether it occurs more than once."""
    order = np.argsort(value, kind="stable")
    equal = value[order[1:]] == value[order[:-1]]
    earlier, repeated = np.zeros(len(value), bool), np.zeros(len(value), bool)
    earlier[order[1:][equal]] = True
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    return earlier, repeated


def _of_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The hashes made distinct between texts."""
    return hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def repeated_words(words: Words, size: int = PHRASE_WORDS) -> np.ndarray:
    """Words of each text inside a ``size``-word run that the text holds twice or more."""
    n, owner = len(words.hash), words.owner()
    if n < size:
        return np.zeros(len(words.counts), np.int64)
    start = np.flatnonzero(owner[: n - size + 1] == owner[size - 1 :])
    _, repeated = _seen(_of_text(Spans(words.hash).hash(start, start + size), owner[start]))
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, start[repeated], 1)
    np.add.at(edge, start[repeated] + size, -1)
    return per_text(np.cumsum(edge[:-1]) > 0, words.first)


def repeated_lines(words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    data, at = words.data, words.texts
    if not len(words.start):
        return np.zeros(len(words.counts), np.int64)
    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate([at[:-1], breaks + 1]))
    begin = begin[begin < len(data)]
    next_start = np.append(begin[1:], len(data))
    end = next_start - (data[next_start - 1] == 10)
    filled = np.searchsorted(words.start, next_start) > np.searchsorted(words.start, begin)
    begin, end = begin[filled], end[filled]
    owner = np.searchsorted(at, begin, side="right") - 1
    values = Spans(BYTE_VALUES[data]).hash(begin, end)
    earlier, _ = _seen(_of_text(values, owner))
    return np.bincount(owner[earlier], minlength=len(words.counts))


def counts(texts: pa.Array) -> tuple[Words, dict[str, np.ndarray]]:
    """The words of the texts, with word_chars, n_symbols, n_dup_lines and n_repeat_words of each."""
    words = split_words(texts)
    data, at = words.data, words.texts
    return words, {
        "n_words": words.counts.astype(np.int64),
        "word_chars": per_text(INK[data] & STARTS_CODE_POINT[data], at).astype(np.int64),
        "n_symbols": per_text(IS_SYMBOL[data], at).astype(np.int64),
        "n_dup_lines": repeated_lines(words).astype(np.int64),
        "n_repeat_words": repeated_words(words).astype(np.int64),
    }


FEATURES = ["words", "word_length", "distinct", "repeated", "dup_lines", "line_words", *BYTE_CLASSES]


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text: sizes on a log scale, the rest as shares; all zero without words."""
    words, found = counts(texts)
    n = np.maximum(found["n_words"], 1)
    size = np.maximum(np.diff(words.texts), 1)
    earlier, _ = _seen(_of_text(words.hash, words.owner()))
    lines = per_text(words.data == 10, words.texts) + 1
    columns = [
        np.log1p(found["n_words"]), found["word_chars"] / n, 1 - per_text(earlier, words.first) / n,
        found["n_repeat_words"] / n, found["n_dup_lines"] / lines, np.log1p(found["n_words"] / lines),
        *(per_text(table[words.data], words.texts) / size for table in BYTE_CLASSES.values()),
    ]
    return np.where(found["n_words"][:, None] > 0, np.stack(columns, axis=1), 0).astype(np.float32)
