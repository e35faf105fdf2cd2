"""Language identification by cross-parsing entropy.

For each language a suffix automaton of sample text knows every phrase that
occurs in it.  A text is parsed greedily into the longest phrases that each
automaton knows; the language that needs the fewest, weighed by what naming a
phrase of its sample costs, wins.  Letters that a sample lacks are spelled out at
a price, or the shortest sample would be the cheapest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm.text import pieces, utf8
from waterline.session import table_path

# Sample text per language: about so many documents, a passage of so many characters from anywhere in each, so many in all.
SAMPLE_DOCUMENTS = 200
SAMPLE_PART = 1_000
SAMPLE_CHARS = 30_000
# Texts are parsed in strips of so many symbols, all strips side by side.
STRIP = 256
UNKNOWN = "und"
# One in so many documents is left out of the sample, to measure accuracy on.
HOLD_OUT, HELD_REMAINDER = 4, 2

_BREAK = 0


def held_out() -> F.Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(HOLD_OUT)) == HELD_REMAINDER


def _folded(data: np.ndarray) -> np.ndarray:
    """Lower-case letters (ASCII and Latin-1) as they are, everything else in ASCII as a break."""
    fold = np.arange(256, dtype=np.uint8)
    fold[:128] = _BREAK
    fold[97:123] = np.arange(97, 123)
    fold[65:91] = np.arange(97, 123)
    out = fold[data]
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)
    out[1:][capital] += 32
    return out


def _strips(texts: pa.Array, symbols: np.ndarray, filler: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts as rows of STRIP symbols, runs of breaks joined, and the text each row belongs to."""
    data, at = utf8(texts)
    folded = _folded(data)
    keep = np.ones(len(folded), dtype=bool)
    keep[1:] = (folded[1:] != _BREAK) | (folded[:-1] != _BREAK)
    size = np.diff(np.concatenate([[0], np.cumsum(keep)])[at])
    rows = -(-size // STRIP)
    out = np.full(int(rows.sum()) * STRIP, filler, dtype=np.int64)
    begin = (np.cumsum(rows) - rows) * STRIP
    out[np.arange(int(size.sum())) + np.repeat(begin - (np.cumsum(size) - size), size)] = symbols[folded[keep]]
    return out.reshape(-1, STRIP), np.repeat(np.arange(len(size)), rows)


def _automaton(text: list[int], width: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``text``, a row per state; -1 where a phrase ends."""
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and symbol not in follow[at]:
            follow[at][symbol] = new
            at = link[at]
        if at != -1:
            target = follow[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at != -1 and follow[at].get(symbol) == target:
                    follow[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    table = np.full((len(follow), width), -1, dtype=np.int64)
    for state, row in enumerate(follow):
        table[state, list(row)] = list(row.values())
    return table


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]):
    """Symbol numbers, a joint transition table, each language's first state and the cost of one phrase.

    An entry is the place of the next state's row; its highest bit says that a phrase ended here.
    """
    parts = [_folded(np.frombuffer(text.encode(), np.uint8)) for _, text in samples]
    used = np.unique(np.concatenate([*parts, np.array([_BREAK], np.uint8)]))
    width = len(used) + 2  # one for symbols no sample has, one for filling up strips
    symbols = np.full(256, len(used), dtype=np.int64)
    symbols[used] = np.arange(len(used))
    tables, roots, offset = [], [], 0
    for part in parts:
        states = _automaton(symbols[part].tolist(), width)
        ended = states < 0
        restart = np.maximum(states[0], 0)  # the symbol that ended a phrase begins the next
        table = (np.where(ended, restart, states) + offset) * width
        table = table.astype(np.uint32) | (ended.astype(np.uint32) << np.uint32(31))
        table[:, -1] = offset * width
        tables.append(table)
        roots.append(offset * width)
        offset += len(states)
    cost = np.log2([max(2, len(part)) for part in parts])
    return symbols, width - 1, np.concatenate(tables).reshape(-1), np.array(roots, np.uint32), cost


def phrase_bits(texts: pa.Array, samples: tuple[tuple[str, str], ...]) -> np.ndarray:
    """Bits that each text costs in phrases of each language's sample."""
    symbols, filler, table, roots, cost = _parser(samples)
    strips, owner = _strips(texts, symbols, filler)
    columns = np.ascontiguousarray(strips.T.astype(np.uint32))
    state = np.repeat(roots[:, None], strips.shape[0], axis=1)
    phrases = np.ones(state.shape, dtype=np.uint32)
    for column in columns:
        step = table[state + column]
        phrases += step >> np.uint32(31)
        state = step & np.uint32(0x7FFFFFFF)
    return np.stack([np.bincount(owner, p, len(texts)) for p in phrases], axis=1) * cost


@lru_cache(maxsize=1)
def _letter_bits(samples: tuple[tuple[str, str], ...]) -> np.ndarray:
    """What spelling out a letter costs in each language: a phrase of the longest sample if the own one lacks it."""
    price = np.full((256, len(samples)), _parser(samples)[4].max())
    price[_BREAK] = 0
    for column, (_, text) in enumerate(samples):
        price[_folded(np.frombuffer(text.encode(), np.uint8)), column] = 0
    return price


def spelling_bits(texts: pa.Array, samples: tuple[tuple[str, str], ...]) -> np.ndarray:
    """Bits that each text costs in letters missing from each language's sample."""
    data, at = utf8(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    used = np.bincount(owner * 256 + _folded(data), minlength=len(texts) * 256)
    return used.reshape(-1, 256) @ _letter_bits(samples)


def learn_samples(docs: DataFrame) -> tuple[tuple[str, str], ...]:
    """(language, text) pairs: a bounded sample of the documents (doc_id, text, lang) that have a language.

    Passages start anywhere in a text, as documents often share their first lines.
    """
    known = docs.filter("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return ()
    share = F.create_map(*(F.lit(x) for lang, n in sorted(sizes.items()) for x in (lang, SAMPLE_DOCUMENTS / n)))
    ticket = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit("passage")), F.greatest(F.length("text") - SAMPLE_PART + 1, F.lit(1)))
    parts = known.filter(ticket < F.element_at(share, F.col("lang")) * 1_000_000).select(
        "lang", ticket.alias("ticket"), F.substring("text", start.cast("int"), F.lit(SAMPLE_PART)).alias("part")
    ).collect()
    texts: dict[str, str] = {}
    for row in sorted(parts):
        texts[row.lang] = (texts.get(row.lang, "") + " " + row.part)[:SAMPLE_CHARS]
    return tuple(sorted(texts.items()))


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """(doc_id, lang_pred, score) for each whole text of ``docs`` (doc_id, text).

    ``score`` is 1 when the second-best language costs far more bits, and the
    share of ties when it costs the same.  A null text, one without a letter, and
    every text when nothing was learned is ``und`` with score 0.
    """
    names = [lang for lang, _ in samples]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            text = batch.column("text")
            bits = phrase_bits(text, samples) + spelling_bits(text, samples) if names else np.zeros((batch.num_rows, 1))
            best = bits.argmin(axis=1)
            score = 1 / np.exp2(-(bits - bits.min(axis=1, keepdims=True)) / 8).sum(axis=1)
            known = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool) & bool(names)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([names[i] if ok else UNKNOWN for i, ok in zip(best, known)], pa.string()),
                    pa.array(np.where(known, score, 0.0)),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    text = F.col("text").cast("string")
    rows = docs.select("doc_id", text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    samples = learn_samples(docs.select("doc_id", "text", "lang").filter(~held_out()))
    return identify(docs, samples).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
