"""Removing passages that an earlier document, or the same one, already holds.

Seed and extend: every window of ``window`` words is represented by the
smallest hash among its ``SEED_WORDS``-word runs, so equal windows always
agree on their seed.  Neighbouring windows with one seed form a passage, the
seed extended both ways.  Passages are joined on their seeds: equal passages
repeat as a whole, and where one seed stands in differing passages, their
windows are compared one by one.  The union of the repeated windows is the
set of maximal repeats of at least ``window`` words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waterline.llm.storage import stored, unused
from waterline.llm.text import Spans, pieces, split_words
from waterline.session import table_path

WINDOW_WORDS = 20
SEED_WORDS = 5


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    out, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        out = np.minimum(out[:-step], out[step:])
        covered += step
    return out


def _windows(words, window: int):
    """Starts of all windows that lie in one text, with their seed hashes and a hasher of word runs."""
    spans = Spans(words.hash)
    n = len(words.hash)
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), spans
    owner = words.owner()
    whole = owner[: n - window + 1] == owner[window - 1 :]
    at = np.arange(n - SEED_WORDS + 1)
    seeds = _sliding_min(spans.hash(at, at + SEED_WORDS), window - SEED_WORDS + 1)
    start = np.flatnonzero(whole)
    return start, seeds[start], owner[start], spans


def _passages(start, seed, owner, window: int):
    """Runs of neighbouring windows of one text with one seed: index of the first and last window."""
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.ones(len(start), dtype=bool)
    new[1:] = (seed[1:] != seed[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(start)) - 1


def _seed_passages(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = split_words(batch.column("text"))
            start, seed, owner, spans = _windows(words, window)
            first, last = _passages(start, seed, owner, window)
            begin, end = start[first], start[last] + window
            text = owner[first]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(seed[first].view(np.int64)),
                    pa.array(spans.hash(begin, end).view(np.int64)),
                    batch.column("key").take(pa.array(text)),
                    batch.column("part").take(pa.array(text)),
                    pa.array((begin - words.first[text]).astype(np.int32)),
                    pa.array((end - begin).astype(np.int32)),
                ],
                ["seed", "passage", "key", "part", "start", "length"],
            )

    return run


def _seed_windows(window: int):
    """Single windows of the passages whose seeds are listed beside the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = split_words(batch.column("text"))
            start, seed, owner, spans = _windows(words, window)
            listed = batch.column("seeds")
            asked = listed.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            of = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy(zero_copy_only=False))
            # A seed counts only in the texts that list it.
            mark = lambda text, value: value ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            hit = np.isin(mark(owner, seed), mark(of, asked))
            begin, text = start[hit], owner[hit]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(spans.hash(begin, begin + window).view(np.int64)),
                    pa.array(seed[hit].view(np.int64)),
                    batch.column("key").take(pa.array(text)),
                    batch.column("part").take(pa.array(text)),
                    pa.array((begin - words.first[text]).astype(np.int32)),
                ],
                ["words", "seed", "key", "part", "start"],
            )

    return run


def _cut(window: int, column: str, keep_space: bool):
    """Rewrite each text without its repeated windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = split_words(batch.column("text"))
            n = len(words.hash)
            edge = np.zeros(n + 1, dtype=np.int64)
            spans = batch.column(column)
            rows = spans.flatten()
            if len(rows):
                sizes = np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                begin = rows.field("start").to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], sizes)
                np.add.at(edge, begin, 1)
                np.add.at(edge, begin + rows.field("length").to_numpy(zero_copy_only=False), -1)
            # Windows that the same text holds further up.
            start, _, owner, hasher = _windows(words, window)
            if len(start):
                value = hasher.hash(start, start + window) ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                order = np.argsort(value, kind="stable")
                again = start[order[1:][value[order[1:]] == value[order[:-1]]]]
                np.add.at(edge, again, 1)
                np.add.at(edge, again + window, -1)
            keep = np.cumsum(edge[:-1]) == 0
            yield _rewritten(batch.drop_columns([column]), words, keep, keep_space)

    return run


def _rewritten(batch: pa.RecordBatch, words, keep: np.ndarray, keep_space: bool) -> pa.RecordBatch:
    begin, end, owner = words.start[keep], words.end[keep], words.owner()[keep]
    number = np.flatnonzero(keep)
    last = np.ones(len(begin), dtype=bool)
    last[:-1] = owner[1:] != owner[:-1]
    stop = end.copy()
    if keep_space:  # the white space between two kept neighbours stays as it was
        together = np.flatnonzero(~last[:-1] & (np.diff(number) == 1))
        stop[together] = begin[together + 1]
    joined = (stop == end) & ~last  # these get a single space
    size = stop - begin + joined
    out_end = np.cumsum(size)
    source = np.arange(int(out_end[-1]) if len(size) else 0) + np.repeat(begin - (out_end - size), size)
    text = words.data[np.minimum(source, max(len(words.data) - 1, 0))] if len(source) else np.zeros(0, np.uint8)
    text[out_end[joined] - 1] = 32
    kept_before = np.searchsorted(owner, np.arange(batch.num_rows + 1))
    offsets = np.concatenate([[0], out_end])[kept_before].astype(np.int32)
    new_text = pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(text)))
    if keep_space:  # texts that lose nothing stay as they are, null included
        same = np.diff(kept_before) == words.counts
        new_text = pc.if_else(pa.array(same), batch.column("text").cast(pa.string()), new_text)
    columns = {name: batch.column(name) for name in batch.schema.names}
    columns["text"] = new_text
    columns["n_words"] = pa.array(words.counts.astype(np.int64))
    columns["n_removed"] = pa.array((words.counts - np.diff(kept_before)).astype(np.int64))
    return pa.RecordBatch.from_pydict(columns)


def _repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """(key, part, start, length) of word runs that start in a text with a smaller key as well."""
    found = texts.mapInArrow(
        _seed_passages(window), "seed long, passage long, key long, part int, start int, length int"
    )
    seeds = (
        found.groupBy("seed")
        .agg(F.count(F.lit(1)).alias("n"), F.min("passage").alias("low"), F.max("passage").alias("high"))
        .filter("n > 1")
        .select("seed", (F.col("low") != F.col("high")).alias("differs"))
    )
    shared = stored(found.join(seeds, "seed"), "repeats-passages")
    firsts = shared.groupBy("seed", "passage", "differs").agg(F.min("key").alias("first"))
    whole = (
        shared.join(firsts.drop("differs"), ["seed", "passage"]).filter("key > first")
        .select("key", "part", "start", "length")
    )
    # Only the first text of each passage can hold windows that no equal passage has shown to repeat.
    asked = (
        firsts.filter("differs").groupBy(F.col("first").alias("key")).agg(F.collect_set("seed").alias("seeds"))
    )
    windows = stored(
        texts.join(asked, "key").mapInArrow(
            _seed_windows(window), "words long, seed long, key long, part int, start int"
        ),
        "repeats-windows",
    )
    earliest = (
        windows.groupBy("words", "seed").agg(F.min("key").alias("first"), F.max("key").alias("last"))
        .filter("first < last").drop("last")
    )
    single = (
        windows.join(earliest, ["words", "seed"]).filter("key > first")
        .select("key", "part", "start", F.lit(window).alias("length"))
    )
    return whole.unionByName(single)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, keep_space: bool = True) -> DataFrame:
    """Rows of ``docs`` with every word removed that lies in a repeated window.

    ``docs`` has ``doc_id`` and ``text``; other columns pass through, except
    that ``n_words`` and ``n_removed`` are set here.  A window repeats when
    its words also start in a document with a smaller id, or further up in the
    same one.  With ``keep_space`` the white space between kept neighbours is
    kept; otherwise kept words are joined by single spaces.

    A null text has no words (and with ``keep_space`` stays null); texts under
    ``window`` words lose nothing.  Rows with equal ids never shorten each
    other, and rows without an id come before all others.
    """
    docs = docs.drop("n_words", "n_removed").withColumn("text", F.col("text").cast("string"))
    key, part, spans = (unused(docs, name) for name in ("key", "part", "spans"))
    # Rows are told apart by id and text, as ids may repeat.
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    texts = docs.select(order.alias("key"), F.hash("text").alias("part"), "text")
    repeated = (
        _repeated_spans(texts, window).groupBy(F.col("key").alias(key), F.col("part").alias(part))
        .agg(F.collect_list(F.struct("start", "length")).alias(spans))
    )
    keyed = docs.withColumns({key: order, part: F.hash("text")}).join(repeated, [key, part], "left").drop(key, part)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return keyed.mapInArrow(_cut(window, spans, keep_space), schema)


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages seen earlier are removed: counts and a digest of the kept words."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeats(docs, keep_space=False).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
