"""Quality rules: text statistics and language-specific bands of n-gram perplexity.

Spark counts all runs of five characters of every language over the whole
corpus and turns the counts into a modified Kneser-Ney model: a table that grows
with the corpus, with a row for each different run.  Each run is rated by
what the rest of the corpus says, as if this one occurrence were not there.
Otherwise a text of random letters would confirm itself.

Frequent runs are looked up inside the tasks, in sorted arrays of 64-bit keys;
all others by a join with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from waterline.llm.statistics import STARTS_CODE_POINT, counts
from waterline.llm.storage import stored
from waterline.llm.text import pieces, utf8
from waterline.session import table_path

ORDER = 5
# Bits of a character in a key.  Characters up to U+0FFF are all told apart; later ones share their lowest bits.
BITS = 12
# Runs that make up more than one in so many are looked up inside the tasks; there can't be more of them.
FREQUENT = 1 << 22
# A task merges its counts whenever it holds this many.
MERGED = 1 << 22
# Bands reach this many interquartile ranges beyond the quartiles of a language's documents.
BAND_WIDTH = 1.75
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def _symbols() -> np.ndarray:
    """Characters as the model sees them: any white space is a space and any digit a 0."""
    table = np.arange(1 << BITS, dtype=np.int64)
    table[9:14] = 32
    table[48:58] = 48
    return table


SYMBOLS = _symbols()


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ORDER characters, text after text, and where each text's begin."""
    data, at = utf8(texts)
    start = np.flatnonzero(STARTS_CODE_POINT[data])
    last = np.append(start[1:], len(data))[: len(start)] - 1
    # The last two bytes of a longer character hold its lowest 12 bits, 6 in each.
    low = data[last].astype(np.int64)
    symbols = SYMBOLS[np.where(last > start, (data[last - 1].astype(np.int64) & 63) << 6 | low & 63, low)]
    at = np.searchsorted(start, at)
    n = max(0, len(symbols) - ORDER + 1)
    keys = np.zeros(n, np.int64)
    for i in range(ORDER):
        keys = (keys << BITS) | symbols[i : i + n]
    size = np.maximum(np.diff(at) - ORDER + 1, 0)
    first = np.concatenate([[0], np.cumsum(size)])
    if len(size) and first[-1] != n:  # leave out runs that reach into the next text
        keys = keys[np.arange(first[-1]) + np.repeat(at[:-1] - first[:-1], size)]
    return keys, first


def _by_language(batch: pa.RecordBatch, first: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
    """The languages of a batch, each with the places of its texts' runs."""
    langs = np.array(batch.column("lang").to_pylist(), dtype=object)
    owner = np.repeat(np.arange(len(langs)), np.diff(first))
    for lang in sorted(set(langs)):
        yield lang, np.flatnonzero((langs == lang)[owner])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(lang: str) -> tuple[np.ndarray, np.ndarray]:
        parts = found.pop(lang)
        keys, which = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(which, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

    def rows(lang: str, keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(keys), 1 << 16):
            part = slice(i, i + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys[part]), pa.string()), pa.array(keys[part]), pa.array(n[part])], ["lang", "key", "n"])

    for batch in pieces(batches, "text"):
        keys, first = sequences(batch.column("text"))
        for lang, mine in _by_language(batch, first):
            found.setdefault(lang, []).append(np.unique(keys[mine], return_counts=True))
        if sum(len(k) for parts in found.values() for k, _ in parts) > MERGED:
            for lang in list(found):
                found[lang] = [merged(lang)]
            if sum(len(parts[0][0]) for parts in found.values()) > MERGED // 2:
                for lang in list(found):
                    yield from rows(lang, *found.pop(lang)[0])
    for lang in list(found):
        yield from rows(lang, *merged(lang))


def count_sequences(docs: DataFrame) -> DataFrame:
    """(lang, key, n): how often each run of characters occurs in the texts of ``docs`` (lang, text)."""
    return docs.select("lang", "text").mapInArrow(_count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def _discounts(levels: list[DataFrame]) -> DataFrame:
    """What modified Kneser-Ney takes from counts of 1, 2 and more: (lang, length, d1, d2, d3)."""
    seen = [F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]
    found = None
    for length, level in enumerate(levels, 1):
        part = level.groupBy("lang").agg(*seen).withColumn("length", F.lit(length))
        found = part if found is None else found.unionByName(part)
    once = lambda k: F.greatest(F.col(f"n{k}"), F.lit(1))
    y = once(1) / (once(1) + 2 * once(2))
    taken = [F.least(F.greatest(k - (k + 1) * y * once(k + 1) / once(k), F.lit(0.1)), F.lit(k - 0.1)).alias(f"d{k}") for k in (1, 2, 3)]
    return found.select("lang", "length", *taken)


def kneser_ney(counted: DataFrame) -> DataFrame:
    """``counted`` (lang, key, n) with ``log_p``, the log probability of a run's last character after the others.

    A shorter run counts the different characters seen in front of it.
    ``p`` is the probability by all counts and ``rest`` the one without one
    occurrence of the run; a run seen once leaves a shorter one with one character less in front.
    """
    levels = [counted]
    for length in range(ORDER - 1, 0, -1):
        shorter = F.col("key").bitwiseAND((1 << (BITS * length)) - 1).alias("key")
        levels.insert(0, levels[0].select("lang", shorter).groupBy("lang", "key").agg(F.count(F.lit(1)).alias("n")))
    levels = [*(stored(level, "perplexity-level") for level in levels[:-1]), counted]
    discounts = stored(_discounts(levels), "perplexity-discounts")
    taken = lambda n: F.when(n <= 0, 0.0).when(n == 1, F.col("d1")).when(n == 2, F.col("d2")).otherwise(F.col("d3"))
    n, total, spared = F.col("n"), F.col("total"), F.col("spared")
    rated = None
    for length, level in enumerate(levels, 1):
        context = Window.partitionBy("lang", F.shiftright("key", BITS))
        rows = (
            level.join(discounts.filter(F.col("length") == length).drop("length"), "lang")
            .withColumn("taken", taken(n)).withColumn("total", F.sum("n").over(context)).withColumn("spared", F.sum("taken").over(context))
        )
        if rated is None:
            rows = rows.withColumns({"p_below": F.lit(1 / (1 << BITS)), "rest_below": F.lit(1 / (1 << BITS))})
        else:
            below = rated.select("lang", F.col("key").alias("tail"), F.col("p").alias("p_below"), F.col("rest").alias("rest_below"))
            rows = rows.withColumn("tail", F.col("key").bitwiseAND((1 << (BITS * (length - 1))) - 1)).join(below, ["lang", "tail"])
        lower = F.when(n > 1, F.col("p_below")).otherwise(F.col("rest_below"))
        left = (n - 1 - taken(n - 1) + (spared - F.col("taken") + taken(n - 1)) * lower) / (total - 1)
        rated = rows.select(
            "lang", "key", "n", ((n - F.col("taken") + spared * F.col("p_below")) / total).alias("p"), F.when(total > 1, left).otherwise(lower).alias("rest")
        )
    return rated.select("lang", "key", "n", F.log("rest").alias("log_p"))


def measure(docs: DataFrame, model: DataFrame) -> DataFrame:
    """(doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, log_perplexity) of each whole text.

    ``model`` must hold every run of the texts.  Texts shorter than one run
    have no perplexity.
    """
    total = model.agg(F.sum("n")).first()[0] or 0
    frequent = model.filter(F.col("n") * FREQUENT > total).select("lang", "key", "log_p").sort("lang", "key").toArrow()
    langs = frequent.column("lang").to_numpy()
    keys, log_p = frequent.column("key").to_numpy(), frequent.column("log_p").to_numpy().astype(np.float32)
    names, begin = np.unique(langs.astype(str), return_index=True)
    end = np.append(begin[1:], len(keys))
    shared = docs.sparkSession.sparkContext.broadcast({name: (keys[a:b], log_p[a:b]) for name, a, b in zip(names.tolist(), begin, end)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            _, found = counts(batch.column("text"))
            keys, first = sequences(batch.column("text"))
            value = np.full(len(keys), np.nan)
            for lang, mine in _by_language(batch, first):
                if lang in shared.value:
                    known, log_p = shared.value[lang]
                    wanted, which = np.unique(keys[mine], return_inverse=True)
                    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                    value[mine] = np.where(known[place] == wanted, log_p[place], np.nan)[which]
            rare = np.isnan(value)
            size = np.diff(first)
            owner = np.repeat(np.arange(len(size)), size)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=len(size)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"), batch.column("doc_id"), batch.column("lang"), *map(pa.array, found.values()), pa.array(size),
                    pa.array(np.bincount(owner[~rare], value[~rare], len(size)).astype(np.float64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[rare])),
                ],
                ["row", "doc_id", "lang", *found, "runs", "log_p", "rare"],
            )

    statistics = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    schema = f"row long, doc_id {dict(docs.dtypes)['doc_id']}, lang string, {statistics}, runs long, log_p double, rare array<long>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "lang", "text")
    found = stored(rows.mapInArrow(run, schema), "perplexity-texts")
    others = (
        found.select("row", "lang", F.explode("rare").alias("key"))
        .join(model.filter(F.col("n") * FREQUENT <= total).select("lang", "key", F.col("log_p").alias("rare_log_p")), ["lang", "key"])
        .groupBy("row").agg(F.sum("rare_log_p").alias("rare_log_p"))
    )
    loss = -F.try_divide(F.col("log_p") + F.coalesce("rare_log_p", F.lit(0.0)), "runs")
    return found.drop("rare").join(others, "row", "left").withColumn("log_perplexity", loss).drop("row", "runs", "log_p", "rare_log_p")


def judge(docs: DataFrame, band_width: float = BAND_WIDTH) -> DataFrame:
    """The statistics of ``measure`` with base_failed, deviation, the band of the language (lower, upper) and kept.

    A document fails with under MIN_WORDS words, with more than
    MAX_REPEATED_PERCENT of its words in repeated phrases, or with a perplexity
    outside the band of its language.  Its deviation is the distance from the language's
    median, times the root of its length, as short texts scatter more.  The
    band follows the quartiles of this among documents that pass the first two
    rules.  A null language is one of its own.  Null and empty texts have
    no words and fail; repeated rows are judged each.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), F.col("text").cast("string").alias("text"))
    model = stored(kneser_ney(stored(count_sequences(docs), "perplexity-counts")), "perplexity-model")
    measured = stored(measure(docs, model), "perplexity-measured").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    )
    quantiles = lambda c, *at: F.percentile_approx(c, F.array(*map(F.lit, at)), 10_000).alias("q")
    middle = measured.filter("not base_failed").groupBy("lang").agg(quantiles("log_perplexity", 0.5)).select("lang", F.col("q")[0].alias("middle"))
    placed = measured.join(middle, "lang", "left").withColumn(
        "deviation", (F.col("log_perplexity") - F.col("middle")) * F.sqrt(F.greatest("word_chars", F.lit(1)))
    ).drop("middle")
    q1, q3 = F.col("q")[0], F.col("q")[1]
    bands = placed.filter("not base_failed").groupBy("lang").agg(quantiles("deviation", 0.25, 0.75)).select(
        "lang", (q1 - band_width * (q3 - q1)).alias("lower"), (q3 + band_width * (q3 - q1)).alias("upper")
    )
    inside = F.coalesce(F.col("deviation").between(F.col("lower"), F.col("upper")), F.lit(True))
    return placed.join(bands, "lang", "left").withColumn("kept", ~F.col("base_failed") & inside)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics, perplexity and verdict of each document."""
    return judge(spark.read.parquet(table_path(tables_dir, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity"
    )
