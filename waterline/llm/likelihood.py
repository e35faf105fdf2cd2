"""Probability of whole texts under one lattice of phrases, words and vocabulary pieces.

A text is a row of phrases, a phrase a row of words and a word a row of pieces.
Each level takes a unit as a whole, by how often the training texts have it, or
spells it with the units below.  All ways count: their probabilities are
summed, phrase by phrase.  Words that no training text has are still spelled by
their pieces, whose weights come from an existing vocabulary and are then
fitted to the words of the corpus.

A phrase ends with a word whose hash, taken with the word before it, is a
multiple of PHRASE_WORDS.  Equal passages therefore fall into equal phrases
wherever they stand.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm.lattice import Spellings, Vocabulary, read_vocabulary, reweighted
from waterline.llm.storage import stored
from waterline.llm.text import BYTE_VALUES, Spans, mix, pieces, split_words
from waterline.session import table_path

VOCABULARY_FILE = "piece_bpe_32k.model"
PHRASE_WORDS = 12
# Units that make up more than one in so many of their kind are looked up inside the tasks; there can't be more of them.
FREQUENT = 1 << 20
FITTING_ROUNDS = 2
# Words are spelled in groups of about this many bytes.
SPELLED_BYTES = 1 << 18
# A task merges its counts whenever it holds this many.
MERGED = 1 << 21

WORD, PHRASE = 0, 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Phrases:
    """The phrases of a run of texts; phrase i has the words start[i] to start[i + 1]."""

    start: np.ndarray
    owner: np.ndarray
    hash: np.ndarray


def split_phrases(hashes: np.ndarray, first: np.ndarray) -> Phrases:
    """Cut the words of texts, of which text i begins with word first[i], into phrases."""
    n = len(hashes)
    before = np.zeros(n, np.uint64)
    before[1:] = hashes[:-1]
    heads = first[:-1][first[:-1] < first[1:]]
    before[heads] = 0
    ends = mix(hashes + mix(before)) % np.uint64(PHRASE_WORDS) == 0
    begins = np.zeros(n, bool)
    begins[1:] = ends[:-1]
    begins[heads] = True
    start = np.flatnonzero(begins)
    bounds = np.append(start, n)
    owner = np.searchsorted(first, start, side="right") - 1
    return Phrases(bounds, owner, Spans(hashes).hash(bounds[:-1], bounds[1:]))


def _binary(data: np.ndarray, size: np.ndarray) -> pa.Array:
    """Bytes cut into parts of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _counted(found: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(found).group_by(["kind", "unit"]).aggregate([("n", "sum")]).rename_columns(["kind", "unit", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, and phrases by their hashes, with their number in training texts, which may be 0 for words."""
    found: list[pa.Table] = []
    for batch in pieces(batches, "text"):
        trains = batch.column("trains").to_numpy(zero_copy_only=False)
        words = split_words(batch.column("text"), fold_case=True)
        phrases = split_phrases(words.hash, words.first)
        data = LOWER[words.data]
        hashes, at, which = np.unique(words.hash, return_index=True, return_inverse=True)
        size = (words.end - words.start)[at]
        spelled = data[np.arange(size.sum()) + np.repeat(words.start[at] - np.cumsum(size) + size, size)]
        times = np.bincount(which, trains[words.owner()], len(hashes)).astype(np.int64)
        seen, n = np.unique(phrases.hash[trains[phrases.owner]], return_counts=True)
        for kind, unit, number in ((WORD, _binary(spelled, size), times), (PHRASE, _binary(seen, np.full(len(seen), 8)), n)):
            found.append(pa.table({"kind": pa.array(np.full(len(number), kind, np.int32)), "unit": unit, "n": pa.array(number)}))
        if sum(t.num_rows for t in found) > MERGED:
            found = [_counted(found)]
            if found[0].num_rows > MERGED // 2:
                yield from found.pop().to_batches(max_chunksize=1 << 16)
    if found:
        yield from _counted(found).to_batches(max_chunksize=1 << 16)


def _parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a binary column, and where in them each value starts and how long it is."""
    column = column.cast(pa.large_binary())
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8), at[:-1], np.diff(at)


def fit_pieces(words: DataFrame, vocabulary_path: str, rounds: int = FITTING_ROUNDS) -> np.ndarray:
    """Weights of the vocabulary's pieces that make the distinct ``words`` likely.

    Each round counts how often a piece is expected in the spellings of all
    words, then takes these counts as the new weights.  Without words the
    vocabulary's own weights stay.
    """
    weights = read_vocabulary(vocabulary_path).weights
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            vocabulary = read_vocabulary(vocabulary_path)
            uses = np.zeros(len(weights))
            for batch in pieces(batches, "unit", SPELLED_BYTES):
                uses += Spellings(vocabulary, *_parts(batch.column("unit"))).uses(weights)
            piece = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(uses[piece])], ["piece", "uses"])

        found = words.select("unit").mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        if not found.num_rows:
            break
        uses = np.zeros(len(weights))
        uses[found.column("piece").to_numpy()] = found.column("uses").to_numpy()
        weights = reweighted(read_vocabulary(vocabulary_path), uses)
    return weights


@dataclass
class Level:
    """How often units of one kind were seen, and what is left for those that were not."""

    total: int
    distinct: int
    discount: float

    @property
    def rest(self) -> float:
        """Probability of spelling the unit instead of taking it whole."""
        return self.discount * self.distinct / self.total if self.total else 1.0


def _level(total: int, distinct: int, once: int, twice: int) -> Level:
    return Level(total, distinct, once / (once + 2 * twice) if once and twice else 0.5)


def _log_sum(a: Column, b: Column) -> Column:
    """Logarithm of the sum of two numbers given by theirs; ``a`` may be null, for zero."""
    top = F.greatest(a, b)
    return F.when(a.isNull(), b).otherwise(top + F.log1p(F.exp(F.least(a, b) - top)))


def _seen(n: Column, level: Level) -> Column:
    """Logarithm of the share that a unit seen ``n`` times has as a whole, null for none."""
    return F.when(n > 0, F.log((n - level.discount) / max(level.total, 1)))


@dataclass
class Model:
    """``units``: kind, hash, n (times in training texts) and, for words, log_p.  ``end``: log_p of a text's end."""

    units: DataFrame
    words: Level
    phrases: Level
    end: float
    texts: int


def learn(docs: DataFrame, vocabulary_path: str) -> Model:
    """Count the words and phrases of the texts of ``docs`` (trains, text) that train, and rate every word of all texts."""
    counted = stored(
        docs.select("trains", "text").mapInArrow(_count, "kind int, unit binary, n long").groupBy("kind", "unit").agg(F.sum("n").alias("n")),
        "likelihood-counts",
    )
    known = {
        r.kind: r
        for r in counted.groupBy("kind").agg(
            F.sum("n").alias("total"), F.count_if(F.col("n") > 0).alias("distinct"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")
        ).collect()
    }
    texts = docs.filter("trains").count()
    level = {kind: _level(*known[kind][1:]) if kind in known else _level(0, 0, 0, 0) for kind in (WORD, PHRASE)}
    words = Level(level[WORD].total + texts, level[WORD].distinct, level[WORD].discount)
    weights = fit_pieces(counted.filter((F.col("kind") == WORD) & (F.col("n") > 0)), vocabulary_path)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = read_vocabulary(vocabulary_path)
        for batch in pieces(batches, "unit", SPELLED_BYTES):
            is_word = pc.equal(batch.column("kind"), WORD)
            spelled, whole = batch.filter(is_word), batch.filter(pc.invert(is_word))
            data, start, size = _parts(spelled.column("unit"))
            hashes = Spans(BYTE_VALUES[data]).hash(start, start + size)
            log_p = Spellings(vocabulary, data, start, size).log_probability(weights)
            data, start, _ = _parts(whole.column("unit"))
            phrases = data[start[:, None] + np.arange(8)].view(np.uint64)[:, 0]
            for part, hash_, value in ((spelled, hashes, pa.array(log_p)), (whole, phrases, pa.nulls(len(phrases), pa.float64()))):
                yield pa.RecordBatch.from_arrays([part.column("kind"), pa.array(hash_.view(np.int64)), part.column("n"), value], ["kind", "hash", "n", "log_p"])

    log_p = _log_sum(_seen(F.col("n"), words), F.col("log_p") + F.log(F.lit(words.rest)))
    units = counted.mapInArrow(rate, "kind int, hash long, n long, log_p double").withColumn("log_p", F.when(F.col("kind") == WORD, log_p))
    end = float(np.log(texts / words.total)) if texts else 0.0
    return Model(stored(units, "likelihood-units"), words, level[PHRASE], end, texts)


def _find(table: list[np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and log probability of each wanted hash in a table sorted by hash, 0 if it is not there."""
    hashes, n, log_p = table
    if not len(hashes):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted))
    wanted = wanted.view(np.int64)
    place = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    there = hashes[place] == wanted
    return np.where(there, n[place], 0), np.where(there, log_p[place], 0)


ROWS = "row long, phrase int, kind int, hash long, own int, n long, log_p double, log_base double, n_words long, n_common long, trains boolean"


def log_likelihood(docs: DataFrame, trains: Column, vocabulary_path: str) -> DataFrame:
    """(doc_id, trains, n_tokens, n_known, train_tokens, base_score, score) of each whole text.

    Tokens are the words, A to Z in lower case, and one end per text; n_known
    of them occur in the training texts.  ``score`` is the log10 probability of
    the text; ``base_score`` that of single words with one added to each count.
    Phrases of a training text count only as often as the rest of the training
    texts has them, so that known texts are scored like new ones.  Null texts
    count as empty and give their end alone; repeated rows are scored each.
    A text whose ``trains`` is null is not learned from.
    """
    docs = docs.select("doc_id", F.coalesce(trains, F.lit(False)).alias("trains"), F.col("text").cast("string").alias("text"))
    model = learn(docs, vocabulary_path)
    words, phrases = model.words, model.phrases
    base_total = float(np.log(words.total + words.distinct + (2 if model.texts else 1)))
    frequent = {}
    for kind, level in ((WORD, words), (PHRASE, phrases)):
        table = model.units.filter((F.col("kind") == kind) & (F.col("n") * FREQUENT > level.total)).sort("hash").toArrow()
        frequent[kind] = [table.column(c).to_numpy() for c in ("hash", "n", "log_p")]
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per phrase with its common words, one per rare word, and one per text."""
        for batch in pieces(batches, "text"):
            found = split_words(batch.column("text"), fold_case=True)
            cut = split_phrases(found.hash, found.first)
            texts, owner, lengths = batch.num_rows, cut.owner, np.diff(cut.start)
            row, training = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row", "trains"))
            number = np.arange(len(owner)) - np.searchsorted(owner, owner)
            inside = np.repeat(np.arange(len(owner)), lengths)
            n, log_p = _find(shared.value[WORD], found.hash)
            common = n > 0
            rare = np.flatnonzero(~common)
            _, which, times = np.unique(cut.hash ^ mix(owner.astype(np.uint64)), return_inverse=True, return_counts=True)
            seen, _ = _find(shared.value[PHRASE], cut.hash)
            # Rows that need no look-up get a number of their own, so that no hash gathers a large share of the rows.
            spread = mix((row[owner] << 20).astype(np.uint64) + number.astype(np.uint64))
            columns = [
                (row[owner], row[owner[inside[rare]]], row),
                (number, number[inside[rare]], np.full(texts, -1)),
                (np.full(len(owner), PHRASE), np.full(len(rare), WORD), np.full(texts, PHRASE)),
                (np.where(seen > 0, spread, cut.hash).view(np.int64), found.hash[rare].view(np.int64), row),
                (np.where(training[owner], times[which], 0), 0, 0),
                (seen, 0, 0),
                (np.bincount(inside, log_p, len(owner)), 0, 0),
                (0, 0, np.bincount(owner[inside], np.where(common, np.log(n + 1.0) - base_total, 0), texts)),
                (0, 0, found.counts),
                (0, 0, np.bincount(owner[inside], common, texts)),
            ]
            sizes = (len(owner), len(rare), texts)
            schema = [c.split() for c in ROWS.split(", ")[:-1]]
            kinds = {"long": np.int64, "int": np.int32, "double": np.float64}
            arrays = [
                pa.array(np.concatenate([np.broadcast_to(part, size) for part, size in zip(column, sizes)]).astype(kinds[kind]))
                for column, (_, kind) in zip(columns, schema)
            ]
            others = len(owner) + len(rare)
            arrays += [pa.concat_arrays([pa.nulls(others, c.type), c]) for c in (batch.column("trains"), batch.column("doc_id"))]
            yield pa.RecordBatch.from_arrays(arrays, [*(name for name, _ in schema), "trains", "doc_id"])

    rows = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(parts, f"{ROWS}, doc_id {dict(docs.dtypes)['doc_id']}")
    units = model.units.select("kind", "hash", F.col("n").alias("times"), F.col("log_p").alias("unit_log_p"))
    is_word = F.col("kind") == WORD
    by_phrase = (
        rows.join(units, ["kind", "hash"], "left")
        .select(
            "row", "phrase", "log_base", "n_words", "n_common", "trains", "doc_id",
            F.when(is_word, F.col("unit_log_p")).otherwise(F.col("log_p")).alias("spelled"),
            F.when(is_word, F.col("times")).alias("times"),
            F.when(~is_word, F.greatest("n", F.coalesce("times", F.lit(0))) - F.col("own")).alias("elsewhere"),
        )
        .repartition("row")
        .groupBy("row", "phrase")
        .agg(
            F.sum("spelled").alias("spelled"), F.sum("elsewhere").alias("elsewhere"),
            (F.sum("log_base") + F.coalesce(F.sum(F.log(F.col("times") + 1) - base_total), F.lit(0))).alias("log_base"),
            F.sum("n_words").alias("n_words"), (F.sum("n_common") + F.count_if(F.col("times") > 0)).alias("n_known"),
            F.max("trains").alias("trains"), F.max("doc_id").alias("doc_id"),
        )
    )
    log_p = F.when(F.col("phrase") < 0, F.lit(model.end)).otherwise(
        _log_sum(_seen(F.col("elsewhere"), phrases), F.col("spelled") + float(np.log(phrases.rest)))
    )
    base_end = float(np.log(model.texts + 1)) - base_total
    return by_phrase.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("trains").alias("trains"),
        (F.sum("n_words") + 1).alias("n_tokens"),
        (F.sum("n_known") + int(model.texts > 0)).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        ((F.sum("log_base") + base_end) / np.log(10)).alias("base_score"),
        (F.sum(log_p) / np.log(10)).alias("score"),
    ).drop("row")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document; one in seven, picked by its id, is kept out of what the model learns."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    scored = log_likelihood(spark.read.parquet(table_path(tables_dir, "documents")), ~held_out, vocabulary)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
