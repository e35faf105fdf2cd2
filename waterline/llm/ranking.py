"""Ranked lexical search: the texts that best match each of many queries.

Spark counts how often every text holds the queries' terms.  Each task then
builds posting lists of its texts, with a sparse table per list that tells the
highest impact between any two texts at once.  A query starts with all texts of
a task as one interval.  The sum of the highest impacts in an interval bounds the
score of each text in it, so the search takes intervals by falling bound, scores
the text with the highest impact, splits the interval there, and stops when
no bound reaches the scores found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waterline.llm.storage import stored
from waterline.llm.text import pieces, split_words
from waterline.session import table_path

RESULTS = 50
# A task searches its texts in groups with about this many postings, which bounds its memory.
POSTINGS = 1 << 20
# Queries are searched in blocks of about this many bytes of text, as each task holds a whole block.
QUERY_BYTES = 1 << 22
# Intervals are split in groups of at least this many.
AT_ONCE = 64

# A term is a run of ASCII letters and digits and of characters beyond ASCII.
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[128:] = True
TERM_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, text after text, and the number of each text's first."""
    found = split_words(texts, fold_case=True, inside=TERM_BYTES)
    return found.hash.view(np.int64), found.first


class Queries:
    """The distinct terms of a block of queries."""

    def __init__(self, texts: pa.Array):
        hashes, first = _terms(texts)
        self.hashes, numbers = np.unique(hashes, return_inverse=True)
        self.terms = [np.unique(numbers[a:b]) for a, b in zip(first, first[1:])]


def _count_terms(docs: DataFrame, queries: Queries) -> DataFrame:
    """(doc_id, n_terms, terms, times): the number of all terms in a text, and how often it has those of the queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = queries.hashes
        for batch in pieces(batches, "text"):
            hashes, first = _terms(batch.column("text"))
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = np.flatnonzero(known[place] == hashes)
            owner = np.searchsorted(first, hit, side="right") - 1
            pair, times = np.unique(owner * len(known) + place[hit], return_counts=True)
            at = pa.array(np.searchsorted(pair, np.arange(batch.num_rows + 1) * len(known)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(at, pa.array(v.astype(np.int32))) for v in (pair % len(known), times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first)), *lists], ["doc_id", "n_terms", "terms", "times"])

    return docs.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_terms long, terms array<int>, times array<int>")


class Postings:
    """Posting lists of some texts, one after the other, each by rising text number."""

    def __init__(self, texts: int, term: np.ndarray, text: np.ndarray, impact: np.ndarray):
        self._texts = texts
        self._keys = term.astype(np.int64) * texts + text
        order = np.argsort(self._keys)
        self._keys, self._text, self._impact = self._keys[order], text[order], impact[order]
        longest = int(np.bincount(term).max()) if len(term) else 0
        # Level j of the sparse table has the place of the highest impact among the 2**j postings from each place on.
        self._highest = [np.arange(len(term), dtype=np.int32)]
        while 2 << (len(self._highest) - 1) <= longest:
            last, half = self._highest[-1], 1 << (len(self._highest) - 1)
            self._highest.append(self._higher(last[:-half], last[half:]))

    def _higher(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(self._impact[a] >= self._impact[b], a, b)

    def _place(self, terms: np.ndarray, text: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self._keys, terms * self._texts + text)

    def _bounds(self, weights: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest possible score in each interval, and the text to split it at.

        An interval is a row of ``begin`` and ``end``: its part of each term's list.
        """
        size = end - begin
        level = np.frexp(size.astype(np.float64))[1] - 1
        top = np.zeros(size.shape, np.int64)
        best = np.zeros(size.shape, np.int32)
        for j, table in enumerate(self._highest):
            at = np.nonzero(level == j)
            best[at] = self._higher(table[begin[at]], table[end[at] - (1 << j)])
        filled = size > 0
        top[filled] = self._impact[best[filled]]
        top *= weights
        return top.sum(axis=1), self._text[best[np.arange(len(top)), top.argmax(axis=1)]]

    def search(self, terms: np.ndarray, weights: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Texts and scores that hold all of the ``count`` best scores of at least ``least``."""
        texts, scores = [np.zeros(0, np.int32)], np.zeros(0, np.int64)
        begin, end = self._place(terms, 0)[None], self._place(terms, self._texts)[None]
        if not len(self._keys) or not (end > begin).any():
            return texts[0], scores
        bound, split = self._bounds(weights, begin, end)
        while len(bound):
            if len(scores) >= count:
                least = max(least, int(np.partition(scores, -count)[-count]))
            alive = np.flatnonzero(bound >= least)
            taken = max(AT_ONCE, len(alive) // 4)
            first = alive[np.argpartition(-bound[alive], taken)[:taken]] if len(alive) > taken else alive
            place = self._place(terms, split[first, None])
            there = place < end[first]
            there[there] = self._text[place[there]] == np.broadcast_to(split[first, None], place.shape)[there]
            score = np.zeros(place.shape, np.int64)
            score[there] = self._impact[place[there]]
            texts.append(split[first])
            scores = np.append(scores, score @ weights)
            parts_begin = np.concatenate([begin[first], place + there])
            parts_end = np.concatenate([place, end[first]])
            parts = np.flatnonzero((parts_end > parts_begin).any(axis=1))
            parts_begin, parts_end = parts_begin[parts], parts_end[parts]
            part_bound, part_split = self._bounds(weights, parts_begin, parts_end)
            rest = np.setdiff1d(alive, first, assume_unique=True)
            begin, end = np.concatenate([begin[rest], parts_begin]), np.concatenate([end[rest], parts_end])
            bound, split = np.append(bound[rest], part_bound), np.append(split[rest], part_split)
        return np.concatenate(texts), scores


# Scores of all documents by plain counting, for DuckDB; the result to compare with.
BENCHMARK_MATCHES_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), sizes AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id
), whole AS (SELECT count(*) AS texts, sum(n)::BIGINT AS total FROM sizes
), times AS (SELECT doc_id, term, count(*) AS tf FROM terms WHERE term IN (SELECT term FROM wanted) GROUP BY doc_id, term
), weights AS (SELECT term, floor(1000 * ln((2 * any_value(texts) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM times, whole GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (100 - 50 + (50 * n * texts) // total))))::BIGINT AS score
    FROM wanted JOIN weights USING (term) JOIN times USING (term) JOIN sizes USING (doc_id), whole
    GROUP BY item_id, doc_id
), ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank FROM scores WHERE score > 0)
SELECT item_id, rank, doc_id, score FROM ranked WHERE rank <= 50
"""


def _impacts(times: np.ndarray, n_terms: np.ndarray, texts: int, total: int) -> np.ndarray:
    """What a term adds to a text's score per unit of its weight: more for frequent terms, less in long texts."""
    return 1_000_000_000 * times // (1000 * times + 20 * (50 + 50 * n_terms * texts // total))


def _search(docs: DataFrame, texts: pa.Array, count: int) -> DataFrame:
    """(query, doc_id, score): the best texts of every task for each of ``texts``, numbered from 0."""
    queries = Queries(texts)
    if not len(queries.hashes):
        return docs.limit(0).selectExpr("0 AS query", "doc_id", "0L AS score")
    counted = stored(_count_terms(docs, queries), "ranking-terms")
    size = counted.agg(F.count_if(F.col("n_terms") > 0).alias("texts"), F.sum("n_terms").alias("total")).first()
    found = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
    weights = np.zeros(len(queries.hashes), np.int64)
    for term, n in zip(found.column("term").to_pylist(), found.column("n").to_pylist()):
        weights[term] = math.floor(1000 * math.log((2 * size.texts + 2) / (2 * n + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[tuple[pa.Array, np.ndarray]] = []

        def search(waiting: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(waiting).combine_chunks()
            n_terms = table.column("n_terms").to_numpy()
            lists = table.column("terms").combine_chunks()
            owner = np.repeat(np.arange(len(n_terms), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
            times = table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
            postings = Postings(len(n_terms), lists.flatten().to_numpy(), owner, _impacts(times, n_terms[owner], size.texts, size.total))
            doc_ids = table.column("doc_id").combine_chunks()
            best.extend([(doc_ids[:0], np.zeros(0, np.int64))] * (len(queries.terms) - len(best)))
            for i, terms in enumerate(queries.terms):
                ids, scores = best[i]
                least = max(1, int(scores.min())) if len(scores) >= count else 1
                text, score = postings.search(terms, weights[terms], count, least)
                ids = pa.concat_arrays([ids, doc_ids.take(pa.array(text))])
                scores = np.append(scores, score)
                order = pc.sort_indices(pa.table({"id": ids, "score": scores}), [("score", "descending"), ("id", "ascending")])[:count]
                best[i] = ids.take(order), scores[order.to_numpy()]

        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += len(batch.column("terms").flatten())
            if held >= POSTINGS:
                search(waiting)
                waiting, held = [], 0
        if waiting:
            search(waiting)
        for i, (doc_ids, scores) in enumerate(best):
            query = pa.array(np.full(len(scores), i, np.int32))
            yield pa.RecordBatch.from_arrays([query, doc_ids, pa.array(scores)], ["query", "doc_id", "score"])

    return counted.mapInArrow(run, f"query int, doc_id {dict(docs.dtypes)['doc_id']}, score long")


def best_matches(docs: DataFrame, items: DataFrame, count: int = RESULTS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``count`` best texts of ``docs`` for each text of ``items``.

    A text scores by the rarity of the item's terms in it, by how often it has
    them and by its length.  Only scores above 0 count; equal ones rank by doc_id.
    Null texts have no terms: such documents are never found, such items find nothing.
    Repeated rows count each, items as searches of their own.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    items = items.select("item_id", F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    found = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        numbers = pa.array(np.arange(part.num_rows, dtype=np.int32))
        ids = docs.sparkSession.createDataFrame(pa.table({"query": numbers, "item_id": part.column("item_id")}))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = _search(docs, part.column("text"), count).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
        found.append(ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that best match each benchmark item."""
    return best_matches(*(spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark")))
