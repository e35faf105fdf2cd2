"""Near-duplicate documents, found by an inverted index over MinHash signatures.

Each document's set of word shingles gets a signature of ``COORDINATES``
minimum hashes, and every coordinate-value pair is a term of an inverted
index.  A pair of documents is a candidate when it agrees in at least
``required_matches`` coordinates.  Such a pair must share one of the rarest
terms of both signatures, so only those prefixes are posted.  Candidates are
confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm.blocks import in_blocks
from waterline.llm.graph import components
from waterline.llm.storage import stored
from waterline.llm.text import Spans, Words, mix, pieces, split_words
from waterline.session import table_path

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# The table of documents with their groups lists only closer copies.
LISTED_PERCENT = 85
# At most 64, as a document's posted coordinates are kept as the bits of a long.
COORDINATES = 64

_FACTORS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)).reshape(2, -1) | np.uint64(1)


def required_matches(percent: int = SIMILARITY_PERCENT, coordinates: int = COORDINATES) -> int:
    """Agreeing coordinates that a pair at the threshold falls short of about once in 5,000 times."""
    share = percent / 100
    return max(1, math.floor(coordinates * share - 3.6 * math.sqrt(coordinates * share * (1 - share))))


def _shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text after text, and how many each text has.

    A text with fewer than ``size`` words has all of them as its one shingle.
    """
    spans = Spans(words.hash)
    counts = words.counts
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + words.first[owner]
    hashes = spans.hash(at, np.minimum(at + size, words.first[owner + 1]))
    value = hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(value)
    new = np.ones(len(order), dtype=bool)
    new[1:] = value[order[1:]] != value[order[:-1]]
    distinct = np.zeros(len(order), dtype=bool)
    distinct[order[new]] = True
    return hashes[distinct], np.bincount(owner[distinct], minlength=len(n))


def _sketch(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            hashes, n = _shingle_sets(split_words(batch.column("text"), fold_case=True), shingle_words)
            full = np.flatnonzero(n)
            at = (np.cumsum(n) - n)[full]
            signature = np.zeros((len(full), COORDINATES), dtype=np.uint32)
            digest = np.zeros(len(n), dtype=np.uint64)
            if len(full):
                digest[full] = np.add.reduceat(mix(hashes), at)
                for i in range(COORDINATES):
                    lowest = np.minimum.reduceat((hashes ^ _FACTORS[0, i]) * _FACTORS[1, i], at)
                    signature[:, i] = lowest >> np.uint64(32)
            offsets = np.concatenate([[0], np.cumsum(np.where(n > 0, COORDINATES, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(n.astype(np.int64)),
                    pa.array(digest.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(signature.reshape(-1).view(np.int32))),
                ],
                ["id", "n_shingles", "digest", "signature"],
            )

    return run


def _full_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            hashes, n = _shingle_sets(split_words(batch.column("text"), fold_case=True), shingle_words)
            offsets = pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))], ["id", "shingles"]
            )

    return run


def _posted(classes: DataFrame, matches: int) -> DataFrame:
    """Documents that can have a partner, each with the terms to post it under and how common its terms are."""
    terms = classes.select(
        "id", F.posexplode("signature").alias("coordinate", "value")
    ).select("id", F.expr("shiftleft(cast(coordinate as bigint), 32) | (value & 4294967295L)").alias("term"))
    shared = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return (
        terms.join(shared, "term").groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "term"))).alias("terms"), F.sum("n").alias("common"))
        .filter(F.size("terms") >= matches)
        .select("id", "common", F.expr(f"transform(slice(terms, 1, size(terms) - {matches - 1}), x -> x.term)").alias("terms"))
        .join(classes.select("id", "signature"), "id")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("total")).filter(
        F.col("common") * (100 + percent) >= F.col("total") * percent
    ).select("a", "b")


def _column(block: pa.Table, name: str) -> np.ndarray:
    return block.column(name).combine_chunks().to_numpy(zero_copy_only=False)


def _with_candidates(matches: int):
    """Rows of a block that agree in enough coordinates with a row of another component.

    A pair meets under each term that both are posted under; it counts only
    under the one with the lowest coordinate.
    """

    def run(block: pa.Table) -> pa.Table:
        component, part, posted = (_column(block, n) for n in ("component", "part", "posted"))
        signature = block.column("signature").combine_chunks().flatten().to_numpy().reshape(len(part), -1)
        bits = np.uint64(1) << np.arange(signature.shape[1], dtype=np.uint64)
        here = np.uint64(1) << np.uint64(_column(block, "term")[0] >> 32)
        within = block.column("left")[0].as_py() == block.column("right")[0].as_py()
        posted = posted.view(np.uint64)
        takes_part = np.zeros(len(part), dtype=bool)
        for i in range(len(part) - 1):
            near = (component[i + 1 :] != component[i]) & (within | (part[i + 1 :] != part[i]))
            near = np.flatnonzero(near) + i + 1
            same = signature[near] == signature[i]
            enough = same.sum(axis=1) >= matches
            near, same = near[enough], same[enough]
            common = (same * bits).sum(axis=1, dtype=np.uint64) & posted[near] & posted[i]
            near = near[(common & (~common + np.uint64(1))) == here]
            takes_part[near] = True
            takes_part[i] |= len(near) > 0
        return block.filter(pa.array(takes_part)).select(["term", "left", "right", "id", "component"])

    return run


def _links_in_block(percent: int):
    """Links between the components of a block, confirmed on full shingle sets; one for each two that merge."""

    def run(block: pa.Table) -> pa.Table:
        ids, component = _column(block, "id"), _column(block, "component").copy()
        sets = block.column("shingles").combine_chunks()
        sizes = sets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        _, number = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        at = np.cumsum(sizes) - sizes
        own = np.zeros(len(number), dtype=np.int64)
        links = []
        for i in range(len(ids)):
            mine = number[at[i] : at[i] + sizes[i]]
            own[mine] = 1
            common = np.add.reduceat(own[number], at)
            own[mine] = 0
            linked = common * (100 + percent) >= (sizes + sizes[i]) * percent
            for j in np.flatnonzero(linked & (component != component[i])):
                if component[j] != component[i]:
                    links.append((ids[i], ids[j]))
                    component[component == component[j]] = component[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _links(texts: DataFrame, classes: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links (a, b) that connect what all similar pairs together connect.

    First each document meets the most typical member of its posting lists,
    which joins large groups without comparing all their members.  Then
    lists that still hold several components are compared in full, but only
    across components.
    """
    matches = required_matches(percent)
    posted = stored(_posted(classes, matches), "near-duplicates-posted")
    lists = posted.select("id", "common", F.explode("terms").alias("term"))
    hubs = (
        lists.groupBy("term").agg(F.max(F.struct("common", (-F.col("id")).alias("id"))).alias("hub"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1").select("term", (-F.col("hub.id")).alias("hub"))
    )
    signatures = posted.select("id", "signature")
    with_hub = stored(lists.join(hubs, "term").groupBy("id", "hub").agg(F.lit(1).alias("one")).drop("one"), "near-duplicates-hubs")
    sets = stored(
        texts.join(with_hub.select("id").distinct(), "id").mapInArrow(_full_sets(shingle_words), "id long, shingles array<long>"),
        "near-duplicates-sets",
    )
    agreeing = F.expr("size(filter(zip_with(sig_a, sig_b, (x, y) -> x = y), z -> z))")
    first_pairs = (
        with_hub.filter("id != hub").toDF("a", "b")
        .join(signatures.toDF("a", "sig_a"), "a").join(signatures.toDF("b", "sig_b"), "b")
        .filter(agreeing >= matches).select("a", "b")
    )
    first_links = stored(_confirmed(first_pairs, sets, percent), "near-duplicates-links")
    labels = components(first_links)
    labelled = stored(
        posted.join(labels, "id", "left").select(
            "id", "signature", "terms", F.coalesce("component", "id").alias("component"),
            F.expr("aggregate(terms, 0L, (bits, x) -> bits | shiftleft(1L, cast(shiftright(x, 32) as int)))").alias("posted"),
        ),
        "near-duplicates-labelled",
    )
    lists = labelled.select(F.explode("terms").alias("term"), "id", "component", "posted")
    open_lists = lists.groupBy("term").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter(
        "low != high"
    ).select("term")
    blocks = in_blocks(lists.join(open_lists, "term"), ["term"], "id").join(signatures, "id")
    block = ["term", "left", "right"]
    meeting = blocks.groupBy(*block).applyInArrow(
        _with_candidates(matches), "term long, left int, right int, id long, component long"
    )
    more_links = meeting.join(sets, "id").groupBy(*block).applyInArrow(_links_in_block(percent), "a long, b long")
    return first_links.union(more_links)


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Two documents are linked when their shingle sets, with A to Z folded,
    have a Jaccard similarity of at least ``percent``.  ``component_id`` is the
    smallest id reachable over links and ``kept`` marks that document.

    A null text or one without words has no shingles and no links.  Rows that
    repeat an id share its component and are all kept or all dropped; rows
    without an id are compared with nothing, get a null component and are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    sketches = stored(
        texts.mapInArrow(_sketch(shingle_words), "id long, n_shingles long, digest long, signature array<int>"),
        "near-duplicates-sketches",
    )
    # Documents with equal shingle sets are one class, represented by the smallest id.
    classes = stored(
        sketches.filter("n_shingles > 0 and id is not null").groupBy("n_shingles", "digest")
        .agg(F.min("id").alias("id"), F.first("signature").alias("signature")),
        "near-duplicates-classes",
    )
    labels = components(_links(texts, classes, percent, shingle_words))
    named = classes.join(labels, "id", "left").select("n_shingles", "digest", F.coalesce("component", "id").alias("component"))
    return sketches.drop("signature").join(named, ["n_shingles", "digest"], "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == F.coalesce("component", "id"))).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its group of near duplicates and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"), LISTED_PERCENT)
