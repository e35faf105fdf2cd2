"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by its nearest reference vectors (pivots), nearest first.
Vectors that point almost the same way share most of them, so each vector is
posted under its pivots, list members with enough shared pivots are retrieved,
and their cosine is verified in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm.blocks import in_blocks
from waterline.llm.graph import components
from waterline.llm.storage import stored
from waterline.session import table_path

COSINE = 0.98
# Pivots are picked by a hash of their ids from a sample POOL times as large; this bounds what reaches the driver.
PIVOTS = 256
POOL = 4
# Pivots are less alike than this. Members of a large group would otherwise be about
# equally far from many pivots out of their own group, and share few of the nearest.
APART = 0.9
NEAREST = 8
SHARED = 3


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """Rows of equal length, scaled to length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _apart(vectors: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` vectors that are not close to one taken before."""
    taken: list[int] = []
    for i, likeness in enumerate(vectors @ vectors.T):
        if len(taken) < most and (likeness[taken] < APART).all():
            taken.append(i)
    return vectors[taken]


def _nearest_pivots(pivots: dict[int, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the numbers of the nearest pivots of the vector's own dimension, nearest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimension = batch.column("dimension").to_numpy()
            for d in np.unique(dimension):
                rows = batch.filter(pa.array(dimension == d))
                known = pivots.get(int(d))
                if known is None:  # too rare to be in the sample: all in one list
                    near = np.zeros((rows.num_rows, 1), np.int32)
                else:
                    likeness = _matrix(rows.column("vector"), rows.num_rows) @ known.T
                    near = np.argsort(-likeness, axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
                offsets = pa.array(np.arange(rows.num_rows + 1, dtype=np.int32) * near.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(offsets, pa.array(near.reshape(-1)))], [*rows.schema.names, "pivots"]
                )

    return run


def _links_in_list(cosine: float):
    """For each vector of a block: how many vectors it links to, and the smallest id connected to it here.

    A pair that shares several posting lists counts in the one with the lowest pivot.
    """

    def run(block: pa.Table) -> pa.Table:
        column = lambda name: block.column(name).combine_chunks().to_numpy(zero_copy_only=False)
        ids, copies, part = column("id"), column("copies"), column("part")
        n, pivot = len(ids), int(column("pivot")[0])
        near = block.column("pivots").combine_chunks().flatten().to_numpy().reshape(n, -1)
        posted = _posted_count(near.shape[1])
        has, below = np.zeros((2, n, int(near.max()) + 1), np.float32)
        rows = np.arange(n)[:, None]
        has[rows, near] = 1
        below[rows, np.sort(near, axis=1)[:, :posted]] = 1
        below = below[:, :pivot]
        linked = (has @ has.T >= min(SHARED, near.shape[1])) & (below @ below.T == 0)
        if block.column("left")[0].as_py() != block.column("right")[0].as_py():
            linked &= part[:, None] != part
        x = _matrix(block.column("vector"), n)
        linked &= x @ x.T >= cosine
        np.fill_diagonal(linked, False)
        root, before = ids.copy(), None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(before, np.where(linked, before, np.iinfo(np.int64).max).min(axis=1))
        some = linked.any(axis=1)
        return pa.table({"id": ids[some], "links": (linked @ copies)[some], "root": root[some]})

    return run


def _posted_count(nearest: int) -> int:
    """Two vectors with SHARED common pivots have one among this many of each, in any fixed order."""
    return max(1, nearest - SHARED + 1)


def link_vectors(vectors: DataFrame, cosine: float = COSINE, pivots: int = PIVOTS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Vectors are linked when their labels are equal and their cosine is at least
    ``cosine``.  ``component_id`` is the smallest id reachable over links.
    A null label, a null or zero vector, one with null or non-finite
    components and one without an id link with nothing.  Equal vectors are
    compared once and counted as often as they come.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    ).withColumn(
        "usable",
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
        & F.coalesce(~bad & F.exists("vector", lambda x: x != 0), F.lit(False)),
    ).withColumns({"digest": F.xxhash64("vector"), "check": F.hash("vector")})
    key = ["label", "digest", "check"]
    classes = stored(
        rows.filter("usable").groupBy(*key).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
        .withColumn("dimension", F.size("vector")),
        "vectors-classes",
    )
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(POOL * pivots).select("dimension", "vector").collect()
    by_dimension: dict[int, list] = {}
    for row in sample:
        by_dimension.setdefault(row.dimension, []).append(row.vector)
    known = {d: _apart(_matrix(pa.array(v), len(v)), pivots) for d, v in by_dimension.items()}
    described = classes.select("id", "label", "copies", "dimension", "vector").mapInArrow(
        _nearest_pivots(known), "id long, label string, copies long, dimension int, vector array<double>, pivots array<int>"
    )
    lists = described.withColumn(
        "pivot", F.explode(F.expr(f"slice(array_sort(pivots), 1, greatest(1, size(pivots) - {SHARED - 1}))"))
    )
    blocks = in_blocks(stored(lists, "vectors-lists"), ["label", "dimension", "pivot"], "id")
    found = stored(
        blocks.groupBy("label", "dimension", "pivot", "left", "right").applyInArrow(_links_in_list(cosine), "id long, links long, root long"),
        "vectors-links",
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        classes.join(counts, "id", "left").join(components(found.select("id", "root")), "id", "left")
        .select(*key, F.lit(True).alias("usable"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "id")
    return rows.drop("vector").join(named, [*key, "usable"], "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding with its number of near duplicates, its group and whether it is the one to keep."""
    return link_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
