"""Join helpers: broadcast a dimension only behind a proven row bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A dimension is broadcast only when it has at most this many rows and this
# many bytes; beyond either the join falls back to a shuffle join, where
# adaptive execution splits skewed keys.
DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _row_bytes(dim: DataFrame):
    """Bytes of a row: text and binary by their length, any other value as 8 bytes."""
    parts = []
    for field in dim.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for part in parts[1:]:
        total = total + part
    return total


def fits_broadcast(
    dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> bool:
    """True when ``dim`` holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    The check scans at most ``max_rows + 1`` rows, so it stays cheap when the
    dimension is large.
    """
    if dim.isStreaming:
        return False
    probe = dim.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(dim)).alias("bytes")).first()
    return probe["n"] <= max_rows and (probe["bytes"] or 0) <= max_bytes


def broadcast_if_small(
    dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``broadcast(dim)`` when it fits the row and byte bounds; otherwise Spark plans a shuffle join."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows, max_bytes) else dim


def broadcast_or_hash(dim: DataFrame) -> DataFrame:
    """``broadcast(dim)`` when it fits; otherwise a shuffle join that holds a part of ``dim`` in each task.

    The rows joined with it pass by unsorted, so a task needs no memory for them.  Meant for
    dimensions whose keys have few rows each.
    """
    return F.broadcast(dim) if fits_broadcast(dim) else dim.hint("shuffle_hash")


def broadcast_derived(derived: DataFrame, source: DataFrame) -> DataFrame:
    """Broadcast a per-key summary of ``source`` when ``source`` itself fits.

    A table with one row per key of ``source`` (counts, distinct keys) has no
    more rows than ``source`` and no wider rows than its key columns, so the
    bound proven on the plain scan of ``source`` holds for it without running
    the aggregation twice.
    """
    return F.broadcast(derived) if fits_broadcast(source) else derived


def hot_keys(rows: DataFrame, key: str, share: float = 0.01) -> list:
    """Values of ``key`` that more than ``share`` of all rows have; there are fewer than ``1 / share``."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col(key).isNotNull())
    return [row[0] for row in counts.where(F.col("n") > share * rows.count()).collect()]


def join_split(rows: DataFrame, dim: DataFrame, key: str, hot: list, parts: int) -> DataFrame:
    """Left join of ``rows`` with ``dim`` by shuffle, where the rows of each ``hot`` key go to many tasks.

    Streams need it where adaptive execution, which splits skewed keys, does not run.  The
    dimension's rows of the hot keys, and no others, are copied for each part.
    """
    part, is_hot = "_part", F.col(key).isin(hot)
    spread_rows = rows.withColumn(part, F.when(is_hot, F.pmod(F.xxhash64(*rows.columns), F.lit(parts))).otherwise(0).cast("int"))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return spread_rows.join(dim.withColumn(part, F.explode(copies)), [key, part], "left").drop(part)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input over at least ``min_partitions`` tasks (as many as cores) when few tasks read most of its rows.

    Worth it before work that is heavy per row (a one-to-many join, JSON
    decoding); an input that is dealt evenly already is left as is.  Files are split by
    size, but one task reads a whole row group and others may get none.  So the rows of
    each task are counted, for which a scan reads no column.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    tasks = df.select(F.spark_partition_id().alias("task")).groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    rows = tasks.agg(F.max("n").alias("most"), F.sum("n").alias("total")).first()
    if rows["total"] and rows["most"] * target <= 2 * rows["total"]:
        return df
    return df.repartition(max(target, df.rdd.getNumPartitions()))
