"""Comparing the members of one group with each other when a group may be very large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024


def in_blocks(rows: DataFrame, keys: list[str], member: str, rows_per_block: int = BLOCK_ROWS) -> DataFrame:
    """Copy rows so that any two of a group meet in exactly one (keys, left, right) block.

    A group of up to ``rows_per_block`` rows stays one block.  A larger one
    is cut into parts by a hash of ``member``, with a block for each pair of
    parts, so no task ever holds more than two parts.  ``part`` is the row's own
    part; in a block with left != right only rows of different parts are to be
    compared.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).filter("size > 1").select(
        *keys, F.ceil(F.col("size") / rows_per_block).cast("int").alias("parts")
    )
    return (
        rows.join(sizes, keys)
        .withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("left", F.least("part", "other"))
        .withColumn("right", F.greatest("part", "other"))
        .drop("other", "parts")
    )
