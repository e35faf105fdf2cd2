"""Site and methods dimensions, taking their schemas from the Parquet footers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """Site dimension; a missing table is an error."""
    return spark.read.parquet(path)


def read_methods(spark: SparkSession, path: str) -> DataFrame:
    """Laboratory methods dimension, many rows per program; a missing table is an error."""
    return spark.read.parquet(path)
