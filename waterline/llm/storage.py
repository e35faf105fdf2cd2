"""Intermediate tables and column names shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waterline.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once into the cluster's shared folder and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs its running tasks and never the work before them.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if a column of ``df`` has it already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
