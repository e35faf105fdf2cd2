"""Archive guard, versioned reprocessing and the version catalog."""

import os

import pytest

from tests.rows import samples
from waterline.sources.archive import combine, compact, read_archive

ROWS = [
    ("A", "P1", "Lake", 6.0, 1.0, 2.0, 3.0, "2024-04-02 10:00:00"),
    ("B", "P1", "Lake", 7.0, 1.0, 2.0, 3.0, "2024-05-02 10:00:00"),
    ("C", "P2", "Stream", 5.0, 1.0, 2.0, 3.0, "2024-08-02 10:00:00"),
]


def _archive(spark, scratch, rows=ROWS):
    path = os.path.join(scratch, "raw")
    samples(spark, rows).write.parquet(path)
    return path


def test_backfill_plus_stream_archive_reads_all_rows(spark, scratch):
    backfill = os.path.join(scratch, "raw", "backfill")
    stream = os.path.join(scratch, "raw", "stream")
    samples(spark, ROWS * 30).write.parquet(backfill)
    samples(spark, ROWS[:2] * 3 + ROWS[:1]).write.parquet(stream)
    combined = combine(read_archive(spark, backfill), read_archive(spark, stream))
    assert combined.count() == 97
    assert read_archive(spark, backfill, stream).count() == 97


def test_archive_reads_any_column_case_and_drops_extras(spark, scratch):
    path = os.path.join(scratch, "cased")
    from pyspark.sql import functions as F

    df = samples(spark, ROWS).withColumnRenamed("PH_LAB", "ph_lab").withColumn("EXTRA", F.col("batch_id") * 2)
    df.drop("SAMPLE_TYPE").write.parquet(path)
    back = read_archive(spark, path)
    assert back.columns[6] == "PH_LAB" and "EXTRA" not in back.columns
    rows = back.collect()
    assert sorted(r.PH_LAB for r in rows) == [5.0, 6.0, 7.0] and all(r.SAMPLE_TYPE is None for r in rows)


def test_compacting_twice_changes_only_the_number_of_copies(spark):
    late = [(*row[:-1], "2024-09-01 00:00:00") for row in ROWS]
    once = compact(samples(spark, ROWS + late[:2] + ROWS[:1]))
    assert {(r.SITE_ID, r.ingestion_timestamp.month, r.copies) for r in once.collect()} == {("A", 4, 3), ("B", 5, 2), ("C", 8, 1)}
    again = compact(once.drop("copies"))
    assert again.where("copies != 1").count() == 0
    assert again.drop("copies").exceptAll(once.drop("copies")).count() == 0


def _break_in_last_task(metrics):
    """The same rows, but the last of three tasks fails once it has handed over its rows."""

    def run(batches):
        from pyspark import TaskContext

        yield from batches
        if TaskContext.get().partitionId() == 2:
            raise OSError("disk full")

    return metrics.repartition(3, "window").mapInArrow(run, metrics.schema)
