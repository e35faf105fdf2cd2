"""The raw archive of decoded, unenriched samples.

The archive is read with the canonical declared schema, so stored column
names match regardless of case, extra stored columns are dropped and a
canonical column missing from the files reads as null.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waterline.functions.cleaning import clean_chemistry
from waterline.functions.timefmt import utc_date
from waterline.schemas import CHEMISTRY_COLUMNS, EVENT_TIME, MEASUREMENT_SCHEMA

# Archive folders written here are partitioned by the UTC ingestion month, so
# a time-range read lists and opens only the months in range.  Months rather
# than days: a stream writes few rows per day, and a replay of a whole topic
# in one micro-batch would otherwise open hundreds of files per task.
ARCHIVE_PARTITION = "ingest_month"
_PARTITIONED_SCHEMA = T.StructType([*MEASUREMENT_SCHEMA.fields, T.StructField(ARCHIVE_PARTITION, T.StringType())])


def _read_each(spark: SparkSession, schema: T.StructType, paths: tuple[str, ...]) -> DataFrame:
    """Read every root on its own and union them.

    A folder written by a streaming file sink is only read through its
    ``_spark_metadata`` log (files of aborted micro-batches skipped) when it
    is the single path of a read, so roots are never passed together.
    """
    names = schema.fieldNames()
    frames = [spark.read.schema(schema).parquet(path).select(*names) for path in paths]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def read_archive(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more archive folders or files in the twelve canonical columns.

    Partition columns found in the folder layout (such as ``ingest_month``)
    are left out.
    """
    return _read_each(spark, MEASUREMENT_SCHEMA, paths).select(*MEASUREMENT_SCHEMA.fieldNames())


def read_archive_partitioned(spark: SparkSession, *paths: str) -> DataFrame:
    """The archive with its ``ingest_month`` partition column (null where the data is not partitioned)."""
    return _read_each(spark, _PARTITIONED_SCHEMA, paths).select(*_PARTITIONED_SCHEMA.fieldNames())


def with_ingest_month(df: DataFrame) -> DataFrame:
    """Add the UTC ingestion month (``yyyy-MM``) used to partition archive folders."""
    return df.withColumn(ARCHIVE_PARTITION, F.date_format(utc_date(F.col(EVENT_TIME)), "yyyy-MM"))


def write_archive(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write samples to an archive folder in canonical columns, partitioned by ingestion month."""
    with_ingest_month(conform(df)).write.mode(mode).partitionBy(ARCHIVE_PARTITION).parquet(path)


def write_clustered(df: DataFrame, path: str, blocks: int) -> None:
    """Write samples by ingestion month and, inside a month, in files by ingestion time.

    There are about ``blocks`` files.  Each covers a stretch of time, so the
    reader of a few days skips the others.  A moment with very many rows, as a bulk
    load has, is spread over several files.  Samples without a time get a folder of their own.
    """
    names = MEASUREMENT_SCHEMA.names
    placed = with_ingest_month(conform(df)).repartitionByRange(blocks, EVENT_TIME, F.xxhash64(*names))
    placed.sortWithinPartitions(EVENT_TIME).write.partitionBy(ARCHIVE_PARTITION).parquet(path)


def reading_cost(spark: SparkSession, path: str) -> DataFrame:
    """Rows that reading each ingestion day of a stored archive costs: (ingestion_day, samples, month_samples, scanned).

    ``scanned`` counts the rows of all files whose span of time touches the day.
    """
    rows = read_archive_partitioned(spark, path).where(F.col(EVENT_TIME).isNotNull())
    day = utc_date(F.col(EVENT_TIME))
    by_file = rows.groupBy(ARCHIVE_PARTITION, F.input_file_name().alias("file"), day.alias("day")).agg(F.count("*").alias("n"))
    files = by_file.groupBy(ARCHIVE_PARTITION, "file").agg(F.min("day").alias("first"), F.max("day").alias("last"), F.sum("n").alias("rows"))
    scanned = files.select(F.explode(F.sequence("first", "last")).alias("day"), "rows").groupBy("day").agg(F.sum("rows").alias("scanned"))
    months = files.groupBy(ARCHIVE_PARTITION).agg(F.sum("rows").alias("month_samples"))
    days = by_file.groupBy(ARCHIVE_PARTITION, "day").agg(F.sum("n").alias("samples"))
    return days.join(months, ARCHIVE_PARTITION).join(scanned, "day").select(F.col("day").alias("ingestion_day"), "samples", "month_samples", "scanned")


def conform(df: DataFrame) -> DataFrame:
    """Select and cast a frame to the canonical columns; absent columns become null."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in MEASUREMENT_SCHEMA.fields:
        source = present.get(field.name.lower())
        value = F.col(source) if source else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def combine(*frames: DataFrame) -> DataFrame:
    """One archive from several sources (for example backfill and stream), matched by name."""
    result = conform(frames[0])
    for frame in frames[1:]:
        result = result.unionByName(conform(frame))
    return result


def archive_has_data(spark: SparkSession, *paths: str) -> bool:
    """True when the archive can be read and holds at least one row.

    A missing, empty or unreadable archive gives False.  Only the first
    non-empty file split is scanned.
    """
    try:
        return not read_archive(spark, *paths).isEmpty()
    except (PySparkException, Py4JJavaError):
        return False


def compact(samples: DataFrame) -> DataFrame:
    """Each sample once, as first archived, with the number of its ``copies``.

    Rows are copies when everything but their ingestion time and batch is
    equal; NaN counts as null.
    """
    stamp, batch = F.col(EVENT_TIME), F.col("batch_id")
    identity = [name for name in MEASUREMENT_SCHEMA.names if name not in (EVENT_TIME, "batch_id")]
    first = F.min(F.struct(stamp.isNull(), stamp, batch.isNull(), batch)).alias("first")
    grouped = clean_chemistry(samples, CHEMISTRY_COLUMNS).groupBy(*identity).agg(first, F.count(F.lit(1)).alias("copies"))
    return grouped.select(*identity, f"first.{EVENT_TIME}", "first.batch_id", "copies")
