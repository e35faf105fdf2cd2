"""Publish batches: stored-order row numbering, batch ids and JSON envelopes.

Row numbers follow the stored order (file by file, row by row) without a
global sort: each row's position inside its file comes from the Parquet
reader, and per-file offsets come from a small aggregate of row counts, one
row per file.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waterline.functions.cleaning import nan_to_null
from waterline.functions.timefmt import PUBLISH_TIME_FORMAT, SAMPLE_DATE_FORMAT, utc_lit
from waterline.operators.joins import broadcast_if_small

ROW_INDEX = "row_index"
# Stored messages repeat their field names in every record, which this codec stores in about half the space of Spark's default.
COMPRESSION = "zstd"


def with_stored_order(scan: DataFrame) -> DataFrame:
    """Add ``row_index``: the 0-based position of each row in stored order.

    ``scan`` must be a direct Parquet read, so that the hidden file metadata
    columns are available.
    """
    located = scan.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos")
    )
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = located.join(broadcast_if_small(offsets), on="_file")
    return numbered.select(
        (F.col("_offset") + F.col("_pos")).cast("long").alias(ROW_INDEX), *scan.columns
    )


def batch_number(row_index: Column, batch_size: int) -> Column:
    """Consecutive runs of ``batch_size`` rows, numbered from 1."""
    return (F.floor(row_index / F.lit(batch_size)) + 1).cast("int")


def clean_doubles(df: DataFrame) -> DataFrame:
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
    return df.withColumns({c: nan_to_null(F.col(c)) for c in doubles}) if doubles else df


def assign_batches(numbered: DataFrame, publish_time: datetime | str, batch_size: int = 10) -> DataFrame:
    """Stamp each numbered row with its publish batch and the publish time; NaN becomes null."""
    stamped = numbered.withColumns(
        {
            "batch_id": batch_number(F.col(ROW_INDEX), batch_size),
            "ingestion_timestamp": utc_lit(publish_time),
        }
    )
    return clean_doubles(stamped)


def backfill_stamp(df: DataFrame, load_time: datetime | str) -> DataFrame:
    """A bulk load: one ingestion time for every row and batch 1."""
    return df.withColumns({"ingestion_timestamp": utc_lit(load_time), "batch_id": F.lit(1).cast("int")})


def batch_totals(df: DataFrame, batch_size: int = 10) -> DataFrame:
    """Records to publish and the batches they make (ceiling division)."""
    n = F.count(F.lit(1))
    return df.agg(n.alias("records"), F.ceil(n / F.lit(batch_size)).cast("long").alias("batches"))


def _wire_time(ts: Column, pattern: str) -> Column:
    """Timestamp text; a sampling time with a fraction keeps its microseconds."""
    with_fraction = F.date_format(ts, pattern + ".SSSSSS")
    plain = F.date_format(ts, pattern)
    return F.when((F.unix_micros(ts) % F.lit(1_000_000)) != 0, with_fraction).otherwise(plain)


def record_struct(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """A sample as a JSON-ready struct: every input column, times as text, NaN as null."""
    fields = []
    for f in df.schema.fields:
        if f.name == ROW_INDEX or f.name in exclude:
            continue
        c = F.col(f.name)
        kind = f.dataType.typeName()
        if f.name == "ingestion_timestamp":
            c = F.date_format(c, PUBLISH_TIME_FORMAT)
        elif kind == "timestamp":
            c = _wire_time(c, SAMPLE_DATE_FORMAT)
        elif kind == "double":
            c = nan_to_null(c)
        fields.append(c.alias(f.name))
    return F.struct(*fields)


def encode_batches(numbered: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """One message per batch: ``batch_id``, ``record_count`` and a JSON array in row order.

    Null values are written as JSON null rather than dropped.  A batch holds
    at most ``batch_size`` rows, so no group is large.
    """
    exclude = () if batch_col == "batch_id" else (batch_col,)
    rows = numbered.select(
        F.col(batch_col).alias("_batch"), ROW_INDEX, record_struct(numbered, exclude).alias("_rec")
    )
    grouped = rows.groupBy("_batch").agg(F.sort_array(F.collect_list(F.struct(ROW_INDEX, "_rec"))).alias("_items"))
    records = F.transform(F.col("_items"), lambda item: item["_rec"])
    return grouped.select(
        F.col("_batch").cast("int").alias("batch_id"),
        F.size("_items").cast("int").alias("record_count"),
        F.to_json(records, {"ignoreNullFields": "false"}).alias("value"),
    )


def publish(messages: DataFrame, bootstrap_servers: str, topic: str, retries: int = 3,
            ack_timeout_ms: int = 10_000) -> None:
    """Send each batch as one keyless message; the job fails when a send still fails after retries.

    Each attempt waits ``ack_timeout_ms`` for the broker's acknowledgement;
    the delivery timeout leaves room for every retry.
    """
    (
        messages.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.retries", str(retries))
        .option("kafka.acks", "all")
        .option("kafka.request.timeout.ms", str(ack_timeout_ms))
        .option("kafka.delivery.timeout.ms", str(ack_timeout_ms * (retries + 1)))
        .option("topic", topic)
        .save()
    )


def write_messages(messages: DataFrame, path: str) -> None:
    """Offline sink: the messages as a Parquet table with a binary ``value``, like a topic dump."""
    rows = messages.select("batch_id", "record_count", F.col("value").cast("binary").alias("value"))
    rows.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
