"""Jobs that prepare samples for publication and check loaded tables."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.functions.cleaning import widen_integers
from waterline.operators import batching
from waterline.session import new_run_dir, table_path, use_utc
from waterline.sources import envelopes
from waterline.sources.archive import read_archive
from waterline.sources.dimensions import read_methods, read_sites

PUBLISH_TIME = "2025-01-01 00:00:00"

log = logging.getLogger(__name__)


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_archive(spark, table_path(tables_dir, "measurements"))


def numeric_widening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows with every integer column widened to double."""
    return widen_integers(_samples(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A five-row preview of the archive, in no defined order."""
    return _samples(spark, tables_dir).limit(n)


def backfill_stamp(spark: SparkSession, tables_dir: str, load_time: str = PUBLISH_TIME) -> DataFrame:
    """Archive rows stamped as one bulk load."""
    return batching.backfill_stamp(_samples(spark, tables_dir), load_time)


def assign_batches(spark: SparkSession, tables_dir: str, batch_size: int = 10,
                   publish_time: str = PUBLISH_TIME) -> DataFrame:
    """Stored rows numbered, cut into publish batches and stamped with the publish time."""
    numbered = batching.with_stored_order(_samples(spark, tables_dir))
    return batching.assign_batches(numbered, publish_time, batch_size)


def batch_totals(spark: SparkSession, tables_dir: str, batch_size: int = 10) -> DataFrame:
    """Records to publish and the number of batches they make."""
    return batching.batch_totals(_samples(spark, tables_dir), batch_size)


def table_publication(spark: SparkSession, tables_dir: str, batch_size: int = 10,
                      publish_time: str = PUBLISH_TIME, send: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """The archive as JSON messages of ten records, one row per batch.

    The messages are stored in an outbox first.  ``send`` then gets them, such as
    ``batching.publish`` with a broker and topic; its failure fails the job, and the
    outbox still holds what was to be sent.
    """
    stamped = assign_batches(spark, tables_dir, batch_size, publish_time)
    outbox = new_run_dir(spark, "outbox")
    batching.write_messages(batching.encode_batches(stamped), outbox)
    messages = spark.read.parquet(outbox).withColumn("value", F.col("value").cast("string"))
    if send:
        send(messages)
    return messages


def envelope_roundtrip(spark: SparkSession, tables_dir: str, batch_size: int = 10) -> DataFrame:
    """Samples encoded into JSON batches and decoded again (keeping their own times and batch ids)."""
    numbered = batching.with_stored_order(_samples(spark, tables_dir))
    numbered = numbered.withColumn("_message", batching.batch_number(F.col("row_index"), batch_size))
    messages = batching.encode_batches(numbered, batch_col="_message")
    return envelopes.decode(messages, stored=False)


def load_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of each stored table, read back; schemas and five rows of each go to the log."""
    use_utc(spark)
    stored = {
        "measurements": spark.read.parquet(table_path(tables_dir, "measurements")),
        "site_info": read_sites(spark, table_path(tables_dir, "site_info")),
        "methods": read_methods(spark, table_path(tables_dir, "methods")),
    }
    log_tables(stored)
    return verification_report(stored)


def verification_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``row_count``, ``column_count`` per table."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    report = frames[0]
    for frame in frames[1:]:
        report = report.unionByName(frame)
    return report


def log_tables(tables: dict[str, DataFrame], n: int = 5) -> None:
    """Log each table's schema and its first ``n`` rows."""
    for name, df in tables.items():
        log.info("%s: %s", name, df.schema.simpleString())
        for row in df.take(n):
            log.info("%s: %s", name, row.asDict())


# Equivalent SQL (DuckDB, tables registered as views under their names).

_SAMPLE_COLUMNS = """SITE_ID, PROGRAM_ID, DATE_SMP, SAMPLE_LOCATION, SAMPLE_TYPE, WATERBODY_TYPE,
  PH_LAB, SO4_UEQ_L, CA_UEQ_L, ANC_UEQ_L"""

_NO_NAN = """CASE WHEN isnan(PH_LAB) THEN NULL ELSE PH_LAB END AS PH_LAB,
  CASE WHEN isnan(SO4_UEQ_L) THEN NULL ELSE SO4_UEQ_L END AS SO4_UEQ_L,
  CASE WHEN isnan(CA_UEQ_L) THEN NULL ELSE CA_UEQ_L END AS CA_UEQ_L,
  CASE WHEN isnan(ANC_UEQ_L) THEN NULL ELSE ANC_UEQ_L END AS ANC_UEQ_L"""

NUMERIC_WIDENING_SQL = f"""SELECT {_SAMPLE_COLUMNS}, ingestion_timestamp, batch_id::DOUBLE AS batch_id
FROM measurements"""

BACKFILL_STAMP_SQL = f"""SELECT {_SAMPLE_COLUMNS}, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_timestamp,
  1 AS batch_id FROM measurements"""

# Stored order: a single-file scan keeps insertion order.
ASSIGN_BATCHES_SQL = f"""SELECT row_index, SITE_ID, PROGRAM_ID, DATE_SMP, SAMPLE_LOCATION, SAMPLE_TYPE, WATERBODY_TYPE,
  {_NO_NAN}, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_timestamp,
  (floor(row_index / 10) + 1)::INTEGER AS batch_id
FROM (SELECT (row_number() OVER () - 1) AS row_index, * FROM measurements) m"""

BATCH_TOTALS_SQL = "SELECT count(*) AS records, ceil(count(*) / 10)::BIGINT AS batches FROM measurements"

ENVELOPE_ROUNDTRIP_SQL = """SELECT
  CASE WHEN SITE_ID = 'NaN' THEN NULL ELSE SITE_ID END AS SITE_ID,
  CASE WHEN PROGRAM_ID = 'NaN' THEN NULL ELSE PROGRAM_ID END AS PROGRAM_ID,
  DATE_SMP,
  CASE WHEN SAMPLE_LOCATION = 'NaN' THEN NULL ELSE SAMPLE_LOCATION END AS SAMPLE_LOCATION,
  CASE WHEN SAMPLE_TYPE = 'NaN' THEN NULL ELSE SAMPLE_TYPE END AS SAMPLE_TYPE,
  CASE WHEN WATERBODY_TYPE = 'NaN' THEN NULL ELSE WATERBODY_TYPE END AS WATERBODY_TYPE,
  """ + _NO_NAN + """, ingestion_timestamp, batch_id
FROM measurements"""

LOAD_VERIFICATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"(SELECT count(*) FROM (DESCRIBE SELECT * FROM {t}))::INTEGER AS column_count FROM {t}"
    for t in ["measurements", "site_info", "methods"]
)


def _publication_sql() -> str:
    def dbl(c: str) -> str:
        return f"'{c}', CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

    fields = ", ".join([
        "'SITE_ID', SITE_ID", "'PROGRAM_ID', PROGRAM_ID",
        "'DATE_SMP', strftime(DATE_SMP AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')",
        "'SAMPLE_LOCATION', SAMPLE_LOCATION", "'SAMPLE_TYPE', SAMPLE_TYPE", "'WATERBODY_TYPE', WATERBODY_TYPE",
        dbl("PH_LAB"), dbl("SO4_UEQ_L"), dbl("CA_UEQ_L"), dbl("ANC_UEQ_L"),
        "'ingestion_timestamp', '2025-01-01T00:00:00.000000'", "'batch_id', batch_id",
    ])
    return f"""WITH n AS (SELECT (row_number() OVER () - 1) AS row_index, * EXCLUDE (batch_id) FROM measurements),
b AS (SELECT (floor(row_index / 10) + 1)::INTEGER AS batch_id, * EXCLUDE (batch_id) FROM
      (SELECT *, 0 AS batch_id FROM n) x)
SELECT batch_id, count(*)::INTEGER AS record_count,
  '[' || string_agg(json_object({fields})::VARCHAR, ',' ORDER BY row_index) || ']' AS value
FROM b GROUP BY batch_id"""


TABLE_PUBLICATION_SQL = _publication_sql()
