"""Jobs over the raw archive: scans, filters, hourly metrics, enrichment and versions.

Each job takes a session and the folder holding the Parquet tables
(``measurements``, ``site_info``, ``methods``, ``envelopes``) and returns a
DataFrame.  Jobs that write (versions) write under a fresh run folder in the
cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from waterline.functions.cleaning import normalize_missing, standardize_samples
from waterline.functions.timefmt import utc
from waterline.operators import enrich
from waterline.operators.filters import lookback, time_range
from waterline.operators.metrics import APPROX, EXACT, chemistry_metrics
from waterline.plans.reprocess import FAN_OUT_WEIGHT, daily_reprocessing, range_metrics, reprocess_time_range, stage_counts
from waterline.plans.versions import compare_versions, list_versions, metrics_schema, read_versions, write_version
from waterline.schemas import MEASUREMENT_SCHEMA
from waterline.session import new_run_dir, table_path, use_utc
from waterline.sources import envelopes
from waterline.sources.archive import ARCHIVE_PARTITION, archive_has_data, combine, compact, read_archive, with_ingest_month
from waterline.sources.dimensions import read_methods, read_sites

log = logging.getLogger(__name__)

# Quarter used by the range examples: April to June 2024, up to 23:30 on its last day.
Q2_START = "2024-04-01 00:00:00"
Q2_END = "2024-06-30 23:30:00"


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_archive(spark, table_path(tables_dir, "measurements"))


def _decoded_stream_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return envelopes.decode(envelopes.read_envelope_table(spark, table_path(tables_dir, "envelopes")))


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive in the twelve canonical columns and types."""
    return _archive(spark, tables_dir)


def normalize_missing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows with NaN numbers and ``NaN`` text turned into nulls."""
    return normalize_missing(_archive(spark, tables_dir))


def time_range_filter(spark: SparkSession, tables_dir: str, start=Q2_START, end=Q2_END) -> DataFrame:
    """Archive rows ingested within a closed time range."""
    return time_range(_archive(spark, tables_dir), start, end)


def lookback_filter(
    spark: SparkSession, tables_dir: str, run_time="2024-07-01 00:00:00", days: int = 2000
) -> DataFrame:
    """Archive rows ingested in the trailing ``days`` up to the run time."""
    return lookback(_archive(spark, tables_dir), run_time, days)


def hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly chemistry metrics per waterbody type over the whole archive."""
    return chemistry_metrics(_archive(spark, tables_dir), distinct=EXACT)


def hourly_metrics_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly metrics counting each sample once per methods row of its program."""
    raw = _archive(spark, tables_dir)
    methods = read_methods(spark, table_path(tables_dir, "methods"))
    weighted = enrich.with_method_weight(raw, methods, FAN_OUT_WEIGHT)
    return chemistry_metrics(weighted, distinct=EXACT, weight=FAN_OUT_WEIGHT)


def sampling_time_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics on sampling date, so bulk-loaded history spreads over time."""
    return chemistry_metrics(_archive(spark, tables_dir), time_col="DATE_SMP", window="1 day", distinct=EXACT)


def enrich_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample with its site's attributes."""
    sites = read_sites(spark, table_path(tables_dir, "site_info"))
    return enrich.with_sites(_archive(spark, tables_dir), sites)


def enrich_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample with each laboratory method of its program."""
    methods = read_methods(spark, table_path(tables_dir, "methods"))
    return enrich.with_methods(_archive(spark, tables_dir), methods)


def enrich_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample with its site's latitude, longitude and elevation."""
    sites = read_sites(spark, table_path(tables_dir, "site_info"))
    return enrich.with_geo(_archive(spark, tables_dir), sites)


def serving_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples in the time-series serving layout."""
    return enrich.serving_projection(_archive(spark, tables_dir))


def orphan_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of samples matching no site and no method."""
    sites = read_sites(spark, table_path(tables_dir, "site_info"))
    methods = read_methods(spark, table_path(tables_dir, "methods"))
    return enrich.coverage(_archive(spark, tables_dir), sites, methods)


def stage_counts_job(spark: SparkSession, tables_dir: str, start=Q2_START, end=Q2_END) -> DataFrame:
    """Rows read, in range and after the methods join, from one scan."""
    methods = read_methods(spark, table_path(tables_dir, "methods"))
    return stage_counts(_archive(spark, tables_dir), start, end, methods)


def empty_archive_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row telling whether the archive exists and holds any row."""
    use_utc(spark)
    has_data = archive_has_data(spark, table_path(tables_dir, "measurements"))
    return spark.createDataFrame([(has_data,)], T.StructType([T.StructField("has_data", T.BooleanType())]))


def range_reprocessing(
    spark: SparkSession, tables_dir: str, start=Q2_START, end=Q2_END, version_id: str = "v001", fan_out: bool = False
) -> DataFrame:
    """Reprocess a range into a version and return the rows of the written version."""
    use_utc(spark)
    root = new_run_dir(spark, "versions")
    methods = read_methods(spark, table_path(tables_dir, "methods")) if fan_out else None
    path = reprocess_time_range(
        spark, table_path(tables_dir, "measurements"), root, start, end, version_id, methods, fan_out
    )
    if path is None:
        return spark.createDataFrame([], metrics_schema())
    return read_versions(spark, root, version_id).drop("version_id")


def daily_reprocessing_job(spark: SparkSession, tables_dir: str, run_time="2025-01-01 00:00:00") -> DataFrame:
    """The nightly trailing-2,000-day run, returning the rows of its version."""
    use_utc(spark)
    root = new_run_dir(spark, "versions")
    _, path, _ = daily_reprocessing(spark, table_path(tables_dir, "measurements"), root, utc(run_time))
    if path is None:
        return spark.createDataFrame([], metrics_schema())
    label = path.rsplit("=", 1)[1]
    return read_versions(spark, root, label).drop("version_id")


# Three quarterly runs; the third rewrites version 001.
_VERSION_RUNS = [
    ("001", "2024-04-01 00:00:00", "2024-06-30 23:59:59.999999"),
    ("002", "2024-07-01 00:00:00", "2024-09-30 23:59:59.999999"),
    ("001", "2024-10-01 00:00:00", "2024-12-31 23:59:59.999999"),
]


def _write_quarter_versions(spark: SparkSession, tables_dir: str, root: str) -> list[str]:
    archive = table_path(tables_dir, "measurements")
    return [
        reprocess_time_range(spark, archive, root, utc(start), utc(end), version)
        for version, start, end in _VERSION_RUNS
    ]


def version_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write three quarterly versions (rewriting 001) and read every stored version back."""
    use_utc(spark)
    root = new_run_dir(spark, "versions")
    _write_quarter_versions(spark, tables_dir, root)
    return read_versions(spark, root)


def version_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog after the quarterly versions and an empty 2023 version."""
    use_utc(spark)
    root = new_run_dir(spark, "versions")
    _write_quarter_versions(spark, tables_dir, root)
    reprocess_time_range(
        spark, table_path(tables_dir, "measurements"), root,
        utc("2023-01-01 00:00:00"), utc("2023-12-31 23:59:59.999999"), "003",
    )
    return list_versions(spark, root)


def version_read(spark: SparkSession, tables_dir: str, version_id: str = "002") -> DataFrame:
    """Read one stored version back by its id."""
    use_utc(spark)
    root = new_run_dir(spark, "versions")
    _write_quarter_versions(spark, tables_dir, root)
    return read_versions(spark, root, version_id)


def archive_combine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfilled archive plus every decoded stream record, as one archive."""
    return combine(_archive(spark, tables_dir), _decoded_stream_rows(spark, tables_dir))


def combined_hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-layer hourly metrics over the backfill and every decoded stream row."""
    return chemistry_metrics(archive_combine(spark, tables_dir), distinct=EXACT)


def stream_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored broker messages decoded into canonical sample rows."""
    use_utc(spark)
    return _decoded_stream_rows(spark, tables_dir)


def unparseable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are not a JSON array or object, by partition and offset; their number goes to the log."""
    use_utc(spark)
    found = envelopes.unparseable(envelopes.read_envelope_table(spark, table_path(tables_dir, "envelopes")))
    log.info("%d unparseable messages", found.count())
    return found


def parse_sample_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling-date text of every streamed record and its parsed timestamp; the log tells how many are no dates."""
    use_utc(spark)
    dates = envelopes.sample_dates(envelopes.read_envelope_table(spark, table_path(tables_dir, "envelopes")))
    log.info("%d unparseable dates", envelopes.unparseable_dates(dates).first()[0])
    return dates


def clean_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows with dirty ids, type spellings, missing-value codes and placeholder dates standardised."""
    return standardize_samples(_archive(spark, tables_dir))


def clean_hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly metrics over standardised samples: one group per waterbody type, -9999 codes left out."""
    return chemistry_metrics(standardize_samples(_archive(spark, tables_dir)), distinct=EXACT)


def approx_hourly_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly approximate distinct sites of the decoded stream (batch form)."""
    rows = _decoded_stream_rows(spark, tables_dir)
    return chemistry_metrics(rows, distinct=APPROX).select("window", "WATERBODY_TYPE", "approx_unique_sites")


def version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a later reprocessing changed: April to June as archived against May to July without repeated rows."""
    archive = _archive(spark, tables_dir)
    root = new_run_dir(spark, "versions")
    write_version(range_metrics(archive, "2024-04-01", "2024-06-30 23:59:59.999999"), root, "before")
    write_version(range_metrics(archive.dropDuplicates(), "2024-05-01", "2024-07-31 23:59:59.999999"), root, "after")
    return compare_versions(*(read_versions(spark, root, version).drop("version_id") for version in ("before", "after")))


def archive_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive rewritten with every sample once, without the copies of resent messages.

    The stored result can be reprocessed like any archive; ``copies`` says how many rows a sample had.
    """
    path = f"{new_run_dir(spark, 'compaction')}/raw"
    compacted = with_ingest_month(compact(_archive(spark, tables_dir)))
    compacted.write.partitionBy(ARCHIVE_PARTITION).parquet(path)
    schema = T.StructType([*MEASUREMENT_SCHEMA.fields, T.StructField("copies", T.LongType())])
    return spark.read.schema(schema).parquet(path).select(schema.names)


# Equivalent SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return.  Tests compare each job with its statement.

_CLEAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def metrics_sql(rows: str, time_col: str = "ingestion_timestamp", seconds: int = 3600,
                 distinct: str = "count(DISTINCT SITE_ID) AS unique_sites") -> str:
    """Windowed chemistry metrics over the rows of ``rows`` (a FROM clause)."""
    measures = f"""avg({_CLEAN.format(c='PH_LAB')}) AS avg_ph,
  stddev_samp({_CLEAN.format(c='PH_LAB')}) AS std_ph,
  avg({_CLEAN.format(c='SO4_UEQ_L')}) AS avg_sulfate,
  avg({_CLEAN.format(c='CA_UEQ_L')}) AS avg_calcium,
  avg({_CLEAN.format(c='ANC_UEQ_L')}) AS avg_anc,
  count(*) AS sample_count"""
    bucket = f"to_timestamp(floor(epoch_us({time_col}) / {seconds * 1_000_000}) * {seconds})"
    return f"""SELECT {{'start': ws, 'end': ws + INTERVAL {seconds} SECOND}} AS "window", WATERBODY_TYPE,
  {measures},
  {distinct}
FROM (SELECT {bucket} AS ws, * FROM {rows} WHERE {time_col} IS NOT NULL) r
GROUP BY ws, WATERBODY_TYPE"""


ARCHIVE_COLUMNS_SQL = """SELECT SITE_ID, PROGRAM_ID, DATE_SMP, SAMPLE_LOCATION, SAMPLE_TYPE, WATERBODY_TYPE,
  PH_LAB, SO4_UEQ_L, CA_UEQ_L, ANC_UEQ_L, ingestion_timestamp, batch_id FROM measurements"""

ARCHIVE_SCAN_SQL = ARCHIVE_COLUMNS_SQL

NORMALIZE_MISSING_SQL = """SELECT
  CASE WHEN SITE_ID = 'NaN' THEN NULL ELSE SITE_ID END AS SITE_ID,
  CASE WHEN PROGRAM_ID = 'NaN' THEN NULL ELSE PROGRAM_ID END AS PROGRAM_ID,
  DATE_SMP,
  CASE WHEN SAMPLE_LOCATION = 'NaN' THEN NULL ELSE SAMPLE_LOCATION END AS SAMPLE_LOCATION,
  CASE WHEN SAMPLE_TYPE = 'NaN' THEN NULL ELSE SAMPLE_TYPE END AS SAMPLE_TYPE,
  CASE WHEN WATERBODY_TYPE = 'NaN' THEN NULL ELSE WATERBODY_TYPE END AS WATERBODY_TYPE,
  CASE WHEN isnan(PH_LAB) THEN NULL ELSE PH_LAB END AS PH_LAB,
  CASE WHEN isnan(SO4_UEQ_L) THEN NULL ELSE SO4_UEQ_L END AS SO4_UEQ_L,
  CASE WHEN isnan(CA_UEQ_L) THEN NULL ELSE CA_UEQ_L END AS CA_UEQ_L,
  CASE WHEN isnan(ANC_UEQ_L) THEN NULL ELSE ANC_UEQ_L END AS ANC_UEQ_L,
  ingestion_timestamp, batch_id
FROM measurements"""

TIME_RANGE_FILTER_SQL = ARCHIVE_COLUMNS_SQL + """
WHERE ingestion_timestamp BETWEEN TIMESTAMPTZ '2024-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-06-30 23:30:00+00'"""

LOOKBACK_FILTER_SQL = ARCHIVE_COLUMNS_SQL + """
WHERE ingestion_timestamp BETWEEN TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 2000 DAY
  AND TIMESTAMPTZ '2024-07-01 00:00:00+00'"""

HOURLY_METRICS_SQL = metrics_sql("measurements")

HOURLY_METRICS_FAN_OUT_SQL = metrics_sql(
    "(SELECT m.* FROM measurements m LEFT JOIN methods d ON m.PROGRAM_ID = d.PROGRAM_ID)"
)

SAMPLING_TIME_METRICS_SQL = metrics_sql("measurements", time_col="DATE_SMP", seconds=86400)

_SITE_COLUMNS = """s.PROGRAM_ID AS SITE_PROGRAM_ID, s.LATDD, s.LONDD, s.LATDD_CENTROID, s.LONDD_CENTROID,
  s.SITE_NAME, s.COMID, s.FEATUREID, s.COUNTY, s.STATE, s.ECOREGION_I, s.ECOREGION_III, s.ECONAME_I,
  s.LAKE_DEPTH_MAX, s.LAKE_DEPTH_MEAN, s.LAKE_AREA_HA, s.SITE_ELEV"""

_M_COLUMNS = """m.SITE_ID, m.PROGRAM_ID, m.DATE_SMP, m.SAMPLE_LOCATION, m.SAMPLE_TYPE, m.WATERBODY_TYPE,
  m.PH_LAB, m.SO4_UEQ_L, m.CA_UEQ_L, m.ANC_UEQ_L, m.ingestion_timestamp, m.batch_id"""

ENRICH_SITES_SQL = f"""SELECT {_M_COLUMNS}, {_SITE_COLUMNS}
FROM measurements m LEFT JOIN site_info s ON m.SITE_ID = s.SITE_ID"""

ENRICH_METHODS_SQL = f"""SELECT {_M_COLUMNS}, d.PARAMETER, d.START_YEAR, d.END_YEAR, d.METHOD, d.METHOD_DESCRIPTION
FROM measurements m LEFT JOIN methods d ON m.PROGRAM_ID = d.PROGRAM_ID"""

ENRICH_GEO_SQL = f"""SELECT {_M_COLUMNS}, s.LATDD, s.LONDD, s.SITE_ELEV
FROM measurements m LEFT JOIN site_info s ON m.SITE_ID = s.SITE_ID"""

SERVING_PROJECTION_SQL = """SELECT ingestion_timestamp AS time, SITE_ID AS site_id, WATERBODY_TYPE AS waterbody_type,
  CASE WHEN isnan(PH_LAB) THEN NULL ELSE PH_LAB END AS ph,
  CASE WHEN isnan(SO4_UEQ_L) THEN NULL ELSE SO4_UEQ_L END AS sulfate,
  CASE WHEN isnan(CA_UEQ_L) THEN NULL ELSE CA_UEQ_L END AS calcium,
  CASE WHEN isnan(ANC_UEQ_L) THEN NULL ELSE ANC_UEQ_L END AS anc,
  batch_id
FROM measurements WHERE ingestion_timestamp IS NOT NULL"""

ORPHAN_SAMPLES_SQL = """SELECT count(*) AS samples,
  count(*) FILTER (WHERE SITE_ID IS NULL OR SITE_ID NOT IN (SELECT SITE_ID FROM site_info WHERE SITE_ID IS NOT NULL)) AS no_site,
  count(*) FILTER (WHERE PROGRAM_ID IS NULL OR PROGRAM_ID NOT IN (SELECT PROGRAM_ID FROM methods WHERE PROGRAM_ID IS NOT NULL)) AS no_method
FROM measurements"""

STAGE_COUNTS_SQL = """SELECT
  (SELECT count(*) FROM measurements) AS rows_read,
  (SELECT count(*) FROM measurements WHERE ingestion_timestamp BETWEEN TIMESTAMPTZ '2024-04-01 00:00:00+00'
     AND TIMESTAMPTZ '2024-06-30 23:30:00+00') AS rows_in_range,
  (SELECT count(*) FROM measurements m LEFT JOIN methods d ON m.PROGRAM_ID = d.PROGRAM_ID
   WHERE m.ingestion_timestamp BETWEEN TIMESTAMPTZ '2024-04-01 00:00:00+00'
     AND TIMESTAMPTZ '2024-06-30 23:30:00+00') AS rows_after_join"""

EMPTY_ARCHIVE_GUARD_SQL = "SELECT count(*) > 0 AS has_data FROM measurements"

RANGE_REPROCESSING_SQL = metrics_sql(
    "(SELECT * FROM measurements WHERE ingestion_timestamp BETWEEN TIMESTAMPTZ '2024-04-01 00:00:00+00'"
    " AND TIMESTAMPTZ '2024-06-30 23:30:00+00')"
)

DAILY_REPROCESSING_SQL = metrics_sql(
    "(SELECT * FROM measurements WHERE ingestion_timestamp BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00'"
    " - INTERVAL 2000 DAY AND TIMESTAMPTZ '2025-01-01 00:00:00+00')"
)


def _quarter_sql(version: str, start: str, end: str) -> str:
    rows = (
        f"(SELECT * FROM measurements WHERE ingestion_timestamp BETWEEN TIMESTAMPTZ '{start}+00'"
        f" AND TIMESTAMPTZ '{end}+00')"
    )
    return f"SELECT '{version}' AS version_id, q.* FROM ({metrics_sql(rows)}) q"


VERSION_WRITE_SQL = "\nUNION ALL\n".join(
    [
        _quarter_sql("001", "2024-10-01 00:00:00", "2024-12-31 23:59:59.999999"),
        _quarter_sql("002", "2024-07-01 00:00:00", "2024-09-30 23:59:59.999999"),
    ]
)

VERSION_READ_SQL = _quarter_sql("002", "2024-07-01 00:00:00", "2024-09-30 23:59:59.999999")

VERSION_CATALOG_SQL = "SELECT version_id FROM (VALUES ('001'), ('002'), ('003')) v(version_id)"


def decoded_sql(extra: str = "", messages: str = "envelopes") -> str:
    """Records decoded from ``envelopes``: arrays of objects, or a bare object as one record."""
    def text(field: str) -> str:
        v = f"json_extract_string(rec, '$.{field}')"
        return f"CASE WHEN {v} = 'NaN' THEN NULL ELSE {v} END AS {field}"

    def number(field: str) -> str:
        v = f"TRY_CAST(json_extract_string(rec, '$.{field}') AS DOUBLE)"
        return f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS {field}"

    def moment(field: str, sep: str) -> str:
        v = f"json_extract_string(rec, '$.{field}')"
        return (f"(coalesce(try_strptime({v}, '%Y-%m-%d{sep}%H:%M:%S.%f'), "
                f"try_strptime({v}, '%Y-%m-%d{sep}%H:%M:%S')) AT TIME ZONE 'UTC') AS {field}")

    batch = "TRY_CAST(json_extract_string(rec, '$.batch_id') AS DOUBLE)"
    columns = ",\n  ".join([
        text("SITE_ID"), text("PROGRAM_ID"), moment("DATE_SMP", " "), text("SAMPLE_LOCATION"),
        text("SAMPLE_TYPE"), text("WATERBODY_TYPE"), number("PH_LAB"), number("SO4_UEQ_L"),
        number("CA_UEQ_L"), number("ANC_UEQ_L"), moment("ingestion_timestamp", "T"),
        f"CASE WHEN {batch} = floor({batch}) THEN TRY_CAST({batch} AS INTEGER) END AS batch_id",
    ])
    return f"""(WITH msgs AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS txt FROM {messages}
), parsed AS (
  SELECT "partition", "offset", "timestamp",
    CASE WHEN NOT coalesce(json_valid(txt), false) THEN NULL
         WHEN json_type(txt) = 'OBJECT' THEN [json(txt)]
         WHEN json_type(txt) = 'ARRAY' THEN json_extract(txt, '$[*]') END AS recs
  FROM msgs
), usable AS (
  SELECT * FROM parsed WHERE recs IS NOT NULL
    AND coalesce(list_bool_and(list_transform(recs, lambda r: json_type(r) IN ('OBJECT', 'NULL'))), true)
), records AS (
  SELECT "partition", "offset", "timestamp", unnest(recs) AS rec, unnest(range(len(recs))) AS record_index
  FROM usable
)
SELECT {extra}{columns}
FROM records WHERE json_type(rec) = 'OBJECT')"""


DECODED_SQL = decoded_sql()

STREAM_DECODE_SQL = f"SELECT * FROM {DECODED_SQL} d"

UNPARSEABLE_MESSAGES_SQL = """SELECT "partition", "offset" FROM envelopes
WHERE NOT coalesce(json_valid(decode(value)), false)
   OR json_type(decode(value)) NOT IN ('ARRAY', 'OBJECT')
   OR (json_type(decode(value)) = 'ARRAY' AND NOT coalesce(list_bool_and(list_transform(
        json_extract(decode(value), '$[*]'), lambda r: json_type(r) IN ('OBJECT', 'NULL'))), true))"""

PARSE_SAMPLE_DATES_SQL = f"""SELECT "partition", "offset", record_index::INTEGER AS record_index,
  date_text, DATE_SMP
FROM {decoded_sql(extra='"partition", "offset", record_index, '
                          "json_extract_string(rec, '$.DATE_SMP') AS date_text, ")} d"""

ARCHIVE_COMBINE_SQL = f"{ARCHIVE_COLUMNS_SQL}\nUNION ALL\nSELECT * FROM {DECODED_SQL} d"

COMBINED_HOURLY_METRICS_SQL = metrics_sql(f"({ARCHIVE_COMBINE_SQL})")

CLEAN_SAMPLES_SQL = """SELECT
  CASE WHEN SITE_ID = 'NaN' THEN NULL ELSE regexp_replace(trim(SITE_ID), '^([0-9]+)\\.0$', '\\1') END AS SITE_ID,
  CASE WHEN PROGRAM_ID = 'NaN' THEN NULL ELSE PROGRAM_ID END AS PROGRAM_ID,
  CASE WHEN CAST(DATE_SMP AT TIME ZONE 'UTC' AS DATE) = DATE '1900-01-01' THEN NULL ELSE DATE_SMP END AS DATE_SMP,
  CASE WHEN SAMPLE_LOCATION = 'NaN' THEN NULL ELSE SAMPLE_LOCATION END AS SAMPLE_LOCATION,
  CASE WHEN SAMPLE_TYPE = 'NaN' THEN NULL ELSE SAMPLE_TYPE END AS SAMPLE_TYPE,
  CASE WHEN WATERBODY_TYPE = 'NaN' OR trim(WATERBODY_TYPE) = '' THEN NULL
       ELSE upper(substr(trim(WATERBODY_TYPE), 1, 1)) || lower(substr(trim(WATERBODY_TYPE), 2)) END AS WATERBODY_TYPE,
  CASE WHEN isnan(PH_LAB) OR PH_LAB = -9999 THEN NULL ELSE PH_LAB END AS PH_LAB,
  CASE WHEN isnan(SO4_UEQ_L) OR SO4_UEQ_L = -9999 THEN NULL ELSE SO4_UEQ_L END AS SO4_UEQ_L,
  CASE WHEN isnan(CA_UEQ_L) OR CA_UEQ_L = -9999 THEN NULL ELSE CA_UEQ_L END AS CA_UEQ_L,
  CASE WHEN isnan(ANC_UEQ_L) OR ANC_UEQ_L = -9999 THEN NULL ELSE ANC_UEQ_L END AS ANC_UEQ_L,
  ingestion_timestamp, batch_id
FROM measurements"""

CLEAN_HOURLY_METRICS_SQL = metrics_sql(f"({CLEAN_SAMPLES_SQL})")

_MEASURES = ["avg_ph", "std_ph", "avg_sulfate", "avg_calcium", "avg_anc", "sample_count", "unique_sites"]


def _between_sql(rows: str, start: str, end: str) -> str:
    return metrics_sql(f"(SELECT * FROM {rows} WHERE ingestion_timestamp >= TIMESTAMPTZ '{start} 00:00:00+00'"
                       f" AND ingestion_timestamp < TIMESTAMPTZ '{end} 00:00:00+00')")


VERSION_CHANGES_SQL = f"""WITH b AS ({_between_sql("measurements", "2024-04-01", "2024-07-01")}),
a AS ({_between_sql(f"(SELECT DISTINCT * FROM ({ARCHIVE_COLUMNS_SQL}))", "2024-05-01", "2024-08-01")})
SELECT coalesce(b."window", a."window") AS "window", coalesce(b.WATERBODY_TYPE, a.WATERBODY_TYPE) AS WATERBODY_TYPE,
  CASE WHEN b.sample_count IS NULL THEN 'added' WHEN a.sample_count IS NULL THEN 'removed' ELSE 'changed' END AS change,
  {", ".join(f"{side[0]}.{c} AS {side}_{c}" for side in ("before", "after") for c in _MEASURES)}
FROM b FULL JOIN a ON b."window" = a."window" AND b.WATERBODY_TYPE IS NOT DISTINCT FROM a.WATERBODY_TYPE
WHERE b.sample_count IS DISTINCT FROM a.sample_count"""

ARCHIVE_COMPACTION_SQL = """WITH m AS (SELECT * REPLACE (
    CASE WHEN isnan(PH_LAB) THEN NULL ELSE PH_LAB + 0 END AS PH_LAB,
    CASE WHEN isnan(SO4_UEQ_L) THEN NULL ELSE SO4_UEQ_L + 0 END AS SO4_UEQ_L,
    CASE WHEN isnan(CA_UEQ_L) THEN NULL ELSE CA_UEQ_L + 0 END AS CA_UEQ_L,
    CASE WHEN isnan(ANC_UEQ_L) THEN NULL ELSE ANC_UEQ_L + 0 END AS ANC_UEQ_L) FROM measurements),
numbered AS (SELECT *,
    row_number() OVER (same ORDER BY ingestion_timestamp NULLS LAST, batch_id NULLS LAST) AS number,
    count(*) OVER same AS copies
  FROM m WINDOW same AS (PARTITION BY SITE_ID, PROGRAM_ID, DATE_SMP, SAMPLE_LOCATION, SAMPLE_TYPE, WATERBODY_TYPE,
    PH_LAB, SO4_UEQ_L, CA_UEQ_L, ANC_UEQ_L))
SELECT SITE_ID, PROGRAM_ID, DATE_SMP, SAMPLE_LOCATION, SAMPLE_TYPE, WATERBODY_TYPE, PH_LAB, SO4_UEQ_L, CA_UEQ_L,
  ANC_UEQ_L, ingestion_timestamp, batch_id, copies FROM numbered WHERE number = 1"""
