"""Jobs that keep stored results current as samples arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.plans.archive_jobs import decoded_sql, metrics_sql
from waterline.plans import summaries
from waterline.plans.incremental import CHANGED_BY, MetricsStore
from waterline.schemas import CHEMISTRY_COLUMNS
from waterline.session import new_run_dir, table_path, use_utc
from waterline.sources import envelopes
from waterline.sources.archive import read_archive, reading_cost, write_clustered


def incremental_reprocessing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly metrics of the archive after the records of later polls joined it, and which rows they changed."""
    use_utc(spark)
    store = MetricsStore(spark, new_run_dir(spark, "metrics_store"))
    store.take_in("archive", table_path(tables_dir, "measurements"))
    polled = envelopes.read_envelope_table(spark, table_path(tables_dir, "polled_envelopes"))
    store.add("polls", envelopes.decode(polled))
    return store.metrics().withColumn("touched", F.col(CHANGED_BY) == "polls").drop(CHANGED_BY)


def period_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chemistry metrics of every day, month, quarter and year, from stored hourly summaries."""
    use_utc(spark)
    stored = f"{new_run_dir(spark, 'summaries')}/hourly"
    found = summaries.hourly_summaries(read_archive(spark, table_path(tables_dir, "measurements")))
    found.write.parquet(stored)
    return summaries.period_metrics(spark.read.schema(found.schema).parquet(stored))


def period_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of every month, quarter and year, from stored monthly sketches."""
    use_utc(spark)
    stored = f"{new_run_dir(spark, 'summaries')}/monthly"
    found = summaries.monthly_quantiles(read_archive(spark, table_path(tables_dir, "measurements")))
    found.write.parquet(stored)
    return summaries.period_quartiles(spark.read.schema(found.schema).parquet(stored))


def archive_clustering(spark: SparkSession, tables_dir: str, least_blocks: int = 100, block_rows: int = 5_000_000) -> DataFrame:
    """Store the archive anew by ingestion time, and tell what reading each day of it costs."""
    use_utc(spark)
    archive = read_archive(spark, table_path(tables_dir, "measurements"))
    path = f"{new_run_dir(spark, 'clustering')}/raw"
    write_clustered(archive, path, max(least_blocks, archive.count() // block_rows))
    return reading_cost(spark, path)


# Equivalent SQL (DuckDB, tables registered as views under their names).

_POLLED = decoded_sql(messages="polled_envelopes")
_EVERY = f"""(SELECT WATERBODY_TYPE, SITE_ID, PH_LAB, SO4_UEQ_L, CA_UEQ_L, ANC_UEQ_L, ingestion_timestamp, false AS polled
    FROM measurements
  UNION ALL SELECT WATERBODY_TYPE, SITE_ID, PH_LAB, SO4_UEQ_L, CA_UEQ_L, ANC_UEQ_L, ingestion_timestamp, true
    FROM {_POLLED} p)"""
INCREMENTAL_REPROCESSING_SQL = metrics_sql(_EVERY, distinct="count(DISTINCT SITE_ID) AS unique_sites, bool_or(polled) AS touched")

_PERIODS = """(SELECT p.period, date_trunc(p.period, m.ingestion_timestamp) AS period_start, m.*
  FROM measurements m, (SELECT unnest([{}]) AS period) p WHERE m.ingestion_timestamp IS NOT NULL)"""


def _values(column: str) -> str:
    return f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END"


PERIOD_METRICS_SQL = f"""SELECT period, period_start, WATERBODY_TYPE, avg({_values("PH_LAB")}) AS avg_ph, stddev_samp({_values("PH_LAB")}) AS std_ph,
  avg({_values("SO4_UEQ_L")}) AS avg_sulfate, avg({_values("CA_UEQ_L")}) AS avg_calcium, avg({_values("ANC_UEQ_L")}) AS avg_anc,
  count(*) AS sample_count, count(DISTINCT SITE_ID) AS exact_sites
FROM {_PERIODS.format("'day', 'month', 'quarter', 'year'")} r GROUP BY ALL"""

# Every value with its group, to rank the quartiles.
PERIOD_VALUES_SQL = f"""UNPIVOT (SELECT period, period_start, WATERBODY_TYPE, {", ".join(f"{_values(c)} AS {c}" for c in CHEMISTRY_COLUMNS)}
  FROM {_PERIODS.format("'month', 'quarter', 'year'")} r WHERE WATERBODY_TYPE IS NOT NULL) ON {", ".join(CHEMISTRY_COLUMNS)} INTO NAME column_name VALUE v"""
