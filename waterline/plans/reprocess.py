"""Batch layer: recompute hourly metrics for a time range of the raw archive.

The archive keeps every decoded row, late ones included, so reprocessing a
range recovers what the live stream dropped.  A run writes its result as a
named version and returns the version's path, or ``None`` when the archive is
missing or empty.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.functions.timefmt import utc_lit
from waterline.operators.enrich import with_method_weight
from waterline.operators.filters import lookback_bounds, time_range
from waterline.operators.metrics import EXACT, chemistry_metrics
from waterline.plans.versions import daily_version_label, default_version_label, list_versions, write_version
from waterline.sources.archive import ARCHIVE_PARTITION, archive_has_data, read_archive_partitioned
from waterline.schemas import EVENT_TIME

FAN_OUT_WEIGHT = "_fan_out"

log = logging.getLogger(__name__)


def range_metrics(
    raw: DataFrame, start, end, methods: DataFrame | None = None, fan_out: bool = False
) -> DataFrame:
    """Hourly metrics of the rows in ``[start, end]``.

    A window cut by the range keeps its full-hour bounds but only the kept
    rows.  With ``fan_out`` each sample counts once per methods row of its
    program (at least once), reproducing metrics aggregated after the methods
    join; the join itself is replaced by a per-program weight.
    """
    rows = time_range(raw, start, end)
    if ARCHIVE_PARTITION in rows.columns:
        rows = rows.drop(ARCHIVE_PARTITION)
    if fan_out:
        if methods is None:
            raise ValueError("fan_out needs the methods dimension")
        rows = with_method_weight(rows, methods, FAN_OUT_WEIGHT)
        return chemistry_metrics(rows, distinct=EXACT, weight=FAN_OUT_WEIGHT)
    return chemistry_metrics(rows, distinct=EXACT)


def reprocess_time_range(
    spark: SparkSession,
    archive_paths: list[str] | str,
    versions_root: str,
    start,
    end,
    version_id: str | None = None,
    methods: DataFrame | None = None,
    fan_out: bool = False,
    run_time: datetime | None = None,
) -> str | None:
    """Recompute the range and store it as a version; return its path or ``None``.

    The guard tests the archive, not the range, so an empty range still
    writes an empty version.
    """
    paths = [archive_paths] if isinstance(archive_paths, str) else list(archive_paths)
    if not archive_has_data(spark, *paths):
        log.warning("no raw data in %s; nothing reprocessed", paths)
        return None
    raw = read_archive_partitioned(spark, *paths)
    metrics = range_metrics(raw, start, end, methods, fan_out)
    if version_id is None:
        version_id = default_version_label(run_time or datetime.now(timezone.utc))
    path = write_version(metrics, versions_root, version_id)
    log.info("reprocessed %s to %s into %s", start, end, path)
    return path


def daily_reprocessing(
    spark: SparkSession,
    archive_paths: list[str] | str,
    versions_root: str,
    run_time: datetime,
    days: int = 2000,
    methods: DataFrame | None = None,
    fan_out: bool = False,
) -> tuple[DataFrame, str | None, DataFrame]:
    """The nightly run: trailing ``days`` up to ``run_time`` into ``daily_<date>``.

    Returns the versions listed before the run, the written path (or
    ``None`` when skipped) and the versions listed after it.
    """
    before = list_versions(spark, versions_root)
    # The catalog is small metadata (one row per version); keep the listing
    # as it was before the run writes a new version.
    before_ids = before.collect()
    start, end = lookback_bounds(run_time, days)
    path = reprocess_time_range(
        spark, archive_paths, versions_root, start, end, daily_version_label(run_time), methods, fan_out
    )
    after = list_versions(spark, versions_root)
    log.info("versions before: %s", sorted(r.version_id for r in before_ids))
    log.info("versions after: %s", sorted(r.version_id for r in after.collect()))
    before_frame = spark.createDataFrame(before_ids, before.schema)
    return before_frame, path, after


def stage_counts(raw: DataFrame, start, end, methods: DataFrame) -> DataFrame:
    """One row: rows read, rows in range, rows after the methods join.

    All three counts come from one scan: the join count is the sum over
    in-range rows of each sample's methods count (at least 1).
    """
    t = F.col(EVENT_TIME)
    in_range = (t >= utc_lit(start)) & (t <= utc_lit(end))
    weighted = with_method_weight(raw.select("PROGRAM_ID", EVENT_TIME), methods, FAN_OUT_WEIGHT)
    return weighted.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(in_range).alias("rows_in_range"),
        F.coalesce(F.sum(F.when(in_range, F.col(FAN_OUT_WEIGHT))), F.lit(0)).cast("long").alias("rows_after_join"),
    )
