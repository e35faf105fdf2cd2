"""Time-range selection on the archive's event time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterline.functions.timefmt import utc, utc_lit
from waterline.schemas import EVENT_TIME


def time_range(df: DataFrame, start, end, time_col: str = EVENT_TIME) -> DataFrame:
    """Rows with ``start <= time <= end``, both ends inclusive; null times are dropped.

    The predicate is a plain comparison on the stored column, so Parquet scans
    receive it as a pushed filter and skip row groups outside the range.  On
    an archive partitioned by ingestion month (an ``ingest_month`` column) the
    matching month range is added as a partition filter as well; rows of an
    unpartitioned archive have a null month and are kept for the exact test.
    """
    t = F.col(time_col)
    rows = df.where((t >= utc_lit(start)) & (t <= utc_lit(end)))
    if time_col == EVENT_TIME and "ingest_month" in df.columns:
        # A day more on both sides covers folders whose months were taken in another time zone.
        first, last = ((utc(t) + timedelta(days=d)).strftime("%Y-%m") for t, d in ((start, -1), (end, 1)))
        month = F.col("ingest_month")
        rows = rows.where(month.isNull() | month.between(first, last))
    return rows


def lookback_bounds(run_time: datetime | str, days: int) -> tuple[datetime, datetime]:
    end = utc(run_time)
    return end - timedelta(days=days), end


def lookback(df: DataFrame, run_time, days: int = 2000, time_col: str = EVENT_TIME) -> DataFrame:
    """Rows ingested in the ``days`` up to and including ``run_time``."""
    start, end = lookback_bounds(run_time, days)
    return time_range(df, start, end, time_col)
