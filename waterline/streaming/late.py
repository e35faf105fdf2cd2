"""Rows the append-mode metrics drop because their window was already closed.

Which rows are too late depends on how the stream was cut into micro-batches,
so Spark itself decides: a second query over the same messages, with the same
watermark and windows, stores the messages and windows whose records it lets
through.  All records of a message in one window share their fate.  The
records missing there are the late ones; the raw archive still holds them, so
reprocessing recovers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterline.functions.timefmt import utc_lit
from waterline.operators.metrics import EXACT, chemistry_metrics
from waterline.schemas import EVENT_TIME, GROUP_KEY, MEASUREMENT_COLUMNS
from waterline.sources import envelopes

PLACE = ("partition", "offset")


def on_time_records(messages: DataFrame, delay: str = "1 hour", window: str = "1 hour") -> DataFrame:
    """Message and window of every streamed record whose window was still open, to be written in append mode.

    Run it over the same micro-batches as the metrics.  Its state holds one row per message
    and window until the window closes.
    """
    timed = envelopes.decode(messages, keep=PLACE).select(*PLACE, EVENT_TIME).withWatermark(EVENT_TIME, delay)
    return timed.select(F.window(EVENT_TIME, window).alias("window"), *PLACE).dropDuplicates()


def late_rows(messages: DataFrame, on_time: DataFrame, window: str = "1 hour") -> DataFrame:
    """Samples of the stored ``messages`` that the stream found too late, given what ``on_time_records`` wrote.

    Samples without an event time belong to no window and are not listed.  A message that
    is stored twice counts as on time if either copy was.
    """
    dated = envelopes.decode(messages, keep=PLACE).where(F.col(EVENT_TIME).isNotNull())
    placed = dated.withColumn("window", F.window(EVENT_TIME, window))
    return placed.join(on_time, ["window", *PLACE], "left_anti").select(*PLACE, *MEASUREMENT_COLUMNS)


def recovered_windows(archived: DataFrame, emitted: DataFrame, watermark: str) -> DataFrame:
    """Windows that lost late rows: how many, the emitted metrics (``live_``) and those over all archived rows.

    ``watermark`` is the last one of the query that emitted the windows, as
    its progress reports it.  Windows that were still open then lost nothing.
    """
    measures = ["avg_ph", "std_ph", "avg_sulfate", "avg_calcium", "avg_anc", "sample_count"]
    live = emitted.select(
        F.col("window").alias("live_window"), F.col(GROUP_KEY).alias("live_key"), *(F.col(c).alias(f"live_{c}") for c in measures)
    )
    closed = chemistry_metrics(archived, distinct=EXACT).where(F.col("window.end") <= utc_lit(watermark))
    same = (F.col("window") == F.col("live_window")) & F.col(GROUP_KEY).eqNullSafe(F.col("live_key"))
    both = closed.join(live, same, "left").fillna(0, ["live_sample_count"])
    return both.withColumn("dropped_rows", F.col("sample_count") - F.col("live_sample_count")).where("dropped_rows > 0").select(
        "window", GROUP_KEY, "dropped_rows", *(f"live_{c}" for c in measures), *measures, "unique_sites"
    )
