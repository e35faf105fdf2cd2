"""Summaries that are stored once and merged for any longer period, without reading the archive again.

A summary holds sums and sketches.  Those of several hours or months add up
to that of the whole, so every value weighs the same however the time was cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterline.functions.cleaning import clean_chemistry
from waterline.operators.metrics import added_up, measures_of, mergeable_sums, sketch_log_k
from waterline.schemas import CHEMISTRY_COLUMNS, EVENT_TIME, GROUP_KEY

SITES = "sites"
SITE_ERROR = 0.03
# Rank error of the quantile sketches: about 0.5 % for this size, also after merging.
SKETCH_SIZE = 1000


def hourly_summaries(samples: DataFrame) -> DataFrame:
    """One mergeable row per hour and waterbody type: sums of the chemistry and a sketch of the sites."""
    clean = clean_chemistry(samples, CHEMISTRY_COLUMNS).where(F.col(EVENT_TIME).isNotNull())
    sums = [total.alias(name) for name, total in mergeable_sums().items()]
    sites = F.hll_sketch_agg("SITE_ID", sketch_log_k(SITE_ERROR)).alias(SITES)
    return clean.groupBy(F.window(EVENT_TIME, "1 hour")["start"].alias("hour"), GROUP_KEY).agg(*sums, sites)


def _periods(rows: DataFrame, time_col: str, periods: tuple[str, ...]) -> DataFrame:
    """Each row once per kind of period, with the first instant of the one it lies in (in a UTC session)."""
    kinds = F.array(*(F.struct(F.lit(p).alias("period"), F.date_trunc(p, time_col).alias("period_start")) for p in periods))
    return rows.withColumn("_period", F.explode(kinds)).select("*", "_period.*").drop("_period")


def period_metrics(summaries: DataFrame) -> DataFrame:
    """Chemistry metrics per day, month, quarter and year, and an estimate of the distinct sites, from hourly summaries."""
    rows = _periods(summaries, "hour", ("day", "month", "quarter", "year"))
    sites = F.hll_sketch_estimate(F.hll_union_agg(SITES)).alias("approx_unique_sites")
    return rows.groupBy("period", "period_start", GROUP_KEY).agg(*measures_of(added_up()), sites)


def monthly_quantiles(samples: DataFrame) -> DataFrame:
    """One mergeable quantile sketch per month, waterbody type and chemistry column."""
    clean = clean_chemistry(samples, CHEMISTRY_COLUMNS).where(F.col(EVENT_TIME).isNotNull() & F.col(GROUP_KEY).isNotNull())
    values = clean.select(
        F.date_trunc("month", EVENT_TIME).alias("month"), GROUP_KEY,
        F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CHEMISTRY_COLUMNS))).alias("v"),
    ).select("month", GROUP_KEY, "v.*").where("value IS NOT NULL")
    return values.groupBy("month", GROUP_KEY, "column_name").agg(
        F.count("value").alias("n_values"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")
    )


def period_quartiles(summaries: DataFrame) -> DataFrame:
    """Quartiles per month, quarter and year from the monthly sketches; each is a value that occurs."""
    rows = _periods(summaries, "month", ("month", "quarter", "year"))
    merged = rows.groupBy("period", "period_start", GROUP_KEY, "column_name").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    return merged.select("period", "period_start", GROUP_KEY, "column_name", "n_values", *quartiles)
