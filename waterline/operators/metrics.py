"""Chemistry metrics per time window and waterbody type.

The same function serves the batch layer (exact distinct sites) and the
stream (approximate distinct sites, or sums per site for exact ones).  All
measures are algebraic or sketch-based, so Spark combines them map-side
before the shuffle and one hot window never gathers its raw rows in a task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterline.functions.cleaning import clean_chemistry
from waterline.schemas import CHEMISTRY_COLUMNS, EVENT_TIME, GROUP_KEY, METRIC_MEANS

# Resolution of pH in weighted standard deviations.
PH_STEP = 1e-7

EXACT = "exact"  # count_distinct, batch only
APPROX = "approx"  # HLL sketch, bounded state per group


def sketch_log_k(rsd: float) -> int:
    """HLL register-count exponent for a relative standard error (about 1.04 / sqrt(2^k))."""
    return min(21, max(4, math.ceil(math.log2((1.04 / rsd) ** 2))))


def _distinct_sites(mode: str, rsd: float) -> tuple[str, Column]:
    site = F.col("SITE_ID")
    if mode == EXACT:
        return "unique_sites", F.count_distinct(site)
    if mode == APPROX:
        # The DataSketches HLL keeps small sets as exact coupon lists before
        # switching to registers, so windows with a handful of sites are
        # counted exactly; approx_count_distinct's dense registers are not.
        return "approx_unique_sites", F.hll_sketch_estimate(F.hll_sketch_agg(site, sketch_log_k(rsd)))
    raise ValueError(f"unknown distinct mode {mode!r}")


def _unweighted_measures() -> list[Column]:
    ph = F.col("PH_LAB")
    return [
        F.avg(ph).alias("avg_ph"),
        F.stddev_samp(ph).alias("std_ph"),
        *[F.avg(F.col(src)).alias(name) for name, src in METRIC_MEANS.items() if name != "avg_ph"],
        F.count(F.lit(1)).alias("sample_count"),
    ]


def _sums(weight: Column) -> dict[str, Column]:
    """Sums over rows repeated ``weight`` times, without materialising the repeats.

    All measures but the site count follow from them, and sums of parts add up to those of the whole.
    """
    # Sums of squares nearly cancel, so they are kept as whole numbers of PH_STEP, which add up exactly.
    ph = F.round(F.col("PH_LAB") / PH_STEP).cast("decimal(18,0)")
    times = weight.cast("decimal(18,0)")
    sums = {
        "rows": F.sum(weight),
        "ph_rows": F.sum(F.when(ph.isNotNull(), times)),
        "ph_sum": F.sum((ph * times).cast("decimal(38,0)")),
        "ph_squares": F.sum((ph * ph * times).cast("decimal(38,0)")),
    }
    for name, source in METRIC_MEANS.items():
        value, w = F.col(source), weight.cast("double")
        sums |= {f"{name}_sum": F.sum(value * w), f"{name}_rows": F.sum(F.when(value.isNotNull(), w))}
    return sums


def _measures(sums: dict[str, Column]) -> list[Column]:
    n = sums["ph_rows"].cast("decimal(38,0)")
    spread = (n * sums["ph_squares"] - sums["ph_sum"] * sums["ph_sum"]).cast("double")
    count = n.cast("double")
    var = F.when(count > 1, spread / (count * (count - 1)) * PH_STEP**2)
    means = [F.try_divide(sums[f"{name}_sum"], sums[f"{name}_rows"]).alias(name) for name in METRIC_MEANS]
    return [means[0], F.sqrt(var).alias("std_ph"), *means[1:], sums["rows"].cast("long").alias("sample_count")]


def mergeable_sums() -> dict[str, Column]:
    """Sums over samples that are enough for all measures but the site count, by name."""
    return _sums(F.lit(1))


def added_up() -> dict[str, Column]:
    """The sums of a whole from the stored ``mergeable_sums`` of its parts."""
    return {name: F.sum(name) for name in mergeable_sums()}


def measures_of(sums: dict[str, Column]) -> list[Column]:
    """Means, standard deviation and sample count from sums."""
    return _measures(sums)


def _in_windows(df: DataFrame, time_col: str, window: str) -> tuple[DataFrame, Column]:
    clean = clean_chemistry(df, CHEMISTRY_COLUMNS).where(F.col(time_col).isNotNull())
    return clean, F.window(F.col(time_col), window).alias("window")


def site_sums(
    df: DataFrame, time_col: str = EVENT_TIME, window: str = "1 hour", key: str = GROUP_KEY, weight: str | None = None
) -> DataFrame:
    """Sums per window, key value and site, from which ``combine_sites`` makes metrics.

    A stream keeps them as its state where sites must be counted exactly: one small row for
    each site, spread over tasks, instead of one row that holds all sites of a busy window.
    """
    clean, hour = _in_windows(df, time_col, window)
    sums = _sums(F.col(weight) if weight else F.lit(1))
    return clean.groupBy(hour, F.col(key), "SITE_ID").agg(*(c.alias(name) for name, c in sums.items()))


def add_site_sums(sums: DataFrame, key: str = GROUP_KEY) -> DataFrame:
    """One row per window, key value and site again, where ``sums`` holds those of several parts of the data."""
    by = ["window", key, "SITE_ID"]
    return sums.groupBy(*by).agg(*(F.sum(c).cast(kind).alias(c) for c, kind in sums.dtypes if c not in by))


def combine_sites(sums: DataFrame, key: str = GROUP_KEY) -> DataFrame:
    """The measures of ``chemistry_metrics`` with exact ``unique_sites``, from the rows of ``site_sums``."""
    names = [c for c in sums.columns if c not in ("window", key, "SITE_ID")]
    measures = _measures({name: F.sum(name) for name in names})
    return sums.groupBy("window", key).agg(*measures, F.count("SITE_ID").alias("unique_sites"))


def chemistry_metrics(
    df: DataFrame,
    time_col: str = EVENT_TIME,
    window: str = "1 hour",
    key: str = GROUP_KEY,
    distinct: str = EXACT,
    rsd: float = 0.05,
    weight: str | None = None,
) -> DataFrame:
    """One row per epoch-aligned ``[start, end)`` window and exact key value (null is a group).

    Measures: ``avg_ph``, ``std_ph`` (sample, null under two values),
    ``avg_sulfate``, ``avg_calcium``, ``avg_anc`` (means of non-null values;
    NaN counts as null), ``sample_count`` (all rows) and the distinct count of
    non-null ``SITE_ID``.  With ``weight``, each row counts that many times,
    which reproduces aggregating after a one-to-many join.
    """
    clean, hour = _in_windows(df, time_col, window)
    name, distinct_expr = _distinct_sites(distinct, rsd)
    measures = _measures(_sums(F.col(weight))) if weight else _unweighted_measures()
    return clean.groupBy(hour, F.col(key)).agg(*measures, distinct_expr.alias(name))
