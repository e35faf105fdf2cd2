"""Data profiles as tables: quality, yearly trends, distributions, correlations and boxes.

Every profile is one or two aggregations over the data; results are small
long-format tables (one row per table/column/bin/pair), never pandas frames
on the Spark driver.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterline.functions.binning import bin_edge, bin_index, bin_range
from waterline.functions.cleaning import is_missing, nan_to_null
from waterline.functions.numeric import round_half_even
from waterline.functions.timefmt import utc_year
from waterline.operators.joins import broadcast_if_small
from waterline.operators.quantiles import approx_quantiles, exact_quantiles
from waterline.schemas import CHEMISTRY_COLUMNS, GROUP_KEY, SAMPLE_TIME


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each named table."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in tables.items()
    ]
    return _union(frames)


def missing_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Share of missing values (null, or NaN in doubles) per column, ranked within each table.

    Percentages are ``100 * missing / rows`` rounded to two decimals with ties
    to even; only columns with a positive rounded share are kept.
    """
    frames = []
    for name, df in tables.items():
        counts = [F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f.name) for f in df.schema.fields]
        wide = df.agg(F.count(F.lit(1)).alias("_rows"), *counts)
        long = wide.unpivot("_rows", [f.name for f in df.schema.fields], "column_name", "missing")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", "missing", "_rows"))
    pct = F.try_divide(F.lit(100.0) * F.col("missing").cast("double"), F.col("_rows").cast("double"))
    scored = _union(frames).select("table_name", "column_name", round_half_even(pct, 2).alias("missing_pct"))
    kept = scored.where(F.col("missing_pct") > 0)
    w = Window.partitionBy("table_name").orderBy(F.desc("missing_pct"), F.asc("column_name"))
    return kept.withColumn("rank", F.row_number().over(w).cast("int"))


def cardinalities(samples: DataFrame) -> DataFrame:
    """Distinct non-null sites and programs, compared as exact strings."""
    return samples.agg(
        F.count_distinct("SITE_ID").alias("distinct_sites"),
        F.count_distinct("PROGRAM_ID").alias("distinct_programs"),
    )


def distinct_values(samples: DataFrame, column: str = GROUP_KEY) -> DataFrame:
    """Distinct values of a column, null included, in no defined order."""
    return samples.select(column).distinct()


def samples_per_year(samples: DataFrame, time_col: str = SAMPLE_TIME) -> DataFrame:
    """Samples per UTC calendar year of the sampling date, ascending."""
    dated = samples.where(F.col(time_col).isNotNull())
    counts = dated.groupBy(utc_year(F.col(time_col)).alias("year")).agg(F.count(F.lit(1)).alias("sample_count"))
    return counts.orderBy("year")


def annual_mean(samples: DataFrame, column: str = "PH_LAB", time_col: str = SAMPLE_TIME,
                alias: str = "avg_ph") -> DataFrame:
    """Mean of a chemistry column per UTC calendar year; null for a year without values."""
    dated = samples.where(F.col(time_col).isNotNull())
    means = dated.groupBy(utc_year(F.col(time_col)).alias("year")).agg(F.avg(nan_to_null(F.col(column))).alias(alias))
    return means.orderBy("year")


def long_values(df: DataFrame, columns: list[str], keys: list[str] | None = None) -> DataFrame:
    """``keys``, ``column_name`` and ``value`` for every non-null, non-NaN value of ``columns``."""
    keys = keys or []
    wide = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    long = wide.unpivot(keys, columns, "column_name", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def histograms(values: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histograms per ``column_name`` over each column's own range.

    Bins are half-open ``[edge(i), edge(i + 1))`` except the last, which is
    closed; a constant column spans ``value ± 0.5``.  All bins are listed,
    empty ones with count 0.  A column without values has no rows.
    """
    ranges = values.groupBy("column_name").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    lo, hi = bin_range(F.col("_min"), F.col("_max"))
    # One row per profiled column, however many values there are.
    ranges = F.broadcast(ranges.select("column_name", lo.alias("lo"), hi.alias("hi")))
    binned = values.join(ranges, on="column_name").select(
        "column_name", bin_index(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin")
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = ranges.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = all_bins.join(counts, on=["column_name", "bin"], how="left")
    return full.select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        bin_edge(F.col("bin"), F.col("lo"), F.col("hi"), bins).alias("bin_start"),
        bin_edge(F.col("bin") + 1, F.col("lo"), F.col("hi"), bins).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def correlation_matrix(df: DataFrame, columns: list[str] = CHEMISTRY_COLUMNS) -> DataFrame:
    """Pairwise Pearson correlations, each pair over rows having both values.

    One aggregation computes the co-moments of every pair; a pair with fewer
    than two rows or a constant column has a null correlation.
    """
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    pairs = [(a, b) for a, b in product(columns, columns) if columns.index(a) <= columns.index(b)]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a), F.col(b)
        aggs += [
            F.regr_sxy(y, x).alias(f"sxy{i}"),
            F.regr_sxx(y, x).alias(f"sxx{i}"),
            F.regr_syy(y, x).alias(f"syy{i}"),
        ]
    moments = clean.agg(*aggs)
    entries = []
    for a, b in product(columns, columns):
        i = pairs.index((a, b) if (a, b) in pairs else (b, a))
        corr = F.try_divide(F.col(f"sxy{i}"), F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}")))
        entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), corr.alias("corr")))
    return moments.select(F.inline(F.array(*entries)))


def box_statistics(values: DataFrame, keys: list[str], work_dir: str | None = None) -> DataFrame:
    """Quartiles, Tukey whiskers and outlier counts per ``keys`` from long ``value`` rows.

    Quartiles interpolate linearly between order statistics.  The low whisker
    is the smallest value at or above ``q1 - 1.5 iqr`` (never above ``q1``), the
    high whisker the largest at or below ``q3 + 1.5 iqr`` (never below ``q3``);
    outliers lie beyond the whiskers, which is the same as beyond the fences.
    """
    quartiles = exact_quantiles(values, keys, "value", [0.25, 0.5, 0.75], work_dir).select(
        *keys, F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quartiles.withColumns(
        {"_low_fence": F.col("q1") - F.lit(1.5) * iqr, "_high_fence": F.col("q3") + F.lit(1.5) * iqr}
    )
    v = F.col("value")
    joined = values.join(broadcast_if_small(fences.select(*keys, "_low_fence", "_high_fence")), on=keys)
    ends = joined.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_low_fence"), v)).alias("_lowest_inside"),
        F.max(F.when(v <= F.col("_high_fence"), v)).alias("_highest_inside"),
        F.count_if((v < F.col("_low_fence")) | (v > F.col("_high_fence"))).alias("n_outliers"),
    )
    out = fences.join(ends, on=keys)
    low = F.when(F.col("_lowest_inside").isNull() | (F.col("_lowest_inside") > F.col("q1")), F.col("q1")).otherwise(
        F.col("_lowest_inside")
    )
    high = F.when(
        F.col("_highest_inside").isNull() | (F.col("_highest_inside") < F.col("q3")), F.col("q3")
    ).otherwise(F.col("_highest_inside"))
    return out.select(
        *keys, "q1", "median", "q3", low.alias("whisker_low"), high.alias("whisker_high"),
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def box_outliers(values: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Every value below its group's low whisker or above its high whisker."""
    bounds = broadcast_if_small(stats.select(*keys, "whisker_low", "whisker_high"))
    v = F.col("value")
    flagged = values.join(bounds, on=keys).where((v < F.col("whisker_low")) | (v > F.col("whisker_high")))
    return flagged.select(*keys, "value")


def approx_box_statistics(values: DataFrame, keys: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles from a mergeable sketch, for groups too large to rank exactly."""
    q = approx_quantiles(values, keys, "value", [0.25, 0.5, 0.75], accuracy)
    return q.select(*keys, F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"))


def _union(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result

