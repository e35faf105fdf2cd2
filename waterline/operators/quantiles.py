"""Exact and approximate quantiles per group without sorting a group in one task.

``exact_quantiles`` finds order statistics by bucket refinement: each round
counts the candidate values of every target rank into equal-width buckets
(a map-side combined aggregation), keeps the one bucket that holds the target
rank and narrows the interval to that bucket's actual minimum and maximum.
A target is settled when its interval collapses to one value, or when its
bucket is small enough to rank directly.  Only per-bucket counts and the
small target table travel; no group's values are ever gathered together, so
a group holding a third of all rows costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterline.operators.joins import broadcast_if_small
from waterline.session import reliable_checkpoint

BUCKETS = 4096
DIRECT_RANK_ROWS = 65_536
MAX_ROUNDS = 64


def _targets(stats: DataFrame, keys: list[str], probabilities: list[float]) -> DataFrame:
    """One row per (group, rank) needed for linear interpolation of each probability."""
    rows = []
    for p in probabilities:
        pos = (F.col("n") - 1) * F.lit(float(p))
        rows.append(F.struct(F.floor(pos).cast("long").alias("k")))
        rows.append(F.struct(F.ceil(pos).cast("long").alias("k")))
    exploded = stats.select(*keys, "lo", "hi", F.explode(F.array(*rows)).alias("t"))
    return exploded.select(*keys, "t.k", "lo", "hi", F.lit(0).cast("long").alias("below")).distinct()


def exact_quantiles(
    values: DataFrame, keys: list[str], value_col: str, probabilities: list[float], work_dir: str | None = None
) -> DataFrame:
    """Linear-interpolation quantiles of ``value_col`` per ``keys`` (nulls ignored).

    Returns ``keys``, ``n`` and one column ``q_<i>`` per probability, with
    ``position = p * (n - 1)`` interpolated between its neighbouring order
    statistics.  ``work_dir`` (a shared folder) stores the round state so the
    lineage stays short; without it the state is checkpointed to the
    session's checkpoint directory.

    Every target rank of a group starts in the same interval ``[min, max]``.
    Each round counts the values of every open interval into ``BUCKETS``
    equal-width buckets (each value lies in at most one open interval of its
    group, because intervals are buckets of earlier rounds), then moves each
    target into the bucket holding its rank.
    """
    vals = values.select(*keys, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    stats = _cut(
        vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")),
        work_dir, "stats",
    )
    targets = _cut(_targets(stats, keys, probabilities), work_dir, "targets_0")
    found = []
    candidates = vals
    for round_no in range(MAX_ROUNDS):
        found.append(targets.where(F.col("lo") == F.col("hi")).select(*keys, "k", F.col("lo").alias("value")))
        open_targets = targets.where(F.col("lo") < F.col("hi"))
        if open_targets.isEmpty():
            break
        intervals = broadcast_if_small(open_targets.select(*keys, "lo", "hi", "below").distinct())
        inside = candidates.join(intervals, on=keys).where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
        width = (F.col("hi") - F.col("lo")) / F.lit(float(BUCKETS))
        offset = F.coalesce(F.floor(F.try_divide(F.col("_v") - F.col("lo"), width)), F.lit(0))
        bucket = F.least(offset, F.lit(BUCKETS - 1)).cast("int")
        counts = inside.groupBy(*keys, "lo", "below", bucket.alias("b")).agg(
            F.count(F.lit(1)).alias("cnt"), F.min("_v").alias("bmin"), F.max("_v").alias("bmax")
        )
        w = Window.partitionBy(*keys, "lo").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
        ranked = counts.withColumn("before", F.col("below") + F.coalesce(F.sum("cnt").over(w), F.lit(0)))
        chosen = open_targets.select(*keys, "k", "lo").join(ranked, on=[*keys, "lo"]).where(
            (F.col("before") <= F.col("k")) & (F.col("k") < F.col("before") + F.col("cnt"))
        )
        chosen = _cut(chosen.select(*keys, "k", "cnt", "bmin", "bmax", "before"), work_dir, f"chosen_{round_no}")
        small = chosen.where((F.col("cnt") <= DIRECT_RANK_ROWS) & (F.col("bmin") < F.col("bmax")))
        if not small.isEmpty():
            found.append(_rank_directly(candidates, small, keys))
        nxt = chosen.where((F.col("cnt") > DIRECT_RANK_ROWS) | (F.col("bmin") == F.col("bmax")))
        targets = _cut(
            nxt.select(*keys, "k", F.col("bmin").alias("lo"), F.col("bmax").alias("hi"), F.col("before").alias("below")),
            work_dir,
            f"targets_{round_no + 1}",
        )
        if targets.where(F.col("lo") < F.col("hi")).isEmpty():
            continue
        # Later rounds only look at values inside some still-open interval.
        candidates = _cut(_in_intervals(candidates, targets, keys), work_dir, f"candidates_{round_no + 1}")
    else:
        raise RuntimeError("quantile refinement did not converge")
    order_stats = found[0]
    for frame in found[1:]:
        order_stats = order_stats.unionByName(frame)
    # One row per group: stored once, so later joins and broadcasts reuse it.
    return _cut(_interpolate(stats, order_stats, keys, probabilities), work_dir, "quantiles")


def _in_intervals(candidates: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
    """Values inside an open interval of their group.

    The intervals of one group are buckets of earlier rounds, so two of them
    are either equal or disjoint; after ``distinct`` each value matches at
    most one and is kept once.
    """
    intervals = targets.where(F.col("lo") < F.col("hi")).select(*keys, "lo", "hi").distinct()
    inside = candidates.join(broadcast_if_small(intervals), on=keys).where(
        (F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi"))
    )
    return inside.select(*keys, "_v")


def _rank_directly(candidates: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Settle targets whose bucket holds few values by ranking that bucket's values once."""
    buckets = broadcast_if_small(small.select(*keys, "bmin", "bmax", "before").distinct())
    inside = candidates.join(buckets, on=keys).where((F.col("_v") >= F.col("bmin")) & (F.col("_v") <= F.col("bmax")))
    w = Window.partitionBy(*keys, "bmin").orderBy("_v")
    ranked = inside.select(*keys, "bmin", "_v", (F.row_number().over(w) - 1 + F.col("before")).alias("k"))
    wanted = small.select(*keys, "bmin", "k")
    return ranked.join(wanted, on=[*keys, "bmin", "k"]).select(*keys, "k", F.col("_v").alias("value"))


def _interpolate(stats: DataFrame, order_stats: DataFrame, keys: list[str], probabilities: list[float]) -> DataFrame:
    per_group = order_stats.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("k", "value"))).alias("_os"))
    joined = stats.join(per_group, on=keys, how="left")
    cols = []
    for i, p in enumerate(probabilities):
        pos = (F.col("n") - 1) * F.lit(float(p))
        k_lo = F.floor(pos).cast("long")
        k_hi = F.ceil(pos).cast("long")
        v_lo = F.element_at(F.col("_os"), k_lo)
        v_hi = F.element_at(F.col("_os"), k_hi)
        frac = pos - k_lo
        cols.append(F.when(k_lo == k_hi, v_lo).otherwise(v_lo + (v_hi - v_lo) * frac).alias(f"q_{i}"))
    return joined.select(*keys, "n", *cols)


def _cut(df: DataFrame, work_dir: str | None, name: str) -> DataFrame:
    """Materialise small round state and cut its lineage."""
    if work_dir:
        path = f"{work_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)
    return reliable_checkpoint(df)


def approx_quantiles(values: DataFrame, keys: list[str], value_col: str, probabilities: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles from a mergeable sketch: each result is a group value within ``n / accuracy`` ranks."""
    v = F.col(value_col)
    agg = values.where(v.isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(v, [float(p) for p in probabilities], accuracy).alias("_q")
    )
    return agg.select(*keys, *[F.col("_q")[i].alias(f"q_{i}") for i in range(len(probabilities))])
