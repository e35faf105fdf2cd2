"""Profile operators on hand-made columns: rounding, bin edges, pairwise correlation, boxes."""

import pytest
from pyspark.sql import functions as F

from waterline.operators import profiling
from waterline.operators.quantiles import exact_quantiles


def values(spark, xs, name="x", key=None):
    rows = [(key, name, float(x)) for x in xs]
    return spark.createDataFrame(rows, "g string, column_name string, value double")


def test_missing_share_rounds_half_to_even(spark):
    df = spark.createDataFrame([(None if i == 0 else float(i),) for i in range(32)], "x double")
    (row,) = profiling.missing_values({"t": df}).collect()
    assert row.missing_pct == 3.12 and row.rank == 1


def test_missing_ranks_ties_by_name_and_drops_complete_columns(spark):
    df = spark.createDataFrame([(None, None, 1.0), (1.0, float("nan"), 2.0)], "b double, a double, c double")
    rows = profiling.missing_values({"t": df}).orderBy("rank").collect()
    assert [(r.column_name, r.missing_pct, r.rank) for r in rows] == [("a", 100.0, 1), ("b", 50.0, 2)]


def test_histogram_edges_follow_numpy(spark):
    hist = {r.bin: r["count"] for r in profiling.histograms(values(spark, [0, 1, 15, 29, 30]), 30).collect()}
    assert len(hist) == 30 and sum(hist.values()) == 5
    assert hist[0] == 1 and hist[1] == 1 and hist[15] == 1 and hist[29] == 2


def test_constant_histogram_spans_half_units(spark):
    rows = profiling.histograms(values(spark, [5, 5]), 30).orderBy("bin").collect()
    assert rows[0].bin_start == 4.5 and rows[-1].bin_end == 5.5
    assert [r.bin for r in rows if r["count"]] == [15] and rows[15]["count"] == 2


def test_histogram_without_values_has_no_rows(spark):
    assert profiling.histograms(values(spark, []).where("false"), 30).count() == 0


def test_pairwise_correlation_and_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, None, 1.0), (3.0, 5.0, 1.0), (4.0, 4.0, 1.0)],
                               "x double, y double, k double")
    corr = {(r.column_a, r.column_b): r.corr for r in profiling.correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert corr[("x", "y")] == pytest.approx(0.785714, abs=1e-6) == corr[("y", "x")]
    assert corr[("x", "x")] == pytest.approx(1.0) and corr[("x", "k")] is None and corr[("k", "k")] is None


def test_box_statistics_whiskers_and_outliers(spark):
    vals = values(spark, [1, 2, 3, 4, 5, 6, 7, 8, 100], key="Lake")
    (row,) = profiling.box_statistics(vals, ["g", "column_name"]).collect()
    assert (row.q1, row.median, row.q3) == (3.0, 5.0, 7.0)
    assert (row.whisker_low, row.whisker_high, row.n_outliers) == (1.0, 8.0, 1)
    stats = profiling.box_statistics(vals, ["g", "column_name"])
    assert [r.value for r in profiling.box_outliers(vals, stats, ["g", "column_name"]).collect()] == [100.0]


@pytest.mark.parametrize("n", [1, 2, 7, 5000, 20000])
def test_exact_quantiles_match_numpy(spark, n):
    import numpy as np

    rng = np.random.default_rng(n)
    xs = np.round(rng.normal(6, 1, n), 2)
    xs[: n // 3] = 6.0  # a heavy repeated value, like a stuck sensor
    df = spark.createDataFrame([(float(x),) for x in xs], "v double").withColumn("g", F.lit("a"))
    (row,) = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()
    expected = np.quantile(xs, [0.25, 0.5, 0.75])
    assert [row.q_0, row.q_1, row.q_2] == pytest.approx(list(expected), abs=1e-9)
    assert row.n == n


def test_approx_quartiles_are_group_values_near_the_rank(spark):
    import numpy as np

    xs = np.arange(20000, dtype=float)
    df = spark.createDataFrame([("a", "x", float(x)) for x in xs], "g string, column_name string, value double")
    (row,) = profiling.approx_box_statistics(df, ["g", "column_name"]).collect()
    for q, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
        assert q in set(xs) and abs(q - p * len(xs)) <= max(1, 0.001 * len(xs))


def test_exact_quantiles_over_many_refinement_rounds(spark, monkeypatch):
    import numpy as np

    from waterline.operators import quantiles

    monkeypatch.setattr(quantiles, "BUCKETS", 4)
    monkeypatch.setattr(quantiles, "DIRECT_RANK_ROWS", 8)
    rng = np.random.default_rng(7)
    groups = {
        "hot": np.concatenate([np.round(rng.lognormal(1, 2, 3000), 3), np.full(1500, 2.5)]),
        "mid": np.round(rng.normal(0, 1, 700), 4),
        "tiny": np.array([3.0, -1.0]),
        "flat": np.full(40, 7.0),
        "spread": np.array([-9999.0, 0.0, 1e-12, 2e-12, 5.0, 1e6] * 5),
    }
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.q_0, r.q_1, r.q_2) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    for g, xs in groups.items():
        n, *qs = got[g]
        assert n == len(xs)
        assert qs == pytest.approx(list(np.quantile(xs, [0.25, 0.5, 0.75])), rel=1e-12, abs=1e-12), g
