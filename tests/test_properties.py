"""Hypothesis properties of the histogram and quantile operators."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from waterline.operators import profiling
from waterline.operators.quantiles import exact_quantiles

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False, width=64)
values = st.lists(st.one_of(finite, st.sampled_from([0.0, 1.5, -2.25])), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None)
@given(values)
def test_bins_hold_every_value_once(spark, xs):
    df = spark.createDataFrame([("x", float(x)) for x in xs], "column_name string, value double")
    bins = profiling.histograms(df, 30).orderBy("bin").collect()
    assert len(bins) == 30 and sum(b["count"] for b in bins) == len(xs)
    expected, _ = np.histogram(xs, bins=30)
    assert [b["count"] for b in bins] == expected.tolist()


@settings(max_examples=12, deadline=None)
@given(values, st.integers(min_value=1, max_value=3))
def test_exact_quantiles_equal_numpy(spark, xs, groups):
    rows = [(f"g{i % groups}", float(x)) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q_0, r.q_1, r.q_2) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    for g in {r[0] for r in rows}:
        member = [v for key, v in rows if key == g]
        want = np.quantile(member, [0.25, 0.5, 0.75])
        assert list(got[g]) == pytest.approx(list(want), rel=1e-9, abs=1e-9)


def test_nulls_and_nan_are_not_values(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "x double")
    long = profiling.long_values(df, ["x"])
    assert sorted(r.value for r in long.collect()) == [1.0, 3.0]
    assert long.where(F.isnan("value")).count() == 0
