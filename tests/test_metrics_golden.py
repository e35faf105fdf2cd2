"""Hourly metrics on hand-made samples, counted once and with the methods fan-out."""

import math

import pytest

from tests.rows import samples
from waterline.operators.enrich import with_method_weight, with_methods
from waterline.operators.filters import time_range
from waterline.operators.metrics import EXACT, chemistry_metrics
from waterline.schemas import METHODS_SCHEMA

GOLDEN = [
    ("A", "P1", "Lake", 6.0, 10.0, 20.0, 30.0, "2024-01-01 10:00:00"),
    ("B", "P1", "Lake", 7.0, 20.0, None, -10.0, "2024-01-01 10:20:00"),
    ("C", "P2", "Lake", 5.0, 60.0, 50.0, 40.0, "2024-01-01 10:59:59.999999"),
    ("A", "P1", "Lake", None, 30.0, 20.0, 0.0, "2024-01-01 10:30:00"),
    ("D", "P9", "Stream", 4.5, 80.0, 10.0, -20.0, "2024-01-01 10:15:00"),
    ("A", "P1", "Lake", 6.5, 12.0, 22.0, 32.0, "2024-01-01 11:00:00"),
    ("E", "P2", None, 8.0, 5.0, 5.0, 5.0, "2024-01-01 10:45:00"),
    ("B", "P1", "Lake", 9.0, 1.0, 1.0, 1.0, None),
]


def methods(spark):
    rows = [("P1", f"param{i}", 1990, None, "M", "method") for i in range(3)] + [("P2", "p", 1990, None, "M", "m")]
    return spark.createDataFrame(rows, METHODS_SCHEMA)


def by_key(df):
    return {(r.window.start.hour, r.WATERBODY_TYPE): r for r in df.collect()}


def check(row, expected):
    names = ["avg_ph", "std_ph", "avg_sulfate", "avg_calcium", "avg_anc", "sample_count", "unique_sites"]
    for name, want in zip(names, expected):
        got = getattr(row, name)
        if want is None:
            assert got is None, name
        else:
            assert got == pytest.approx(want, abs=1e-6), name


def test_each_sample_counted_once(spark):
    out = by_key(chemistry_metrics(samples(spark, GOLDEN), distinct=EXACT))
    assert set(out) == {(10, None), (10, "Stream"), (10, "Lake"), (11, "Lake")}
    check(out[(10, None)], [8, None, 5, 5, 5, 1, 1])
    check(out[(10, "Stream")], [4.5, None, 80, 10, -20, 1, 1])
    check(out[(10, "Lake")], [6, 1, 30, 30, 15, 4, 3])
    check(out[(11, "Lake")], [6.5, None, 12, 22, 32, 1, 1])


@pytest.mark.parametrize("materialise_join", [True, False])
def test_fan_out_reproduces_joined_counts(spark, materialise_join):
    rows = samples(spark, GOLDEN)
    if materialise_join:
        out = by_key(chemistry_metrics(with_methods(rows, methods(spark)), distinct=EXACT))
    else:
        weighted = with_method_weight(rows, methods(spark), "w")
        out = by_key(chemistry_metrics(weighted, distinct=EXACT, weight="w"))
    check(out[(10, "Lake")], [6.285714, 0.755929, 24, 24.285714, 10, 10, 3])
    check(out[(11, "Lake")], [6.5, 0, 12, 22, 32, 3, 1])
    check(out[(10, None)], [8, None, 5, 5, 5, 1, 1])
    check(out[(10, "Stream")], [4.5, None, 80, 10, -20, 1, 1])


def test_closed_range_keeps_first_seven_rows(spark):
    kept = time_range(samples(spark, GOLDEN), "2024-01-01 10:00:00", "2024-01-01 11:00:00")
    assert kept.count() == 7


def test_nan_counts_as_null(spark):
    rows = [("A", "P1", "Lake", float("nan"), 1.0, float("nan"), 2.0, "2024-01-01 10:00:00"),
            ("B", "P1", "Lake", 6.0, 3.0, 4.0, float("nan"), "2024-01-01 10:10:00")]
    (row,) = chemistry_metrics(samples(spark, rows), distinct=EXACT).collect()
    assert row.avg_ph == 6.0 and row.std_ph is None and row.avg_calcium == 4.0 and row.avg_anc == 2.0
    assert not math.isnan(row.avg_sulfate) and row.sample_count == 2


def test_standardised_samples_fold_spellings_and_codes(spark):
    from waterline.functions.cleaning import standardize_samples

    # Made-up dirty rows of the kinds seen in exports.
    rows = [
        ("20000083.0", "P1", " lake ", 6.0, -9999.0, 1.0, -9999.0, "2024-01-01 10:00:00"),
        ("VT0001 ", "P1", "LAKE", 7.0, 2.0, 1.0, 3.0, "2024-01-01 10:10:00"),
        ("AB.0", "P1", "Stream", 7.0, 2.0, 1.0, 3.0, "2024-01-01 10:10:00"),
    ]
    out = standardize_samples(samples(spark, rows)).collect()
    assert [r.SITE_ID for r in out] == ["20000083", "VT0001", "AB.0"]
    assert [r.WATERBODY_TYPE for r in out] == ["Lake", "Lake", "Stream"]
    assert out[0].SO4_UEQ_L is None and out[0].ANC_UEQ_L is None and out[1].SO4_UEQ_L == 2.0
