"""Profiling jobs against their equivalent SQL."""

import pytest

from tests.compare import assert_same_rows, duck, duck_frame, spark_frame
from tests.conftest import tables
from waterline.plans import profile_jobs as jobs

CASES = [
    (jobs.table_shapes, jobs.TABLE_SHAPES_SQL),
    (jobs.missing_values, jobs.MISSING_VALUES_SQL),
    (jobs.cardinalities, jobs.CARDINALITIES_SQL),
    (jobs.waterbody_types, jobs.WATERBODY_TYPES_SQL),
    (jobs.samples_per_year, jobs.SAMPLES_PER_YEAR_SQL),
    (jobs.annual_ph, jobs.ANNUAL_PH_SQL),
    (jobs.elevation_histogram, jobs.ELEVATION_HISTOGRAM_SQL),
    (jobs.elevation_ph_pairs, jobs.ELEVATION_PH_PAIRS_SQL),
    (jobs.chemistry_histograms, jobs.CHEMISTRY_HISTOGRAMS_SQL),
    (jobs.correlation_matrix, jobs.CORRELATION_MATRIX_SQL),
    (jobs.box_statistics, jobs.BOX_STATISTICS_SQL),
    (jobs.box_outliers, jobs.BOX_OUTLIERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_equivalent_sql(spark, scale, job, sql):
    folder = tables(scale)
    actual = spark_frame(job(spark, folder))
    expected = duck_frame(duck(folder), sql)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sketch_quartiles_stay_within_rank_tolerance(spark, scale):
    import math

    folder = tables(scale)
    approx = {(r.WATERBODY_TYPE, r.column_name): r for r in jobs.approx_box_statistics(spark, folder).collect()}
    con = duck(folder)
    for (wtype, column), row in approx.items():
        vals = sorted(v for (v,) in con.execute(
            f"SELECT {column} FROM measurements WHERE WATERBODY_TYPE = ? AND {column} IS NOT NULL "
            f"AND NOT isnan({column})", [wtype]).fetchall())
        n = len(vals)
        slack = max(1, math.ceil(0.001 * n))
        for q, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks, (wtype, column, q)
            assert min(abs(r - p * n) for r in ranks) <= slack, (wtype, column, p)


def test_report_holds_the_values_of_every_section(spark):
    folder = tables("sf0.001")
    report = {(r.section, r.subject, r.metric): r.value for r in jobs.profiling_report(spark, folder).collect()}
    assert {key[0] for key in report} == {
        "table_shapes", "missing_values", "cardinalities", "samples_per_year", "annual_ph", "elevation_histogram",
        "chemistry_histograms", "correlation_matrix", "box_statistics",
    }
    for row in jobs.annual_ph(spark, folder).collect():
        assert report["annual_ph", str(row.year), "avg_ph"] == pytest.approx(row.avg_ph)
    sites, programs = jobs.cardinalities(spark, folder).first()
    assert report["cardinalities", "measurements", "distinct_sites"] == sites
