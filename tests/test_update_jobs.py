"""Stored metrics that are kept current: jobs against their equivalent SQL, and the store itself."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, duck_frame, spark_frame
from tests.conftest import tables
from tests.rows import samples
from waterline.operators.metrics import chemistry_metrics
from waterline.plans import update_jobs
from waterline.plans.incremental import MetricsStore
from waterline.sources.archive import read_archive, write_clustered

CASES = [(update_jobs.incremental_reprocessing, update_jobs.INCREMENTAL_REPROCESSING_SQL)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_equivalent_sql(spark, scale, job, sql):
    folder = tables(scale)
    assert_same_rows(spark_frame(job(spark, folder)), duck_frame(duck(folder), sql))


FIRST = [("A", "P", "Lake", 6.0, 1.0, None, 3.0, "2024-04-02 10:10:00"), ("A", "P", "Lake", 7.0, 2.0, 2.0, 3.0, "2024-04-02 10:20:00"),
         ("B", "P", None, 5.0, 1.0, 2.0, 3.0, "2024-04-02 10:00:00"), ("C", "P", "Lake", float("nan"), 1.0, 2.0, 3.0, "2024-05-31 23:59:59")]
LATER = [("A", "P", "Lake", 8.0, 1.0, 2.0, 3.0, "2024-04-02 10:59:59"), (None, "P", "Lake", 8.5, 1.0, 2.0, 3.0, "2024-04-02 10:00:00"),
         ("D", "P", None, 5.5, 1.0, 2.0, 3.0, "2024-04-02 10:30:00"), ("E", "P", "Stream", 5.5, 1.0, 2.0, 3.0, "2024-06-01 00:00:00"),
         ("F", "P", "Stream", 5.5, 1.0, 2.0, 3.0, None)]


def metric_rows(df):
    rounded = lambda v: round(v, 9) if isinstance(v, float) else v
    return sorted(tuple(map(rounded, row)) for row in df.selectExpr("string(window)", "coalesce(WATERBODY_TYPE, '-')", "* except (window, WATERBODY_TYPE)").collect())


@pytest.mark.parametrize("portions", [[FIRST, LATER], [LATER, FIRST], [LATER[2:], FIRST[:1], LATER[:2], FIRST[1:]]])
def test_portions_in_any_order_equal_a_full_run(spark, scratch, portions):
    store = MetricsStore(spark, scratch)
    assert store.metrics().count() == store.archive().count() == 0
    for i, rows in enumerate(portions):
        assert store.add(f"load {i}", samples(spark, rows))
    everything = samples(spark, FIRST + LATER)
    assert metric_rows(store.metrics().drop("changed_by")) == metric_rows(chemistry_metrics(everything))
    assert store.archive().exceptAll(everything).count() == everything.exceptAll(store.archive()).count() == 0


def test_only_touched_windows_change_and_repeated_loads_do_nothing(spark, scratch):
    store = MetricsStore(spark, scratch)
    store.add("first", samples(spark, FIRST))
    earlier = store.metrics()
    before = metric_rows(earlier)
    assert not store.add("first", samples(spark, LATER)) and metric_rows(store.metrics()) == before
    assert store.add("nothing", samples(spark, [])) and metric_rows(store.metrics()) == before
    store.add("later", samples(spark, LATER))
    changed = {(r.window.start.month, r.WATERBODY_TYPE): r.changed_by for r in store.metrics().collect()}
    assert changed == {(4, "Lake"): "later", (4, None): "later", (5, "Lake"): "first", (6, "Stream"): "later"}
    assert metric_rows(earlier) == before, "a reader that started earlier keeps its rows"
    assert not store.add("later", samples(spark, LATER)) and store.archive().count() == len(FIRST + LATER)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_period_metrics_equal_those_over_all_samples(spark, scale):
    folder = tables(scale)
    found = spark_frame(update_jobs.period_metrics(spark, folder))
    exact = duck_frame(duck(folder), update_jobs.PERIOD_METRICS_SQL)
    assert_same_rows(found.drop(columns="approx_unique_sites"), exact.drop(columns="exact_sites"))
    both = found.merge(exact, on=["period", "period_start", "WATERBODY_TYPE"])
    assert len(both) == len(found)
    assert ((both.approx_unique_sites - both.exact_sites).abs() <= 0.15 * both.exact_sites).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_period_quartiles_are_values_of_the_right_rank(spark, scale):
    folder = tables(scale)
    con = duck(folder)
    con.register("found", update_jobs.period_quartiles(spark, folder).toArrow())
    con.execute(f"CREATE TABLE vals AS {update_jobs.PERIOD_VALUES_SQL}")
    keys = "period, period_start, WATERBODY_TYPE, column_name"
    ranks = ", ".join(f"count(*) FILTER (v < {q}) + 1 AS {q}_low, count(*) FILTER (v <= {q}) AS {q}_high" for q in ("q1", "median", "q3"))
    rows = con.execute(f"SELECT count(*) AS n, any_value(n_values) AS n_values, {ranks} FROM vals JOIN found USING ({keys}) GROUP BY {keys}").df()
    assert len(rows) == con.execute("SELECT count(*) FROM found").fetchone()[0] == con.execute(f"SELECT count(*) FROM (SELECT DISTINCT {keys} FROM vals)").fetchone()[0]
    assert (rows.n == rows.n_values).all()
    for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        low, high, allowed = rows[f"{name}_low"], rows[f"{name}_high"], np.ceil(0.01 * rows.n)
        assert (low <= high).all(), "a quartile is one of the values"
        assert ((low <= share * rows.n + allowed) & (high >= share * rows.n - allowed)).all()


def test_a_clustered_archive_keeps_all_rows_and_reads_days_cheaply(spark, scratch):
    folder = tables("sf0.01")
    archive = read_archive(spark, f"{folder}/measurements.parquet")
    write_clustered(archive, scratch + "/raw", 100)
    stored = read_archive(spark, scratch + "/raw")
    assert stored.exceptAll(archive).count() == archive.exceptAll(stored).count() == 0
    spans = stored.where("ingestion_timestamp IS NOT NULL").groupBy(F.input_file_name().alias("file"), F.date_trunc("month", "ingestion_timestamp")).agg(
        F.min("ingestion_timestamp"), F.max("ingestion_timestamp")
    )
    ordered = sorted(tuple(r)[2:] for r in spans.collect())
    assert len(ordered) > 90 and all(a[1] <= b[0] for a, b in zip(ordered, ordered[1:])), "two files share one moment at most"
    cost = update_jobs.archive_clustering(spark, folder).toPandas()
    assert cost.ingestion_day.is_unique and cost.samples.sum() == archive.where("ingestion_timestamp IS NOT NULL").count()
    assert (cost.samples <= cost.scanned).all() and (cost.scanned <= cost.month_samples).all()
    assert (cost.scanned < cost.month_samples / 2).mean() > 0.8
