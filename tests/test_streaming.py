"""Structured Streaming: late data across micro-batches, and stream equals batch."""

import json
import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from waterline.operators.metrics import EXACT, chemistry_metrics, combine_sites, site_sums
from waterline.sources import envelopes


def _record(site, ingested):
    return {
        "SITE_ID": site, "PROGRAM_ID": "P1", "DATE_SMP": "2020-01-02 00:00:00", "SAMPLE_LOCATION": "OUTLET",
        "SAMPLE_TYPE": "ROUTINE", "WATERBODY_TYPE": "Lake", "PH_LAB": 6.0, "SO4_UEQ_L": 1.0, "CA_UEQ_L": 2.0,
        "ANC_UEQ_L": 3.0, "ingestion_timestamp": f"2024-01-01T{ingested}:00.000000", "batch_id": 1,
    }


# One file per micro-batch; times on 2024-01-01.
LATE_FILES = [["10:10", "10:20"], ["12:30"], ["12:40"], ["10:30", "11:15"], ["15:00"]]


def _write_landing(spark, folder, files=LATE_FILES):
    for i, times in enumerate(files):
        value = json.dumps([_record(f"S{i}{j}", t) for j, t in enumerate(times)]).encode()
        row = [(None, value, "wq", 0, i, datetime(2024, 1, 1, i), 0)]
        path = os.path.join(folder, f"batch_{i}")
        spark.createDataFrame(row, envelopes.ENVELOPE_SCHEMA).coalesce(1).write.parquet(path)
        stamp = time.time() - 100 + i * 10
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (stamp, stamp))


def _counts(df):
    return {r.window.start.hour: r.sample_count for r in df.collect()}


def test_sketch_sites_stay_within_bound_of_exact(spark):
    from waterline.plans.archive_jobs import approx_hourly_sites

    folder = tables("sf0.01")
    approx = approx_hourly_sites(spark, folder).alias("a")
    rows = envelopes.decode(envelopes.read_envelope_table(spark, f"{folder}/envelopes.parquet"))
    exact = chemistry_metrics(rows, distinct=EXACT).alias("e")
    joined = approx.join(
        exact,
        on=(F.col("a.window") == F.col("e.window")) & F.col("a.WATERBODY_TYPE").eqNullSafe(F.col("e.WATERBODY_TYPE")),
    )
    a, e = F.col("a.approx_unique_sites"), F.col("e.unique_sites")
    assert joined.count() == exact.count()
    assert joined.where((F.abs(a - e) > e * 0.15) | ((e <= 1) & (a != e))).count() == 0


def test_site_sums_combine_to_the_metrics_of_all_rows(spark):
    # Made up for the test: a null site, a site seen twice, NaN and null values.
    hour = datetime(2024, 1, 1, 10, 5)
    rows = [("A", 6.0, 1.0), ("A", 6.0, None), ("B", 6.2, float("nan")), (None, None, 3.0)]
    samples = spark.createDataFrame(
        [(s, "Lake", hour, ph, so4, None, None) for s, ph, so4 in rows] + [("C", None, hour, 5.0, 1.0, 1.0, 1.0)] * 3,
        "SITE_ID string, WATERBODY_TYPE string, ingestion_timestamp timestamp, PH_LAB double, SO4_UEQ_L double, "
        "CA_UEQ_L double, ANC_UEQ_L double",
    )
    found = {r.WATERBODY_TYPE: r for r in combine_sites(site_sums(samples)).collect()}
    lake, untyped = found["Lake"], found[None]
    assert (lake.sample_count, lake.unique_sites, lake.avg_sulfate, lake.avg_calcium) == (4, 2, 2.0, None)
    assert lake.avg_ph == pytest.approx(18.2 / 3) and lake.std_ph == pytest.approx(0.2 / 3**0.5)
    assert (untyped.sample_count, untyped.unique_sites, untyped.avg_ph, untyped.std_ph) == (3, 1, 5.0, 0.0)
