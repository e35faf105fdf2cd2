"""The command-line job runner."""

import os

from tests.conftest import tables
from waterline.__main__ import JOBS, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "hourly_metrics" in out and "box_statistics" in out and len(out.splitlines()) == len(JOBS)


def test_runs_a_job_and_stores_the_result(spark, scratch):
    target = os.path.join(scratch, "out")
    assert main(["cardinalities", tables("sf0.001"), target]) == 0
    (row,) = spark.read.parquet(target).collect()
    assert row.distinct_sites > 0 and row.distinct_programs > 0
