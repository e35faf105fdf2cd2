"""Physical-plan checks: pushdown, pruning, join strategy, no Python in the hot paths."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from waterline.operators.metrics import EXACT, chemistry_metrics
from waterline.plans import archive_jobs, profile_jobs, publish_jobs
from waterline.sources.archive import read_archive

PYTHON_STAGES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_reaches_the_parquet_scan(spark):
    text = plan(archive_jobs.time_range_filter(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(ingestion_timestamp), GreaterThanOrEqual(ingestion_timestamp" in text


def test_metrics_read_only_the_columns_they_use(spark):
    text = plan(archive_jobs.hourly_metrics(spark, tables("sf0.001")))
    assert "ReadSchema: struct<SITE_ID:string,WATERBODY_TYPE:string,PH_LAB:double" in text
    assert "DATE_SMP" not in text and "SAMPLE_LOCATION" not in text


@pytest.mark.parametrize("job", [archive_jobs.enrich_sites, archive_jobs.enrich_methods,
                                 archive_jobs.hourly_metrics_fan_out, archive_jobs.orphan_samples])
def test_dimensions_are_broadcast(spark, job):
    text = plan(job(spark, tables("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


@pytest.mark.parametrize("job", [archive_jobs.hourly_metrics, archive_jobs.hourly_metrics_fan_out,
                                 archive_jobs.stream_decode, profile_jobs.chemistry_histograms,
                                 profile_jobs.correlation_matrix, publish_jobs.table_publication])
def test_no_python_stage(spark, job):
    text = plan(job(spark, tables("sf0.001")))
    assert not any(stage in text for stage in PYTHON_STAGES)


def test_fan_out_metrics_never_materialise_the_methods_join(spark):
    text = plan(archive_jobs.hourly_metrics_fan_out(spark, tables("sf0.001")))
    assert "PARAMETER" not in text and "METHOD_DESCRIPTION" not in text


def test_repartitioning_changes_nothing(spark):
    raw = read_archive(spark, f"{tables('odd')}/measurements.parquet")

    def rounded(df):
        return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    base = rounded(chemistry_metrics(raw, distinct=EXACT))
    for shuffled in (raw.repartition(7), raw.repartition(3, "SITE_ID"), raw.coalesce(1)):
        other = rounded(chemistry_metrics(shuffled, distinct=EXACT))
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_broadcast_needs_both_bounds(spark):
    from waterline.operators.joins import broadcast_if_small

    dim = spark.range(100).selectExpr("id", "repeat('x', 1000) AS note")
    small = broadcast_if_small(dim, max_rows=1000, max_bytes=1_000_000)
    wide = broadcast_if_small(dim, max_rows=1000, max_bytes=10_000)
    many = broadcast_if_small(dim, max_rows=10, max_bytes=1_000_000)
    facts = spark.range(1000).withColumn("id", F.col("id") % 100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(facts.join(small, "id"))
        assert "BroadcastHashJoin" not in plan(facts.join(wide, "id"))
        assert "BroadcastHashJoin" not in plan(facts.join(many, "id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sites_too_many_to_broadcast_are_joined_without_sorting_the_samples(spark, monkeypatch, capsys):
    from waterline.operators import enrich, joins

    monkeypatch.setattr(joins, "fits_broadcast", lambda dim: False)
    samples = spark.range(100).selectExpr("string(id % 7) AS SITE_ID", "id AS sample")
    sites = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "c"), (None, "d")], "SITE_ID string, SITE_NAME string")
    joined = enrich.with_sites(samples, sites)
    joined.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan.replace("SortMergeJoin", "Sort")
    assert joined.count() == 100 + samples.where("SITE_ID = '1'").count()


def test_samples_of_a_single_row_group_are_dealt_to_all_cores(spark, tmp_path):
    from waterline.operators.enrich import with_methods

    path, split = str(tmp_path / "samples"), "spark.sql.files.maxPartitionBytes"
    samples = spark.range(4000).selectExpr("concat('P', id % 3) AS PROGRAM_ID", "uuid() AS sample")
    samples.coalesce(1).write.parquet(path)
    methods = spark.createDataFrame([("P0", "a"), ("P0", "b"), ("P1", "c"), (None, "d")], "PROGRAM_ID string, METHOD string")
    before = spark.conf.get(split)
    spark.conf.set(split, "8192")
    try:
        stored = spark.read.parquet(path)
        assert stored.rdd.getNumPartitions() >= 8 and stored.select(F.spark_partition_id()).distinct().count() == 1
        tasks = with_methods(stored, methods).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(split, before)
    assert sum(row["count"] for row in tasks) == 4000 + 1334
    assert len(tasks) >= 4 and max(row["count"] for row in tasks) < 1000
