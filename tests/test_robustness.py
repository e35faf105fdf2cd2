"""Rules that hold whatever the session, the size or the message looks like."""

import pytest
from pyspark.sql import functions as F

from waterline.functions.cleaning import standard_type
from waterline.operators.filters import time_range
from waterline.operators.metrics import chemistry_metrics
from tests.conftest import tables
from waterline.plans.ingest_jobs import conform_samples
from waterline.sources import archive, envelopes
from waterline.sources.workbooks import read_cells


def test_month_filter_keeps_rows_written_in_another_time_zone(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT timestamp_seconds(s) AS ingestion_timestamp FROM VALUES (1711933200), (1714521599), (1712000000) t(s)")
        archive.write_archive(times, scratch + "/raw")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = archive.read_archive_partitioned(spark, scratch + "/raw")
    assert {r.ingest_month for r in rows.collect()} == {"2024-04"}
    in_april = ("2024-04-01 00:00:00", "2024-04-30 23:59:59")
    assert time_range(rows, *in_april).count() == time_range(rows.drop("ingest_month"), *in_april).count() == 3


@pytest.mark.parametrize("low, high, expected", [(7.3, 7.3, 0.0), (7.3, 7.3001, 0.00005)])
def test_weighted_deviation_of_close_values(spark, low, high, expected):
    rows = spark.range(400_000).select(
        F.lit("2024-01-01").cast("timestamp").alias("ingestion_timestamp"), F.lit("Lake").alias("WATERBODY_TYPE"), F.lit("s").alias("SITE_ID"),
        F.when(F.col("id") % 2 == 0, low).otherwise(high).alias("PH_LAB"),
        *(F.lit(None).cast("double").alias(c) for c in ("SO4_UEQ_L", "CA_UEQ_L", "ANC_UEQ_L")), F.lit(50).alias("w"),
    )
    deviation = chemistry_metrics(rows, weight="w").first().std_ph
    assert deviation == 0 if expected == 0 else abs(deviation - expected) < 1e-7


# Made-up messages, most of them damaged on purpose.
@pytest.mark.parametrize("value, sites", [
    ('[{"SITE_ID":"A"},5]', ["A"]), ('[7,{"SITE_ID":"A"},null,"x",{"SITE_ID":"B"}]', ["A", "B"]), ('{"SITE_ID":"A"}', ["A"]), ("[]", []),
    ('{"SITE_ID":"A"} trailing', None), ('[{"SITE_ID":"A"}', None), ("PING", None), ("", None), ("5", None), ('[1,2]', []), ('{"SITE_ID":"A"},{"SITE_ID":"B"}', None),
    (' [{"SITE_ID": 12.0, "PH_LAB": NaN}] ', ["12.0"]),
])
def test_messages_are_decoded_record_by_record(spark, value, sites):
    messages = spark.createDataFrame([(value.encode(), 0, 0)], "value binary, partition int, offset long")
    assert [r.SITE_ID for r in envelopes.decode(messages).collect()] == (sites or [])
    assert envelopes.unparseable(messages).count() == (sites is None)


def test_long_types_stay_whole(spark):
    text = "lake " * 300_000 + "end"
    assert spark.createDataFrame([(text,)], "t string").select(F.length(standard_type(F.col("t")))).first()[0] == len(text)


def test_numeric_ids_keep_their_digits(spark):
    table = spark.createDataFrame([(20000083.0,), (None,), (1.5,)], "SITE_ID double")
    assert [r.SITE_ID for r in conform_samples(table).collect()] == ["20000083", None, "1.5"]


def test_workbooks_are_decoded_in_several_tasks(spark):
    cells = read_cells(spark.read.parquet(f"{tables('sf0.1')}/workbooks.parquet"))
    tasks = cells.select("path", F.spark_partition_id().alias("task")).distinct().collect()
    assert len({r.task for r in tasks}) > 1 and len(tasks) == len({r.path for r in tasks})
