"""Publishing jobs: equivalent SQL, the JSON round trip and previews."""

import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, duck_frame, spark_frame
from tests.conftest import tables
from waterline.plans import publish_jobs as jobs
from waterline.sources import envelopes

CASES = [
    (jobs.numeric_widening, jobs.NUMERIC_WIDENING_SQL),
    (jobs.backfill_stamp, jobs.BACKFILL_STAMP_SQL),
    (jobs.assign_batches, jobs.ASSIGN_BATCHES_SQL),
    (jobs.batch_totals, jobs.BATCH_TOTALS_SQL),
    (jobs.envelope_roundtrip, jobs.ENVELOPE_ROUNDTRIP_SQL),
    (jobs.load_verification, jobs.LOAD_VERIFICATION_SQL),
    (jobs.table_publication, jobs.TABLE_PUBLICATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_publish_job_matches_equivalent_sql(spark, scale, job, sql):
    folder = tables(scale)
    assert_same_rows(spark_frame(job(spark, folder)), duck_frame(duck(folder), sql))


def test_published_messages_decode_to_the_stamped_rows(spark):
    folder = tables("odd")
    messages = jobs.table_publication(spark, folder)
    decoded = envelopes.decode(messages.select(F.col("value").cast("binary").alias("value")))
    stamped = jobs.assign_batches(spark, folder).drop("row_index")
    assert decoded.exceptAll(stamped).count() == 0
    assert stamped.exceptAll(decoded).count() == 0


def test_messages_hold_ten_records_in_order(spark):
    messages = jobs.table_publication(spark, tables("sf0.001")).orderBy("batch_id").collect()
    sizes = [m.record_count for m in messages]
    assert all(s == 10 for s in sizes[:-1]) and 1 <= sizes[-1] <= 10
    assert [m.batch_id for m in messages] == list(range(1, len(messages) + 1))
    first = json.loads(messages[0].value)
    assert len(first) == messages[0].record_count
    assert first[0]["ingestion_timestamp"] == "2025-01-01T00:00:00.000000"
    assert all(r["batch_id"] == 1 for r in first)
    assert set(first[0]) == {
        "SITE_ID", "PROGRAM_ID", "DATE_SMP", "SAMPLE_LOCATION", "SAMPLE_TYPE", "WATERBODY_TYPE",
        "PH_LAB", "SO4_UEQ_L", "CA_UEQ_L", "ANC_UEQ_L", "ingestion_timestamp", "batch_id",
    }


def test_preview_has_five_stored_rows(spark):
    folder = tables("odd")
    preview = jobs.preview_rows(spark, folder)
    assert preview.count() == 5
    stored = spark.read.parquet(f"{folder}/measurements.parquet")
    assert preview.exceptAll(stored).count() == 0


def test_offline_sink_stores_one_message_per_batch(spark, scratch):
    import os

    from waterline.operators.batching import write_messages

    messages = jobs.table_publication(spark, tables("sf0.001"))
    path = os.path.join(scratch, "topic")
    write_messages(messages, path)
    stored = spark.read.parquet(path)
    assert stored.count() == messages.count()
    decoded = envelopes.decode(stored)
    assert decoded.count() == spark.read.parquet(f"{tables('sf0.001')}/measurements.parquet").count()


def test_publication_sends_every_batch_and_fails_with_its_sink(spark):
    folder, sent = tables("sf0.001"), []
    messages = jobs.table_publication(spark, folder, send=lambda m: sent.append(m.count()))
    assert sent == [messages.count()] and sent[0] > 0

    def broken(_):
        raise ConnectionError("no broker")

    with pytest.raises(ConnectionError):
        jobs.table_publication(spark, folder, send=broken)


def test_load_verification_logs_schema_and_five_rows(spark, caplog):
    with caplog.at_level("INFO", logger="waterline"):
        jobs.load_verification(spark, tables("sf0.001"))
    lines = [r.getMessage() for r in caplog.records if r.getMessage().startswith("methods: ")]
    assert len(lines) == 6 and "PROGRAM_ID:string" in lines[0]
