"""Decoding of broker messages, including malformed and mistyped ones."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from waterline.operators.batching import encode_batches, with_stored_order
from waterline.sources import envelopes
from waterline.schemas import MEASUREMENT_SCHEMA


def messages(spark, values):
    rows = [(None, v.encode("utf-8"), "wq", 0, i, datetime(2024, 1, 1), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, envelopes.ENVELOPE_SCHEMA)


# Message payloads below are made up for the test, including the truncated
# and mistyped ones.
REC = ('{"SITE_ID": "S1", "PROGRAM_ID": "P1", "DATE_SMP": "2020-01-02 00:00:00", "SAMPLE_LOCATION": " Inlet ",'
       ' "SAMPLE_TYPE": "ROUTINE", "WATERBODY_TYPE": "lake", "PH_LAB": 6.5, "SO4_UEQ_L": 10, "CA_UEQ_L": 2.5,'
       ' "ANC_UEQ_L": -3.25, "ingestion_timestamp": "2024-03-05T10:32:39.123456", "batch_id": 4}')


def test_arrays_objects_and_empties(spark):
    df = messages(spark, [f"[{REC}, {REC}]", REC, "[]", "[{oops", "5", "null"])
    decoded = envelopes.decode(df, keep=("offset",))
    counts = {r.offset: r["count"] for r in decoded.groupBy("offset").count().collect()}
    assert counts == {0: 2, 1: 1}
    assert sorted(r.offset for r in envelopes.unparseable(df).collect()) == [3, 4, 5]


def test_values_are_typed_and_kept(spark):
    (row,) = envelopes.decode(messages(spark, [REC])).collect()
    assert row.SAMPLE_LOCATION == " Inlet " and row.WATERBODY_TYPE == "lake"
    assert row.PH_LAB == 6.5 and row.SO4_UEQ_L == 10.0 and row.batch_id == 4
    assert row.ingestion_timestamp == datetime(2024, 3, 5, 10, 32, 39, 123456)
    assert row.DATE_SMP == datetime(2020, 1, 2)


def test_mistyped_missing_and_numeric_ids(spark):
    values = [
        '[{"SITE_ID": NaN, "PH_LAB": NaN, "DATE_SMP": "NaT", "CA_UEQ_L": "x", "LAB_COMMENT": "ok", "batch_id": 2}]',
        '{"SITE_ID": 20000083.0, "PROGRAM_ID": "NaN", "PH_LAB": "x", "SO4_UEQ_L": 1e2}',
    ]
    rows = sorted(envelopes.decode(messages(spark, values)).collect(), key=lambda r: r.batch_id or 0)
    second, first = rows
    assert first.SITE_ID is None and first.PH_LAB is None and first.DATE_SMP is None and first.CA_UEQ_L is None
    assert first.batch_id == 2
    assert second.SITE_ID == "20000083.0" and second.PROGRAM_ID is None and second.PH_LAB is None
    assert second.SO4_UEQ_L == 100.0


def test_sample_dates_mark_non_dates(spark):
    values = ['[{"DATE_SMP": "2001-05-02 00:00:00"}, {"DATE_SMP": "NaT"}, {}]']
    rows = sorted(envelopes.sample_dates(messages(spark, values)).collect(), key=lambda r: r.record_index)
    assert [r.date_text for r in rows] == ["2001-05-02 00:00:00", "NaT", None]
    assert rows[0].DATE_SMP == datetime(2001, 5, 2) and rows[1].DATE_SMP is None and rows[2].DATE_SMP is None


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
number = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64))
moment = st.one_of(st.none(), st.datetimes(min_value=datetime(1990, 1, 1), max_value=datetime(2030, 1, 1)))
sample = st.tuples(
    st.one_of(st.none(), text), st.one_of(st.none(), text), moment, text, text, st.one_of(st.none(), text),
    number, number, number, number, moment, st.one_of(st.none(), st.integers(0, 2**31 - 1)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(sample, min_size=1, max_size=25))
def test_encode_then_decode_is_identity(spark, tmp_path_factory, rows):
    import math

    def clean(r):
        return tuple(
            None if (isinstance(v, float) and math.isnan(v)) or v == "NaN" else v for v in r
        )

    folder = str(tmp_path_factory.mktemp("roundtrip"))
    spark.createDataFrame(rows, MEASUREMENT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)
    numbered = with_stored_order(spark.read.schema(MEASUREMENT_SCHEMA).parquet(folder))
    from pyspark.sql import functions as F

    numbered = numbered.withColumn("_m", (F.floor(F.col("row_index") / 10) + 1).cast("int"))
    decoded = envelopes.decode(encode_batches(numbered, batch_col="_m").select(F.col("value").cast("binary")))
    expected = spark.createDataFrame([clean(r) for r in rows], MEASUREMENT_SCHEMA)
    assert decoded.exceptAll(expected).count() == 0
    assert expected.exceptAll(decoded).count() == 0


@pytest.mark.parametrize("text, sites", [
    ('[{"SITE_ID":"a"},{"SITE_ID":"b"}]', ["a", "b"]), ('\n{"SITE_ID":"a"} ', ["a"]), ("[]", []), ("{}", [None]),
    ('[1,{"SITE_ID":"a"},null,"x"]', ["a"]), ('["{\\"SITE_ID\\":\\"x\\"}",{"SITE_ID":"{q}"}]', ["{q}"]), ('{"SITE_ID":20000083.0}', ["20000083.0"]),
    ('"{\\"SITE_ID\\":\\"x\\"}"', None), ('"[1]"', None), ('[{"SITE_ID":"a"}', None), ('[{"SITE_ID":"a"}] x', None), ("[],[]", None),
    ('{"SITE_ID":"a"},{"SITE_ID":"b"}', None), ("null", None), ("", None), (None, None),
])
def test_only_arrays_and_objects_are_parsed(spark, text, sites):
    """Messages made up for the test, with the sites of their records, or None where they are no array or object."""
    message = spark.createDataFrame([(0, 1, None if text is None else text.encode())], "partition int, offset long, value binary")
    assert envelopes.unparseable(message).count() == (sites is None)
    assert [r.SITE_ID for r in envelopes.decode(message).collect()] == (sites or [])


def test_a_message_is_parsed_once(spark, capsys):
    messages(spark, [REC]).select(envelopes.parse_records(F.col("value"))).explain("extended")
    plan = capsys.readouterr().out.split("Optimized Logical Plan")[1].split("Physical Plan")[0]
    assert plan.count("cast(value") == 1


def test_computed_messages_are_not_computed_to_count_their_partitions(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = messages(spark, [f"[{REC}]"] * 20)
    envelopes.decode(rows.mapInArrow(count, rows.schema).repartition("offset"), stored=False).schema
    assert seen.value == 0
    assert envelopes.decode(rows.mapInArrow(count, rows.schema).repartition("offset"), stored=False).count() == seen.value == 20
