"""Messages of the measurement stream and their decoding into samples.

A message value is UTF-8 JSON: an array of up to ten sample records, or a
bare object standing for one record.  Decoding is permissive: unknown fields
are ignored, absent or mistyped values become null, bare ``NaN`` is read as a
missing number, and a number sent for a text field keeps its JSON text
(``20000083.0``).  Text that is not a JSON array or object yields no rows and
is reported separately.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waterline.functions.cleaning import nan_text_to_null, nan_to_null
from waterline.functions.timefmt import parse_publish_time, parse_sample_date
from waterline.operators.joins import spread
from waterline.schemas import MEASUREMENT_SCHEMA, TEXT_COLUMNS

# Schema of the broker's records, as the Kafka source hands them over.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Every record field is first read as text; typing happens afterwards so one
# mistyped field never nulls its neighbours.
_RECORD_TEXT = T.StructType([T.StructField(f.name, T.StringType()) for f in MEASUREMENT_SCHEMA.fields])
RECORDS_TYPE = T.ArrayType(_RECORD_TEXT)

_TEXT_FIELDS = TEXT_COLUMNS + ["DATE_SMP", "ingestion_timestamp"]
_FIELD_ALT = "|".join(_TEXT_FIELDS)
# A JSON number, or a bare NaN / Infinity token, right after a text field's key.
_NUMBER_IN_TEXT_FIELD = (
    r'("(?:' + _FIELD_ALT + r')"\s*:\s*)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)'
)

_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}


def message_text(value: Column) -> Column:
    """The message value as text, with number tokens in text fields quoted as their JSON text.

    A bare ``NaN`` there becomes the text ``NaN``, which typing turns into null.
    """
    return F.regexp_replace(value.cast("string"), _NUMBER_IN_TEXT_FIELD, '$1"$2"')


def parse_records(value: Column) -> Column:
    """Array of text records, or null when the value is not one complete JSON array or object.

    Nearly all messages are arrays of records and parse in one step.  The others
    are read element by element: one that is not an object becomes null and leaves
    its neighbours alone.  A value is read as the first of two array elements, which
    only works if nothing follows it.
    """
    return _once(_once(message_text(value), _records_of), lambda found: F.when(found["array"] | (F.size(found["records"]) == 1), found["records"]))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _records_of(text: Column) -> Column:
    """The records of a message text, and whether it is an ``array``."""
    kind = F.substring(F.regexp_replace(text, r"^\s+", ""), 1, 1)
    array = F.when(kind == "[", text).when(kind == "{", F.concat(F.lit("["), text, F.lit("]")))

    def whole(read: Column) -> Column:
        records = F.get(read, F.lit(0))
        complete = (F.size(read) == 2) & (F.size(F.get(read, F.lit(1))) == 0) & ~F.exists(records, lambda r: r.isNull())
        return F.when(complete, records).otherwise(_parse_elements(array))

    read = F.from_json(F.concat(F.lit("["), array, F.lit(",[]]")), T.ArrayType(RECORDS_TYPE), _JSON_OPTIONS)
    return F.struct((kind == "[").alias("array"), _once(read, whole).alias("records"))


def _parse_elements(array: Column) -> Column:
    texts = "array<string>"
    read = F.from_json(F.concat(F.lit("["), array, F.lit(',"end"]')), texts, _JSON_OPTIONS)
    whole = F.when((F.size(read) == 2) & (F.get(read, F.lit(1)) == "end"), array)
    # Texts lose their quotes when read.  A mark before their first brace tells them from objects.
    marked = F.from_json(F.regexp_replace(whole, r'(?<!\\)"(\s*\{)', '"-$1'), texts, _JSON_OPTIONS)
    return F.transform(
        F.from_json(whole, texts, _JSON_OPTIONS),
        lambda e, i: F.when(F.get(marked, i).startswith("{"), F.from_json(e, _RECORD_TEXT, _JSON_OPTIONS)),
    )


def _whole_int(text: Column) -> Column:
    as_double = text.try_cast("double")
    from_double = F.when(as_double == F.floor(as_double), as_double.try_cast("int"))
    return F.coalesce(text.try_cast("int"), from_double)


def typed_record(rec: Column) -> list[Column]:
    """The twelve canonical columns from one text record."""
    cols = []
    for field in MEASUREMENT_SCHEMA.fields:
        raw = rec.getField(field.name)
        if field.name == "DATE_SMP":
            value = parse_sample_date(raw)
        elif field.name == "ingestion_timestamp":
            value = parse_publish_time(raw)
        elif field.name == "batch_id":
            value = _whole_int(raw)
        elif isinstance(field.dataType, T.DoubleType):
            value = nan_to_null(raw.try_cast("double"))
        else:
            value = nan_text_to_null(raw)
        cols.append(value.alias(field.name))
    return cols


def explode_records(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = (), stored: bool = True) -> DataFrame:
    """One row per record: the kept columns, ``record_index`` and the text record ``rec``.

    ``stored`` messages come straight from files, perhaps too few for all cores.  Computed ones
    are left as they are dealt, as counting their partitions would compute them once more.
    """
    parsed = (spread(df) if stored else df).select(*keep, parse_records(F.col(value_col)).alias("_records"))
    # The outer form keeps Spark from filtering by the parsed arrays first, which would parse each message again.
    exploded = parsed.select(*keep, F.posexplode_outer("_records").alias("record_index", "rec"))
    return exploded.where(F.col("rec").isNotNull())


def decode(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = (), stored: bool = True) -> DataFrame:
    """Messages to canonical sample rows, one per record of every message occurrence."""
    records = explode_records(df, value_col, keep, stored)
    return records.select(*keep, *typed_record(F.col("rec")))


def unparseable(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages whose value is not a JSON array or object, by partition and offset."""
    return df.where(parse_records(F.col(value_col)).isNull()).select("partition", "offset")


def sample_dates(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Sampling-date text of every record and its parsed timestamp (null when not a date)."""
    records = explode_records(df, value_col, keep=("partition", "offset"))
    date_text = F.col("rec.DATE_SMP")
    return records.select(
        "partition",
        "offset",
        F.col("record_index").cast("int").alias("record_index"),
        date_text.alias("date_text"),
        parse_sample_date(date_text).alias("DATE_SMP"),
    )


def unparseable_dates(dates: DataFrame) -> DataFrame:
    """One row: how many records carry a sampling-date text that is not a date."""
    bad = F.col("date_text").isNotNull() & F.col("DATE_SMP").isNull()
    return dates.agg(F.count_if(bad).alias("unparseable_dates"))


def read_envelope_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored copy of the broker's messages, read in batch."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_envelope_files_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stored messages in a landing folder, read as a stream of new files."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The measurement topic as a stream (needs the spark-sql-kafka connector).

    ``min_partitions`` splits each topic partition's offset range over several
    tasks, so a single-partition topic is still decoded in parallel.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()
