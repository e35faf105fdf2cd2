"""Canonical schemas and column names of the monitoring data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve columns of one water sample, in archive order.
MEASUREMENT_SCHEMA = T.StructType(
    [
        T.StructField("SITE_ID", T.StringType()),
        T.StructField("PROGRAM_ID", T.StringType()),
        T.StructField("DATE_SMP", T.TimestampType()),
        T.StructField("SAMPLE_LOCATION", T.StringType()),
        T.StructField("SAMPLE_TYPE", T.StringType()),
        T.StructField("WATERBODY_TYPE", T.StringType()),
        T.StructField("PH_LAB", T.DoubleType()),
        T.StructField("SO4_UEQ_L", T.DoubleType()),
        T.StructField("CA_UEQ_L", T.DoubleType()),
        T.StructField("ANC_UEQ_L", T.DoubleType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("batch_id", T.IntegerType()),
    ]
)

MEASUREMENT_COLUMNS = [f.name for f in MEASUREMENT_SCHEMA.fields]

# Text columns of a sample.
TEXT_COLUMNS = ["SITE_ID", "PROGRAM_ID", "SAMPLE_LOCATION", "SAMPLE_TYPE", "WATERBODY_TYPE"]

# Laboratory chemistry: pH, sulfate, calcium and acid-neutralising capacity.
CHEMISTRY_COLUMNS = ["PH_LAB", "SO4_UEQ_L", "CA_UEQ_L", "ANC_UEQ_L"]

EVENT_TIME = "ingestion_timestamp"
SAMPLE_TIME = "DATE_SMP"
GROUP_KEY = "WATERBODY_TYPE"

# Site dimension columns used for geographic enrichment.
GEO_COLUMNS = ["LATDD", "LONDD", "SITE_ELEV"]

# Methods dimension, many rows per monitoring program.
METHODS_SCHEMA = T.StructType(
    [
        T.StructField("PROGRAM_ID", T.StringType()),
        T.StructField("PARAMETER", T.StringType()),
        T.StructField("START_YEAR", T.LongType()),
        T.StructField("END_YEAR", T.DoubleType()),
        T.StructField("METHOD", T.StringType()),
        T.StructField("METHOD_DESCRIPTION", T.StringType()),
    ]
)

# Hourly metrics: measures in output order after (window, WATERBODY_TYPE).
METRIC_MEANS = {
    "avg_ph": "PH_LAB",
    "avg_sulfate": "SO4_UEQ_L",
    "avg_calcium": "CA_UEQ_L",
    "avg_anc": "ANC_UEQ_L",
}

WINDOW_TYPE = T.StructType(
    [T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]
)
