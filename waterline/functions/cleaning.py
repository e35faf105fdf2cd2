"""Missing-value cleanup and numeric widening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: Column) -> Column:
    """A double column with NaN turned into null."""
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_text_to_null(c: Column) -> Column:
    """A text column with the exact text ``NaN`` turned into null."""
    return F.when(c == F.lit("NaN"), F.lit(None).cast("string")).otherwise(c)


def normalize_missing(df: DataFrame) -> DataFrame:
    """Turn NaN doubles and ``NaN`` text into real nulls; keep everything else.

    Spark's ``avg`` and ``stddev`` return NaN once a single NaN is in the
    group, so samples are cleaned before any aggregation.
    """
    exprs = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            exprs[field.name] = nan_to_null(F.col(field.name))
        elif isinstance(field.dataType, T.StringType):
            exprs[field.name] = nan_text_to_null(F.col(field.name))
    return df.withColumns(exprs) if exprs else df


def clean_chemistry(df: DataFrame, columns) -> DataFrame:
    """Turn NaN into null in the given double columns only."""
    return df.withColumns({c: nan_to_null(F.col(c)) for c in columns})


def widen_integers(df: DataFrame) -> DataFrame:
    """Cast every integer column to double, as the publisher does before encoding."""
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    exprs = {
        f.name: F.col(f.name).cast("double")
        for f in df.schema.fields
        if isinstance(f.dataType, integral)
    }
    return df.withColumns(exprs) if exprs else df


def is_missing(c: Column, data_type: T.DataType) -> Column:
    """True when a value is null, or NaN in a floating column."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


# Stray missing-value code seen in sulfate and ANC exports.
MISSING_CODE = -9999.0
# Placeholder sampling date used by some exports for an unknown day.
PLACEHOLDER_DATE = "1900-01-01"


def standard_site_id(c: Column) -> Column:
    """Site id without padding, and without the ``.0`` a spreadsheet adds to numeric ids."""
    return F.regexp_replace(F.trim(c), r"^([0-9]+)\.0$", "$1")


def standard_type(c: Column) -> Column:
    """Waterbody type trimmed, first letter upper-case and the rest lower-case (``lake`` -> ``Lake``)."""
    t = F.trim(c)
    rest = F.substr(t, F.lit(2))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(F.concat(F.upper(F.substring(t, 1, 1)), F.lower(rest)))


def standardize_samples(df: DataFrame, chemistry=("PH_LAB", "SO4_UEQ_L", "CA_UEQ_L", "ANC_UEQ_L")) -> DataFrame:
    """Samples with known dirty values made comparable, beyond the NaN cleanup.

    Site ids lose padding and a spreadsheet ``.0`` suffix, waterbody types lose
    case and space variants, the ``-9999`` code and NaN become null in the
    chemistry columns, and the ``1900-01-01`` placeholder sampling date becomes
    null.  Repeated rows are kept.
    """
    base = normalize_missing(df)
    exprs = {
        "SITE_ID": standard_site_id(F.col("SITE_ID")),
        "WATERBODY_TYPE": standard_type(F.col("WATERBODY_TYPE")),
        "DATE_SMP": F.when(F.to_date(F.col("DATE_SMP")) != F.lit(PLACEHOLDER_DATE).cast("date"), F.col("DATE_SMP")),
    }
    for c in chemistry:
        exprs[c] = F.when(F.col(c) != F.lit(MISSING_CODE), F.col(c))
    return base.withColumns(exprs)
