"""Parsing and formatting of the stream's timestamp texts (UTC sessions)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of the message stream: sampling day and publish time.
SAMPLE_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
PUBLISH_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_SAMPLE_DATE_PARSE = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
_PUBLISH_TIME_PARSE = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"


def parse_sample_date(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp; null for anything else (``NaT``)."""
    return F.try_to_timestamp(text, F.lit(_SAMPLE_DATE_PARSE))


def parse_publish_time(text: Column) -> Column:
    """ISO publish time, microseconds optional; a zone-less text is read as UTC."""
    return F.try_to_timestamp(text, F.lit(_PUBLISH_TIME_PARSE))


def format_sample_date(ts: Column) -> Column:
    return F.date_format(ts, SAMPLE_DATE_FORMAT)


def format_publish_time(ts: Column) -> Column:
    return F.date_format(ts, PUBLISH_TIME_FORMAT)


def utc(ts: datetime | str) -> datetime:
    """A timezone-aware UTC datetime; naive inputs and ISO texts are taken as UTC."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def utc_lit(ts: datetime | str) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(utc(ts)).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, independent of the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC, independent of the session zone."""
    return F.year(utc_date(ts))
