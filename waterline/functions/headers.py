"""Spreadsheet header cleanup into column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_dimension_header(raw: Column) -> Column:
    """Catalogue headers: trim, then every space and dot becomes ``_``; case kept."""
    return F.translate(F.trim(raw), " .", "__")


def clean_fact_header(raw: Column) -> Column:
    """Sample-export headers: upper-case and spaces to ``_``; no trim, dots kept."""
    return F.translate(F.upper(raw), " ", "_")
