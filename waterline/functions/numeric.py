"""Numeric helpers shared by profiles and metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round the computed double to ``digits`` decimals, ties to even.

    ``rint(x * 10^d) / 10^d`` rounds 3.125 to 3.12 and 1.015 to 1.01, like
    NumPy and pandas; ``round`` and ``bround`` each disagree on one of them.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
