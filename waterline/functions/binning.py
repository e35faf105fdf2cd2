"""Equal-width histogram binning with NumPy's edge rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_range(lo: Column, hi: Column):
    """Histogram range: ``[lo, hi]``, widened to ``value ± 0.5`` for a constant column."""
    constant = lo == hi
    return (
        F.when(constant, lo - F.lit(0.5)).otherwise(lo),
        F.when(constant, hi + F.lit(0.5)).otherwise(hi),
    )


def bin_edge(i: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Left edge of bin ``i``: ``i * ((hi - lo) / bins) + lo``; the last edge is ``hi``."""
    return F.when(i >= F.lit(bins), hi).otherwise(i * ((hi - lo) / F.lit(float(bins))) + lo)


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin of ``x`` in ``[lo, hi]``: half-open bins, the last one closed.

    A first guess from the scaled offset is corrected by one step against the
    exact edges, so that a value equal to an edge lands where NumPy puts it.
    """
    n = F.lit(bins)
    guess = F.least(F.floor((x - lo) / (hi - lo) * n), n - 1).cast("int")
    lower = bin_edge(guess, lo, hi, bins)
    upper = bin_edge(guess + 1, lo, hi, bins)
    return (
        F.when(x < lower, guess - 1)
        .when((x >= upper) & (guess < n - 1), guess + 1)
        .otherwise(guess)
    )
