"""Distinct counts and quantiles with Spark's own sketches, which are fixed-size per group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(c: str | Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd`` (fixed memory per group)."""
    return F.approx_count_distinct(c, rsd)


def approx_quantiles(c: str | Column, probabilities, accuracy: int = 10_000) -> Column:
    """Quantiles whose rank error is at most 1/accuracy of the group size; each is a value of the group."""
    return F.percentile_approx(c, list(probabilities), accuracy)
