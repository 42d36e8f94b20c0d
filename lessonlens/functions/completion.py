"""Completion points: how much of a course one viewer watched, turned into points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Point bands of the course ranking: (lower bound of the share, points).  Bounds are
# strict, so a share of exactly 0.9 earns 4, exactly 0.5 earns 2, exactly 0.25 earns 0.
POINT_BANDS = ((0.9, 10), (0.5, 4), (0.25, 2))


def completion_ratio(watched: Column, n_chapters: Column) -> Column:
    """Share of the course's chapter rows watched, as a double, unrounded."""
    return watched.cast("double") / n_chapters.cast("double")


def completion_points(ratio: Column, bands=POINT_BANDS) -> Column:
    """Points for a share: the first band whose bound the share exceeds, else 0."""
    expr = None
    for bound, points in bands:
        expr = F.when(ratio > bound, points) if expr is None else expr.when(ratio > bound, points)
    return expr.otherwise(0).cast("long")
