"""Ordering, top-k and per-group top-k.

``top_k`` is ``orderBy(...).limit(k)``, which Spark plans as
TakeOrderedAndProject: each partition keeps its own k best rows and only those
are merged, so no full sort or shuffle of the input happens.  ``top_k_per_group``
ranks within hash-partitioned groups with a window function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_descending(df: DataFrame, measure: str, tiebreak: Sequence[str | Column] = ()) -> DataFrame:
    """A total order by ``measure`` descending, ties broken by ``tiebreak``."""
    return df.orderBy(F.col(measure).desc(), *tiebreak)


def top_k(df: DataFrame, measure: str, tiebreak: Sequence[str | Column] = (), k: int = 10) -> DataFrame:
    """The first k rows by ``measure`` descending, ties broken by ``tiebreak``; the cut is not widened."""
    return sort_descending(df, measure, tiebreak).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order gives distinct ranks)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def first_rows(df: DataFrame, order_by: Sequence[str | Column], n: int = 1) -> DataFrame:
    """The first n rows in a defined order (an empty input gives no rows)."""
    return df.orderBy(*order_by).limit(n)


def salted_top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt: Column,
    buckets: int = 16,
    rank_col: str = "rank",
) -> DataFrame:
    """Exact top-k per group that stays parallel when one group holds a large share of the rows.

    Rows are first ranked within (group, hash(salt) mod buckets), keeping k per
    sub-group; the at most k * buckets survivors of a group are then ranked
    again.  Every member of a group's true top k is in its sub-group's top k, so
    the result equals a plain per-group ranking.
    """
    salted = df.withColumn("salt_bucket", F.pmod(F.xxhash64(salt), F.lit(buckets)))
    survivors = top_k_per_group(salted, (*group, "salt_bucket"), order, k, rank_col="bucket_rank")
    return top_k_per_group(survivors.drop("salt_bucket", "bucket_rank"), group, order, k, rank_col)
