"""Ordered computations that no single task has to do alone: carrying a value forward, and exact medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(df: DataFrame, value: str, piece: Column, order: tuple[str, ...], keys: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with each null of ``value`` replaced by the nearest earlier value of the same ``keys``.

    ``piece`` cuts the order into pieces that rise with it.  Each piece is filled by
    itself; only one row a piece, its last value, is then carried on to the
    pieces after it, so a long sequence is worked on by many tasks.
    """
    df = df.withColumn("piece", piece)
    place = F.when(F.col(value).isNotNull(), F.struct(*order))
    ends = df.groupBy(*keys, "piece").agg(F.max_by(value, place).alias("end"))
    earlier = Window.partitionBy(*keys).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "piece", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    inside = Window.partitionBy(*keys, "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = df.withColumn(value, F.last(value, ignorenulls=True).over(inside)).join(carried, [*keys, "piece"])
    return filled.withColumn(value, F.coalesce(value, "carried")).drop("piece", "carried")


def exact_median(counts: DataFrame, key: str, value: str, n: str, width: int) -> DataFrame:
    """(key, median): the exact median per key of whole numbers ``value`` that occur ``n`` times each.

    The numbers are first counted in ranges of ``width``, which tells the range
    that holds the middle; only the numbers of that range are then sorted.  Null
    keys and numbers are left out.
    """
    counts = counts.select(key, value, F.col(n).alias("n"), F.floor(F.col(value) / width).alias("range"))
    counts = counts.where(F.col(key).isNotNull() & F.col("range").isNotNull()).repartition(key, "range")
    # Ranges are ordered by their least number: reading the same columns as the join below, this step shares its shuffle.
    ranges = counts.groupBy(key, "range").agg(F.sum("n").alias("in_range"), F.min(value).alias("least"))
    all_of_key = Window.partitionBy(key)
    up_to_here = all_of_key.orderBy("least").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.withColumn("total", F.sum("in_range").over(all_of_key)).withColumn(
        "before", F.sum("in_range").over(up_to_here) - F.col("in_range")
    )
    # The middle is the mean of two ranks, which are the same when the total is odd.
    ranges = ranges.withColumn("low", F.floor((F.col("total") + 1) / 2)).withColumn("high", F.floor(F.col("total") / 2) + 1)
    middle = ranges.where("before < high AND before + in_range >= low").drop("in_range", "total", "least")
    rising = Window.partitionBy(key, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = counts.join(middle, [key, "range"]).groupBy(*middle.columns, value).agg(F.sum("n").alias("n"))
    ranked = inside.withColumn("last", F.col("before") + F.sum("n").over(rising))
    hits = sum((F.col(rank).between(F.col("last") - F.col("n") + 1, F.col("last"))).cast("int") for rank in ("low", "high"))
    return ranked.groupBy(key).agg((F.sum(F.col(value) * hits) / 2).alias("median"))
