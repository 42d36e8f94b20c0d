"""Skew and layout reports.

``partition_profile`` counts rows per Spark partition; ``hot_keys`` lists the
values holding the largest shares of a table.  Both aggregate on the executors
and return small results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.operators.lineage import cut_lineage


def partition_profile(df: DataFrame, stage: str) -> DataFrame:
    """Rows per partition of ``df``: (stage, partition_id, n).  Empty partitions give no row."""
    return (
        df.select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(stage).alias("stage"), F.col("partition_id"), F.col("n"))
    )


def hot_keys(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The k values of each column with most rows: (column_name, rank, key_value, n, share).

    Null is a value of its own; ties go to the smaller value, null first.  All
    columns are counted in one pass with grouping sets (one scan, one shuffle
    with map-side partial counts) and the counts are materialised once in the
    checkpoint folder; each column then keeps its k best values by a top-k, and
    the table total is the sum of the first column's counts.
    """
    flags = [F.grouping(c).alias(f"rolled_up_{i}") for i, c in enumerate(columns)]
    counts = cut_lineage(
        df.groupingSets([[c] for c in columns], *columns).agg(F.count(F.lit(1)).alias("n"), *flags)
    )
    total = counts.where(F.col("rolled_up_0") == 0).select(F.sum("n")).scalar()
    # Ranks over the k rows already kept; a window over k rows needs no partitioning.
    rank_order = Window.orderBy(F.col("n").desc(), F.col("key_value").asc_nulls_first())
    parts = []
    for i, name in enumerate(columns):
        mine = counts.where(F.col(f"rolled_up_{i}") == 0).select(F.col(name).alias("key_value"), "n")
        best = mine.orderBy(F.col("n").desc(), F.col("key_value").asc_nulls_first()).limit(k)
        ranked = best.select(
            F.lit(name).alias("column_name"),
            F.row_number().over(rank_order).cast("int").alias("rank"),
            F.col("key_value").cast("long").alias("key_value"),
            "n",
            (F.col("n") / total).alias("share"),
        )
        parts.append(ranked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def issue_rows(counts: DataFrame, issues: Sequence[tuple[str, str]], total: str = "records") -> DataFrame:
    """Unpivot one row of named counts into (issue, n, share) rows; share is of the ``total`` column."""
    rows = F.explode(
        F.array(*[F.struct(F.lit(issue).alias("issue"), F.col(col).cast("long").alias("n")) for issue, col in issues])
    )
    return counts.select(rows.alias("f"), total).select("f.issue", "f.n", F.try_divide("f.n", total).alias("share"))
