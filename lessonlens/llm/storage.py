"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lessonlens.sources.workspace import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and return a DataFrame that reads it.

    The plan starts anew from files that survive lost executors, and Spark knows
    their real size when it picks a join.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
