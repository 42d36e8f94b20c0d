"""Cutting a plan's lineage by materialising it in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lessonlens.sources.workspace import fresh_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in shared storage and return a DataFrame reading it back.

    Uses ``checkpoint()`` when the context has a checkpoint folder, else writes a
    Parquet table under the session's ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = fresh_dir(spark, "lineage")
    df.write.parquet(path)
    return spark.read.parquet(path)
