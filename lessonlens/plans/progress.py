"""The per-user course progress table, kept current by merging batches of views.

The table has one row per (user_id, course_id): the columns of
``user_course_points``, and in ``seen`` the chapters of the course that the user
has viewed, each with its number of catalog rows.  ``seen`` is what lets a chapter
that occurs in two batches count once; it is never longer than the course.

A merge reads one folder and writes the whole new table to another, so a merge
that stops halfway leaves the table as it was and can simply run again.  The
chapter catalog is taken to be the same for every merge; when it changes, build
the table anew from all views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.plans.engagement import as_catalog, distinct_views, with_points

KEYS = ("user_id", "course_id")


def _seen_chapters(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """The chapters of each course that each user viewed: (user_id, course_id, seen)."""
    listed = chapters.groupBy("course_id", "chapter_id").agg(F.count(F.lit(1)).alias("catalog_rows"))
    viewed = distinct_views(views.where(F.col("chapter_id").isNotNull())).join(listed, "chapter_id")
    return viewed.groupBy(*KEYS).agg(F.collect_list(F.struct("chapter_id", "catalog_rows")).alias("seen"))


def merged_progress(progress: DataFrame | None, views: DataFrame, chapters: DataFrame) -> DataFrame:
    """``progress`` with the rows that ``views`` touches updated or inserted; None stands for an empty table.

    Merging the same views again changes nothing.
    """
    rows = _seen_chapters(views, chapters)
    if progress is not None:
        rows = progress.select(*KEYS, "seen").unionByName(rows)
    seen = F.sort_array(F.array_distinct(F.flatten(F.collect_list("seen"))))
    watched = F.aggregate("seen", F.lit(0).cast("long"), lambda total, chapter: total + chapter.catalog_rows)
    rows = rows.groupBy(*KEYS).agg(seen.alias("seen")).withColumn("watched", watched)
    return with_points(rows, as_catalog(chapters), ("seen",))


def merge_views(views: DataFrame, chapters: DataFrame, new_dir: str, table_dir: str | None = None) -> None:
    """Merge ``views`` into the progress table at ``table_dir`` and write the result to ``new_dir``.

    Without ``table_dir`` the table is built from ``views`` alone.
    """
    progress = views.sparkSession.read.parquet(table_dir) if table_dir else None
    merged_progress(progress, views, chapters).write.parquet(new_dir)


def read_progress(spark: SparkSession, table_dir: str) -> DataFrame:
    """The progress table with the columns of ``user_course_points``."""
    return spark.read.parquet(table_dir).drop("seen")
