"""Defects of the course catalog (chapters and course titles).

Findings, one row each: (issue, course_id, chapter_id, n)

* ``repeated_chapter_row``: a (chapter_id, course_id) row listed n > 1 times;
* ``chapter_in_many_courses``: a chapter listed under n > 1 distinct courses;
* ``course_without_title``: a course of the chapters with no title row;
* ``title_without_chapters``: a titled course with no chapter rows;
* ``course_with_many_titles``: a course with n > 1 distinct titles;
* ``repeated_title_row``: a (course_id, title) row listed n > 1 times.

Titles compare exactly.  Every check is an aggregate or an anti join on the
catalog's keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.operators.profile import issue_rows
from lessonlens.sources import tables

def null_id():
    return F.lit(None).cast("long")


def _finding(df: DataFrame, issue: str, course_id, chapter_id, n) -> DataFrame:
    return df.select(
        F.lit(issue).alias("issue"),
        course_id.cast("long").alias("course_id"),
        chapter_id.cast("long").alias("chapter_id"),
        n.cast("long").alias("n"),
    )


def catalog_quality_report(chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """The catalog's findings as (issue, course_id, chapter_id, n) rows; see the module docstring."""
    ch = chapters.select("chapter_id", "course_id")
    ti = titles.select("course_id", "title")
    chapter_courses = ch.select("course_id").distinct()
    titled_courses = ti.select("course_id").distinct()

    repeated_chapters = ch.groupBy("chapter_id", "course_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    many_courses = ch.groupBy("chapter_id").agg(F.count_distinct("course_id").alias("n")).where("n > 1")
    untitled = chapter_courses.join(titled_courses, "course_id", "left_anti")
    empty = titled_courses.join(chapter_courses, "course_id", "left_anti")
    many_titles = ti.groupBy("course_id").agg(F.count_distinct("title").alias("n")).where("n > 1")
    repeated_titles = ti.groupBy("course_id", "title").agg(F.count(F.lit(1)).alias("n")).where("n > 1")

    c, h = F.col("course_id"), F.col("chapter_id")
    parts = [
        _finding(repeated_chapters, "repeated_chapter_row", c, h, F.col("n")),
        _finding(many_courses, "chapter_in_many_courses", null_id(), h, F.col("n")),
        _finding(untitled, "course_without_title", c, null_id(), F.lit(1)),
        _finding(empty, "title_without_chapters", c, null_id(), F.lit(1)),
        _finding(many_titles, "course_with_many_titles", c, null_id(), F.col("n")),
        _finding(repeated_titles, "repeated_title_row", c, null_id(), F.col("n")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def views_quality_report(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Defects of the view records: (issue, n, share of all records).

    * ``null_chapter_id``, ``null_viewed_at``: records missing the field;
    * ``redelivered_copy``: records beyond the first of identical copies;
    * ``rewatch``: distinct records of a (user, chapter) beyond its first time;
    * ``unknown_chapter``: records naming a chapter missing from the catalog.

    Partial aggregates over the records, a broadcast join to the catalog's ids
    and two distinct counts as scalar subqueries; the counts come back as a
    single row and are unpivoted.
    """
    known = chapters.select("chapter_id").distinct().withColumn("known", F.lit(True))
    records = views.select("user_id", "chapter_id", "viewed_at")
    flagged = records.join(known, "chapter_id", "left")
    totals = flagged.agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("chapter_id").isNull(), True)).alias("null_chapter"),
        F.count(F.when(F.col("viewed_at").isNull(), True)).alias("null_time"),
        F.count(F.when(F.col("chapter_id").isNotNull() & F.col("known").isNull(), True)).alias("unknown"),
    )
    distinct_records = records.distinct().select(F.count(F.lit(1))).scalar()
    pairs = records.select("user_id", "chapter_id").distinct().select(F.count(F.lit(1))).scalar()
    counts = totals.select(
        "records",
        "null_chapter",
        "null_time",
        "unknown",
        (F.col("records") - distinct_records).alias("copies"),
        (distinct_records - pairs).alias("rewatches"),
    )
    return issue_rows(
        counts,
        [
            ("null_chapter_id", "null_chapter"),
            ("null_viewed_at", "null_time"),
            ("redelivered_copy", "copies"),
            ("rewatch", "rewatches"),
            ("unknown_chapter", "unknown"),
        ],
    )


def views_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views_quality_report(tables.chapter_views(spark, tables_dir), tables.chapters(spark, tables_dir))


def catalog_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_quality_report(tables.chapters(spark, tables_dir), tables.course_titles(spark, tables_dir))


CATALOG_QUALITY_REPORT_SQL = """
SELECT 'repeated_chapter_row' AS issue, course_id, chapter_id, count(*) AS n FROM chapters
GROUP BY chapter_id, course_id HAVING count(*) > 1
UNION ALL
SELECT 'chapter_in_many_courses', NULL, chapter_id, count(DISTINCT course_id) FROM chapters
GROUP BY chapter_id HAVING count(DISTINCT course_id) > 1
UNION ALL
SELECT 'course_without_title', course_id, NULL, 1 FROM (SELECT DISTINCT course_id FROM chapters)
WHERE course_id NOT IN (SELECT course_id FROM course_titles)
UNION ALL
SELECT 'title_without_chapters', course_id, NULL, 1 FROM (SELECT DISTINCT course_id FROM course_titles)
WHERE course_id NOT IN (SELECT course_id FROM chapters)
UNION ALL
SELECT 'course_with_many_titles', course_id, NULL, count(DISTINCT title) FROM course_titles
GROUP BY course_id HAVING count(DISTINCT title) > 1
UNION ALL
SELECT 'repeated_title_row', course_id, NULL, count(*) FROM course_titles
GROUP BY course_id, title HAVING count(*) > 1
"""

VIEWS_QUALITY_REPORT_SQL = """
WITH t AS (
  SELECT count(*) AS records,
         count(*) FILTER (WHERE chapter_id IS NULL) AS null_chapter,
         count(*) FILTER (WHERE viewed_at IS NULL) AS null_time,
         count(*) FILTER (WHERE chapter_id IS NOT NULL AND chapter_id NOT IN (SELECT chapter_id FROM chapters)) AS unknown,
         (SELECT count(*) FROM (SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views)) AS distinct_records,
         (SELECT count(*) FROM (SELECT DISTINCT user_id, chapter_id FROM chapter_views)) AS pairs
  FROM chapter_views)
SELECT 'null_chapter_id' AS issue, null_chapter AS n, CAST(null_chapter AS DOUBLE) / records AS share FROM t
UNION ALL SELECT 'null_viewed_at', null_time, CAST(null_time AS DOUBLE) / records FROM t
UNION ALL SELECT 'redelivered_copy', records - distinct_records, CAST(records - distinct_records AS DOUBLE) / records FROM t
UNION ALL SELECT 'rewatch', distinct_records - pairs, CAST(distinct_records - pairs AS DOUBLE) / records FROM t
UNION ALL SELECT 'unknown_chapter', unknown, CAST(unknown AS DOUBLE) / records FROM t
"""
