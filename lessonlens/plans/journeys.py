"""How viewers move through the catalog: where they stop, come back, finish, and what they start next.

Records are first reduced to one row per viewer and chapter (or month), so the
free preview chapter and the busiest viewers cost no more than their distinct rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.functions.calendar import MICROS_PER_HOUR, MICROS_PER_MINUTE, utc_month
from lessonlens.functions.completion import POINT_BANDS, completion_ratio
from lessonlens.operators.lineage import cut_lineage
from lessonlens.operators.ordered import exact_median
from lessonlens.plans.engagement import chapters_per_course
from lessonlens.sources import tables


def chapter_steps(positions: DataFrame) -> DataFrame:
    """(course_id, step, chapter_id): each course's chapters numbered from 1 in catalog order.

    A chapter listed at several positions counts at the lowest.
    """
    places = positions.groupBy("course_id", "chapter_id").agg(F.min("position").alias("place"))
    in_order = Window.partitionBy("course_id").orderBy("place", "chapter_id")
    return places.select("course_id", F.row_number().over(in_order).alias("step"), "chapter_id")


def course_completion_funnel(views: DataFrame, positions: DataFrame) -> DataFrame:
    """(course_id, step, chapter_id, n_reached, n_stopped) of every course with a viewer.

    A viewer stops at the furthest chapter opened and has reached every chapter before it.
    """
    steps = chapter_steps(positions)
    opened = views.where("chapter_id IS NOT NULL").select("user_id", "chapter_id").distinct()
    furthest = opened.join(steps, "chapter_id").groupBy("course_id", "user_id").agg(F.max("step").alias("step"))
    stopped = cut_lineage(furthest.groupBy("course_id", "step").agg(F.count(F.lit(1)).alias("n")))
    viewed = steps.join(stopped.select("course_id").distinct(), "course_id", "left_semi")
    from_here = Window.partitionBy("course_id").orderBy(F.col("step").desc())
    n = F.coalesce("n", F.lit(0))
    return viewed.join(stopped, ["course_id", "step"], "left").select(
        "course_id", "step", "chapter_id", F.sum(n).over(from_here).alias("n_reached"), n.alias("n_stopped")
    )


def viewer_retention_cohorts(views: DataFrame) -> DataFrame:
    """(cohort_month, months_later, cohort_size, n_active, share): viewers who began in a month and
    were active in a later one."""
    months = views.where("viewed_at IS NOT NULL").select("user_id", utc_month(F.col("viewed_at")).alias("month")).distinct()
    joined = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = joined.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("n_active"))
    # Every viewer of a cohort is active in its first month, so that month holds the highest count.
    size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_later", size.alias("cohort_size"), "n_active", (F.col("n_active") / size).alias("share"))


def first_openings(views: DataFrame) -> DataFrame:
    """(user_id, chapter_id, opened_at): when each viewer first opened each chapter."""
    timed = views.where("chapter_id IS NOT NULL AND viewed_at IS NOT NULL")
    return timed.groupBy("user_id", "chapter_id").agg(F.min("viewed_at").alias("opened_at"))


def course_completion_times(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, n_viewers, min_hours, median_hours, max_hours) from opening a course to completing it.

    A course is complete once the share watched earns the most points of the
    course ranking; repeated catalog rows count in the share as they do there.
    """
    listed = chapters.groupBy("chapter_id", "course_id").agg(F.count(F.lit(1)).alias("times"))
    opened = first_openings(views).join(listed, "chapter_id").join(chapters_per_course(chapters), "course_id")
    # The default frame of an ordered window takes in all chapters opened at the same moment.
    so_far = F.sum("times").over(Window.partitionBy("user_id", "course_id").orderBy("opened_at"))
    complete = completion_ratio(so_far, F.col("n_chapters")) > POINT_BANDS[0][0]
    taken = (
        opened.select("user_id", "course_id", "opened_at", complete.alias("complete"))
        .groupBy("user_id", "course_id")
        .agg(F.min("opened_at").alias("start"), F.min(F.when(F.col("complete"), F.col("opened_at"))).alias("end"))
        .where("end IS NOT NULL")
    )
    micros = F.unix_micros("end") - F.unix_micros("start")
    counts = cut_lineage(taken.groupBy("course_id", micros.alias("micros")).agg(F.count(F.lit(1)).alias("n")))
    ends = counts.groupBy("course_id").agg(
        F.sum("n").alias("n_viewers"), F.min("micros").alias("least"), F.max("micros").alias("most")
    )
    hours = {"min_hours": "least", "median_hours": "median", "max_hours": "most"}
    return ends.join(exact_median(counts, "course_id", "micros", "n", MICROS_PER_MINUTE), "course_id").select(
        "course_id", "n_viewers", *((F.col(c) / MICROS_PER_HOUR).alias(name) for name, c in hours.items())
    )


def course_transitions(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(from_course, to_course, n_viewers, share): the course that viewers start next after each course."""
    catalog = chapters.select("chapter_id", "course_id").distinct()
    starts = first_openings(views).join(catalog, "chapter_id").groupBy("user_id", "course_id").agg(F.min("opened_at").alias("start"))
    following = F.lead("course_id").over(Window.partitionBy("user_id").orderBy("start", "course_id"))
    steps = starts.select(F.col("course_id").alias("from_course"), following.alias("to_course"))
    counts = steps.groupBy("from_course", "to_course").agg(F.count(F.lit(1)).alias("n_viewers"))
    # The row without a next course counts the viewers for whom it was the last.
    share = F.col("n_viewers") / F.sum("n_viewers").over(Window.partitionBy("from_course"))
    return counts.withColumn("share", share).where("to_course IS NOT NULL")


# --------------------------------------------------------------------------- jobs over a tables folder


def course_completion_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_completion_funnel(tables.chapter_views(spark, tables_dir), tables.chapter_positions(spark, tables_dir))


def viewer_retention_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return viewer_retention_cohorts(tables.chapter_views(spark, tables_dir))


def course_completion_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_completion_times(tables.chapter_views(spark, tables_dir), tables.chapters(spark, tables_dir))


def course_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_transitions(tables.chapter_views(spark, tables_dir), tables.chapters(spark, tables_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

COURSE_COMPLETION_FUNNEL_SQL = """
WITH s AS (
  SELECT course_id, chapter_id, row_number() OVER (PARTITION BY course_id ORDER BY min(position), chapter_id) AS step
  FROM chapter_positions GROUP BY course_id, chapter_id),
f AS (SELECT s.course_id, v.user_id, max(s.step) AS step FROM chapter_views v JOIN s USING (chapter_id) GROUP BY ALL)
SELECT course_id, CAST(s.step AS INTEGER) AS step, chapter_id,
       (SELECT count(*) FROM f WHERE f.course_id = s.course_id AND f.step >= s.step) AS n_reached,
       (SELECT count(*) FROM f WHERE f.course_id = s.course_id AND f.step = s.step) AS n_stopped
FROM s WHERE course_id IN (SELECT course_id FROM f)
"""

VIEWER_RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', viewed_at AT TIME ZONE 'UTC') AS DATE) AS month
           FROM chapter_views WHERE viewed_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       any_value(cohort_size) AS cohort_size, count(*) AS n_active, count(*) / any_value(cohort_size) AS share
FROM m JOIN c USING (user_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""

COURSE_COMPLETION_TIMES_SQL = """
WITH o AS (SELECT user_id, chapter_id, min(viewed_at) AS t FROM chapter_views
           WHERE chapter_id IS NOT NULL AND viewed_at IS NOT NULL GROUP BY ALL),
n AS (SELECT course_id, count(*) AS n_chapters FROM chapters GROUP BY 1),
w AS (SELECT o.user_id, c.course_id, o.t, count(*) OVER (PARTITION BY o.user_id, c.course_id ORDER BY o.t) AS watched
      FROM o JOIN chapters c USING (chapter_id)),
d AS (SELECT user_id, course_id, min(t) AS start, min(t) FILTER (watched / n_chapters > 0.9::DOUBLE) AS done
      FROM w JOIN n USING (course_id) GROUP BY ALL),
h AS (SELECT course_id, (epoch_us(done) - epoch_us(start)) / 3.6e9 AS hours FROM d WHERE done IS NOT NULL)
SELECT course_id, count(*) AS n_viewers, min(hours) AS min_hours, median(hours) AS median_hours, max(hours) AS max_hours
FROM h GROUP BY 1
"""

COURSE_TRANSITIONS_SQL = """
WITH s AS (SELECT user_id, course_id, min(viewed_at) AS t FROM chapter_views JOIN chapters USING (chapter_id)
           WHERE viewed_at IS NOT NULL GROUP BY ALL),
f AS (SELECT course_id AS from_course, lead(course_id) OVER (PARTITION BY user_id ORDER BY t, course_id) AS to_course FROM s),
n AS (SELECT from_course, count(*) AS started FROM f GROUP BY 1)
SELECT from_course, to_course, count(*) AS n_viewers, count(*) / any_value(started) AS share
FROM f JOIN n USING (from_course) WHERE to_course IS NOT NULL GROUP BY 1, 2
"""
