"""Viewing activity: daily volumes, per-viewer summaries, sessions, re-watches, co-viewing.

"Distinct records" are distinct (user_id, chapter_id, viewed_at) triples, so a
redelivered copy counts once while a re-watch at another time counts again.
Distinct counts are computed as a distinct step followed by a count, both
hash aggregates with map-side partial aggregation: a hot key (a preview chapter
with a tenth of all rows, a heavy user) is spread by the finer distinct key
before it is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.functions.calendar import utc_date
from lessonlens.operators.lineage import cut_lineage
from lessonlens.operators.profile import hot_keys
from lessonlens.operators.sketches import approx_distinct
from lessonlens.sources import tables

SESSION_GAP_MICROS = 30 * 60 * 1_000_000
SESSION_SLICE_MICROS = 12 * 60 * 60 * 1_000_000


def distinct_records(views: DataFrame, *within: str) -> DataFrame:
    """One row per distinct (user_id, chapter_id, viewed_at): redelivered copies collapse.

    For views that are partitioned by user_id and more, ``within`` names these columns.
    Copies are then found next to each other in order of time, without another
    shuffle or a table of all records.
    """
    if not within:
        return views.select("user_id", "chapter_id", "viewed_at").distinct()
    copies = Window.partitionBy(*within, "viewed_at", "chapter_id").orderBy("viewed_at")
    numbered = views.select(*within, "chapter_id", "viewed_at", F.row_number().over(copies).alias("copy"))
    return numbered.where("copy = 1").drop("copy")


def catalog_pairs(chapters: DataFrame) -> DataFrame:
    """Distinct (chapter_id, course_id) pairs."""
    return chapters.select("chapter_id", "course_id").distinct()


def user_courses(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Distinct (user_id, course_id): a user viewed a course if some record names one of its chapters."""
    pairs = views.where(F.col("chapter_id").isNotNull()).select("user_id", "chapter_id").distinct()
    return pairs.join(catalog_pairs(chapters), "chapter_id").select("user_id", "course_id").distinct()


# --------------------------------------------------------------------------- volumes


def daily_views(views: DataFrame) -> DataFrame:
    """Per UTC day: distinct records and distinct viewers (null viewed_at left out)."""
    dated = distinct_records(views.where(F.col("viewed_at").isNotNull()))
    per_user_day = dated.groupBy(utc_date(F.col("viewed_at")).alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_user_day.groupBy("day").agg(
        F.sum("n").cast("long").alias("n_views"), F.count(F.lit(1)).alias("n_viewers")
    )


def course_viewer_counts(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per course: distinct viewers and distinct joined records."""
    records = distinct_records(views.where(F.col("chapter_id").isNotNull()))
    joined = records.join(catalog_pairs(chapters), "chapter_id")
    per_user = joined.groupBy("course_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n_viewers"), F.sum("n").cast("long").alias("n_views")
    )


def user_engagement_summary(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per viewer: distinct records, chapters and courses, first and last view time.

    Both halves are aggregated by user_id into the same hash partitioning, so the
    final join needs no further shuffle of either side.
    """
    records = distinct_records(views)
    per_user = records.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.count_distinct("chapter_id").alias("n_chapters"),
        F.min("viewed_at").alias("first_view"),
        F.max("viewed_at").alias("last_view"),
    )
    courses = user_courses(views, chapters).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_courses"))
    out = per_user.join(courses, "user_id", "left")
    return out.select(
        "user_id",
        "n_views",
        "n_chapters",
        F.coalesce(F.col("n_courses"), F.lit(0)).cast("long").alias("n_courses"),
        "first_view",
        "last_view",
    )


def rewatch_counts(views: DataFrame) -> DataFrame:
    """(user_id, chapter_id) opened at two or more distinct times: n_times."""
    timed = views.where(F.col("chapter_id").isNotNull() & F.col("viewed_at").isNotNull())
    times = distinct_records(timed)
    counts = times.groupBy("user_id", "chapter_id").agg(F.count(F.lit(1)).alias("n_times"))
    return counts.where(F.col("n_times") >= 2)


# --------------------------------------------------------------------------- sessions


def viewing_sessions(
    views: DataFrame, gap_micros: int = SESSION_GAP_MICROS, slice_micros: int = SESSION_SLICE_MICROS
) -> DataFrame:
    """Split each viewer's activity into sessions separated by more than ``gap_micros`` idle time.

    Exact and skew-proof: records are put in order per (user, time slice of
    ``slice_micros``), so a heavy viewer's history is spread over many tasks.  Most
    sessions lie within a slice, too far from its borders to go on beyond them, and
    are complete there.  Only the others, in parts, are linked across slices: by a
    small summary of the parts, which tells the session that each one belongs to.
    """
    micros = F.unix_micros("viewed_at")
    dated = views.where("user_id IS NOT NULL AND viewed_at IS NOT NULL").withColumn("slice", F.floor(micros / slice_micros))
    records = distinct_records(dated.repartition("user_id", "slice"), "user_id", "slice")
    in_slice = Window.partitionBy("user_id", "slice").orderBy("viewed_at")
    # The default frame takes in all records of the same moment, so they share a session whatever their order.
    records = records.withColumn("opens", _after_gap("viewed_at", F.lag("viewed_at").over(in_slice), gap_micros))
    records = records.withColumn("part_start", F.max("opens").over(in_slice)).drop("opens")

    part = Window.partitionBy("user_id", "slice", "part_start")
    of_chapter = Window.partitionBy("user_id", "slice", "part_start", "chapter_id").orderBy("viewed_at")
    first_of_chapter = F.col("chapter_id").isNotNull() & (F.row_number().over(of_chapter) == 1)
    # Numbered first, the records of a part are in the order that the other steps need as well.
    records = records.withColumn("place", F.row_number().over(part.orderBy("chapter_id", "viewed_at")))
    records = records.withColumn("new_chapter", F.when(first_of_chapter, 1)).select(
        "user_id", "chapter_id", "viewed_at", "part_start", "place", F.max("viewed_at").over(part).alias("part_end"),
        F.count(F.lit(1)).over(part).alias("n_views"), F.count("new_chapter").over(part).alias("n_chapters"),
    )
    earliest, latest = F.unix_micros("part_start") - gap_micros, F.unix_micros("part_end") + gap_micros
    within = F.floor(earliest / slice_micros) == F.floor(latest / slice_micros)
    whole = records.where(within & (F.col("place") == 1)).select(
        "user_id", F.col("part_start").alias("session_start"), F.col("part_end").alias("session_end"), "n_views", "n_chapters"
    )

    reaching = records.where(~within).select("user_id", "part_start", "chapter_id", "viewed_at").repartition("user_id", "part_start")
    # The last record is taken whole: reading the same columns as the join below, this step shares its shuffle.
    parts = reaching.groupBy("user_id", "part_start").agg(F.max(F.struct("viewed_at", "chapter_id")).alias("last"))
    of_user = Window.partitionBy("user_id").orderBy("part_start")
    parts = parts.withColumn("opens", _after_gap("part_start", F.lag("last.viewed_at").over(of_user), gap_micros))
    parts = parts.select("user_id", "part_start", F.max("opens").over(of_user).alias("session_start"))
    return whole.unionByName(
        reaching.join(parts, ["user_id", "part_start"]).groupBy("user_id", "session_start").agg(
            F.max("viewed_at").alias("session_end"),
            F.count(F.lit(1)).alias("n_views"),
            F.count_distinct("chapter_id").alias("n_chapters"),
        )
    )


def _after_gap(start: str, last: Column, gap_micros: int) -> Column:
    """``start`` if it opens a session, coming more than ``gap_micros`` after the ``last`` record or without one; else null."""
    goes_on = F.unix_micros(start) - F.unix_micros(last) <= gap_micros
    return F.when(~F.coalesce(goes_on, F.lit(False)), F.col(start))


# --------------------------------------------------------------------------- co-viewing


def pairs_of_courses(courses: DataFrame) -> DataFrame:
    """(course_a < course_b, n_users) from distinct (user_id, course_id) rows.

    A viewer has at most one row per course of the catalog, and each task adds
    up its own pairs before the shuffle.
    """
    a = courses.select("user_id", F.col("course_id").alias("course_a"))
    b = courses.select("user_id", F.col("course_id").alias("course_b"))
    return a.join(b, "user_id").where("course_a < course_b").groupBy("course_a", "course_b").agg(F.count(F.lit(1)).alias("n_users"))


def course_coview_pairs(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_a < course_b, n_users): viewers who watched both courses."""
    return pairs_of_courses(cut_lineage(user_courses(views, chapters)))


# --------------------------------------------------------------------------- sketches and samples


def approx_daily_active_viewers(views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct viewers per UTC day with a fixed-size HyperLogLog++ sketch per day."""
    dated = views.where(F.col("viewed_at").isNotNull())
    return dated.groupBy(utc_date(F.col("viewed_at")).alias("day")).agg(
        approx_distinct("user_id", rsd).cast("long").alias("n_viewers_est")
    )


def approx_distinct_viewers_per_course(views: DataFrame, chapters: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct viewers per course with a fixed-size sketch per course."""
    joined = views.where(F.col("chapter_id").isNotNull()).select("user_id", "chapter_id").join(
        catalog_pairs(chapters), "chapter_id"
    )
    return joined.groupBy("course_id").agg(approx_distinct("user_id", rsd).cast("long").alias("n_viewers_est"))


def sample_chapter_views(views: DataFrame, fraction: float = 0.01, seed: int = 20250101) -> DataFrame:
    """Bernoulli sample of a table read from files: each record is kept with probability ``fraction``.

    The draw is a hash of the seed and the record's place in its file, so the
    sample doesn't depend on how the files are split into tasks.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    drawn = F.shiftrightunsigned(place, 11) < int(fraction * 2**53)
    return views.where(drawn).select("user_id", "chapter_id", "viewed_at")


def hot_key_report(views: DataFrame, k: int = 10) -> DataFrame:
    """The k values of user_id and of chapter_id holding most view records, with their shares."""
    return hot_keys(views, ("user_id", "chapter_id"), k)


# --------------------------------------------------------------------------- jobs over a tables folder


def _views(spark, tables_dir):
    return tables.chapter_views(spark, tables_dir)


def _chapters(spark, tables_dir):
    return tables.chapters(spark, tables_dir)


def daily_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_views(_views(spark, tables_dir))


def course_viewer_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_viewer_counts(_views(spark, tables_dir), _chapters(spark, tables_dir))


def user_engagement_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_engagement_summary(_views(spark, tables_dir), _chapters(spark, tables_dir))


def rewatch_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rewatch_counts(_views(spark, tables_dir))


def viewing_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return viewing_sessions(_views(spark, tables_dir))


def course_coview_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_coview_pairs(_views(spark, tables_dir), _chapters(spark, tables_dir))


def approx_daily_active_viewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_active_viewers(_views(spark, tables_dir))


def approx_distinct_viewers_per_course_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_viewers_per_course(_views(spark, tables_dir), _chapters(spark, tables_dir))


def sample_chapter_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_chapter_views(_views(spark, tables_dir))


def hot_key_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_key_report(_views(spark, tables_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_DAY_SQL = "CAST(viewed_at AT TIME ZONE 'UTC' AS DATE)"

DAILY_VIEWS_SQL = f"""
SELECT {_DAY_SQL} AS day, count(*) AS n_views, count(DISTINCT user_id) AS n_viewers
FROM (SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views WHERE viewed_at IS NOT NULL)
GROUP BY 1
"""

COURSE_VIEWER_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views WHERE chapter_id IS NOT NULL),
c AS (SELECT DISTINCT chapter_id, course_id FROM chapters)
SELECT c.course_id, count(DISTINCT r.user_id) AS n_viewers, count(*) AS n_views
FROM r JOIN c ON r.chapter_id = c.chapter_id GROUP BY 1
"""

USER_ENGAGEMENT_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views),
c AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
uc AS (SELECT r.user_id, count(DISTINCT c.course_id) AS n_courses
       FROM (SELECT DISTINCT user_id, chapter_id FROM r) r JOIN c ON r.chapter_id = c.chapter_id GROUP BY 1),
u AS (SELECT user_id, count(*) AS n_views, count(DISTINCT chapter_id) AS n_chapters,
             min(viewed_at) AS first_view, max(viewed_at) AS last_view FROM r GROUP BY 1)
SELECT u.user_id, u.n_views, u.n_chapters, coalesce(uc.n_courses, 0) AS n_courses, u.first_view, u.last_view
FROM u LEFT JOIN uc ON u.user_id = uc.user_id
"""

REWATCH_COUNTS_SQL = """
SELECT user_id, chapter_id, count(DISTINCT viewed_at) AS n_times FROM chapter_views
WHERE chapter_id IS NOT NULL AND viewed_at IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT viewed_at) >= 2
"""

VIEWING_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views WHERE viewed_at IS NOT NULL),
t AS (SELECT DISTINCT user_id, viewed_at FROM r),
g AS (SELECT *, lag(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at) AS prev FROM t),
s AS (SELECT user_id, viewed_at,
             sum(CASE WHEN prev IS NULL OR viewed_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY viewed_at ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT r.user_id, min(r.viewed_at) AS session_start, max(r.viewed_at) AS session_end,
       count(*) AS n_views, count(DISTINCT r.chapter_id) AS n_chapters
FROM r JOIN s ON r.user_id = s.user_id AND r.viewed_at = s.viewed_at
GROUP BY r.user_id, s.session_no
"""

COURSE_COVIEW_PAIRS_SQL = """
WITH uc AS (
  SELECT DISTINCT v.user_id, c.course_id FROM chapter_views v JOIN chapters c ON v.chapter_id = c.chapter_id)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS n_users
FROM uc a JOIN uc b ON a.user_id = b.user_id AND a.course_id < b.course_id
GROUP BY 1, 2
"""

DAILY_VIEWERS_EXACT_SQL = f"""
SELECT {_DAY_SQL} AS day, count(DISTINCT user_id) AS n_viewers
FROM chapter_views WHERE viewed_at IS NOT NULL GROUP BY 1
"""

COURSE_VIEWERS_EXACT_SQL = """
SELECT c.course_id, count(DISTINCT v.user_id) AS n_viewers
FROM chapter_views v JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) c ON v.chapter_id = c.chapter_id
GROUP BY 1
"""

HOT_KEY_REPORT_SQL = """
WITH total AS (SELECT count(*) AS t FROM chapter_views),
u AS (SELECT 'user_id' AS column_name, user_id AS key_value, count(*) AS n FROM chapter_views GROUP BY 2),
c AS (SELECT 'chapter_id' AS column_name, chapter_id AS key_value, count(*) AS n FROM chapter_views GROUP BY 2),
a AS (SELECT * FROM u UNION ALL SELECT * FROM c),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, key_value ASC NULLS FIRST) AS INTEGER) AS rank FROM a)
SELECT column_name, rank, key_value, n, CAST(n AS DOUBLE) / t AS share FROM r, total WHERE rank <= 10
"""
