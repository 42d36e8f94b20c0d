"""Course engagement: which courses viewers complete, and how the ranking is built.

Every viewer earns points per course from the share of the course's chapters
they watched (see ``functions.completion``); a course's score is the sum over
its viewers, and the ranking orders titled courses by score.

Plan shape (checked with ``explain``):

1. distinct (user_id, chapter_id): hash aggregate with a map-side partial
   aggregate, so redelivered copies and re-watches collapse before the shuffle
   and a hot chapter or heavy user cannot pile its raw rows into one task;
2. join to the chapter catalog, broadcast while it is small, which
   keeps repeated catalog rows as repeated matches and drops unknown chapters;
3. count per (user_id, course_id): a second partial/final aggregate whose groups
   are bounded by the size of a course;
4. broadcast join to the per-course chapter totals, points as a CASE expression;
5. sum per course: the partial aggregate leaves at most one row per course per
   task, so the last shuffle is tiny; titles are joined after aggregating.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.functions.calendar import utc_month
from lessonlens.functions.completion import completion_points, completion_ratio
from lessonlens.operators.lineage import cut_lineage
from lessonlens.sources import tables
from lessonlens.sources.text import read_positional, read_table_dir, write_lines, write_table
from lessonlens.sources.workspace import fresh_dir


def ranking_order() -> tuple[Column, ...]:
    """Score descending, then course_id, then title."""
    return (F.col("score").desc(), F.col("course_id").asc(), F.col("title").asc())


class Catalog:
    """The chapter catalog with its per-course totals.

    Spark broadcasts them while they are below its size limit for broadcasts and
    otherwise shuffles, splitting hot chapters.
    """

    def __init__(self, chapters: DataFrame):
        self.chapters = chapters.select("chapter_id", "course_id")
        self.totals = chapters_per_course(self.chapters)


def as_catalog(chapters) -> Catalog:
    """Accept a chapters DataFrame or a ``Catalog``."""
    return chapters if isinstance(chapters, Catalog) else Catalog(chapters)


# --------------------------------------------------------------------------- building blocks


def distinct_views(views: DataFrame) -> DataFrame:
    """One row per (user_id, chapter_id) viewed; the time is dropped first, so re-watches collapse.

    A null chapter_id is a value of its own.
    """
    return views.select("user_id", "chapter_id").distinct()


def chapters_per_course(chapters: DataFrame) -> DataFrame:
    """Chapter rows per course, repeated rows counted each time (the ranking's divisor)."""
    return chapters.groupBy("course_id").agg(F.count(F.lit(1)).alias("n_chapters"))


def views_with_courses(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Each distinct viewed (user, chapter) with the course of every catalog row of the chapter.

    Repeated catalog rows match repeatedly; unknown chapters drop out.
    """
    return pairs.join(catalog.chapters, "chapter_id", "inner")


def chapters_watched(joined: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Matched catalog rows per (user, course): (keys..., user_id, course_id, watched)."""
    return joined.groupBy(*keys, "user_id", "course_id").agg(F.count(F.lit(1)).alias("watched"))


def with_chapter_totals(watched: DataFrame, catalog: Catalog) -> DataFrame:
    """Puts the course's chapter count beside each user's count."""
    return watched.join(catalog.totals, "course_id", "inner")


def with_points(watched: DataFrame, catalog: Catalog, keys: tuple[str, ...] = ()) -> DataFrame:
    """Adds course size, share and completion points to (keys..., user_id, course_id, watched)."""
    ratio = completion_ratio(F.col("watched"), F.col("n_chapters"))
    return with_chapter_totals(watched, catalog).select(
        *keys,
        "user_id",
        "course_id",
        "watched",
        "n_chapters",
        ratio.alias("ratio"),
        completion_points(ratio).alias("points"),
    )


def points_from_pairs(pairs: DataFrame, catalog: Catalog, keys: tuple[str, ...] = ()) -> DataFrame:
    """Completion points from distinct (keys..., user_id, chapter_id) pairs."""
    return with_points(chapters_watched(views_with_courses(pairs, catalog), keys), catalog, keys)


def _viewed_pairs(views: DataFrame, keys: dict[str, Column] | None = None) -> DataFrame:
    keys = keys or {}
    cols = [c.alias(name) for name, c in keys.items()]
    return (
        views.where(F.col("chapter_id").isNotNull())
        .select(*cols, "user_id", "chapter_id")
        .distinct()
    )


def user_course_points(views: DataFrame, chapters) -> DataFrame:
    """Per (user_id, course_id): chapters watched, course size, share watched and points earned."""
    return points_from_pairs(_viewed_pairs(views), as_catalog(chapters))


def course_scores(views: DataFrame, chapters) -> DataFrame:
    """Summed completion points per viewed course, titled or not (a viewed course may score 0)."""
    points = user_course_points(views, chapters)
    return points.groupBy("course_id").agg(F.sum("points").cast("long").alias("score"))


def course_ranking(views: DataFrame, chapters, titles: DataFrame) -> DataFrame:
    """Titled courses by summed completion points: (course_id, title, score), best first.

    Ties are broken by course_id, then title; a course with two title rows appears twice.
    """
    scores = course_scores(views, chapters)
    ranked = scores.join(titles.select("course_id", "title"), "course_id", "inner")
    return ranked.select("course_id", "title", "score").orderBy(*ranking_order())


def course_ranking_in_window(
    views: DataFrame, chapters, titles: DataFrame, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """The ranking from views with viewed_at in [start, end); course sizes from the whole catalog.

    The range test is a plain comparison on the scanned column, so it reaches
    the Parquet reader as a pushed filter.
    """
    in_range = views.where((F.col("viewed_at") >= F.lit(start)) & (F.col("viewed_at") < F.lit(end)))
    return course_ranking(in_range, chapters, titles)


def monthly_course_ranking(views: DataFrame, chapters, titles: DataFrame) -> DataFrame:
    """The ranking per UTC calendar month of viewed_at, with a competition rank per month.

    rank = 1 + rows of the month with a higher score, so ties share a rank.  The
    month is part of every grouping key, so the work stays as parallel as the
    all-time ranking; only the final per-month ranking uses a window, over at
    most (months x titled courses) rows.
    """
    catalog = as_catalog(chapters)
    dated = views.where(F.col("viewed_at").isNotNull())
    pairs = _viewed_pairs(dated, {"month": utc_month(F.col("viewed_at"))})
    points = points_from_pairs(pairs, catalog, keys=("month",))
    scores = points.groupBy("month", "course_id").agg(F.sum("points").cast("long").alias("score"))
    titled = scores.join(titles.select("course_id", "title"), "course_id", "inner")
    w = Window.partitionBy("month").orderBy(F.col("score").desc())
    return titled.select(
        "month", "course_id", "title", "score", F.rank().over(w).cast("long").alias("rank")
    ).orderBy("month", *ranking_order())


def report_line() -> Column:
    return F.concat(F.lit("("), F.col("score").cast("string"), F.lit(","), F.col("title"), F.lit(")"))


def ranking_report_lines(ranking: DataFrame) -> DataFrame:
    """Each ranking row as the text line ``(score,title)``, in ranking order."""
    return ranking.orderBy(*ranking_order()).select(report_line().alias("value"))


def views_of_unknown_chapters(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Views naming chapters missing from the catalog: (chapter_id, n_views, n_users).

    A broadcast anti join against the catalog's chapter ids runs on the map side;
    only the surviving (rare) rows are shuffled for the counts.
    """
    known = chapters.select("chapter_id").distinct()
    unknown = views.where(F.col("chapter_id").isNotNull()).join(known, "chapter_id", "left_anti")
    return unknown.groupBy("chapter_id").agg(
        F.count(F.lit(1)).alias("n_views"), F.count_distinct("user_id").alias("n_users")
    )


def course_completion_bands(views: DataFrame, chapters) -> DataFrame:
    """Viewers per course in each points band: n_users_0, n_users_2, n_users_4, n_users_10."""
    points = user_course_points(views, chapters)
    return points.groupBy("course_id").agg(
        *[
            F.count(F.when(F.col("points") == p, True)).alias(f"n_users_{p}")
            for p in (0, 2, 4, 10)
        ]
    )


def chapter_reach(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """For each chapter of a viewed course: distinct viewers of the chapter, of the course, and their ratio.

    Chapters nobody opened still appear (reach 0) when their course has viewers.
    Viewer counts come from distinct (user, chapter) pairs joined to the distinct
    catalog pairs; both counts are exact distinct counts done by aggregation.
    """
    catalog = chapters.select("chapter_id", "course_id").distinct()
    pairs = _viewed_pairs(views)
    seen = pairs.join(catalog, "chapter_id", "inner")
    per_chapter = seen.groupBy("course_id", "chapter_id").agg(F.count(F.lit(1)).alias("n_viewers"))
    per_course = (
        seen.select("course_id", "user_id")
        .distinct()
        .groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("course_viewers"))
    )
    all_chapters = catalog.join(per_course, "course_id", "inner")
    out = all_chapters.join(per_chapter, ["course_id", "chapter_id"], "left")
    n = F.coalesce(F.col("n_viewers"), F.lit(0)).cast("long")
    return out.select(
        "course_id",
        "chapter_id",
        n.alias("n_viewers"),
        F.col("course_viewers"),
        (n / F.col("course_viewers")).alias("reach"),
    )


# --------------------------------------------------------------------------- jobs over a tables folder


def ranking_inputs(spark: SparkSession, tables_dir: str):
    """The view records, chapter catalog and course titles of a tables folder."""
    return (
        tables.chapter_views(spark, tables_dir),
        tables.chapters(spark, tables_dir),
        tables.course_titles(spark, tables_dir),
    )


def distinct_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_views(tables.chapter_views(spark, tables_dir))


def chapters_per_course_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chapters_per_course(tables.chapters(spark, tables_dir))


def user_course_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    views, chapters, _ = ranking_inputs(spark, tables_dir)
    return user_course_points(views, chapters)


def course_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    views, chapters, _ = ranking_inputs(spark, tables_dir)
    return course_scores(views, chapters)


VIEW_FIELDS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("chapter_id", T.LongType())])


def course_ranking_from_exports(spark: SparkSession, views_glob: str, chapters_path: str, titles_path: str) -> DataFrame:
    """The ranking over headerless comma-separated exports: view shards matched by a glob
    (user, chapter, an unused time), the chapter catalog and the titles, read by position."""
    views = read_positional(spark, views_glob, VIEW_FIELDS).withColumn("viewed_at", F.lit(None).cast("timestamp"))
    chapters = read_positional(spark, chapters_path, tables.CHAPTERS)
    titles = read_positional(spark, titles_path, tables.COURSE_TITLES)
    return course_ranking(views, chapters, titles)


def course_ranking_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rank the courses and write the ordered ranking to an output table; returns the table, ordered."""
    views, chapters, titles = ranking_inputs(spark, tables_dir)
    out = output_dir or fresh_dir(spark, "course_ranking")
    write_table(course_ranking(views, chapters, titles), out)
    return read_table_dir(spark, out, RANKING_TABLE).orderBy(*ranking_order())


RANKING_TABLE = T.StructType(
    [
        T.StructField("course_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.LongType()),
    ]
)


WINDOW_START = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
WINDOW_END = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def course_ranking_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    views, chapters, titles = ranking_inputs(spark, tables_dir)
    return course_ranking_in_window(views, chapters, titles, WINDOW_START, WINDOW_END)


def monthly_course_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_course_ranking(*ranking_inputs(spark, tables_dir))


def course_ranking_report_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the ranking as ``(score,title)`` text lines, in ranking order, and return the lines."""
    ranking = cut_lineage(course_ranking(*ranking_inputs(spark, tables_dir)))
    # One row per course; a single task keeps the file in ranking order.
    in_order = ranking.repartition(1).sortWithinPartitions(*ranking_order())
    write_lines(in_order.select(report_line().alias("value")), output_dir or fresh_dir(spark, "course_ranking_report"))
    return ranking_report_lines(ranking)


def views_of_unknown_chapters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    views, chapters, _ = ranking_inputs(spark, tables_dir)
    return views_of_unknown_chapters(views, chapters)


def course_completion_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    views, chapters, _ = ranking_inputs(spark, tables_dir)
    return course_completion_bands(views, chapters)


def join_views_chapters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct viewed (user, chapter) pairs with their courses: (user_id, chapter_id, course_id)."""
    views, chapters, _ = ranking_inputs(spark, tables_dir)
    joined = views_with_courses(_viewed_pairs(views), Catalog(chapters))
    return joined.select("user_id", "chapter_id", "course_id")


def chapters_watched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    views, chapters, _ = ranking_inputs(spark, tables_dir)
    return chapters_watched(views_with_courses(_viewed_pairs(views), Catalog(chapters)))


def join_chapter_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, course_id, watched, n_chapters)."""
    views, chapters, _ = ranking_inputs(spark, tables_dir)
    catalog = Catalog(chapters)
    joined = with_chapter_totals(chapters_watched(views_with_courses(_viewed_pairs(views), catalog)), catalog)
    return joined.select("user_id", "course_id", "watched", "n_chapters")


def completion_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_course_points_job(spark, tables_dir).select("user_id", "course_id", "ratio")


def completion_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_course_points_job(spark, tables_dir).select("user_id", "course_id", "points")


def sorted_course_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course scores, highest first, ties by course_id (a total order)."""
    return course_scores_job(spark, tables_dir).orderBy(F.col("score").desc(), F.col("course_id").asc())


def chapter_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    views, chapters, _ = ranking_inputs(spark, tables_dir)
    return chapter_reach(views, chapters)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_POINTS_SQL = """
  CASE WHEN CAST(watched AS DOUBLE) / n_chapters > 0.9 THEN 10
       WHEN CAST(watched AS DOUBLE) / n_chapters > 0.5 THEN 4
       WHEN CAST(watched AS DOUBLE) / n_chapters > 0.25 THEN 2
       ELSE 0 END"""

USER_COURSE_POINTS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE chapter_id IS NOT NULL),
watched AS (
  SELECT p.user_id, c.course_id, count(*) AS watched
  FROM pairs p JOIN chapters c ON p.chapter_id = c.chapter_id GROUP BY 1, 2),
totals AS (SELECT course_id, count(*) AS n_chapters FROM chapters GROUP BY 1)
SELECT w.user_id, w.course_id, w.watched, t.n_chapters,
       CAST(w.watched AS DOUBLE) / t.n_chapters AS ratio,
       CAST({_POINTS_SQL} AS BIGINT) AS points
FROM watched w JOIN totals t ON w.course_id = t.course_id
"""

COURSE_SCORES_SQL = f"""
SELECT course_id, CAST(sum(points) AS BIGINT) AS score
FROM ({USER_COURSE_POINTS_SQL}) GROUP BY course_id
"""

COURSE_RANKING_SQL = f"""
SELECT s.course_id, t.title, s.score
FROM ({COURSE_SCORES_SQL}) s JOIN course_titles t ON s.course_id = t.course_id
ORDER BY s.score DESC, s.course_id, t.title
"""

COURSE_RANKING_REPORT_SQL = f"""
SELECT '(' || CAST(score AS VARCHAR) || ',' || title || ')' AS value
FROM ({COURSE_RANKING_SQL}) ORDER BY score DESC, course_id, title
"""

COURSE_RANKING_WINDOW_SQL = COURSE_RANKING_SQL.replace(
    "FROM chapter_views WHERE chapter_id IS NOT NULL",
    "FROM chapter_views WHERE chapter_id IS NOT NULL"
    " AND viewed_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00'"
    " AND viewed_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'",
)

MONTHLY_COURSE_RANKING_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT CAST(date_trunc('month', viewed_at AT TIME ZONE 'UTC') AS DATE) AS month,
         user_id, chapter_id
  FROM chapter_views WHERE chapter_id IS NOT NULL AND viewed_at IS NOT NULL),
watched AS (
  SELECT p.month, p.user_id, c.course_id, count(*) AS watched
  FROM pairs p JOIN chapters c ON p.chapter_id = c.chapter_id GROUP BY 1, 2, 3),
totals AS (SELECT course_id, count(*) AS n_chapters FROM chapters GROUP BY 1),
points AS (
  SELECT w.month, w.course_id, {_POINTS_SQL} AS points
  FROM watched w JOIN totals t ON w.course_id = t.course_id),
scores AS (SELECT month, course_id, CAST(sum(points) AS BIGINT) AS score FROM points GROUP BY 1, 2)
SELECT s.month, s.course_id, t.title, s.score,
       CAST(rank() OVER (PARTITION BY s.month ORDER BY s.score DESC) AS BIGINT) AS rank
FROM scores s JOIN course_titles t ON s.course_id = t.course_id
ORDER BY s.month, s.score DESC, s.course_id, t.title
"""

DISTINCT_VIEWS_SQL = "SELECT DISTINCT user_id, chapter_id FROM chapter_views"

JOIN_VIEWS_CHAPTERS_SQL = """
SELECT p.user_id, p.chapter_id, c.course_id
FROM (SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE chapter_id IS NOT NULL) p
JOIN chapters c ON p.chapter_id = c.chapter_id
"""

CHAPTERS_WATCHED_SQL = f"SELECT user_id, course_id, watched FROM ({USER_COURSE_POINTS_SQL})"

JOIN_CHAPTER_TOTALS_SQL = f"SELECT user_id, course_id, watched, n_chapters FROM ({USER_COURSE_POINTS_SQL})"

COMPLETION_RATIO_SQL = f"SELECT user_id, course_id, ratio FROM ({USER_COURSE_POINTS_SQL})"

COMPLETION_POINTS_SQL = f"SELECT user_id, course_id, points FROM ({USER_COURSE_POINTS_SQL})"

SORTED_COURSE_SCORES_SQL = f"SELECT * FROM ({COURSE_SCORES_SQL}) ORDER BY score DESC, course_id"

CHAPTERS_PER_COURSE_SQL = "SELECT course_id, count(*) AS n_chapters FROM chapters GROUP BY course_id"

VIEWS_OF_UNKNOWN_CHAPTERS_SQL = """
SELECT chapter_id, count(*) AS n_views, count(DISTINCT user_id) AS n_users
FROM chapter_views
WHERE chapter_id IS NOT NULL AND chapter_id NOT IN (SELECT chapter_id FROM chapters)
GROUP BY chapter_id
"""

COURSE_COMPLETION_BANDS_SQL = f"""
SELECT course_id,
       count(*) FILTER (WHERE points = 0) AS n_users_0,
       count(*) FILTER (WHERE points = 2) AS n_users_2,
       count(*) FILTER (WHERE points = 4) AS n_users_4,
       count(*) FILTER (WHERE points = 10) AS n_users_10
FROM ({USER_COURSE_POINTS_SQL}) GROUP BY course_id
"""

CHAPTER_REACH_SQL = """
WITH catalog AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
pairs AS (SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE chapter_id IS NOT NULL),
seen AS (SELECT p.user_id, c.chapter_id, c.course_id FROM pairs p JOIN catalog c ON p.chapter_id = c.chapter_id),
per_course AS (SELECT course_id, count(DISTINCT user_id) AS course_viewers FROM seen GROUP BY 1),
per_chapter AS (SELECT course_id, chapter_id, count(*) AS n_viewers FROM seen GROUP BY 1, 2)
SELECT c.course_id, c.chapter_id, coalesce(pc.n_viewers, 0) AS n_viewers, k.course_viewers,
       CAST(coalesce(pc.n_viewers, 0) AS DOUBLE) / k.course_viewers AS reach
FROM catalog c JOIN per_course k ON c.course_id = k.course_id
LEFT JOIN per_chapter pc ON c.course_id = pc.course_id AND c.chapter_id = pc.chapter_id
"""
