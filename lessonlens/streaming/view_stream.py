"""Streaming jobs over view records: de-duplication, hourly counts and the live course ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.functions.calendar import utc_hour
from lessonlens.functions.completion import completion_points, completion_ratio
from lessonlens.plans.engagement import as_catalog, ranking_order, views_with_courses, with_chapter_totals
from lessonlens.sources import tables
from lessonlens.sources.workspace import fresh_dir
from lessonlens.streaming.common import commit_once, newest_batch, read_committed, run_available, stream_table

VIEW_KEYS = ["user_id", "chapter_id", "viewed_at"]


# --------------------------------------------------------------------------- de-duplication


def dedupe_views(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies: one row per distinct (user_id, chapter_id, viewed_at), however late.

    There is no watermark, as it would discard late records together with late
    copies.  The state holds every distinct record.
    """
    return stream.select(*VIEW_KEYS).dropDuplicates(VIEW_KEYS)


def dedupe_views_stream(stream: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Append de-duplicated records to the Parquet views table at ``output_dir`` (exactly once)."""
    run_available(dedupe_views(stream), checkpoint_dir, sink_path=output_dir)


def dedupe_views_stream_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_dir(spark, "dedupe_views_stream")
    dedupe_views_stream(stream_table(spark, tables_dir, "chapter_views"), f"{work}/views", f"{work}/checkpoint")
    return spark.read.schema(tables.CHAPTER_VIEWS).parquet(f"{work}/views")


# --------------------------------------------------------------------------- hourly counts

HOUR_COUNTS = T.StructType([T.StructField("hour_start", T.TimestampType()), T.StructField("n", T.LongType())])


def hourly_views_stream(stream: DataFrame, state_dir: str, checkpoint_dir: str) -> None:
    """Count records and new viewers per hour over what has arrived.

    Two queries read the stream: one counts records, the other the users that an
    hour hasn't had before, which Spark's state store knows.  Each batch adds its
    counts to the tables ``n_views`` and ``n_viewers`` in ``state_dir`` and reads
    nothing of earlier batches.  A late record adds to its own hour.
    """
    dated = stream.where(F.col("viewed_at").isNotNull()).select(utc_hour(F.col("viewed_at")).alias("hour_start"), "user_id")
    _add_hour_counts(dated, F.count(F.lit(1)), f"{state_dir}/n_views", f"{checkpoint_dir}/n_views")
    _add_hour_counts(dated.dropDuplicates(), F.count("user_id"), f"{state_dir}/n_viewers", f"{checkpoint_dir}/n_viewers")


def _add_hour_counts(records: DataFrame, count, table_dir: str, checkpoint_dir: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        commit_once(batch.groupBy("hour_start").agg(count.alias("n")), table_dir, batch_id)

    run_available(records, checkpoint_dir, handle)


def hourly_views(spark: SparkSession, state_dir: str) -> DataFrame:
    """(hour_start, n_views, n_viewers): the sums of all batches' counts."""
    names = ("n_views", "n_viewers")
    counts = spark.createDataFrame([], "hour_start timestamp, n_views long, n_viewers long")
    for name in names:
        added = read_committed(spark, f"{state_dir}/{name}", HOUR_COUNTS)
        if added is not None:
            counts = counts.unionByName(added.withColumnRenamed("n", name), allowMissingColumns=True)
    return counts.groupBy("hour_start").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names))


def hourly_views_stream_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_dir(spark, "hourly_views_stream")
    hourly_views_stream(stream_table(spark, tables_dir, "chapter_views"), f"{work}/state", f"{work}/checkpoint")
    return hourly_views(spark, f"{work}/state")


# --------------------------------------------------------------------------- live course ranking

SCORES = T.StructType(
    [T.StructField("course_id", T.LongType()), T.StructField("score", T.LongType()), T.StructField("batch_id", T.LongType())]
)
RANKING = T.StructType([SCORES["course_id"], T.StructField("title", T.StringType()), SCORES["score"], SCORES["batch_id"]])


def progress_steps(stream: DataFrame, chapters: DataFrame) -> DataFrame:
    """How far the users who saw new chapters got: (course_id, n_chapters, before, after).

    Re-watches and redelivered copies are dropped first, so a user's chapter is
    counted when it first arrives.  The state of a user in a course is the time of
    the micro-batch that brought each chapter, never more than the course has; it
    tells this batch's chapters from earlier ones.
    """
    catalog = as_catalog(chapters)
    catalog.chapters = with_chapter_totals(catalog.chapters, catalog)
    pairs = stream.where(F.col("chapter_id").isNotNull()).select("user_id", "chapter_id").dropDuplicates()
    this_batch = F.current_timestamp()
    watched = views_with_courses(pairs, catalog).withColumn("arrival", this_batch).groupBy("user_id", "course_id").agg(
        F.max("n_chapters").alias("n_chapters"), F.collect_list("arrival").alias("arrivals")
    )
    earlier = F.filter("arrivals", lambda arrival: arrival != this_batch)
    return watched.select("course_id", "n_chapters", F.size(earlier).alias("before"), F.size("arrivals").alias("after"))


def course_ranking_batch(steps: DataFrame, batch_id: int, titles: DataFrame, state_dir: str) -> None:
    """Move the course scores by the points that users gained, and write the new ranking.

    Only the scores of the batch before are read, one row per course.
    """
    before, after = (completion_points(completion_ratio(F.col(c), F.col("n_chapters"))) for c in ("before", "after"))
    scores = steps.select("course_id", (after - before).alias("score"))
    last = newest_batch(steps.sparkSession, f"{state_dir}/scores", SCORES, before=batch_id)
    if last is not None:
        scores = scores.unionByName(last.drop("batch_id"))
    commit_once(scores.groupBy("course_id").agg(F.sum("score").alias("score")), f"{state_dir}/scores", batch_id)
    scores = newest_batch(steps.sparkSession, f"{state_dir}/scores", SCORES).drop("batch_id")
    commit_once(scores.join(titles.select("course_id", "title"), "course_id"), f"{state_dir}/ranking", batch_id)


def current_ranking(spark: SparkSession, state_dir: str) -> DataFrame:
    """The ranking after the newest batch, ordered."""
    ranking = newest_batch(spark, f"{state_dir}/ranking", RANKING)
    if ranking is None:
        return spark.createDataFrame([], "course_id long, title string, score long")
    return ranking.drop("batch_id").orderBy(*ranking_order())


def course_ranking_stream(
    stream: DataFrame, chapters: DataFrame, titles: DataFrame, state_dir: str, checkpoint_dir: str
) -> None:
    """Run the live ranking over what has arrived; scores and rankings go to ``state_dir``.

    What each user has seen is kept in the query's state, so a batch costs what
    its own users cost, however long the history is.  The chapter catalog must
    stay the same; after a change, start anew with empty folders.
    """
    def handle(steps: DataFrame, batch_id: int) -> None:
        course_ranking_batch(steps, batch_id, titles, state_dir)

    run_available(progress_steps(stream, chapters), checkpoint_dir, handle, output_mode="update")


def course_ranking_stream_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_dir(spark, "course_ranking_stream")
    course_ranking_stream(
        stream_table(spark, tables_dir, "chapter_views"),
        tables.chapters(spark, tables_dir),
        tables.course_titles(spark, tables_dir),
        f"{work}/state",
        f"{work}/checkpoint",
    )
    return current_ranking(spark, f"{work}/state")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

DEDUPE_VIEWS_SQL = "SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views"

HOURLY_VIEWS_SQL = """
SELECT date_trunc('hour', viewed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS n_views, count(DISTINCT user_id) AS n_viewers
FROM chapter_views WHERE viewed_at IS NOT NULL GROUP BY 1
"""
