"""What courses sell together, and how much they will be watched."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.calendar import MICROS_PER_DAY
from lessonlens.operators.lineage import cut_lineage
from lessonlens.plans.viewing import catalog_pairs, distinct_records, user_courses
from lessonlens.sources import tables

MIN_VIEWERS, MIN_SHARE = 5, 0.002

FORECAST_FROM = dt.date(2025, 12, 1)
WEEKS = 4
#: Stretches before the start on which the numbers of weeks are tried.
TRIES = 3
#: Numbers of past weeks whose median may serve as the forecast.
MEMORIES = (1, 2, 4, 8, 12, 24, 48)


def course_bundles(views: DataFrame, chapters: DataFrame, min_viewers: int = MIN_VIEWERS, min_share: float = MIN_SHARE) -> DataFrame:
    """(courses, n_viewers, lift): sets of two or more courses that enough viewers watched all of.

    Found by FP-growth, which grows sets from the frequent ones, so that sets of
    any size are found without listing each viewer's combinations.
    """
    spark = views.sparkSession
    watched = cut_lineage(user_courses(views, chapters))
    baskets = watched.groupBy("user_id").agg(F.collect_list("course_id").alias("items"))
    n = watched.select("user_id").distinct().count()
    if not n:
        return spark.createDataFrame([], "courses array<bigint>, n_viewers bigint, lift double")
    # Half a viewer less than the least number, so that rounding can't exclude it.
    least = max(min_viewers, -(-n * round(min_share * 1_000_000) // 1_000_000))
    found = cut_lineage(FPGrowth(minSupport=min(1.0, (least - 0.5) / n)).fit(baskets).freqItemsets.where(F.col("freq") >= least))
    bundles = found.where(F.size("items") > 1).select(F.array_sort("items").alias("courses"), F.col("freq").alias("n_viewers"))
    shares = watched.groupBy("course_id").agg((F.count(F.lit(1)) / n).alias("share"))
    each = bundles.select("courses", "n_viewers", F.explode("courses").alias("course_id")).join(shares, "course_id")
    by_chance = F.aggregate(F.array_sort(F.collect_list("share")), F.lit(1.0), lambda product, share: product * share)
    return each.groupBy("courses", "n_viewers").agg(by_chance.alias("by_chance")).select(
        "courses", "n_viewers", (F.col("n_viewers") / n / F.col("by_chance")).alias("lift")
    )


def course_view_forecast(views: DataFrame, chapters: DataFrame, start: dt.date = FORECAST_FROM, weeks: int = WEEKS) -> DataFrame:
    """(course_id, week_start, forecast_views): expected views of each course in each of the ``weeks`` from ``start`` on.

    The forecast is the median of a course's last weeks, as most courses have a few
    weeks far above the others.  How many weeks count is learned: the number that
    would have foretold the weeks before the start best, over all courses.
    """
    cut = (start - dt.date(1970, 1, 1)).days * MICROS_PER_DAY
    at = F.unix_micros("viewed_at")
    past = distinct_records(views.where(F.col("chapter_id").isNotNull() & (at < cut)))
    week = F.floor((F.lit(cut) - 1 - at) / (7 * MICROS_PER_DAY)).alias("week")  # 0 is the last one before the start
    counts = past.join(catalog_pairs(chapters), "chapter_id").groupBy("course_id", week).agg(F.count(F.lit(1)).alias("n"))
    last = [F.coalesce(F.sum(F.when(F.col("week") == k, F.col("n"))), F.lit(0)) for k in range(weeks * TRIES + max(MEMORIES))]
    courses = cut_lineage(counts.groupBy("course_id").agg(F.array(*last).alias("last")))

    def median(memory: int, skipped: int = 0) -> Column:
        ordered = F.sort_array(F.slice("last", skipped + 1, memory))
        return (F.get(ordered, F.lit((memory - 1) // 2)) + F.get(ordered, F.lit(memory // 2))) / 2

    tries = [weeks * k for k in range(1, TRIES + 1)]
    medians = courses.select("last", *(median(m, skipped).alias(f"{m}_{skipped}") for m in MEMORIES for skipped in tries))
    missed = {m: [F.abs(F.get("last", F.lit(s - k - 1)) - F.col(f"{m}_{s}")) for s in tries for k in range(weeks)] for m in MEMORIES}
    errors = medians.agg(*(F.sum(sum(missed[m])).alias(str(m)) for m in MEMORIES)).first()
    memory = min(MEMORIES, key=lambda m: (errors[str(m)] or 0, -m))
    starts = F.array(*(F.lit(start + dt.timedelta(weeks=k)) for k in range(weeks)))
    return courses.select("course_id", F.explode(starts).alias("week_start"), median(memory).alias("forecast_views"))


def course_bundles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_bundles(tables.chapter_views(spark, tables_dir), tables.chapters(spark, tables_dir))


def course_view_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_view_forecast(tables.chapter_views(spark, tables_dir), tables.chapters(spark, tables_dir))
