"""How long viewers stay with a chapter, and how many are there at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.functions.calendar import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE
from lessonlens.operators.ordered import exact_median
from lessonlens.plans.viewing import SESSION_GAP_MICROS, VIEWING_SESSIONS_SQL, distinct_records, viewing_sessions
from lessonlens.sources import tables

#: Moments are counted in pieces of this length, each by itself.
PIECE_MICROS = 10 * MICROS_PER_MINUTE
#: A viewer's records of this length of time are put in order together.
WATCH_SLICE_MICROS = 6 * MICROS_PER_HOUR


def chapter_watch_times(views: DataFrame, longest_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """(chapter_id, n_views, n_timed, watched_minutes, median_minutes): how long viewers stay with each chapter.

    A view lasts until the viewer's next later record; beyond ``longest_micros`` its
    length is unknown.  A viewer's history is looked at in slices of time, each by
    itself: a record that may end a view of an earlier slice is put there as well.
    """
    at = F.unix_micros("viewed_at")
    slices = F.sequence(F.floor((at - longest_micros) / WATCH_SLICE_MICROS), F.floor(at / WATCH_SLICE_MICROS))
    placed = views.where(F.col("viewed_at").isNotNull()).select("user_id", "chapter_id", "viewed_at", F.explode(slices).alias("slice"))
    records = distinct_records(placed.repartition("user_id", "slice"), "user_id", "slice").withColumn("at", at)
    # Backwards in time, the least moment so far is the next one, at the same cost for every record.
    later = Window.partitionBy("user_id", "slice").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    length = F.col("following") - F.col("at")
    timed = (
        records.withColumn("following", F.min("at").over(later))
        .where((F.floor(F.col("at") / WATCH_SLICE_MICROS) == F.col("slice")) & F.col("chapter_id").isNotNull())
        .select("chapter_id", F.when(length <= longest_micros, length).alias("length"))
    )

    totals = timed.groupBy("chapter_id").agg(
        F.count(F.lit(1)).alias("n_views"), F.count("length").alias("n_timed"),
        (F.coalesce(F.sum("length"), F.lit(0)) / MICROS_PER_MINUTE).alias("watched_minutes"),
    )
    medians = exact_median(timed.withColumn("n", F.lit(1)), "chapter_id", "length", "n", MICROS_PER_MINUTE // 60)
    return totals.join(medians, "chapter_id", "left").select(
        "chapter_id", "n_views", "n_timed", "watched_minutes", (F.col("median") / MICROS_PER_MINUTE).alias("median_minutes")
    )


def peak_concurrent_viewers(views: DataFrame, piece_micros: int = PIECE_MICROS) -> DataFrame:
    """(day, peak_viewers, peak_at): the busiest moment of each UTC day, the earliest if there are several.

    A viewer is there from the first to the last record of a session; one that runs past
    midnight is cut there.  Short pieces of time are counted each by itself, from the
    viewers who come and go in it.  How many were there before is then added up over the
    pieces of the day, which have one row each.
    """
    # Sessions don't depend on the chapters, so these needn't be shuffled.
    sessions = viewing_sessions(views.withColumn("chapter_id", F.lit(None).cast("long")))
    sessions = sessions.select(F.unix_micros("session_start").alias("start"), F.unix_micros("session_end").alias("end"))
    first, last = (F.floor(F.col(side) / MICROS_PER_DAY) for side in ("start", "end"))
    there = sessions.select("start", "end", F.explode(F.sequence(first, last)).alias("day"))
    comes = F.struct(F.greatest("start", F.col("day") * MICROS_PER_DAY).alias("at"), F.lit(1).alias("change"))
    goes = F.struct((F.col("end") + 1).alias("at"), F.lit(-1).alias("change"))
    changes = there.select("day", F.explode(F.array(comes, goes)).alias("event")).select("day", "event.at", "event.change")
    changes = changes.where(F.col("at") < (F.col("day") + 1) * MICROS_PER_DAY).withColumn("piece", F.floor(F.col("at") / piece_micros))

    # The default frame takes in all changes of the same moment.
    more = F.sum("change").over(Window.partitionBy("day", "piece").orderBy("at"))
    most = F.max(F.struct("more", (-F.col("at")).alias("earliest"))).alias("most")
    pieces = changes.withColumn("more", more).groupBy("day", "piece").agg(F.sum("change").alias("change"), most)
    earlier = Window.partitionBy("day").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    viewers = F.coalesce(F.sum("change").over(earlier), F.lit(0)) + F.col("most.more")
    peak = F.max(F.struct("viewers", "most.earliest")).alias("peak")
    days = pieces.withColumn("viewers", viewers).groupBy("day").agg(peak)
    return days.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("peak.viewers").alias("peak_viewers"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"),
    )


def chapter_watch_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chapter_watch_times(tables.chapter_views(spark, tables_dir))


def peak_concurrent_viewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_concurrent_viewers(tables.chapter_views(spark, tables_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

CHAPTER_WATCH_TIMES_SQL = """
WITH r AS (SELECT DISTINCT user_id, chapter_id, epoch_us(viewed_at) AS ts FROM chapter_views WHERE viewed_at IS NOT NULL),
t AS (SELECT user_id, ts, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) - ts AS gap FROM (SELECT DISTINCT user_id, ts FROM r)),
v AS (SELECT chapter_id, CASE WHEN gap <= 1800000000 THEN gap / 60000000.0 END AS minutes FROM r JOIN t USING (user_id, ts))
SELECT chapter_id, count(*) AS n_views, count(minutes) AS n_timed, CAST(coalesce(sum(minutes), 0) AS DOUBLE) AS watched_minutes,
       CAST(median(minutes) AS DOUBLE) AS median_minutes
FROM v WHERE chapter_id IS NOT NULL GROUP BY 1
"""

PEAK_CONCURRENT_VIEWERS_SQL = f"""
WITH s AS ({VIEWING_SESSIONS_SQL}),
e AS (SELECT epoch_us(session_start) AS ts, 1 AS change FROM s UNION ALL SELECT epoch_us(session_end) + 1, -1 FROM s
      UNION ALL SELECT (epoch_us(session_end) // 86400000000) * 86400000000, 0 FROM s),
m AS (SELECT ts, sum(sum(change)) OVER (ORDER BY ts) AS viewers FROM e GROUP BY ts),
d AS (SELECT ts // 86400000000 AS d, max(viewers) AS peak, arg_max(ts, (viewers, -ts)) AS ts FROM m WHERE viewers > 0 GROUP BY 1)
SELECT CAST(make_timestamp(d * 86400000000) AS DATE) AS day, CAST(peak AS BIGINT) AS peak_viewers, make_timestamp(ts) AT TIME ZONE 'UTC' AS peak_at FROM d
"""
