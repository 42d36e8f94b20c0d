"""Streaming log summaries: lines per level, and error lines per minute of event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.functions import logs as L
from lessonlens.functions.calendar import utc_minute
from lessonlens.plans.logs import LINE_TIME_SQL, level_counts, malformed_log_lines, parse_log_lines
from lessonlens.sources.workspace import fresh_dir
from lessonlens.streaming.common import commit_once, latest_per_key, read_committed, run_available, stream_table

LEVEL_COUNTS = T.StructType(
    [T.StructField("level", T.StringType()), T.StructField("n", T.LongType()), T.StructField("batch_id", T.LongType())]
)
MALFORMED = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType()), T.StructField("batch_id", T.LongType())]
)


# --------------------------------------------------------------------------- lines per level


def log_level_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Commit the batch's per-level counts and its malformed lines, each once per batch."""
    commit_once(level_counts(parse_log_lines(batch)), f"{state_dir}/level_counts", batch_id)
    commit_once(malformed_log_lines(batch), f"{state_dir}/quarantine", batch_id)


def level_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """(level, n, n_levels) summed over every committed batch."""
    log = read_committed(spark, f"{state_dir}/level_counts", LEVEL_COUNTS)
    if log is None:
        return spark.createDataFrame([], "level string, n long, n_levels long")
    counts = log.groupBy("level").agg(F.sum("n").cast("long").alias("n"))
    n_levels = counts.select(F.count(F.lit(1))).scalar()
    return counts.select("level", "n", n_levels.alias("n_levels"))


def read_stream_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """The malformed lines quarantined by the streaming summary, with their batch ids."""
    return read_committed(spark, f"{state_dir}/quarantine", MALFORMED)


def log_level_summary_stream(stream: DataFrame, state_dir: str, checkpoint_dir: str) -> None:
    """Run the per-level summary over what has arrived; state goes to ``state_dir``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        log_level_batch(batch, batch_id, state_dir)
        batch.unpersist()

    run_available(stream.select("line_id", "value"), checkpoint_dir, handle)


def log_level_summary_stream_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_dir(spark, "log_level_summary_stream")
    log_level_summary_stream(stream_table(spark, tables_dir, "log_lines"), f"{work}/state", f"{work}/checkpoint")
    return level_summary(spark, f"{work}/state")


# --------------------------------------------------------------------------- errors per minute

ERROR_LEVELS = ("ERROR", "FATAL")
MINUTE_COUNTS = T.StructType(
    [T.StructField("minute", T.TimestampType()), T.StructField("n", T.LongType()), T.StructField("batch_id", T.LongType())]
)


def errors_per_minute(stream: DataFrame, levels=ERROR_LEVELS) -> DataFrame:
    """Running count of error lines per minute of the line's own time.

    No watermark: a line however late still counts in its minute, and the
    state holds one counter per minute that has seen an error.
    """
    value = F.col("value")
    timed = stream.where(L.is_well_formed(value) & L.level(value).isin(*levels)).select(
        utc_minute(L.line_time(value)).alias("minute")
    )
    return timed.where(F.col("minute").isNotNull()).groupBy("minute").agg(F.count(F.lit(1)).alias("n"))


def log_errors_per_minute_stream(stream: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Run the error counts over what has arrived; updated minutes go to ``output_dir``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        commit_once(batch, output_dir, batch_id)

    run_available(errors_per_minute(stream), checkpoint_dir, handle, output_mode="update")


def current_minutes(spark: SparkSession, output_dir: str) -> DataFrame:
    """(minute, n): the newest count of every minute."""
    log = read_committed(spark, output_dir, MINUTE_COUNTS)
    if log is None:
        return spark.createDataFrame([], "minute timestamp, n long")
    return latest_per_key(log, ("minute",))


def log_errors_per_minute_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_dir(spark, "log_errors_per_minute")
    log_errors_per_minute_stream(stream_table(spark, tables_dir, "log_lines"), f"{work}/counts", f"{work}/checkpoint")
    return current_minutes(spark, f"{work}/counts")


LOG_ERRORS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', {LINE_TIME_SQL}) AT TIME ZONE 'UTC' AS minute, count(*) AS n
FROM log_lines
WHERE strpos(regexp_replace(value, ':+$', ''), ':') > 0
  AND split_part(value, ':', 1) IN ('ERROR', 'FATAL')
  AND {LINE_TIME_SQL} IS NOT NULL
GROUP BY 1
"""
