"""Errors of the application log with the stack traces that follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions import logs as L
from lessonlens.operators.ordered import carry_forward
from lessonlens.sources import tables

ERROR_LEVELS = ("ERROR", "FATAL")
CAUSE, FRAME = "Caused by: ", "\tat "

#: Line numbers that one task puts in order.
PIECE_LINES = 500_000


def _text_after(start: str):
    value = F.col("value")
    return F.when(value.startswith(start), value.substr(F.lit(len(start) + 1), F.length(value)))


def log_error_traces(lines: DataFrame) -> DataFrame:
    """(line_id, logged_at, n_trace_lines, cause, top_frame): one row per error or fatal entry.

    An entry begins at a line with a time after its first colon; every other line
    belongs to the entry above it.  The last cause named is the root cause.
    """
    value = F.col("value")
    timed = lines.select("line_id", "value", F.when(value.rlike(r"^[^:]*:\s"), L.line_time(value)).alias("time"))
    error = F.when(L.level(value).isin(*ERROR_LEVELS), F.col("line_id"))
    rows = timed.select(
        "line_id",
        F.when(F.col("time").isNotNull(), F.struct(error.alias("error"), F.col("time").alias("logged_at"))).alias("entry"),
        F.when(F.col("time").isNull(), _text_after(CAUSE)).alias("cause"),
        F.when(F.col("time").isNull(), _text_after(FRAME)).alias("frame"),
    )
    owned = carry_forward(rows, "entry", F.floor(F.col("line_id") / PIECE_LINES), ("line_id",)).where("entry.error IS NOT NULL")
    return owned.groupBy(F.col("entry.error").alias("error"), F.col("entry.logged_at").alias("logged_at")).agg(
        (F.count(F.lit(1)) - 1).alias("n_trace_lines"),
        F.max_by("cause", F.when(F.col("cause").isNotNull(), F.col("line_id"))).alias("cause"),
        F.min_by("frame", F.when(F.col("frame").isNotNull(), F.col("line_id"))).alias("top_frame"),
    ).withColumnRenamed("error", "line_id")


def log_error_traces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_error_traces(tables.log_lines(spark, tables_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

LOG_ERROR_TRACES_SQL = r"""
WITH t AS (
  SELECT *, try_strptime(nullif(regexp_extract(value, '^[^:]*:\s+(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)', 1), ''), '%Y-%m-%d %H:%M:%S') AS ts
  FROM log_lines),
o AS (SELECT *, last_value(CASE WHEN ts IS NOT NULL THEN line_id END IGNORE NULLS) OVER (ORDER BY line_id) AS head FROM t)
SELECT h.line_id, h.ts AT TIME ZONE 'UTC' AS logged_at, count(l.line_id) AS n_trace_lines,
       max_by(l.value[12:], l.line_id) FILTER (starts_with(l.value, 'Caused by: ')) AS cause,
       min_by(l.value[5:], l.line_id) FILTER (starts_with(l.value, chr(9) || 'at ')) AS top_frame
FROM t h LEFT JOIN o l ON l.head = h.line_id AND l.ts IS NULL
WHERE h.ts IS NOT NULL AND split_part(h.value, ':', 1) IN ('ERROR', 'FATAL') GROUP BY 1, 2
"""
