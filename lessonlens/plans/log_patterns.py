"""Log messages that differ only in their numbers and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions import logs as L
from lessonlens.plans.error_traces import ERROR_LEVELS
from lessonlens.sources import tables

AFTER_TIME = r"(?s)\A[^:]*:\s+[0-9-]{10} [0-9:]{8}(.*)\z"
#: A word with a digit; tried at the start of words only, so long words cost no more than short ones.
NUMBERED_WORD = r"(?<![^\x00-\x20])[^\x00-\x20\x30-\x39]*+[0-9][^\x00-\x20]*+"
SEPARATOR = " - "


def log_message_patterns(lines: DataFrame) -> DataFrame:
    """(logger, pattern, n, n_errors, first_at, last_at): messages with every word that holds a digit made ``#``."""
    value = F.col("value")
    heads = lines.where(value.rlike(r"\A[^:]*:\s")).select(
        L.level(value).isin(*ERROR_LEVELS).alias("error"), L.line_time(value).alias("at"), F.regexp_extract(value, AFTER_TIME, 1).alias("rest")
    ).where(F.col("at").isNotNull() & F.col("rest").contains(SEPARATOR))
    before = F.substring_index("rest", SEPARATOR, 1)
    message = F.col("rest").substr(F.length(before) + len(SEPARATOR) + 1, F.length("rest"))
    return heads.groupBy(
        F.substring_index(before, " ", -1).alias("logger"), F.regexp_replace(message, NUMBERED_WORD, "#").alias("pattern")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if("error").alias("n_errors"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))


def log_message_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_message_patterns(tables.log_lines(spark, tables_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

LOG_MESSAGE_PATTERNS_SQL = r"""
WITH t AS (
  SELECT split_part(value, ':', 1) IN ('ERROR', 'FATAL') AS error,
         try_strptime(nullif(regexp_extract(value, '^[^:]*:\s+(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)', 1), ''), '%Y-%m-%d %H:%M:%S') AS ts,
         regexp_extract(value, '(?s)^[^:]*:\s+\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(.*)$', 1) AS rest FROM log_lines),
m AS (SELECT error, ts, split_part(split_part(rest, ' - ', 1), ' ', -1) AS logger, rest[strpos(rest, ' - ') + 3:] AS message
      FROM t WHERE ts IS NOT NULL AND contains(rest, ' - '))
SELECT logger, regexp_replace(message, '[^\x00-\x20]*[0-9][^\x00-\x20]*', '#', 'g') AS pattern, count(*) AS n,
       count(*) FILTER (error) AS n_errors, min(ts) AT TIME ZONE 'UTC' AS first_at, max(ts) AT TIME ZONE 'UTC' AS last_at
FROM m GROUP BY 1, 2
"""
