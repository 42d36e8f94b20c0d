"""Summaries of application log lines.

Lines are parsed with ``functions.logs``; malformed lines (no colon once the
colons at the end are removed: empty lines, ``'\\t... 7 more'``, a bare
``'WARN:'``) are not counted but kept apart in a quarantine, so that counted
plus quarantined lines always equal the input.  Counting per level is a
partial/final aggregate; the commonest level holds about half of all lines, and
the map-side partial counts keep that from reaching one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.functions import logs as L
from lessonlens.functions.calendar import MICROS_PER_DAY, MICROS_PER_MINUTE, utc_date, utc_minute
from lessonlens.operators.lineage import cut_lineage
from lessonlens.operators.profile import partition_profile
from lessonlens.sources import tables
from lessonlens.sources.text import read_table_dir, read_text_lines, write_table
from lessonlens.sources.workspace import fresh_dir


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines as (line_id, level, date_text), both fields untrimmed."""
    return lines.where(L.is_well_formed(F.col("value"))).select(
        "line_id", L.level(F.col("value")).alias("level"), L.date_text(F.col("value")).alias("date_text")
    )


def malformed_log_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be split into a level and a date: (line_id, value) as stored."""
    return lines.where(~L.is_well_formed(F.col("value"))).select("line_id", "value")


def level_counts(parsed: DataFrame) -> DataFrame:
    """Lines per level: (level, n)."""
    return parsed.groupBy("level").agg(F.count(F.lit(1)).alias("n"))


def log_level_summary(lines: DataFrame) -> DataFrame:
    """Lines per level and the number of distinct levels, the same on every row.

    The log is read once: the number of levels is taken from the per-level counts,
    which are materialised.
    """
    counts = cut_lineage(level_counts(parse_log_lines(lines)))
    n_levels = counts.select(F.count(F.lit(1))).scalar()
    return counts.select("level", "n", n_levels.alias("n_levels"))


def log_date_counts(lines: DataFrame) -> DataFrame:
    """Lines per (level, date_text): the compact form of every level's date list."""
    return parse_log_lines(lines).groupBy("level", "date_text").agg(F.count(F.lit(1)).alias("n"))


def log_dates_per_level(lines: DataFrame) -> DataFrame:
    """Per level, every date text of its lines, repeats kept, in code-point order.

    The heavy work is done on (level, date_text) counts, which a hash aggregate
    spreads over many tasks however skewed the levels are; each level then
    gathers only its distinct date texts and expands them into the sorted list.
    The output row of a level is as long as the level has lines, so this is for
    logs whose largest level fits in one row; ``log_date_counts`` is the same
    information without that limit.
    """
    counts = log_date_counts(lines)
    gathered = counts.groupBy("level").agg(
        F.sort_array(F.collect_list(F.struct("date_text", "n"))).alias("runs")
    )
    expanded = F.flatten(F.transform("runs", lambda r: F.array_repeat(r["date_text"], r["n"].cast("int"))))
    return gathered.select("level", expanded.alias("dates"))


def log_levels_per_day(lines: DataFrame) -> DataFrame:
    """Lines per (level, UTC day of the line's time); lines without a time get a null day."""
    parsed = lines.where(L.is_well_formed(F.col("value"))).select(
        L.level(F.col("value")).alias("level"), utc_date(L.line_time(F.col("value"))).alias("day")
    )
    return parsed.groupBy("level", "day").agg(F.count(F.lit(1)).alias("n"))


def log_anomaly_scores(lines: DataFrame) -> DataFrame:
    """Score every minute of the log for unusual volume or mix of levels: (minute, n_minutes, n_lines, volume_z, mix_z, score).

    What is normal is learned from the log itself:

    * volume: the minute's line count against the median count of all minutes
      between the first and the last timed line (empty minutes included), as a
      robust z-score (count - median) / (1.4826 * MAD);
    * mix: the minute's level counts against the log's overall level shares, as
      a chi-square statistic sum((observed - expected)^2 / expected), standardised
      to (chi2 - df) / sqrt(2 df) with df = levels - 1.

    score = sqrt(volume_z^2 + max(mix_z, 0)^2).  Levels are compared upper-cased
    and trimmed; only well-formed lines with a valid time take part.  A run of empty
    minutes is one row, ``n_minutes`` long, so a line with a wrong date adds two rows,
    not one for every minute up to it.  The per-minute counts are materialised once in
    the checkpoint folder, the baselines are scalar subqueries over them, and the
    level shares are one row per level.
    """
    value = F.col("value")
    timed = lines.where(L.is_well_formed(value)).select(
        F.upper(F.trim(L.level(value))).alias("level"), utc_minute(L.line_time(value)).alias("minute")
    ).where(F.col("minute").isNotNull())
    per_level = cut_lineage(timed.groupBy("minute", "level").agg(F.count(F.lit(1)).alias("n")))
    shares = per_level.groupBy("level").agg(F.sum("n").alias("level_total")).withColumn(
        "share", F.col("level_total") / F.sum("level_total").over(Window.partitionBy())
    )
    per_minute = cut_lineage(
        per_level.join(shares, "level").groupBy("minute").agg(
            F.sum("n").alias("n_lines"),
            F.sum(F.col("n") * F.col("n") / F.col("share")).alias("weighted_squares"),
        )
    )

    # The minute before a day's first one is the last of an earlier day.
    day = F.floor(F.unix_micros("minute") / MICROS_PER_DAY)
    per_minute = per_minute.withColumn("day", day)
    days = per_minute.groupBy("day").agg(F.max("minute").alias("last"))
    days = days.select("day", F.lag("last").over(Window.orderBy("day")).alias("earlier"))
    before = F.coalesce(F.lag("minute").over(Window.partitionBy("day").orderBy("minute")), "earlier")
    followed = per_minute.join(days, "day").withColumn("before", before)
    silent = F.floor((F.unix_micros("minute") - F.unix_micros("before")) / MICROS_PER_MINUTE) - 1
    gaps = followed.where(silent > 0).select(
        F.timestamp_micros(F.unix_micros("before") + MICROS_PER_MINUTE).alias("minute"), silent.alias("n_minutes"),
        F.lit(0).cast("long").alias("n_lines"), F.lit(0.0).alias("weighted_squares"),
    )
    counts = cut_lineage(per_minute.select("minute", F.lit(1).cast("long").alias("n_minutes"), "n_lines", "weighted_squares").unionByName(gaps))
    volumes = counts.groupBy("n_lines").agg(F.sum("n_minutes").alias("n_minutes"))
    median = volumes.select(F.percentile("n_lines", 0.5, F.col("n_minutes"))).scalar()
    mad = volumes.select(F.percentile(F.abs(F.col("n_lines") - median), 0.5, F.col("n_minutes"))).scalar()
    df = shares.select((F.count(F.lit(1)) - 1).cast("double")).scalar()
    spread = F.greatest(F.lit(1.4826) * mad, F.lit(1.0))
    volume_z = (F.col("n_lines") - median) / spread
    # sum((o - e)^2 / e) with e = n * share equals sum(o^2 / share) / n - n.
    chi2 = F.col("weighted_squares") / F.col("n_lines") - F.col("n_lines")
    mix_z = F.when((F.col("n_lines") > 0) & (df > 0), (chi2 - df) / F.sqrt(F.lit(2.0) * df)).otherwise(0.0)
    scored = counts.select("minute", "n_minutes", "n_lines", volume_z.alias("volume_z"), mix_z.alias("mix_z"))
    score = F.sqrt(F.col("volume_z") ** 2 + F.greatest(F.col("mix_z"), F.lit(0.0)) ** 2)
    return scored.withColumn("score", score)


def partition_skew_report(lines: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Rows per partition after reading, after parsing and after grouping the lines by level.

    (stage, partition_id, n); the grouping stage tells how many lines each of
    ``n_partitions`` (default: the session's shuffle partitions) would get if the
    lines were dealt out by level, and so how the commonest level piles into one.
    Spark deals rows out by this hash; they are counted without being moved.
    """
    spark = lines.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parsed = parse_log_lines(lines)
    dealt = parsed.groupBy(F.pmod(F.hash("level"), F.lit(n)).alias("partition_id")).agg(F.count(F.lit(1)).alias("n"))
    return (
        partition_profile(lines, "read")
        .unionByName(partition_profile(parsed, "parse"))
        .unionByName(dealt.select(F.lit("group").alias("stage"), "partition_id", "n"))
    )


# --------------------------------------------------------------------------- jobs over a tables folder


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.log_lines(spark, tables_dir)


QUARANTINE = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())])


def quarantine_malformed(lines: DataFrame, output_dir: str) -> None:
    """Write the malformed lines (line_id, value) to a new quarantine table at ``output_dir``."""
    write_table(malformed_log_lines(lines), output_dir)


def parse_log_lines_job(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Parse the log and write malformed lines (line_id, value) to a quarantine table."""
    lines = _lines(spark, tables_dir)
    quarantine_malformed(lines, quarantine_dir or fresh_dir(spark, "log_quarantine"))
    return parse_log_lines(lines)


def log_level_summary_job(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Count lines per level; malformed lines go to a quarantine table."""
    lines = _lines(spark, tables_dir)
    quarantine_malformed(lines, quarantine_dir or fresh_dir(spark, "log_quarantine"))
    return log_level_summary(lines)


def log_level_summary_from_file(spark: SparkSession, path: str, quarantine_dir: str | None = None) -> DataFrame:
    """``log_level_summary`` over a plain log file read line by line.

    A text file carries no line numbers, so each line gets a unique (not
    positional) id for the quarantine.
    """
    lines = read_text_lines(spark, path).select(F.monotonically_increasing_id().alias("line_id"), "value")
    quarantine_malformed(lines, quarantine_dir or fresh_dir(spark, "log_quarantine"))
    return log_level_summary(lines)


def log_malformed_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_log_lines(_lines(spark, tables_dir))


def log_dates_per_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_dates_per_level(_lines(spark, tables_dir))


def log_date_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_date_counts(_lines(spark, tables_dir))


def log_levels_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_levels_per_day(_lines(spark, tables_dir))


def group_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines per level: (level, n)."""
    return level_counts(parse_log_lines(_lines(spark, tables_dir)))


def group_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of distinct levels (not of lines): (n_levels)."""
    return group_sizes_job(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_levels"))


def cached_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-level counts and the level count from one parse of the log, kept for both consumers.

    Only the counts are cached, one row a level.  The result is materialised
    before the cache is released, so the caller owns no cache.
    """
    counts = level_counts(parse_log_lines(_lines(spark, tables_dir))).persist()
    n_levels = counts.count()
    rows = counts.select("level", "n", F.lit(n_levels).cast("long").alias("n_levels"))
    out = cut_lineage(rows)
    counts.unpersist()
    return out


def log_anomaly_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_anomaly_scores(_lines(spark, tables_dir))


def partition_skew_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_skew_report(_lines(spark, tables_dir))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read a quarantine table written by ``quarantine_malformed``."""
    return read_table_dir(spark, path, QUARANTINE)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

PARSED_SQL = r"""
WITH stripped AS (SELECT line_id, value, regexp_replace(value, ':+$', '') AS s FROM log_lines)
SELECT line_id, value, split_part(s, ':', 1) AS level, split_part(s, ':', 2) AS date_text
FROM stripped WHERE strpos(s, ':') > 0
"""

PARSE_LOG_LINES_SQL = f"SELECT line_id, level, date_text FROM ({PARSED_SQL})"

LOG_MALFORMED_LINES_SQL = r"""
SELECT line_id, value FROM log_lines WHERE strpos(regexp_replace(value, ':+$', ''), ':') = 0
"""

LOG_LEVEL_SUMMARY_SQL = f"""
WITH counts AS (SELECT level, count(*) AS n FROM ({PARSED_SQL}) GROUP BY level)
SELECT level, n, (SELECT count(*) FROM counts) AS n_levels FROM counts
"""

GROUP_SIZES_SQL = f"SELECT level, count(*) AS n FROM ({PARSED_SQL}) GROUP BY level"

GROUP_COUNT_SQL = f"SELECT count(DISTINCT level) AS n_levels FROM ({PARSED_SQL})"

LOG_DATES_PER_LEVEL_SQL = f"""
SELECT level, list_sort(list(date_text)) AS dates FROM ({PARSED_SQL}) GROUP BY level
"""

LOG_DATE_COUNTS_SQL = f"SELECT level, date_text, count(*) AS n FROM ({PARSED_SQL}) GROUP BY 1, 2"

LINE_TIME_SQL = r"""try_strptime(regexp_extract(value, '^[^:]*:[ \t\n\x0B\f\r]*([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})', 1), '%Y-%m-%d %H:%M:%S')"""

LOG_LEVELS_PER_DAY_SQL = f"""
SELECT level, CAST({LINE_TIME_SQL} AS DATE) AS day, count(*) AS n
FROM ({PARSED_SQL}) GROUP BY 1, 2
"""
