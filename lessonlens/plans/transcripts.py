"""Running transcripts of videos from their subtitle files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.text import is_visible, strip_trailing_cr
from lessonlens.operators.ordered import carry_forward
from lessonlens.sources import tables

CUE_TIMES = r"\A[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} --> [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\z"
UP_TO_SPACE = "".join(map(chr, range(0x21)))

#: Line numbers of a file that one task puts in order.
PIECE_LINES = 10_000


def video_transcripts(lines: DataFrame) -> DataFrame:
    """(file_id, n_cues, transcript): the speech of each video in order, joined by spaces.

    Speech stands below a time line, up to the next blank line or time line.
    """
    value = F.col("value")
    is_time = strip_trailing_cr(value).rlike(CUE_TIMES)
    marker = F.when(is_time, "time").when(~is_visible(value), "blank")
    marked = lines.select("file_id", "line_no", "line_id", "value", marker.alias("own"), marker.alias("above"))
    order = ("line_no", "line_id")
    marked = carry_forward(marked, "above", F.floor(F.col("line_no") / PIECE_LINES), order, ("file_id",))
    speech = F.when(F.col("own").isNull() & (F.col("above") == "time"), F.struct(*order, F.trim("value", F.lit(UP_TO_SPACE)).alias("text")))
    files = marked.groupBy("file_id").agg(F.count_if(F.col("own") == "time").alias("n_cues"), F.collect_list(speech).alias("speech"))
    return files.where("n_cues > 0").select("file_id", "n_cues", F.array_join(F.sort_array("speech")["text"], " ").alias("transcript"))


def video_transcripts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_transcripts(tables.subtitle_lines(spark, tables_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

VIDEO_TRANSCRIPTS_SQL = r"""
WITH m AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(value, '\r$', ''), '\d\d:\d\d:\d\d,\d\d\d --> \d\d:\d\d:\d\d,\d\d\d') THEN 'time'
                 WHEN NOT regexp_matches(value, '[^\x00-\x20]') THEN 'blank' END AS own FROM subtitle_lines),
a AS (SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no, line_id) AS above FROM m)
SELECT file_id, count(*) FILTER (own = 'time') AS n_cues,
       coalesce(string_agg(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ' ORDER BY line_no, line_id)
                FILTER (own IS NULL AND above = 'time'), '') AS transcript
FROM a GROUP BY 1 HAVING count(*) FILTER (own = 'time') > 0
"""
