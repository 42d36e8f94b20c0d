"""Finding videos and courses by what is said in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.functions.text import strip_trailing_cr
from lessonlens.operators.lineage import cut_lineage
from lessonlens.operators.ordered import carry_forward
from lessonlens.plans.keywords import COURSE_KEYWORD_TFIDF_SQL, BORING_SQL, course_keyword_tfidf, remove_boring, subtitle_tokens
from lessonlens.sources import tables

# A whole time line without its carriage return; the groups are the parts of the first time.
TIME_LINE = r"^([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{3}) --> [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\z"

#: Lines of a subtitle file that one task puts in order.
PIECE_LINES = 100_000


def spoken_lines(lines: DataFrame) -> DataFrame:
    """The subtitle lines with ``start_ms``: the start of the nearest time line at or above each line of its file."""
    text = strip_trailing_cr(F.col("value"))
    hours, minutes, seconds, millis = (F.regexp_extract(text, TIME_LINE, i).cast("long") for i in range(1, 5))
    start = F.when(text.rlike(TIME_LINE), ((hours * 60 + minutes) * 60 + seconds) * 1000 + millis)
    timed = lines.select("file_id", "line_no", "line_id", "value", start.alias("start_ms"))
    return carry_forward(timed, "start_ms", F.floor(F.col("line_no") / PIECE_LINES), ("line_no", "line_id"), ("file_id",))


def keyword_video_index(lines: DataFrame, boring_words: DataFrame) -> DataFrame:
    """(word, file_id, n, first_ms): how often each keyword is said in each video file, and from when on."""
    tokens = remove_boring(subtitle_tokens(spoken_lines(lines), keep=("file_id", "start_ms")), boring_words)
    return tokens.groupBy("word", "file_id").agg(F.count(F.lit(1)).alias("n"), F.min("start_ms").alias("first_ms"))


def related_courses(lines: DataFrame, boring_words: DataFrame, k: int = 5) -> DataFrame:
    """(course_id, rank, related_id, similarity): the k courses whose weighted words are closest to each course's.

    Courses meet only under a word they share, and each task adds up its own
    products first, so at most one row per pair of courses leaves a task.
    """
    weights = cut_lineage(course_keyword_tfidf(lines, boring_words).where("tfidf > 0").select("course_id", "word", "tfidf"))
    lengths = weights.groupBy("course_id").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("length"))
    a = weights.toDF("a", "word", "weight_a")
    b = weights.toDF("b", "word", "weight_b")
    products = a.join(b, "word").where("a < b").groupBy("a", "b").agg(F.sum(F.col("weight_a") * F.col("weight_b")).alias("product"))
    similarity = F.round(F.col("product") / (F.col("length_a") * F.col("length_b")), 9)
    pairs = (
        products.join(lengths.toDF("a", "length_a"), "a").join(lengths.toDF("b", "length_b"), "b")
        .select("a", "b", similarity.alias("similarity")).where("similarity > 0")
    )
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "similarity")
    closest = Window.partitionBy("course_id").orderBy(F.desc("similarity"), "related_id")
    ranked = both.select(F.col("p.a").alias("course_id"), F.col("p.b").alias("related_id"), "similarity")
    return ranked.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= k).select(
        "course_id", "rank", "related_id", "similarity"
    )


def keyword_video_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_video_index(tables.subtitle_lines(spark, tables_dir), tables.boring_words(spark, tables_dir))


def related_courses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_courses(tables.subtitle_lines(spark, tables_dir), tables.boring_words(spark, tables_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

KEYWORD_VIDEO_INDEX_SQL = rf"""
WITH x AS (SELECT *, regexp_replace(value, '\r$', '') AS line FROM subtitle_lines),
t AS (SELECT *, CASE WHEN regexp_matches(line, '^\d\d:\d\d:\d\d,\d\d\d --> \d\d:\d\d:\d\d,\d\d\d$') THEN
        CAST(line[1:2] AS BIGINT) * 3600000 + CAST(line[4:5] AS BIGINT) * 60000
        + CAST(line[7:8] AS BIGINT) * 1000 + CAST(line[10:12] AS BIGINT) END AS ms FROM x),
f AS (SELECT file_id, line, last_value(ms IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no, line_id) AS ms FROM t),
w AS (SELECT file_id, ms, unnest(string_split(lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), ' ')) AS word FROM f)
SELECT word, file_id, count(*) AS n, min(ms) AS first_ms FROM w
WHERE regexp_matches(word, '[a-z]') AND word NOT IN ({BORING_SQL}) GROUP BY 1, 2
"""

RELATED_COURSES_SQL = f"""
WITH w AS (SELECT course_id, word, tfidf FROM ({COURSE_KEYWORD_TFIDF_SQL}) WHERE tfidf > 0),
l AS (SELECT course_id, sqrt(sum(tfidf * tfidf)) AS len FROM w GROUP BY 1),
p AS (SELECT a.course_id AS a, b.course_id AS b, sum(a.tfidf * b.tfidf) AS dot
      FROM w a JOIN w b ON a.word = b.word AND a.course_id <> b.course_id GROUP BY 1, 2),
s AS (SELECT a AS course_id, b AS related_id, round(dot / (la.len * lb.len), 9) AS similarity
      FROM p JOIN l la ON la.course_id = a JOIN l lb ON lb.course_id = b)
SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id ORDER BY similarity DESC, related_id) AS INTEGER) AS rank,
       related_id, similarity
FROM s WHERE similarity > 0 QUALIFY rank <= 5
"""
