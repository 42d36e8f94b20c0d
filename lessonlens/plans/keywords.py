"""Keywords of the subtitle text.

Subtitle lines are cleaned and split into word tokens (``functions.text``),
boring words (a hand-kept list of words that carry no topic) are removed with a
broadcast anti join, and the remaining words are counted.  Counting is a
partial/final hash aggregate: each task first counts its own words, so a word
that occurs everywhere costs one row per task in the shuffle, not one per
occurrence.  Top-k uses Spark's TakeOrderedAndProject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.functions.text import fold_ascii_case, is_visible, strip_non_letters, strip_trailing_cr, tokenize
from lessonlens.operators.topk import salted_top_k_per_group, top_k
from lessonlens.sources import tables
from lessonlens.sources.text import read_table_dir, read_text_lines, read_word_set, write_table
from lessonlens.sources.workspace import fresh_dir


def word_order():
    """Count descending, then word in code-point order."""
    return (F.col("n").desc(), F.col("word").asc())


def boring_word_set(boring_words: DataFrame) -> DataFrame:
    """The list as a set of exact strings (not trimmed, not case-folded)."""
    return boring_words.select("word").distinct()


def subtitle_tokens(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token occurrence of the subtitle lines, boring words included."""
    return tokenize(lines, "value", keep)


def remove_boring(tokens: DataFrame, boring_words: DataFrame) -> DataFrame:
    """Tokens not in the list, repeats kept; an exact, case-sensitive match."""
    return tokens.join(boring_word_set(boring_words), "word", "left_anti")


def match_boring(tokens: DataFrame, boring_words: DataFrame) -> DataFrame:
    """Tokens that are in the list, repeats kept (a list repeat does not double a token)."""
    return tokens.join(boring_word_set(boring_words), "word", "left_semi")


def count_words(tokens: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per word (and per the ``keys`` columns): a partial/final hash aggregate."""
    return tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def clean_subtitle_tokens(lines: DataFrame) -> DataFrame:
    """(line_id, word): every cleaned token of the subtitle lines, boring words included."""
    return subtitle_tokens(lines)


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every cleaned word, boring words included."""
    return count_words(subtitle_tokens(lines, keep=()))


def boring_word_matches(lines: DataFrame, boring_words: DataFrame) -> DataFrame:
    """How often each boring word occurs among the cleaned tokens."""
    return count_words(match_boring(subtitle_tokens(lines, keep=()), boring_words))


def top_keywords(lines: DataFrame, boring_words: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent non-boring words, ties broken by word (code-point order)."""
    counts = count_words(remove_boring(subtitle_tokens(lines, keep=()), boring_words))
    return top_k(counts, "n", (F.col("word").asc(),), k)


def top_keywords_per_course(lines: DataFrame, boring_words: DataFrame, k: int = 10) -> DataFrame:
    """Per course, the k most frequent non-boring words: (course_id, rank, word, n).

    Ranking runs over (course, word) counts, never raw tokens, and is salted by
    the word (``salted_top_k_per_group``), so even a course with a huge
    vocabulary is ranked by many tasks.
    """
    tokens = remove_boring(subtitle_tokens(lines, keep=("course_id",)), boring_words)
    counts = count_words(tokens, keys=("course_id",))
    ranked = salted_top_k_per_group(counts, ("course_id",), word_order(), k, salt=F.col("word"))
    return ranked.select("course_id", F.col("rank").cast("int").alias("rank"), "word", "n")


def course_keyword_tfidf(lines: DataFrame, boring_words: DataFrame) -> DataFrame:
    """tf-idf of each non-boring word in each course: tf = n / kept tokens of the course,
    idf = ln(courses with kept tokens / courses using the word).

    Per-course totals are one row per course; document frequencies are one row
    per word and are joined by a shuffle on the word; the course count is a
    scalar subquery.
    """
    tokens = remove_boring(subtitle_tokens(lines, keep=("course_id",)), boring_words)
    counts = count_words(tokens, keys=("course_id",))
    per_course = counts.groupBy("course_id").agg(F.sum("n").alias("course_tokens"))
    doc_freq = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_courses = per_course.select(F.count(F.lit(1))).scalar()
    joined = counts.join(per_course, "course_id").join(doc_freq, "word")
    tf = F.col("n") / F.col("course_tokens")
    idf = F.log(n_courses.cast("double") / F.col("df"))
    return joined.select("course_id", "word", "n", (tf * idf).alias("tfidf"))


def derive_boring_words(lines: DataFrame) -> DataFrame:
    """Words that occur in at least one line of every course of ``lines``.

    Courses are counted from the lines before tokenising, so a course whose lines
    give no token still counts (and then no word qualifies).
    """
    n_courses = lines.select(F.count_distinct("course_id")).scalar()
    spread = subtitle_tokens(lines, keep=("course_id",)).distinct()
    per_word = spread.groupBy("word").agg(F.count(F.lit(1)).alias("n_courses"))
    return per_word.where(F.col("n_courses") == n_courses).select("word")


def approx_top_keywords(lines: DataFrame, boring_words: DataFrame, k: int = 10, capacity: int = 10_000) -> DataFrame:
    """The k most frequent non-boring words estimated with bounded memory.

    Spark's frequent-items sketch tracks ``capacity`` words a task; an estimate is
    off by at most 3.5 / ``capacity`` of all tokens.
    """
    tokens = remove_boring(subtitle_tokens(lines, keep=()), boring_words)
    top = tokens.select(F.expr(f"approx_top_k(word, {k}, {capacity})").alias("top")).select(F.explode("top").alias("t"))
    return top.select("t.item", "t.count").toDF("word", "n_est").orderBy(F.desc("n_est"), "word")


# A subtitle time line: start and end of a cue, hours:minutes:seconds,milliseconds.
CUE_TIME = r"^(\d{2}):(\d{2}):(\d{2}),(\d{3}) --> (\d{2}):(\d{2}):(\d{2}),(\d{3})\r?$"


def _cue_millis(first_group: int):
    parts = [F.regexp_extract("value", CUE_TIME, first_group + i).cast("long") for i in range(4)]
    return ((parts[0] * 60 + parts[1]) * 60 + parts[2]) * 1000 + parts[3]


def subtitle_cue_timing(lines: DataFrame) -> DataFrame:
    """Per subtitle file: cues (time lines), their summed and longest duration in milliseconds,
    and where the first cue starts and the last cue ends."""
    cues = lines.where(F.col("value").rlike(CUE_TIME)).select(
        "file_id", "course_id", _cue_millis(1).alias("start_ms"), _cue_millis(5).alias("end_ms")
    )
    return cues.groupBy("file_id", "course_id").agg(
        F.count(F.lit(1)).alias("n_cues"),
        F.sum(F.col("end_ms") - F.col("start_ms")).cast("long").alias("total_ms"),
        F.max(F.col("end_ms") - F.col("start_ms")).alias("longest_ms"),
        F.min("start_ms").alias("first_start_ms"),
        F.max("end_ms").alias("last_end_ms"),
    )


# --------------------------------------------------------------------------- jobs over a tables folder


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.subtitle_lines(spark, tables_dir)


def _boring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.boring_words(spark, tables_dir)


def clean_subtitle_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_subtitle_tokens(_lines(spark, tables_dir))


def word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(_lines(spark, tables_dir))


def boring_word_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boring_word_matches(_lines(spark, tables_dir), _boring(spark, tables_dir))


def top_keywords_from_files(spark: SparkSession, subtitle_path: str, boring_path: str, k: int = 10) -> DataFrame:
    """``top_keywords`` over subtitle text files read line by line and a one-word-per-line list."""
    lines = read_text_lines(spark, subtitle_path).withColumn("line_id", F.lit(None).cast("long"))
    return top_keywords(lines, read_word_set(spark, boring_path), k)


def top_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_keywords(_lines(spark, tables_dir), _boring(spark, tables_dir))


def top_keywords_per_course_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_keywords_per_course(_lines(spark, tables_dir), _boring(spark, tables_dir))


def course_keyword_tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_keyword_tfidf(_lines(spark, tables_dir), _boring(spark, tables_dir))


def approx_top_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_keywords(_lines(spark, tables_dir), _boring(spark, tables_dir))


def stripped_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtitle lines with one trailing CR dropped and everything but ASCII letters and white space deleted."""
    lines = _lines(spark, tables_dir)
    return lines.select("line_id", strip_non_letters(strip_trailing_cr(F.col("value"))).alias("value"))


def lowercased_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stripped lines with A-Z folded to lower case."""
    return stripped_lines_job(spark, tables_dir).select("line_id", fold_ascii_case(F.col("value")).alias("value"))


def non_blank_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines that keep a character above U+0020."""
    return lowercased_lines_job(spark, tables_dir).where(is_visible(F.col("value")))


def split_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines split at each single space, blank tokens kept: (line_id, word)."""
    lines = non_blank_lines_job(spark, tables_dir)
    return lines.select("line_id", F.explode(F.split(F.col("value"), " ")).alias("word"))


def remove_boring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that are not boring words, repeats kept: (line_id, word)."""
    return remove_boring(subtitle_tokens(_lines(spark, tables_dir)), _boring(spark, tables_dir))


def match_boring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that are boring words, repeats kept: (line_id, word)."""
    return match_boring(subtitle_tokens(_lines(spark, tables_dir)), _boring(spark, tables_dir))


def subtitle_cue_timing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subtitle_cue_timing(_lines(spark, tables_dir))


WORD_TABLE = T.StructType([T.StructField("word", T.StringType())])


def derive_boring_words_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Derive the boring word list and write it as a one-column word table; returns the table."""
    out = output_dir or fresh_dir(spark, "derive_boring_words")
    write_table(derive_boring_words(_lines(spark, tables_dir)), out)
    return read_table_dir(spark, out, WORD_TABLE)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

SUBTITLE_TOKENS_SQL = r"""
WITH cleaned AS (
  SELECT line_id, course_id,
         lower(regexp_replace(regexp_replace(value, '\r$', ''), '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')) AS text
  FROM subtitle_lines),
split_up AS (SELECT line_id, course_id, unnest(string_split(text, ' ')) AS word FROM cleaned)
SELECT line_id, course_id, word FROM split_up WHERE regexp_matches(word, '[a-z]')
"""

BORING_SQL = "SELECT DISTINCT word FROM boring_words"

STRIPPED_LINES_SQL = r"""
SELECT line_id, regexp_replace(regexp_replace(value, '\r$', ''), '[^a-zA-Z \t\n\x0B\f\r]', '', 'g') AS value
FROM subtitle_lines
"""

LOWERCASED_LINES_SQL = f"SELECT line_id, lower(value) AS value FROM ({STRIPPED_LINES_SQL})"

NON_BLANK_LINES_SQL = f"SELECT * FROM ({LOWERCASED_LINES_SQL}) WHERE regexp_matches(value, '[a-z]')"

SPLIT_TOKENS_SQL = f"SELECT line_id, unnest(string_split(value, ' ')) AS word FROM ({NON_BLANK_LINES_SQL})"

CLEAN_SUBTITLE_TOKENS_SQL = f"SELECT line_id, word FROM ({SUBTITLE_TOKENS_SQL})"

WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({SUBTITLE_TOKENS_SQL}) GROUP BY word"

BORING_WORD_MATCHES_SQL = f"""
SELECT word, count(*) AS n FROM ({SUBTITLE_TOKENS_SQL})
WHERE word IN ({BORING_SQL}) GROUP BY word
"""

KEPT_TOKENS_SQL = f"SELECT * FROM ({SUBTITLE_TOKENS_SQL}) WHERE word NOT IN ({BORING_SQL})"

REMOVE_BORING_SQL = f"SELECT line_id, word FROM ({KEPT_TOKENS_SQL})"

MATCH_BORING_SQL = f"SELECT line_id, word FROM ({SUBTITLE_TOKENS_SQL}) WHERE word IN ({BORING_SQL})"

TOP_KEYWORDS_SQL = f"""
SELECT word, count(*) AS n FROM ({KEPT_TOKENS_SQL})
GROUP BY word ORDER BY n DESC, word LIMIT 10
"""

TOP_KEYWORDS_PER_COURSE_SQL = f"""
WITH counts AS (SELECT course_id, word, count(*) AS n FROM ({KEPT_TOKENS_SQL}) GROUP BY 1, 2),
ranked AS (
  SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id ORDER BY n DESC, word) AS INTEGER) AS rank,
         word, n FROM counts)
SELECT course_id, rank, word, n FROM ranked WHERE rank <= 10
"""

COURSE_KEYWORD_TFIDF_SQL = f"""
WITH counts AS (SELECT course_id, word, count(*) AS n FROM ({KEPT_TOKENS_SQL}) GROUP BY 1, 2),
per_course AS (SELECT course_id, sum(n) AS course_tokens FROM counts GROUP BY 1),
doc_freq AS (SELECT word, count(*) AS df FROM counts GROUP BY 1),
n_courses AS (SELECT count(*) AS c FROM per_course)
SELECT k.course_id, k.word, k.n,
       (CAST(k.n AS DOUBLE) / p.course_tokens) * ln(CAST((SELECT c FROM n_courses) AS DOUBLE) / d.df) AS tfidf
FROM counts k JOIN per_course p ON k.course_id = p.course_id
JOIN doc_freq d ON k.word = d.word
"""

DERIVE_BORING_WORDS_SQL = f"""
SELECT word FROM (SELECT DISTINCT course_id, word FROM ({SUBTITLE_TOKENS_SQL}))
GROUP BY word HAVING count(*) = (SELECT count(DISTINCT course_id) FROM subtitle_lines)
"""

_CUE_SQL = r"^(\d{2}):(\d{2}):(\d{2}),(\d{3}) --> (\d{2}):(\d{2}):(\d{2}),(\d{3})\r?$"

SUBTITLE_CUE_TIMING_SQL = f"""
WITH cues AS (
  SELECT file_id, course_id,
    ((CAST(regexp_extract(value, '{_CUE_SQL}', 1) AS BIGINT) * 60 + CAST(regexp_extract(value, '{_CUE_SQL}', 2) AS BIGINT)) * 60
      + CAST(regexp_extract(value, '{_CUE_SQL}', 3) AS BIGINT)) * 1000 + CAST(regexp_extract(value, '{_CUE_SQL}', 4) AS BIGINT) AS start_ms,
    ((CAST(regexp_extract(value, '{_CUE_SQL}', 5) AS BIGINT) * 60 + CAST(regexp_extract(value, '{_CUE_SQL}', 6) AS BIGINT)) * 60
      + CAST(regexp_extract(value, '{_CUE_SQL}', 7) AS BIGINT)) * 1000 + CAST(regexp_extract(value, '{_CUE_SQL}', 8) AS BIGINT) AS end_ms
  FROM subtitle_lines WHERE regexp_matches(value, '{_CUE_SQL}'))
SELECT file_id, course_id, count(*) AS n_cues, CAST(sum(end_ms - start_ms) AS BIGINT) AS total_ms,
       max(end_ms - start_ms) AS longest_ms, min(start_ms) AS first_start_ms, max(end_ms) AS last_end_ms
FROM cues GROUP BY 1, 2
"""
