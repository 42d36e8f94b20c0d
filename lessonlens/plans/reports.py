"""The platform's four reports from its export files, as ordered text lines.

Views, chapters and titles are unquoted comma-separated lines, exams a CSV with a
header, subtitles, boring words and the log plain text.  Every path may be a
pattern that matches many files.

Each report takes its input paths and a folder for the lines it can't read, and
returns (line_no, line).  A report has a line per title, word, year or level, so
one task can number them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.operators.lineage import cut_lineage
from lessonlens.plans.engagement import VIEW_FIELDS, course_ranking, ranking_order, report_line
from lessonlens.plans.exams import exam_years
from lessonlens.plans.keywords import top_keywords_from_files, word_order
from lessonlens.plans.logs import log_level_summary_from_file
from lessonlens.sources import tables
from lessonlens.sources.text import read_csv_with_header, read_positional_or_set_aside, write_lines


def _numbered(rows: DataFrame, line: Column, *order: Column) -> DataFrame:
    return rows.select(F.row_number().over(Window.orderBy(*order)).alias("line_no"), line.alias("line"))


def ranking_lines(spark: SparkSession, unreadable_dir: str, views: str, chapters: str, titles: str) -> DataFrame:
    """``(score,title)`` per titled course, best first."""
    layouts = {"views": (views, VIEW_FIELDS), "chapters": (chapters, tables.CHAPTERS), "titles": (titles, tables.COURSE_TITLES)}
    inputs = [
        read_positional_or_set_aside(spark, path, schema, f"{unreadable_dir}/{name}") for name, (path, schema) in layouts.items()
    ]
    return _numbered(course_ranking(*inputs), report_line(), *ranking_order())


def keyword_lines(spark: SparkSession, unreadable_dir: str, subtitles: str, boring_words: str) -> DataFrame:
    """``(n,word)`` for the ten most frequent keywords; every line can be read."""
    return _numbered(top_keywords_from_files(spark, subtitles, boring_words), F.format_string("(%d,%s)", "n", "word"), *word_order())


def exam_year_lines(spark: SparkSession, unreadable_dir: str, exams: str) -> DataFrame:
    """The years of the default subject, as stored; every record can be read."""
    return _numbered(exam_years(read_csv_with_header(spark, exams, breaks_in_fields=True)), F.col("year"), F.col("year"))


def level_lines(spark: SparkSession, unreadable_dir: str, log: str) -> DataFrame:
    """``key LEVEL has N elements`` per log level, then the number of levels."""
    levels = log_level_summary_from_file(spark, log, f"{unreadable_dir}/log")
    lines = _numbered(levels, F.format_string("key %s has %d elements", "level", "n"), F.col("level"))
    n_levels = F.count(F.lit(1))
    return lines.unionByName(levels.agg((n_levels + 1).cast("int").alias("line_no"), n_levels.cast("string").alias("line")))


#: Report names with their functions and the input files that each takes, in order.
REPORTS = {
    "course_ranking": (ranking_lines, ("views", "chapters", "titles")),
    "top_keywords": (keyword_lines, ("subtitles", "boring words")),
    "exam_years": (exam_year_lines, ("exams",)),
    "log_level_summary": (level_lines, ("log",)),
}


def write_report(spark: SparkSession, name: str, output_dir: str, *files: str) -> DataFrame:
    """Write a report's lines, in order, to ``output_dir``/lines and unreadable input to ``output_dir``/unreadable.

    Returns (line_no, line).
    """
    report, inputs = REPORTS[name]
    if len(files) != len(inputs):
        raise ValueError(f"{name} takes {len(inputs)} input files: {', '.join(inputs)}")
    lines = cut_lineage(report(spark, f"{output_dir}/unreadable", *files))
    write_lines(lines.repartition(1).sortWithinPartitions("line_no").select("line"), f"{output_dir}/lines")
    return lines
