"""The main jobs give the same answers from text files as from the Parquet tables.

The tables are written out in the layouts the exports use: headerless
comma-separated view shards with a third, unused field, comma-separated catalog
and title files, a CSV exam export with a header, and plain text for subtitles
and logs.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from lessonlens.plans import engagement, exams, keywords, logs
from lessonlens.sources import tables
from lessonlens.sources.text import (
    format_lines,
    read_csv_with_header,
    write_lines,
)

def test_ranking_from_positional_shards(spark, sf001):
    folder = tempfile.mkdtemp(prefix="exports-")
    views = tables.chapter_views(spark, sf001).where(F.col("chapter_id").isNotNull())
    shards = views.select(F.concat_ws(",", "user_id", "chapter_id", F.col("viewed_at").cast("string")).alias("value"))
    for i in range(3):
        write_lines(shards.where(F.pmod(F.col("value").substr(1, 3).cast("int"), F.lit(3)) == i), f"{folder}/views-{i}")
    chapters = tables.chapters(spark, sf001)
    write_lines(format_lines(chapters, "%d,%d", "chapter_id", "course_id"), f"{folder}/chapters")
    titles = tables.course_titles(spark, sf001).where(~F.col("title").contains(","))
    write_lines(format_lines(titles, "%d,%s", "course_id", "title"), f"{folder}/titles")

    from_text = engagement.course_ranking_from_exports(
        spark, f"{folder}/views-*", f"{folder}/chapters", f"{folder}/titles"
    )
    from_tables = engagement.course_ranking(views, chapters, titles)
    assert [tuple(r) for r in from_text.collect()] == [tuple(r) for r in from_tables.collect()]


def test_keywords_and_logs_from_text(spark, sf001):
    folder = tempfile.mkdtemp(prefix="text-")
    lines = tables.subtitle_lines(spark, sf001).where(~F.col("value").contains("\n"))
    write_lines(lines.select("value"), f"{folder}/subtitles", single_file=False)
    boring = tables.boring_words(spark, sf001)
    write_lines(boring.select(F.col("word").alias("value")), f"{folder}/boring")
    got = [tuple(r) for r in keywords.top_keywords_from_files(spark, f"{folder}/subtitles", f"{folder}/boring").collect()]
    assert got == [tuple(r) for r in keywords.top_keywords(lines, boring).collect()]

    log = tables.log_lines(spark, sf001)
    write_lines(log.select("value"), f"{folder}/log", single_file=False)
    assert sorted(map(tuple, logs.log_level_summary_from_file(spark, f"{folder}/log").collect())) == sorted(
        map(tuple, logs.log_level_summary(log).collect())
    )


def test_exam_years_from_csv_export(spark, sf001):
    folder = tempfile.mkdtemp(prefix="csv-")
    export = tables.exam_results(spark, sf001)
    export.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(f"{folder}/students")
    from_csv = exams.exam_years_from_export(spark, f"{folder}/students")
    assert sorted(map(tuple, from_csv.collect())) == sorted(
        map(tuple, exams.exam_years(read_csv_with_header(spark, f"{folder}/students")).collect())
    )
    assert sorted(r.year for r in from_csv.collect()) == sorted(r.year for r in exams.exam_years(export).collect())
