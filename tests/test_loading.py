"""Loaders and the progress merge: reruns add nothing twice, quarantines catch what they should,
and merging batches ends where one batch over everything ends."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from lessonlens.plans import engagement, progress
from lessonlens.sources import ingest, tables
from lessonlens.sources.text import read_csv_with_header, read_positional, read_text_lines, read_word_set, write_lines
from tests.compare import assert_same
from tests.conftest import duck


def fresh(name):
    return f"{tempfile.mkdtemp(prefix=name + '-')}/{name}"


def test_ingest_chapter_views_is_idempotent(spark, odd):
    raw = tables.chapter_views(spark, odd)
    table, quarantine = fresh("views"), fresh("quarantine")
    cut = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    ingest.ingest_chapter_views(raw.where(F.col("viewed_at") < F.lit(cut)), table, quarantine)
    ingest.ingest_chapter_views(raw, table, quarantine)
    ingest.ingest_chapter_views(raw, table, quarantine)
    got = ingest.read_views_table(spark, table)
    assert_same(got, duck(odd), ingest.INGEST_CHAPTER_VIEWS_SQL)
    rejected = spark.read.parquet(quarantine)
    assert rejected.where(F.col("chapter_id").isNotNull()).count() == 0
    assert rejected.count() == raw.where(F.col("chapter_id").isNull()).distinct().count()


def test_ingest_exam_results_is_idempotent(spark, odd):
    export = tables.exam_results(spark, odd)
    table, quarantine = fresh("exams"), fresh("quarantine")
    ingest.ingest_exam_results(export, table, quarantine)
    ingest.ingest_exam_results(export, table, quarantine)
    got = ingest.read_exams_table(spark, table)
    assert_same(got, duck(odd), ingest.INGEST_EXAM_RESULTS_SQL)
    rejected = spark.read.parquet(quarantine)
    assert rejected.count() + got.count() == export.count()


def test_progress_merge_equals_one_batch(spark, odd):
    views = tables.chapter_views(spark, odd)
    chapters = tables.chapters(spark, odd)
    cut = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    first = views.where(F.col("viewed_at").isNull() | (F.col("viewed_at") < F.lit(cut)))
    second = views.where(F.col("viewed_at") >= F.lit(cut))
    built, merged, again = fresh("progress"), fresh("progress"), fresh("progress")
    progress.merge_views(first, chapters, built)
    progress.merge_views(second, chapters, merged, built)
    progress.merge_views(second, chapters, again, merged)
    assert_same(progress.read_progress(spark, merged), duck(odd), engagement.USER_COURSE_POINTS_SQL)
    assert spark.read.parquet(again).exceptAll(spark.read.parquet(merged)).isEmpty()
    assert spark.read.parquet(merged).exceptAll(spark.read.parquet(again)).isEmpty()


def test_text_readers_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    # Made-up title lines: a trailing space, a comma inside a title, a surplus field.
    titles = spark.createDataFrame([("1,Tail ",), ("3,A, B",), ("4,Four,extra",)], "value string")
    write_lines(titles, f"{folder}/titles")
    schema = tables.COURSE_TITLES
    got = sorted(tuple(r) for r in read_positional(spark, f"{folder}/titles", schema).collect())
    assert got == [(1, "Tail "), (3, "A"), (4, "Four")]
    write_lines(spark.createDataFrame([("x,bad",)], "value string"), f"{folder}/bad")
    try:
        read_positional(spark, f"{folder}/bad", schema).collect()
        raise AssertionError("a bad id must fail")
    except Exception as error:
        assert "bad course_id" in str(error)
    lines = read_text_lines(spark, f"{folder}/titles")
    assert lines.count() == 3
    words = spark.createDataFrame([("the",), ("The",), ("the",), (" so",)], "value string")
    write_lines(words, f"{folder}/words")
    assert sorted(r.word for r in read_word_set(spark, f"{folder}/words").collect()) == [" so", "The", "the"]


def test_csv_export_reads_every_field_as_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = f"{folder}/students.csv"
    with open(path, "w") as f:
        # A made-up two-record export with a padded year and an absent score.
        f.write("result_id,subject,year,score\n1,Modern Art, 2009,absent\n2,Physics,2009.0,70\n")
    df = read_csv_with_header(spark, path)
    assert [f.dataType.typeName() for f in df.schema.fields] == ["string"] * 4
    assert [tuple(r) for r in df.orderBy("result_id").collect()] == [
        ("1", "Modern Art", " 2009", "absent"), ("2", "Physics", "2009.0", "70")
    ]


def test_log_jobs_quarantine_malformed_lines(spark, odd):
    from lessonlens.plans import logs

    quarantine = fresh("log-quarantine")
    parsed = logs.parse_log_lines_job(spark, odd, quarantine_dir=quarantine)
    rejected = logs.read_quarantine(spark, quarantine)
    lines = tables.log_lines(spark, odd)
    assert parsed.count() + rejected.count() == lines.count()
    assert rejected.join(parsed, "line_id").count() == 0
