"""Plan checks: the core queries stay inside the JVM, push filters into the scan, use top-k and
broadcast joins, and never gather a group into an array to count it."""

from __future__ import annotations

import re

import pytest

from lessonlens.plans import engagement, exams, keywords, logs, presence, viewing
from lessonlens.sources import tables


def formatted(df) -> str:
    from io import StringIO
    import contextlib

    buf = StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def executed(df) -> str:
    """The plan as it ran: a shuffle used again is a ReusedExchange, without what stands below it."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


CORE = [
    lambda s, d: engagement.course_ranking(*engagement.ranking_inputs(s, d)),
    keywords.top_keywords_job,
    exams.exam_years_job,
    lambda s, d: logs.log_level_summary(tables.log_lines(s, d)),
]


@pytest.mark.parametrize("job", CORE)
def test_core_queries_run_no_python(spark, sf001, job):
    text = formatted(job(spark, sf001))
    assert "PythonUDF" not in text and "EvalPython" not in text and "MapInPandas" not in text


def test_ranking_broadcasts_dimensions_and_prunes_columns(spark, sf001):
    text = formatted(engagement.course_ranking(*engagement.ranking_inputs(spark, sf001)))
    tree = text.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in text
    assert "ReadSchema: struct<user_id:bigint,chapter_id:bigint>" in text


def test_window_ranking_pushes_time_range(spark, sf001):
    text = formatted(engagement.course_ranking_window_job(spark, sf001))
    assert "GreaterThanOrEqual(viewed_at" in text and "LessThan(viewed_at" in text


def test_subject_filter_reaches_scan(spark, sf001):
    text = formatted(exams.exam_rows_for_subject_job(spark, sf001))
    assert "EqualTo(subject,Modern Art)" in text


def test_top_keywords_uses_top_k_and_broadcast_anti_join(spark, sf001):
    text = formatted(keywords.top_keywords_job(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


def test_level_summary_counts_without_arrays(spark, sf001):
    text = formatted(logs.log_level_summary(tables.log_lines(spark, sf001)))
    assert "collect_list" not in text
    assert "partial_count" in text


def test_distinct_counts_are_partially_aggregated(spark, sf001):
    for df in (viewing.daily_views_job(spark, sf001), viewing.course_viewer_counts_job(spark, sf001)):
        text = formatted(df)
        assert "partial_count" in text or "partial_sum" in text


def test_ranking_never_shuffles_raw_views_by_user_alone(spark, sf001):
    """The first shuffle of the views is keyed by (user_id, chapter_id) after a map-side distinct,
    so neither a heavy viewer nor a hot chapter lands in one task with its raw rows."""
    text = formatted(engagement.course_ranking(*engagement.ranking_inputs(spark, sf001)))
    keys = [
        [k.split("#")[0].strip() for k in line.split("hashpartitioning(")[1].split(")")[0].split(",")[:-1]]
        for line in text.splitlines()
        if "Arguments: hashpartitioning(" in line
    ]
    assert ["user_id", "chapter_id"] in keys
    assert ["user_id"] not in keys


def test_sessions_order_records_per_viewer_and_slice(spark, sf001):
    """The ordered pass over raw records is partitioned by (user, time slice), never by user alone."""
    text = formatted(viewing.viewing_sessions_job(spark, sf001))
    specs = [line.split("windowspecdefinition(")[1] for line in text.splitlines() if "lag(viewed_at" in line]
    assert specs and all(spec.startswith("user_id") and "slice" in spec.split("ASC")[0] for spec in specs)


@pytest.mark.parametrize("job", [presence.chapter_watch_times_job, viewing.viewing_sessions_job, presence.peak_concurrent_viewers_job])
def test_ordered_steps_read_and_shuffle_the_views_once(spark, sf001, job):
    text = executed(job(spark, sf001))
    assert text.count("FileScan parquet") == 1
    assert len(re.findall(r"(?<!, )Exchange hashpartitioning\(user_id#\d+L?, slice", text)) == 1


def test_peak_viewers_read_no_chapters(spark, sf001):
    text = formatted(presence.peak_concurrent_viewers_job(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,viewed_at:timestamp>" in text and "chapter_id:bigint" not in text


def test_per_course_keywords_rank_in_two_salted_steps(spark, sf001):
    text = formatted(keywords.top_keywords_per_course_job(spark, sf001))
    assert text.count("row_number()") >= 2
    assert "salt_bucket" in text
