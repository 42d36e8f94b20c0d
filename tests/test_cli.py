"""The command line runs a named job and writes its result."""

from __future__ import annotations

import tempfile

from lessonlens.__main__ import main
from lessonlens.jobs import BATCH_JOBS, STREAM_JOBS


def test_every_job_is_named_once():
    assert not set(BATCH_JOBS) & set(STREAM_JOBS)
    assert all(callable(job) for job in [*BATCH_JOBS.values(), *STREAM_JOBS.values()])


def test_run_writes_the_result(spark, sf001):
    out = f"{tempfile.mkdtemp(prefix='cli-')}/ranking"
    assert main(["run", "top_keywords", sf001, out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_tables_can_be_queried_in_sql(spark, sf001):
    from lessonlens.sources.tables import register_views

    names = register_views(spark, sf001)
    assert "chapter_views" in names
    n = spark.sql("SELECT count(*) AS n FROM exam_results WHERE subject = 'Modern Art'").first().n
    assert n == spark.read.parquet(f"{sf001}/exam_results.parquet").where("subject = 'Modern Art'").count()


def test_stream_command(spark, sf001):
    from lessonlens.streaming import log_stream

    work = f"{tempfile.mkdtemp(prefix='cli-stream-')}/work"
    assert main(["stream", "log_level_summary_stream", sf001, work]) == 0
    assert main(["stream", "log_level_summary_stream", sf001, work]) == 0
    first = sorted(map(tuple, log_stream.level_summary(spark, f"{work}/state").collect()))
    assert first and all(n_levels == len(first) for _, _, n_levels in first)
