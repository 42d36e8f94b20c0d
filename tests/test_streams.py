"""Streaming jobs fed in several arrivals, stopped and restarted, must end where the batch query ends.

The inputs are small tables built here, with redelivered copies, re-watches, late
records, null fields and malformed log lines.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lessonlens.plans import engagement, keywords, logs
from lessonlens.sources import tables
from lessonlens.streaming import keyword_stream, log_stream, view_stream
from lessonlens.streaming.common import commit_once, read_committed, stream_files

T0 = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def make_views(seed=7, n=400):
    # Made-up view records with copies, late arrivals and null fields.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = rnd.randint(1, 25)
        chapter = rnd.choice([None] + list(range(1, 31)) + [99])
        at = T0 + dt.timedelta(minutes=3 * i + rnd.randint(0, 5))
        if rnd.random() < 0.05:
            at = at - dt.timedelta(days=rnd.randint(1, 9))  # arrives days late
        if rnd.random() < 0.03:
            at = None
        rows.append((user, chapter, at))
        if rnd.random() < 0.1:
            rows.append((user, chapter, at))  # redelivered copy
    return rows


CHAPTERS = [(c, 1 + (c - 1) // 10) for c in range(1, 31)] + [(5, 1), (12, 3)]
TITLES = [(1, "Intro, part one"), (2, "Two"), (2, "Two again"), (4, "No chapters")]


def write_chunks(folder, rows, schema, n_chunks):
    arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    size = (len(rows) + n_chunks - 1) // n_chunks
    paths = []
    for i in range(n_chunks):
        chunk = rows[i * size:(i + 1) * size]
        cols = list(zip(*chunk)) if chunk else [[] for _ in schema.fields]
        table = pa.table({f.name: pa.array(list(c), type=_arrow_type(f.dataType)) for f, c in zip(schema.fields, cols)},
                         schema=arrow_schema)
        paths.append((os.path.join(folder, f"chunk_{i:03d}.parquet"), table))
    return paths


def _arrow_type(t):
    name = t.typeName()
    return {"long": pa.int64(), "integer": pa.int32(), "string": pa.string(),
            "timestamp": pa.timestamp("us", tz="UTC")}[name]


def run_in_arrivals(spark, rows, schema, run, n_chunks=3):
    """Deliver the rows in chunks: two before a first run, the rest before a restart, then run once more."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    chunks = write_chunks(src, rows, schema, n_chunks)
    for path, table in chunks[:2]:
        pq.write_table(table, path)

    def stream():
        return stream_files(spark, src, schema, "*.parquet", max_files_per_trigger=1)

    run(stream(), work)
    for path, table in chunks[2:]:
        pq.write_table(table, path)
    run(stream(), work)
    run(stream(), work)
    return work


def rows_of(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda row: [(v is None, v) for v in row])


def test_dedupe_views_stream(spark):
    rows = make_views()
    work = run_in_arrivals(
        spark, rows, tables.CHAPTER_VIEWS,
        lambda s, w: view_stream.dedupe_views_stream(s, f"{w}/views", f"{w}/checkpoint"),
    )
    got = spark.read.schema(tables.CHAPTER_VIEWS).parquet(f"{work}/views")
    cols = ["user_id", "chapter_id", "viewed_at"]
    want = spark.createDataFrame(rows, tables.CHAPTER_VIEWS).distinct()
    assert rows_of(got, cols) == rows_of(want, cols)


def test_hourly_views_stream(spark):
    rows = make_views(seed=11)
    work = run_in_arrivals(
        spark, rows, tables.CHAPTER_VIEWS,
        lambda s, w: view_stream.hourly_views_stream(s, f"{w}/state", f"{w}/checkpoint"),
    )
    got = {(r.hour_start.replace(tzinfo=None), r.n_views, r.n_viewers) for r in view_stream.hourly_views(spark, f"{work}/state").collect()}
    expect = {}
    for user, _, at in rows:
        if at is None:
            continue
        hour = at.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        n, users = expect.get(hour, (0, set()))
        expect[hour] = (n + 1, users | {user})
    got_utc = {(h, n, v) for h, n, v in got}
    assert got_utc == {(h, n, len(u)) for h, (n, u) in expect.items()}


def test_course_ranking_stream(spark):
    rows = make_views(seed=3)
    chapters = spark.createDataFrame(CHAPTERS, tables.CHAPTERS)
    titles = spark.createDataFrame(TITLES, tables.COURSE_TITLES)
    work = run_in_arrivals(
        spark, rows, tables.CHAPTER_VIEWS,
        lambda s, w: view_stream.course_ranking_stream(s, chapters, titles, f"{w}/state", f"{w}/checkpoint"),
    )
    got = [tuple(r) for r in view_stream.current_ranking(spark, f"{work}/state").collect()]
    views = spark.createDataFrame(rows, tables.CHAPTER_VIEWS)
    want = [tuple(r) for r in engagement.course_ranking(views, chapters, titles).collect()]
    assert got == want


def test_ranking_survives_a_stop_before_the_last_batch_was_noted_as_done(spark):
    work, rows = tempfile.mkdtemp(prefix="replay-"), make_views(seed=4)
    os.mkdir(f"{work}/in")
    chapters = spark.createDataFrame(CHAPTERS, tables.CHAPTERS)
    titles = spark.createDataFrame(TITLES, tables.COURSE_TITLES)

    def run(checkpoint):
        files = stream_files(spark, f"{work}/in", tables.CHAPTER_VIEWS, "*.parquet", max_files_per_trigger=1)
        view_stream.course_ranking_stream(files, chapters, titles, f"{work}/state", f"{work}/{checkpoint}")

    (path, first), (_, second), (last_path, last) = write_chunks(f"{work}/in", rows, tables.CHAPTER_VIEWS, 3)
    pq.write_table(first, path)
    run("checkpoint")
    pq.write_table(second, path.replace("000", "001"))
    run("checkpoint")
    # The checkpoint as it is when a run stops after writing batch 1 and before noting it as done.
    stopped = shutil.ignore_patterns("1", ".1.crc")
    shutil.copytree(f"{work}/checkpoint", f"{work}/stopped", ignore=lambda d, names: stopped(d, names) if d.endswith("/commits") else [])
    pq.write_table(last, last_path)
    run("stopped")
    got = [tuple(r) for r in view_stream.current_ranking(spark, f"{work}/state").collect()]
    views = spark.createDataFrame(rows, tables.CHAPTER_VIEWS)
    assert got == [tuple(r) for r in engagement.course_ranking(views, chapters, titles).collect()]


def test_keyword_counts_stream(spark):
    rnd = random.Random(5)
    vocab = ["The", "cat", "sat", "don't", "café", "x-ray", "42", "and ", "a\tb"]
    rows = [(i + 1, 1, 1 + i % 3, i + 1, " ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 6))) + ("\r" if i % 4 == 0 else ""))
            for i in range(120)]
    boring = spark.createDataFrame([("the",), ("cat",), ("And",), ("the",)], tables.BORING_WORDS)
    work = run_in_arrivals(
        spark, rows, tables.SUBTITLE_LINES,
        lambda s, w: keyword_stream.keyword_counts_stream(s, boring, f"{w}/counts", f"{w}/checkpoint"),
    )
    got = rows_of(keyword_stream.current_counts(spark, f"{work}/counts"), ["word", "n"])
    lines = spark.createDataFrame(rows, tables.SUBTITLE_LINES)
    want = rows_of(keywords.count_words(keywords.remove_boring(keywords.subtitle_tokens(lines, keep=()), boring)), ["word", "n"])
    assert got == want


def make_log(seed=9, n=300):
    # Made-up log lines, some deliberately malformed or with impossible times.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = T0 + dt.timedelta(seconds=17 * i)
        if rnd.random() < 0.05:
            t -= dt.timedelta(hours=5)  # out of time order
        level = rnd.choice(["INFO", "ERROR", "FATAL", "WARN", "error", " ERROR"])
        line = f"{level}: {t:%Y-%m-%d %H:%M:%S},123 [main] x.Y - msg {i}"
        kind = rnd.random()
        if kind < 0.05:
            line = ""
        elif kind < 0.08:
            line = "\t... 4 more"
        elif kind < 0.1:
            line = "WARN:"
        elif kind < 0.12:
            line = "ERROR: 2025-13-45 10:00:00 bad time"
        rows.append((i + 1, line))
    return rows


def test_log_level_summary_stream(spark):
    rows = make_log()
    work = run_in_arrivals(
        spark, rows, tables.LOG_LINES,
        lambda s, w: log_stream.log_level_summary_stream(s, f"{w}/state", f"{w}/checkpoint"),
    )
    got = rows_of(log_stream.level_summary(spark, f"{work}/state"), ["level", "n", "n_levels"])
    lines = spark.createDataFrame(rows, tables.LOG_LINES)
    want = rows_of(logs.log_level_summary(lines), ["level", "n", "n_levels"])
    assert got == want
    quarantined = log_stream.read_stream_quarantine(spark, f"{work}/state")
    assert sorted(r.line_id for r in quarantined.collect()) == sorted(
        r.line_id for r in logs.malformed_log_lines(lines).collect()
    )


def test_log_errors_per_minute(spark):
    rows = make_log(seed=13)
    work = run_in_arrivals(
        spark, rows, tables.LOG_LINES,
        lambda s, w: log_stream.log_errors_per_minute_stream(s, f"{w}/counts", f"{w}/checkpoint"),
    )
    got = {(r.minute.replace(tzinfo=None), r.n) for r in log_stream.current_minutes(spark, f"{work}/counts").collect()}
    expect = {}
    for _, line in rows:
        level = line.split(":")[0] if ":" in line.rstrip(":") else None
        if level not in ("ERROR", "FATAL"):
            continue
        try:
            t = dt.datetime.strptime(line.split(":", 1)[1].strip()[:19], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        minute = t.replace(second=0)
        expect[minute] = expect.get(minute, 0) + 1
    assert got == set(expect.items())


def test_a_replayed_batch_counts_once_even_after_a_stop_halfway(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="commit-"), "t")
    df = spark.createDataFrame([(k, 1) for k in "abcdef"], "k string, n long").repartition(3)
    # A run that stopped after half of its files were in place, before it could commit.
    df.limit(3).withColumn("attempt", F.lit("stopped")).write.parquet(f"{out}/rows/batch_id=4")
    for batch in (4, 4, 5):
        commit_once(df, out, batch)
    schema = "k string, n long, batch_id long"
    got = read_committed(spark, out, spark.createDataFrame([], schema).schema).groupBy("batch_id").count().collect()
    assert sorted(map(tuple, got)) == [(4, 6), (5, 6)]


def test_records_later_than_any_window_are_kept(spark):
    folder = tempfile.mkdtemp(prefix="late-")
    rows = [[(1, 1, T0), (1, 1, T0)], [(1, 1, T0 - dt.timedelta(days=300)), (1, 1, T0)], [(2, None, None), (2, None, None)]]
    for k, part in enumerate(rows):
        spark.createDataFrame(part, tables.CHAPTER_VIEWS).coalesce(1).write.parquet(f"{folder}/in/{k}")
        files = stream_files(spark, f"{folder}/in/*", tables.CHAPTER_VIEWS)
        view_stream.dedupe_views_stream(files, f"{folder}/views", f"{folder}/checkpoint")
    assert spark.read.parquet(f"{folder}/views").count() == 3


@pytest.mark.parametrize("job", [view_stream.dedupe_views_stream_job, log_stream.log_level_summary_stream_job])
def test_stream_jobs_over_a_tables_folder(spark, sf001, job):
    assert job(spark, sf001).count() > 0


STREAM_CASES = [
    (view_stream.dedupe_views_stream_job, view_stream.DEDUPE_VIEWS_SQL, False),
    (view_stream.hourly_views_stream_job, view_stream.HOURLY_VIEWS_SQL, False),
    (view_stream.course_ranking_stream_job, engagement.COURSE_RANKING_SQL, True),
    (keyword_stream.keyword_counts_stream_job, keyword_stream.KEYWORD_COUNTS_SQL, False),
    (log_stream.log_level_summary_stream_job, logs.LOG_LEVEL_SUMMARY_SQL, False),
    (log_stream.log_errors_per_minute_job, log_stream.LOG_ERRORS_PER_MINUTE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_jobs_match_sql_on_dirty_tables(spark, odd, job, sql, ordered):
    from tests.compare import assert_same
    from tests.conftest import duck

    assert_same(job(spark, odd), duck(odd), sql, ordered=ordered)
