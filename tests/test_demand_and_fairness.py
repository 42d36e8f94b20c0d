"""Bundles, forecasts, subject difficulty and presence on small made-up rows and against plain computations."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lessonlens.operators.ordered import exact_median
from lessonlens.plans import course_demand, exam_fairness, log_patterns, presence, transcripts
from lessonlens.plans.resits import exam_sittings
from lessonlens.sources import tables

T0 = dt.datetime(2025, 3, 1, 23, 50, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_bundles_equal_a_count_of_all_sets(spark):
    r = random.Random(2)
    watched = {u: set(r.sample([1, 2, 3, 4, 5, 6], r.randint(1, 5))) for u in range(60)}
    views = spark.createDataFrame([(u, c * 10, None) for u, own in watched.items() for c in own] * 2 + [(99, None, T0)], tables.CHAPTER_VIEWS)
    chapters = spark.createDataFrame([(c * 10, c) for c in range(1, 7)] * 2, tables.CHAPTERS)
    counts = Counter(s for own in watched.values() for k in range(1, 7) for s in itertools.combinations(sorted(own), k))
    expected = {}
    for courses, n in counts.items():
        if len(courses) > 1 and n >= 9:
            expected[courses] = (n, pytest.approx(n / 60 / np.prod([counts[(c,)] / 60 for c in courses])))
    got = {tuple(b.courses): (b.n_viewers, b.lift) for b in course_demand.course_bundles(views, chapters, 5, 0.15).collect()}
    assert got == expected and max(map(len, got)) > 2
    assert course_demand.course_bundles(views.limit(0), chapters).count() == 0


def test_forecast_beats_repeating_the_last_week_and_never_looks_ahead(spark, sf001):
    views, chapters = tables.chapter_views(spark, sf001), tables.chapters(spark, sf001)
    cut = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    forecast = {(f.course_id, f.week_start): f.forecast_views for f in course_demand.course_view_forecast(views, chapters).collect()}
    past = views.where(views.viewed_at < cut)
    again = {(f.course_id, f.week_start): f.forecast_views for f in course_demand.course_view_forecast(past.unionByName(past), chapters).collect()}
    assert forecast == again and min(forecast.values()) >= 0
    weeks: dict[int, Counter] = defaultdict(Counter)
    courses = defaultdict(set)
    for c in chapters.collect():
        courses[c.chapter_id].add(c.course_id)
    for v in views.dropna().distinct().collect():
        for course in courses[v.chapter_id]:
            weeks[course][(v.viewed_at.astimezone(dt.timezone.utc) - cut) // dt.timedelta(weeks=1)] += 1
    errors = np.zeros(2)
    for (course, start), value in forecast.items():
        actual = weeks[course][(start - cut.date()).days // 7]
        errors += abs(value - actual), abs(weeks[course][-1] - actual)
    assert errors[0] < errors[1]


def test_subject_difficulty_is_the_least_squares_fit(spark):
    r = random.Random(3)
    rows, number = [], itertools.count()
    for group, subjects in (("a", ["Art", "art ", "Maths", "Law"]), ("b", ["Music", "Drama"])):
        for student in range(25):
            for subject in r.sample(subjects, 2):
                rows.append((next(number), f"{group}{student}", "EC1", subject, "2020", str(r.randint(1, 4)), str(r.randint(0, 100)), None))
    exams = spark.createDataFrame(rows, tables.EXAM_RESULTS)
    sat = exam_sittings(exams).collect()
    students, subjects = sorted({s.student_id for s in sat}), sorted({s.subject for s in sat})
    design = np.zeros((len(sat), len(students) + len(subjects)))
    for k, s in enumerate(sat):
        design[k, students.index(s.student_id)] = design[k, len(students) + subjects.index(s.subject)] = 1
    fitted = np.linalg.lstsq(design, np.array([s.score for s in sat], float))[0]
    level = dict(zip(students, fitted))
    got = {x.subject: x for x in exam_fairness.exam_subject_difficulty(exams.unionByName(exams)).collect()}
    assert len(got) == 5
    for subject, offset in zip(subjects, fitted[len(students) :]):
        group = "b" if subject in ("music", "drama") else "a"
        expected = offset + np.mean([x for student, x in level.items() if student[0] == group])
        assert got[subject].adjusted_score == pytest.approx(expected)
        assert got[subject].n_students == len({s.student_id for s in sat if s.subject == subject})
    assert exam_fairness.exam_subject_difficulty(exams.limit(0)).count() == 0


def test_presence_over_midnight(spark):
    rows = [(1, 7, at(0)), (1, 7, at(0)), (1, 8, at(20)), (1, 8, at(50.5)), (2, 7, at(5)), (2, None, at(35)), (3, 7, at(20)), (4, 9, None)]
    views = spark.createDataFrame(rows, tables.CHAPTER_VIEWS)
    peaks = {str(p.day): (p.peak_viewers, p.peak_at.astimezone(dt.timezone.utc)) for p in presence.peak_concurrent_viewers(views).collect()}
    assert peaks == {"2025-03-01": (2, at(5)), "2025-03-02": (3, at(20))}
    times = {w.chapter_id: tuple(w)[1:] for w in presence.chapter_watch_times(views).collect()}
    assert times == {7: (3, 2, 50.0, 25.0), 8: (2, 0, 0.0, None)}


def test_peaks_equal_a_count_at_every_moment(spark):
    r, spans = random.Random(8), []
    for user in range(40):
        start = r.choice([0, 9, 10, 10, 300, 1450, 1450, r.randint(0, 2000)])
        spans.append((user, start, start + r.choice([0, 0, 15, 60, 60, 4500 if user < 2 else 90])))
    # Each viewer opens a chapter every quarter of an hour, two of them for more than three days on end.
    rows = [(user, r.choice([None, 5, 6]), at(m)) for user, start, end in spans for m in range(start, end + 1, 15)]
    midnights = [10 + 1440 * k for k in range(5)]
    moments = sorted({m for _, start, end in spans for m in (start, end)} | set(midnights))
    expected = {}
    for m in moments:
        there = sum(start <= m <= end for _, start, end in spans)
        if there > expected.get(at(m).date(), (0, None))[0]:
            expected[at(m).date()] = (there, at(m))
    views = spark.createDataFrame(rows * 2, tables.CHAPTER_VIEWS)
    for piece_micros in (presence.PIECE_MICROS, 7 * 3_600_000_000):
        got = {p.day: (p.peak_viewers, p.peak_at.astimezone(dt.timezone.utc)) for p in presence.peak_concurrent_viewers(views, piece_micros).collect()}
        assert got == expected
    assert presence.peak_concurrent_viewers(views.limit(0)).count() == 0


def test_watch_times_across_slices_of_time(spark):
    # T0 is ten minutes before midnight, where one slice ends and the next begins.
    rows = [(1, 7, at(9)), (1, 7, at(9)), (1, None, at(10)), (1, 8, at(10)), (1, 7, at(40)), (2, 7, at(9)), (2, 8, at(39)), (3, 7, at(9)), (3, 8, at(39.01))]
    views = spark.createDataFrame(rows, tables.CHAPTER_VIEWS)
    times = {w.chapter_id: tuple(w)[1:] for w in presence.chapter_watch_times(views).collect()}
    assert times == {7: (4, 2, 31.0, 15.5), 8: (3, 1, 30.0, 30.0)}
    assert presence.chapter_watch_times(views.limit(0)).count() == 0


def test_exact_median_of_repeated_and_missing_numbers(spark):
    r = random.Random(4)
    rows = [(k, r.choice([None, r.randint(-50, 50)]), r.randint(1, 3)) for k in (1, 2, 3, None) for _ in range(40)] + [(4, None, 2), (5, 6, 1), (5, 6, 1)]
    numbers = defaultdict(list)
    for k, v, n in rows:
        if k is not None and v is not None:
            numbers[k] += [v] * n
    counts = spark.createDataFrame(rows, "k long, v long, n long")
    got = {m.k: m.median for m in exact_median(counts, "k", "v", "n", 10).collect()}
    assert got == {k: np.median(v) for k, v in numbers.items()}


def test_transcripts_and_patterns(spark):
    # Made-up subtitles and log lines.
    values = ["1", "00:00:01,000 --> 00:00:02,000\r", " Hello  there\t", "you.", "\r", "stray", "00:00:03,000 --> 00:00:04,000", "00:00:05,000 --> 00:00:06,000", "end"]
    lines = [(k, 1, 5, k, v) for k, v in enumerate(values)] + [(90, 2, 5, 1, "no cue"), (91, 3, 5, 1, "00:00:03,000 --> 00:00:04,000")]
    got = transcripts.video_transcripts(spark.createDataFrame(lines[::-1], tables.SUBTITLE_LINES)).collect()
    assert {(t.file_id, t.n_cues, t.transcript) for t in got} == {(1, 3, "Hello  there you. end"), (3, 1, "")}

    log = [
        "ERROR: 2025-01-01 00:00:05,123 [t-1] a.B - user 17 failed - id=x9  now", "INFO: 2025-01-01 00:00:01,1 [t] a.B - user 3 failed - id=7  now",
        "WARN: 2025-01-01 00:00:01", "INFO: 2025-13-01 00:00:01,1 a - b", "INFO:2025-01-01 00:00:01,1 a - b", "FATAL: 2025-01-01 00:00:09 - ",
    ]
    rows = log_patterns.log_message_patterns(spark.createDataFrame(list(enumerate(log)), tables.LOG_LINES)).collect()
    assert {(p.logger, p.pattern, p.n, p.n_errors) for p in rows} == {("a.B", "user # failed - #  now", 2, 1), ("", "", 1, 1)}
