"""Hand-worked cases for the subtle rules: thresholds, repeats, text cleaning, log parsing, years."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lessonlens.plans import engagement, exams, keywords, logs
from lessonlens.sources import tables

T0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def views_df(spark, rows):
    return spark.createDataFrame([(u, c, T0 + dt.timedelta(minutes=i)) for i, (u, c) in enumerate(rows)],
                                 tables.CHAPTER_VIEWS)


def chapters_df(spark, rows):
    return spark.createDataFrame(rows, tables.CHAPTERS)


def titles_df(spark, rows):
    return spark.createDataFrame(rows, tables.COURSE_TITLES)


def test_golden_ranking(spark):
    # Knitting has five chapters, Sailing two, Baking eight.  User 7 watches all of Knitting, with
    # one chapter twice (10 points), and half of Sailing (2); user 8 watches three fifths of
    # Knitting (4) and one of eight chapters of Baking (0).
    chapters = chapters_df(spark, [(c, 40) for c in range(5)] + [(10, 50), (11, 50)] + [(c, 60) for c in range(20, 28)])
    views = views_df(spark, [(7, 0), (7, 1), (7, 2), (7, 3), (7, 4), (7, 2), (7, 10), (8, 0), (8, 2), (8, 4), (8, 21)])
    titles = titles_df(spark, [(40, "Knitting"), (50, "Sailing"), (60, "Baking")])
    got = [tuple(r) for r in engagement.course_ranking(views, chapters, titles).collect()]
    assert got == [(40, "Knitting", 14), (50, "Sailing", 2), (60, "Baking", 0)]


def test_quality_reports_of_empty_tables(spark):
    from lessonlens.plans import catalog

    views = catalog.views_quality_report(views_df(spark, []), chapters_df(spark, []))
    exams_report = exams.exam_quality_report(spark.createDataFrame([], tables.EXAM_RESULTS))
    for report in (views, exams_report):
        assert {(r.n or 0, r.share) for r in report.collect()} == {(0, None)}


def test_skew_report_counts_lines_as_spark_deals_them_out(spark):
    lines = spark.createDataFrame([(i, f"{'INFO' if i % 4 else 'WARN'}: 2025-01-01 {i}") for i in range(40)] + [(99, "junk")], tables.LOG_LINES)
    report = logs.partition_skew_report(lines, 5).collect()
    totals = {stage: sum(r.n for r in report if r.stage == stage) for stage in ("read", "parse", "group")}
    assert totals == {"read": 41, "parse": 40, "group": 40}
    dealt = logs.parse_log_lines(lines).repartition(5, "level").rdd.glom().map(len).collect()
    assert {r.partition_id: r.n for r in report if r.stage == "group"} == {k: n for k, n in enumerate(dealt) if n}


def test_strict_thresholds(spark):
    chapters = chapters_df(spark, [(c, 1) for c in range(20)])
    watched = {1: 5, 2: 6, 3: 10, 4: 11, 5: 18, 6: 19}
    views = views_df(spark, [(u, c) for u, k in watched.items() for c in range(k)])
    points = {r.user_id: r.points for r in engagement.user_course_points(views, chapters).collect()}
    assert points == {1: 0, 2: 2, 3: 2, 4: 4, 5: 4, 6: 10}
    scores = engagement.course_scores(views, chapters).collect()
    assert [(r.course_id, r.score) for r in scores] == [(1, 22)]


def test_repeated_catalog_rows_count_twice(spark):
    chapters = chapters_df(spark, [(1, 1), (1, 1), (2, 1)])
    views = views_df(spark, [(7, 1)])
    row = engagement.user_course_points(views, chapters).collect()[0]
    assert (row.watched, row.n_chapters, row.points) == (2, 3, 4)


def test_unknown_unviewed_untitled_give_no_rows(spark):
    chapters = chapters_df(spark, [(1, 1), (2, 2), (3, 3)])
    views = views_df(spark, [(5, 1), (5, 99), (6, 3), (6, None)])
    titles = titles_df(spark, [(1, "one"), (2, "two")])
    got = [tuple(r) for r in engagement.course_ranking(views, chapters, titles).collect()]
    assert got == [(1, "one", 10)]
    unknown = [tuple(r) for r in engagement.views_of_unknown_chapters(views, chapters).collect()]
    assert unknown == [(99, 1, 1)]


def test_two_title_rows_give_two_rows_and_report_keeps_commas(spark):
    chapters = chapters_df(spark, [(1, 1)])
    views = views_df(spark, [(5, 1)])
    titles = titles_df(spark, [(1, "Tail "), (1, "A, B: c")])
    ranking = engagement.course_ranking(views, chapters, titles)
    lines = [r.value for r in engagement.ranking_report_lines(ranking).collect()]
    assert lines == ["(10,A, B: c)", "(10,Tail )"]


def lines_df(spark, values):
    return spark.createDataFrame(
        [(i + 1, 1, 1, i + 1, v) for i, v in enumerate(values)], tables.SUBTITLE_LINES
    )


def test_token_rules(spark):
    # Made-up subtitle lines with punctuation, digits, tabs and carriage returns.
    lines = lines_df(spark, ["Don't café x-ray 42", "a\tb  c ", "", "\t", "123 !", "00:00:03,005 --> 00:00:08,987",
                             "end\r", "two\r\r"])
    got = [r.word for r in keywords.clean_subtitle_tokens(lines).orderBy("line_id", "word").collect()]
    assert got == ["caf", "dont", "xray", "a\tb", "c", "end", "two\r"]


def test_boring_words_match_exactly(spark):
    lines = lines_df(spark, ["the the cat cat"])
    boring = spark.createDataFrame([("the",), ("Cat",), ("the",)], tables.BORING_WORDS)
    kept = [tuple(r) for r in keywords.top_keywords(lines, boring).collect()]
    assert kept == [("cat", 2)]
    matched = [tuple(r) for r in keywords.boring_word_matches(lines, boring).collect()]
    assert matched == [("the", 2)]


def test_top_k_ties_by_word(spark):
    lines = lines_df(spark, ["b a"])
    boring = spark.createDataFrame([], tables.BORING_WORDS)
    assert [r.word for r in keywords.top_keywords(lines, boring, k=1).collect()] == ["a"]


def test_derive_boring_words_counts_courses_without_tokens(spark):
    rows = [(1, 1, 1, 1, "alpha beta"), (2, 2, 2, 1, "beta gamma")]
    lines = spark.createDataFrame(rows, tables.SUBTITLE_LINES)
    assert [r.word for r in keywords.derive_boring_words(lines).collect()] == ["beta"]
    silent = spark.createDataFrame(rows + [(3, 3, 3, 1, "42 !")], tables.SUBTITLE_LINES)
    assert keywords.derive_boring_words(silent).count() == 0


def log_df(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], tables.LOG_LINES)


def test_log_parsing(spark):
    # Made-up log lines, several deliberately malformed.
    lines = log_df(spark, ["WARN: 2024-01-01 10:15:00", "WARN::x", "WARN", "WARN:", "", "\t... 7 more",
                           "Caused by: java.lang.X: boom", " INFO: 2024-01-01 10:00:00", "warn: z"])
    parsed = [tuple(r) for r in logs.parse_log_lines(lines).orderBy("line_id").collect()]
    assert parsed == [
        (1, "WARN", " 2024-01-01 10"),
        (2, "WARN", ""),
        (7, "Caused by", " java.lang.X"),
        (8, " INFO", " 2024-01-01 10"),
        (9, "warn", " z"),
    ]
    malformed = [r.line_id for r in logs.malformed_log_lines(lines).orderBy("line_id").collect()]
    assert malformed == [3, 4, 5, 6]
    summary = {r.level: (r.n, r.n_levels) for r in logs.log_level_summary(lines).collect()}
    assert summary == {"WARN": (2, 4), "Caused by": (1, 4), " INFO": (1, 4), "warn": (1, 4)}


def test_log_dates_sorted_and_sized(spark):
    lines = log_df(spark, ["A: 2", "A: 1", "A: 2", "B: x", "B:"])
    got = {r.level: list(r.dates) for r in logs.log_dates_per_level(lines).collect()}
    assert got == {"A": [" 1", " 2", " 2"], "B": [" x"]}


def test_log_time_and_day(spark):
    # Made-up log lines, one with an impossible date.
    lines = log_df(spark, ["ERROR: 2025-02-03 23:59:59,001 [m] x", "ERROR: 2025-02-30 10:00:00 bad date",
                           "\tat a.B(File.java:12)"])
    got = {(r.level, r.day, r.n) for r in logs.log_levels_per_day(lines).collect()}
    assert got == {("ERROR", dt.date(2025, 2, 3), 1), ("ERROR", None, 1), ("\tat a.B(File.java", None, 1)}


def exams_df(spark, rows):
    full = [(i + 1, "s", "EC001", subject, year, "1", score, "A") for i, (subject, year, score) in enumerate(rows)]
    return spark.createDataFrame(full, tables.EXAM_RESULTS)


def test_year_rules(spark):
    # Made-up exam records with deliberately dirty years and subjects.
    df = exams_df(spark, [("Modern Art", y, "50") for y in ["2006", "2007", "2007", "999", "abc", None, " 2009",
                                                             "2009.0", "+2010", "99999999999", "\t2011\n"]]
                  + [("modern art", "2020", "1"), ("Modern Art ", "2020", "1")])
    years = sorted(r.year for r in exams.exam_years(df).collect())
    assert years == ["\t2011\n", " 2009", "+2010", "2007"]
    forms = [exams.rows_for_subject, exams.rows_for_subject_sql, exams.rows_for_subject_by_function]
    ids = [sorted(r.result_id for r in form(df).collect()) for form in forms]
    assert ids[0] == ids[1] == ids[2] == [2, 3, 7, 9, 11]


def test_first_row_and_counts(spark):
    df = exams_df(spark, [("Physics", " 2001 ", "70"), ("Art", "n/a", "1")])
    assert [tuple(r) for r in exams.first_exam_row(df).collect()] == [(1, "Physics", 2001)]
    empty = spark.createDataFrame([], tables.EXAM_RESULTS)
    assert exams.first_exam_row(empty).collect() == []
    assert exams.exam_row_count(empty).collect()[0].n == 0


def test_first_row_with_bad_year_fails(spark):
    df = exams_df(spark, [("Physics", "n/a", "70"), ("Art", "2001", "1")])
    with pytest.raises(Exception):
        exams.first_exam_row(df).collect()


def test_scores_and_top_scores(spark):
    # Made-up exam records with deliberately unusable scores.
    df = exams_df(spark, [("P", "2001", s) for s in ["absent", "", "-1", None, "100", "7", "70", "70", "101"]])
    best = [(r.rank, r.result_id, r.score_int) for r in exams.top_exam_scores(df).orderBy("rank").collect()]
    assert best == [(1, 5, 100), (2, 7, 70), (3, 8, 70)]
    stats = exams.exam_subject_year_stats(df).collect()[0]
    assert (stats.n_results, stats.min_score, stats.max_score) == (4, 7, 100)


def test_duplicate_exam_records_null_equals_null(spark):
    rows = [(1, "s", None, "P", "2001", "1", "5", None), (2, "s", None, "P", "2001", "1", "5", None),
            (3, "s", None, "P", "2001", "1", "6", None)]
    df = spark.createDataFrame(rows, tables.EXAM_RESULTS)
    assert [tuple(r) for r in exams.duplicate_exam_records(df).collect()] == [(1, 2)]


def test_salted_top_k_equals_plain_window(spark):
    from lessonlens.operators.topk import salted_top_k_per_group, top_k_per_group

    df = spark.range(0, 2000).select(
        (F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 101).alias("v"), F.col("id")
    )
    order = (F.col("v").desc(), F.col("id").asc())
    plain = top_k_per_group(df, ("g",), order, 5).collect()
    salted = salted_top_k_per_group(df, ("g",), order, 5, salt=F.col("id"), buckets=7).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, salted))
    assert len(plain) == 15


def test_log_anomaly_scores_find_a_burst_a_gap_and_an_odd_mix(spark):
    # Made-up log: two hours at ten INFO lines and one ERROR line a minute, with a burst,
    # a silent minute and a minute of only errors.
    base = dt.datetime(2025, 5, 5, 8, 0)
    values = []
    for m in range(120):
        t = (base + dt.timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S")
        if m == 30:
            continue
        if m == 50:
            values += [f"ERROR: {t},000 [w] x - failed"] * 11
            continue
        n_info = 80 if m == 90 else 10
        values += [f"INFO: {t},000 [w] x - ok"] * n_info + [f"ERROR: {t},000 [w] x - failed"]
    scores = logs.log_anomaly_scores(log_df(spark, values))
    rows = {r.minute.replace(tzinfo=None): r for r in scores.collect()}
    assert len(rows) == 120
    top = sorted(rows.values(), key=lambda r: -r.score)[:3]
    assert {r.minute.replace(tzinfo=None) for r in top} == {base + dt.timedelta(minutes=m) for m in (30, 50, 90)}
    assert rows[base + dt.timedelta(minutes=30)].n_lines == 0
    assert rows[base + dt.timedelta(minutes=30)].volume_z < 0
    assert rows[base + dt.timedelta(minutes=90)].volume_z > 0
    assert rows[base + dt.timedelta(minutes=50)].mix_z > 0


def test_records_at_one_instant_share_a_session(spark):
    from lessonlens.plans import viewing

    t = dt.datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    early = t - dt.timedelta(hours=2)
    rows = [(1, 1, early), (1, 2, early + dt.timedelta(minutes=30))] + [(1, c, t) for c in range(10, 30)]
    views = spark.createDataFrame(rows, tables.CHAPTER_VIEWS).repartition(7)
    sessions = sorted((r.n_views, r.n_chapters) for r in viewing.viewing_sessions(views).collect())
    assert sessions == [(2, 2), (20, 20)]


def test_sessions_linked_across_slices_equal_a_plain_pass(spark):
    import random

    from lessonlens.plans import viewing

    r, day = random.Random(6), dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    steps = {1: [30] * 100, 2: [r.choice([0, 1, 29, 30, 30.5, 400]) for _ in range(300)], 3: [0.01, 719.99, 30.01, 689.98], 4: [700, 20, 30, 31]}
    rows, expected = [], []
    for user, gaps in steps.items():
        t, sessions = day, []
        for k, minutes in enumerate(gaps):
            t += dt.timedelta(minutes=minutes)
            if k == 0 or minutes > 30:
                sessions.append(set())
            sessions[-1].add((r.choice([None, 1, 2, 3]), t))
        rows += [(user, c, t) for own in sessions for c, t in own]
        for own in sessions:
            times = [t for _, t in own]
            expected.append((user, min(times), max(times), len(own), len({c for c, _ in own} - {None})))
    views = spark.createDataFrame(rows * 2 + [(1, 1, None), (9, 1, None)], tables.CHAPTER_VIEWS)
    for slice_hours in (12, 1, 0.25):
        sessions = viewing.viewing_sessions(views, slice_micros=int(slice_hours * 3_600_000_000)).collect()
        got = [(s.user_id, s.session_start.astimezone(dt.timezone.utc), s.session_end.astimezone(dt.timezone.utc), s.n_views, s.n_chapters) for s in sessions]
        assert sorted(got) == sorted(expected)
    assert viewing.viewing_sessions(views.limit(0)).count() == 0
