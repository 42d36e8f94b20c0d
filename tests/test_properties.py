"""Properties and laws that must hold whatever the input: invariance of the ranking under repeats
and repartitioning, and the bookkeeping laws between related queries."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lessonlens.plans import engagement, keywords, logs
from lessonlens.sources import tables

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)

view_rows = st.lists(
    st.tuples(st.integers(1, 6), st.one_of(st.none(), st.integers(1, 14)), st.integers(0, 500)),
    min_size=0,
    max_size=40,
)
catalog_rows = st.lists(st.tuples(st.integers(1, 14), st.integers(1, 4)), min_size=1, max_size=20)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def ranking(spark, views, catalog, titles):
    v = spark.createDataFrame([(u, c, T0 + dt.timedelta(minutes=m)) for u, c, m in views], tables.CHAPTER_VIEWS)
    c = spark.createDataFrame(catalog, tables.CHAPTERS)
    t = spark.createDataFrame(titles, tables.COURSE_TITLES)
    return v, c, t


@SETTINGS
@given(views=view_rows, catalog=catalog_rows)
def test_ranking_ignores_repeats_and_layout(spark, views, catalog):
    titles = [(k, f"course {k}") for k in range(1, 5)] + [(2, "course 2, again")]
    v, c, t = ranking(spark, views, catalog, titles)
    base = [tuple(r) for r in engagement.course_ranking(v, c, t).collect()]
    rewatched = [(u, ch, m + 1000) for u, ch, m in views]
    v2, _, _ = ranking(spark, views + views + rewatched, catalog, titles)
    assert [tuple(r) for r in engagement.course_ranking(v2.repartition(5), c.repartition(3), t).collect()] == base
    points = engagement.user_course_points(v, c).collect()
    assert all(0 < r.ratio <= 1 for r in points)
    scores = {r.course_id: r.score for r in engagement.course_scores(v, c).collect()}
    bands = engagement.course_completion_bands(v, c).collect()
    for b in bands:
        assert 2 * b.n_users_2 + 4 * b.n_users_4 + 10 * b.n_users_10 == scores[b.course_id]


text_lines = st.lists(
    st.text(alphabet=st.sampled_from(list("aAbB zZ\t'!9é\r")), max_size=25), min_size=1, max_size=15
)


@SETTINGS
@given(values=text_lines, boring=st.lists(st.sampled_from(["a", "b", "ab", "A", "a ", "zz"]), max_size=4))
def test_boring_split_covers_every_token_once(spark, values, boring):
    lines = spark.createDataFrame([(i, 1, 1, i, v) for i, v in enumerate(values)], tables.SUBTITLE_LINES)
    words = spark.createDataFrame([(w,) for w in boring], tables.BORING_WORDS)
    tokens = keywords.subtitle_tokens(lines)
    kept = keywords.remove_boring(tokens, words).count()
    matched = keywords.match_boring(tokens, words).count()
    assert kept + matched == tokens.count()
    counted = keywords.word_counts(lines).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    assert counted == tokens.count()


log_values = st.lists(
    st.one_of(
        st.sampled_from(["", "WARN:", "\t... 3 more", "INFO: 2025-01-01 10:00:00,1 x", "ERROR: 2025-01-02 11:00:00"]),
        st.text(alphabet=st.sampled_from(list("AB: \t1")), max_size=12),
    ),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(values=log_values)
def test_log_queries_account_for_every_line(spark, values):
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(values)], tables.LOG_LINES)
    parsed = logs.parse_log_lines(lines)
    malformed = logs.malformed_log_lines(lines)
    assert parsed.count() + malformed.count() == len(values)
    ids = [r.line_id for r in parsed.union(malformed.select("line_id", F.lit(None).cast("string"), F.lit(None).cast("string"))).collect()]
    assert sorted(ids) == list(range(len(values)))
    sizes = {r.level: r.n for r in logs.level_counts(parsed).collect()}
    arrays = {r.level: len(r.dates) for r in logs.log_dates_per_level(lines).collect()}
    assert sizes == arrays
    summary = logs.log_level_summary(lines).collect()
    assert all(r.n_levels == len(sizes) for r in summary)
