"""Approximate queries against their exact counterparts, and graph algorithms against brute force."""

from __future__ import annotations

import random
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lessonlens.operators.graph import connected_components, linked_components, pagerank
from lessonlens.plans import coview, exams, keywords, viewing
from lessonlens.sources import tables
from tests.conftest import duck


@pytest.fixture(params=["sf001", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_viewers_within_five_percent(spark, tables_dir):
    con = duck(tables_dir)
    exact = dict(con.execute(viewing.DAILY_VIEWERS_EXACT_SQL).fetchall())
    est = {r.day: r.n_viewers_est for r in viewing.approx_daily_active_viewers_job(spark, tables_dir).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    exact = dict(con.execute(viewing.COURSE_VIEWERS_EXACT_SQL).fetchall())
    est = {r.course_id: r.n_viewers_est for r in viewing.approx_distinct_viewers_per_course_job(spark, tables_dir).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_approx_quantiles_within_rank_error(spark, tables_dir):
    exact = {}
    counted = tables.exam_results(spark, tables_dir).select("subject", exams.percentage(F.col("score")).alias("s")).where("s IS NOT NULL")
    for r in counted.collect():
        exact.setdefault(r.subject, []).append(r.s)
    for r in exams.approx_exam_score_quantiles_job(spark, tables_dir).collect():
        values = sorted(exact[r.subject])
        n = len(values)
        assert r.n == n
        for p, q in ((0.5, r.p50), (0.9, r.p90)):
            assert q in values
            lo, hi = values.index(q), n - 1 - values[::-1].index(q)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_approx_top_keywords_bounds(spark, tables_dir):
    lines, boring = tables.subtitle_lines(spark, tables_dir), tables.boring_words(spark, tables_dir)
    exact = {r.word: r.n for r in keywords.count_words(keywords.remove_boring(keywords.subtitle_tokens(lines, keep=()), boring)).collect()}
    total = sum(exact.values())
    f10 = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    got = {r.word: r.n_est for r in keywords.approx_top_keywords(lines, boring).collect()}
    assert len(got) <= 10
    for w, n in got.items():
        assert abs(n - exact[w]) <= 0.001 * total
        assert exact[w] >= f10 - 0.002 * total
    assert all(w in got for w, n in exact.items() if n > f10 + 0.002 * total)


def test_approx_top_keywords_error_bound_with_few_counters(spark):
    values = [f"w{'abcdefghij'[i % 10]}" for i in range(5000)] + [f"rare{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(3000)] + ["hot"] * 2000
    lines = spark.createDataFrame([(v,) for v in values], "value string").repartition(4)
    capacity = 64
    est = {r.word: r.n_est for r in keywords.approx_top_keywords(lines, spark.createDataFrame([], "word string"), 3, capacity).collect()}
    truth = Counter(values)
    assert "hot" in est
    assert all(abs(truth[word] - n) <= 3.5 / capacity * len(values) for word, n in est.items())


def test_sample_size_and_membership(spark, sf001):
    views = tables.chapter_views(spark, sf001)
    n = views.count()
    sample = viewing.sample_chapter_views(views)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sample.exceptAll(views).count() == 0
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        again = viewing.sample_chapter_views(tables.chapter_views(spark, sf001)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again), key=str)


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(300), 300)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001), (7, 7)], "x long, y long")
    got = {r.id: r.component_id for r in linked_components(links, "x", "y").collect()}
    assert got == {**dict.fromkeys(range(300), 0), 1000: 1000, 1001: 1000}


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (5, 5), (20, 7), (7, 8), (8, 21)]
    nodes = sorted({n for e in edges for n in e} | {30, 31})
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == brute_components(nodes, edges)


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 1, 3.0), (2, 3, 1.0), (3, 2, 1.0), (1, 3, 2.0), (3, 1, 2.0)]
    nodes = [1, 2, 3, 4]
    got = {r.node: r.rank for r in pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long, weight double"), tolerance=1e-13).collect()}
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((4, 4))
    for a, b, x in edges:
        w[idx[a], idx[b]] = x
    out = w.sum(axis=1)
    r = np.full(4, 0.25)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        share = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        r = 0.15 / 4 + 0.85 * (r @ share + dangling / 4)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for n in nodes:
        assert abs(got[n] - r[idx[n]]) < 1e-9


def test_coview_graph_jobs(spark, sf001):
    con = duck(sf001)
    pairs = con.execute(viewing.COURSE_COVIEW_PAIRS_SQL).fetchall()
    nodes = [r[0] for r in con.execute(
        "SELECT DISTINCT c.course_id FROM chapter_views v JOIN chapters c ON v.chapter_id = c.chapter_id").fetchall()]
    expect = brute_components(nodes, [(a, b) for a, b, n in pairs if n >= 2])
    got = coview.course_coview_components_job(spark, sf001).collect()
    assert {r.course_id: r.component_id for r in got} == expect
    sizes = Counter(expect.values())
    assert all(r.size == sizes[r.component_id] for r in got)
    ranks = coview.course_pagerank_job(spark, sf001).collect()
    assert len(ranks) == len(nodes) and abs(sum(r.rank for r in ranks) - 1) < 1e-9
    assert all(r.rank > 0 for r in ranks)
