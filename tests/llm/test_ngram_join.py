"""Groups by shared word n-grams against a comparison of all pairs.  The texts are made up for the test."""

import numpy as np
import pytest

from lessonlens.llm import ngram_join
from tests.llm.test_near_duplicates import expected, random_docs


@pytest.mark.parametrize("rare, shingle, percent", [(2, 3, 90), (ngram_join.RARE, 2, 70)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, rare, shingle, percent):
    monkeypatch.setattr(ngram_join, "RARE", rare)
    docs = random_docs(4)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS component_id")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(table, shingle, percent / 100).collect()}
    assert got == {i: (n, group) for i, (n, group, _) in expected(docs, shingle, percent).items()}


def test_odd_rows(spark):
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (5, "x y z"), (4, "A B C"), (9, None), (8, ""), (7, "w " * 100_000), (6, "w " * 99_999)]
    got = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got if r.doc_id)
    assert groups == [(4, 1, 4), (5, 1, 4), (5, 1, 4), (5, 1, 5), (6, 1, 6), (7, 1, 6), (8, 0, 8), (9, 0, 9)]
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert ngram_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("percent", [70, 80, 90])
def test_linked_sets_have_parts_in_common_and_others_hardly_ever(percent):
    r = np.random.default_rng(percent)
    overlap = ngram_join.Overlap(percent / 100)
    sets, linked = [], []
    for n in [*range(1, 60), *r.integers(60, 3000, 400)]:
        whole = np.unique(r.integers(0, 2**64, n, dtype=np.uint64))
        gone = int(r.integers(0, n - n * percent // 100 + 1))
        more = np.concatenate((whole[r.permutation(len(whole))[gone:]], r.integers(0, 2**64, int(r.integers(0, 3)), dtype=np.uint64)))
        sets += [whole, np.unique(more)]
        linked.append(len(more) > 0 and overlap.linked(whole, np.unique(more)))
    hashes, counts, common = ngram_join.common_parts([*sets, sets[0][:0]], overlap)
    assert counts[-1] == 0 and counts[:-1].min() > 0 and counts.sum() == len(hashes)
    parts = [set(x.tolist()) for x in np.split(hashes, np.cumsum(counts)[:-1])]
    assert sum(linked) > 200
    assert all(len(a & b) >= min(n, m) for a, b, n, m, near in zip(parts[::2], parts[1::2], common[::2], common[1::2], linked) if near)
    strangers = [len(a & b) >= n for a, b, n in zip(parts[:-3:2], parts[2:-1:2], common[::2])]
    assert sum(strangers) < len(strangers) / 10


def test_only_sets_are_shuffled(spark):
    """Texts stay where they are read, however many classes ask for theirs."""
    docs = spark.createDataFrame([(k, f"made up text {k}") for k in range(50)], "doc_id long, text string")
    digests = ngram_join._digests(docs, 3, ngram_join.Overlap(0.9))
    classes = ngram_join.written(ngram_join.classes_of(digests), "test-classes")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sets = ngram_join.class_sets(docs, classes.where("first_id % 5 = 0"), 3)
        assert sets.count() == 10
        plan = sets._jdf.queryExecution().sparkPlan().toString(), sets._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "LeftSemi" not in plan[0] and plan[1].count("Exchange hashpartitioning") == 2
