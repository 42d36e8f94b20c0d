"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from lessonlens.llm.near_duplicates import near_duplicate_groups

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def expected(docs, k, percent=80):
    sets = {i: shingles(t, k) for i, t in docs}
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                top[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def random_docs(seed):
    """Made-up documents: copies of a few texts with some words changed, in chains and in bunches."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["É", "é", "Der", "der"]
    docs = [None, "", " \n", "one", "ONE", "one two", "É", "é"]
    for size in (3, 12, 60, 200):
        text = [r.choice(words) for _ in range(size)]
        for _ in range(25):
            base = list(text) if r.random() < 0.5 else list(docs[-1].split())
            for _ in range(r.randint(0, max(1, len(base) // 15))):
                base[r.randrange(len(base))] = r.choice(words)
            docs.append(" ".join(base))
    ids = r.sample(range(-1000, 1000), len(docs))
    return list(zip(ids, docs))


def test_groups_equal_those_of_all_pairs(spark):
    docs = random_docs(3)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS component_id")
    for k in (2,):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(table, k).collect()}
        assert got == expected(docs, k)


def test_rows_without_an_id_or_twice(spark):
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (4, "A B C")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [(0, None, True), (4, 4, True), (5, 4, False), (5, 4, False)]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
