"""Passage removal against a brute-force search for repeated windows."""

import random
from collections import Counter

import pytest

from lessonlens.llm.repeated_passages import remove_repeated


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), len(d) - len(kept), runs, kept))
    return out


def random_texts(seed):
    """Made-up texts that share passages, some of them cut, shifted or changed by one character."""
    r = random.Random(seed)
    words = ["ab", "été", "x", "lorem", "ß", "ipsum", "dolor", "\n"]
    passage = [" ".join(r.choice(words) for _ in range(r.randint(5, 60))) for _ in range(4)]
    texts = [None, "", "a" * 90, "é" * 70, "a", "ab " * 40, "ab " * 40]
    for _ in range(40):
        parts = []
        for _ in range(r.randint(1, 4)):
            p = r.choice(passage)
            a, b = sorted((r.randint(0, len(p)), r.randint(0, len(p))))
            parts.append(r.choice([p, p[a:b], p[:a] + "!" + p[a:], " ".join(r.choice(words) for _ in range(20))]))
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("seed,length,anchor", [(1, 40, 20), (2, 25, 25), (3, 60, 10)])
def test_removes_what_brute_force_removes(spark, seed, length, anchor):
    texts = random_texts(seed)
    ids = [i if i % 9 else None for i in range(len(texts))]
    ids[10] = ids[11]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(zip(ids, texts))], "doc_id long, text string, n_bytes int")
    docs = docs.withColumnRenamed("n_bytes", "anchor")
    rows = {r.anchor: r for r in remove_repeated(docs, length, anchor).collect()}
    got = [(rows[n].n_bytes, rows[n].n_removed, rows[n].n_spans, bytes(rows[n].kept)) for n in range(len(texts))]
    assert got == expected(texts, length)


def test_documents_without_ids_keep_their_own_spans(spark):
    passage = " ".join(f"word{k}" for k in range(40))
    texts = [f"{passage} 92320", f"{passage[::-1]} 145832", passage]
    docs = spark.createDataFrame([(None, t, n) for n, t in enumerate(texts)], "doc_id long, text string, n int")
    assert docs.selectExpr("hash(text) AS h").distinct().count() == 2  # the first two agree in a 32-bit hash
    rows = sorted(remove_repeated(docs).collect(), key=lambda r: r.n)
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == expected(texts, 200)
    assert rows[1].n_removed == 0


def test_empty_table(spark):
    assert remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0
