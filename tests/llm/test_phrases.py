"""Phrases against a plain count of all word sequences.  The texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from lessonlens.llm import phrases
from tests.llm.test_near_duplicates import LOWER


def expected(docs, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    rows = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        held = {
            p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]
        }
        scored = []
        for p, a in candidates.items():
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in held:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return rows


def made_up(seed):
    r = random.Random(seed)
    words = ["a", "B", "b", "cc", "é", "É", "x-y", "日本"]
    fixed = ["new york city", "a b a b a b", "Over the hill", "one\ttwo  three four five"]
    text = lambda: "".join(r.choice([*words, *fixed]) + r.choice([" ", " ", " ", "\t", ". ", "\n", ",", " ! "]) for _ in range(r.randint(0, 60)))
    return [(text(), r.choice(["en", "en", "de", None, "a\tb"])) for _ in range(150)] + [(None, "en"), ("", None), ("w " * 60_000, "long")]


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE_BYTES", 20_000)
    docs = made_up(1)
    table = spark.createDataFrame(docs, "text string, lang string").selectExpr("*", "1 AS word", "2 AS n").repartition(5)
    for top in (2000, 7):
        got = phrases.mine_phrases(table, 10, top).collect()
        assert len(got) > 20 and {tuple(row) for row in got} == expected(docs, 10, top) and len(got) == len(set(got))
    assert phrases.mine_phrases(table.limit(0)).count() == 0


def test_transducers_keep_their_paths():
    r = np.random.default_rng(1)
    parts, counts = [], Counter()
    for _ in range(3):
        words = np.sort(r.choice(50, 9, replace=False)).astype(np.uint64)
        paths = np.unique(np.where(np.arange(4) < r.integers(2, 5, (80, 1)), r.integers(1, 10, (80, 4)), 0), axis=0)
        weights = r.integers(1, 9, len(paths))
        parts.append(phrases.CountTransducer.unpacked(phrases.CountTransducer.of_sorted(words, paths, weights).packed()))
        assert (parts[-1].paths() == paths).all()
        for path, weight in zip(paths, weights):
            for size in range(2, 5):
                if path[size - 1]:
                    counts[tuple(words[path[:size] - 1])] += weight
    got = {tuple(p): w for found, weights in phrases.frequent_paths(phrases.united(parts), 5) for p, w in zip(found, weights)}
    assert got == {p: w for p, w in counts.items() if w >= 5}


def test_windows_end_at_rare_pairs(spark):
    """Frequent words that hardly ever follow each other make no windows to be shuffled."""
    words = [f"w{k}" for k in range(40)]
    texts = [(f"{a} {b} {c}.",) for a, b, c in zip(words * 40, [w for w in words for _ in words], words[7:] * 49)]
    docs = spark.createDataFrame([*texts, *[("new york city",)] * 30], "text string").selectExpr("text", "'en' AS lang")
    often = phrases.filter_of(phrases.count_words(docs).where("f >= 30"))
    pairs = phrases.filter_of(phrases.count_pairs(docs, often).where("f >= 30"))
    rows = phrases.count_windows(docs, often, pairs, 1).collect()
    assert sum(int(phrases.CountTransducer.unpacked(row.transducer).weights.sum()) for row in rows) == 60
