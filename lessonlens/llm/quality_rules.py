"""Quality rules for whole documents, run as a short-circuit cascade.

Every document gets its word statistics.  Those long enough and not made of
repetitions then pass a cascade of further rules; a document that one rule
rejects is not shown to the next.  Each task tries all rules on its first
documents, measures their time and how many documents each rejects, and from
then on runs the rules in order of rejections per second.  The order changes
the running time only: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.llm.text_batches import TextBatch, pieces
from lessonlens.sources.tables import table_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents on which a task measures the rules before it orders them.
SAMPLE_DOCUMENTS = 200

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER, LOWER = (np.isin(np.arange(256), list(range(ord(a), ord(z) + 1))) for a, z in ("AZ", "az"))

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells for each text of a batch whether the rule turns it down."""

    name: str
    rejects: Callable[[TextBatch], np.ndarray]


def _word_counts(texts: TextBatch) -> np.ndarray:
    return np.maximum(np.diff(texts.word_bounds), 1)


def _same_as_previous_word(texts: TextBatch) -> np.ndarray:
    """Words that equal the one before them in their text."""
    ids = word_ids(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(texts.word_bounds))
    same = (ids[1:] == ids[:-1]) & (text[1:] == text[:-1])
    return np.bincount(text[1:][same], minlength=len(texts))


def _packs_to_a_tenth(texts: TextBatch) -> np.ndarray:
    data = texts.bytes.tobytes()
    spans = zip(texts.offsets[:-1], texts.offsets[1:])
    return np.array([10 * len(zlib.compress(data[a:b], 1)) < b - a for a, b in spans], dtype=bool)


RULES = (
    Rule("more than one symbol to five words", lambda t: 5 * t.per_text(SYMBOLS[t.bytes]) > _word_counts(t)),
    Rule("mostly capital letters", lambda t: t.per_text(UPPER[t.bytes]) > 2 * t.per_text(LOWER[t.bytes]) + 20),
    Rule("more than a third of the words repeat the word before", lambda t: 3 * _same_as_previous_word(t) > _word_counts(t)),
    Rule("repetitive enough to compress to a tenth", _packs_to_a_tenth),
)


def word_ids(texts: TextBatch) -> np.ndarray:
    starts, ends = texts.words
    return texts.ids_of(texts.in_word, ends - starts)


def _repeated_lines(texts: TextBatch) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(texts.bytes == 10)
    starts = np.sort(np.concatenate((texts.offsets[:-1], breaks + 1)))
    # A text that starts where the one before ended with a line feed: both starts count, the first line being empty.
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(breaks, texts.offsets)) + 1)
    ends = np.append(starts[1:], len(texts.bytes))
    breaks_in = np.concatenate(([0], np.cumsum(texts.bytes == 10)))
    lengths = ends - starts - (breaks_in[ends] - breaks_in[starts])
    ids = texts.ids_of(texts.bytes != 10, lengths)
    letters = np.concatenate(([0], np.cumsum(texts.in_word)))
    lines = (text * (len(ids) + 1) + ids)[letters[ends] > letters[starts]]
    return np.bincount(lines // (len(ids) + 1), minlength=len(texts)) - np.bincount(
        np.unique(lines) // (len(ids) + 1), minlength=len(texts)
    )


def _repeated_words(texts: TextBatch) -> np.ndarray:
    """Words inside three-word windows that their text has twice or more."""
    ids = word_ids(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(texts.word_bounds))
    if len(ids) < 3:
        return np.zeros(len(texts), np.int64)
    n = len(ids) + 1
    window = pd.factorize(ids[:-1] * n + ids[1:])[0][:-1] * n + ids[2:]
    inside = np.flatnonzero(text[:-2] == text[2:])
    places = pd.factorize(pd.factorize(window[inside])[0] * (len(texts) + 1) + text[inside])[0]
    again = inside[np.bincount(places, minlength=1)[places] > 1]
    marked = np.zeros(len(ids), bool)
    for k in range(3):
        marked[again + k] = True
    return np.bincount(text[marked], minlength=len(texts))


def text_statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    return {
        "n_words": np.diff(texts.word_bounds),
        "word_chars": texts.per_text(texts.in_word & ((texts.bytes & 0xC0) != 0x80)),
        "n_symbols": texts.per_text(SYMBOLS[texts.bytes]),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": _repeated_words(texts),
    }


def measure(rules: tuple[Rule, ...], texts: TextBatch) -> list[tuple[float, int]]:
    """Seconds and rejections of each rule on these texts."""
    found = []
    for rule in rules:
        fresh, began = TextBatch(texts.texts), time.perf_counter()
        rejected = int(rule.rejects(fresh).sum())
        found.append((time.perf_counter() - began, rejected))
    return found


def in_order(rules: tuple[Rule, ...], costs: list[tuple[float, int]]) -> tuple[Rule, ...]:
    """Rules by rejections per second, highest first; one that rejects nothing goes last, cheap ones first."""
    ranked = sorted(range(len(rules)), key=lambda k: (-costs[k][1] / max(costs[k][0], 1e-9), costs[k][0]))
    return tuple(rules[k] for k in ranked)


def survivors(rules: tuple[Rule, ...], texts: TextBatch, alive: np.ndarray) -> np.ndarray:
    """Which of the texts alive so far no rule rejects; each rule sees what the ones before left."""
    alive = alive.copy()
    for rule in rules:
        left = np.flatnonzero(alive)
        if not len(left):
            break
        alive[left[rule.rejects(TextBatch(texts.texts.take(pa.array(left))))]] = False
    return alive


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``docs`` with word statistics and verdict in place of their text.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (counts over
    the whole text), base_failed (fewer than 50 words, or more than half of them
    in repeated windows) and kept.  A null text counts as empty and fails.
    """
    others = [f for f in docs.schema.fields if f.name not in (*STATISTICS, "base_failed", "kept", "text")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs, tried, order = [(0.0, 0)] * len(rules), 0, rules
        for part, texts in pieces(batches):
            stats = text_statistics(texts)
            failed = (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])
            if tried < sample and not failed.all():
                some = TextBatch(texts.texts.take(pa.array(np.flatnonzero(~failed)[: sample - tried])))
                costs = [(a + c, b + d) for (a, b), (c, d) in zip(costs, measure(rules, some))]
                tried, order = tried + len(some), in_order(rules, costs)
            kept = survivors(order, texts, ~failed)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(f.name) for f in others), *(pa.array(stats[s], pa.int64()) for s in STATISTICS), pa.array(failed), pa.array(kept)],
                [*(f.name for f in others), *STATISTICS, "base_failed", "kept"],
            )

    added = [*(T.StructField(s, T.LongType()) for s in STATISTICS), *(T.StructField(s, T.BooleanType()) for s in ("base_failed", "kept"))]
    return docs.select(*(f.name for f in others), "text").mapInArrow(rows, T.StructType([*others, *added]))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics and the rules' verdict on every document."""
    return judge(spark.read.parquet(table_path(tables_dir, "documents")).select(F.col("doc_id"), "text"))
