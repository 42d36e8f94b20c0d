"""A quality classifier learned from trusted documents and unlabelled text.

Only documents reviewed as good are taken as labelled; all others are a mixture
whose share of good documents is the class prior.  The model minimises the
non-negative unbiased risk

    prior * loss(good as good) + max(0, loss(unlabelled as bad) - prior * loss(good as bad))

so that unlabelled documents need no reading.  The inputs are statistics of the
whole text; each is cut into ranges, and the score is a sum of one weight a
range, squeezed between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.llm.storage import written
from lessonlens.llm.text_batches import TextBatch, pieces
from lessonlens.sources.tables import table_path

#: Documents of each kind, good and unlabelled, that the model is fitted on at most.
SAMPLE_DOCUMENTS = 10_000
RANGES = 12

KINDS = {
    "letters": [*range(65, 91), *range(97, 123), *range(128, 256)],
    "capitals": list(range(65, 91)),
    "digits": list(range(48, 58)),
    "stops": list(b".,;:!?"),
    "exclamations": list(b"!"),
    "symbols": list(b"#*$%&|<>{}[]=_~^\\@/+"),
    "lines": [10],
}
MASKS = [np.isin(np.arange(256), codes) for codes in KINDS.values()]


def text_features(texts: TextBatch) -> np.ndarray:
    """One row of statistics for each text; all are finite, for empty texts too."""
    starts, ends = texts.words
    size = np.maximum(np.diff(texts.offsets), 1)
    words = np.diff(texts.word_bounds)
    columns = [texts.per_text(mask[texts.bytes]) / size for mask in MASKS]
    ids = texts.ids_of(texts.in_word, ends - starts)
    text = np.repeat(np.arange(len(texts)), words)
    span = int(ids.max(initial=0)) + 1
    distinct = np.bincount(np.unique(text * span + ids) // span, minlength=len(texts))
    again = np.concatenate(([False], (ids[1:] == ids[:-1]) & (text[1:] == text[:-1]))) if len(ids) else np.zeros(0, bool)
    pairs = np.bincount(np.unique((text[:-1] * span + ids[:-1]) * span + ids[1:]) // span**2, minlength=len(texts))
    at_least_one = np.maximum(words, 1)
    columns += [
        np.log1p(words),
        (size - texts.per_text(~texts.in_word)) / at_least_one,
        # A long text repeats more of its words, so compare with the square root of its length.
        distinct / at_least_one,
        distinct / np.sqrt(at_least_one),
        np.minimum(pairs / at_least_one, 1.0),
        np.bincount(text[again], minlength=len(texts)) / at_least_one,
    ]
    return np.stack(columns, axis=1).astype(np.float64)


N_FEATURES = len(MASKS) + 6


@dataclass(frozen=True)
class QualityModel:
    """``edges`` cut each feature into ranges; ``weights`` has one row for each feature."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.bias)
        for column, edges, weights in zip(features.T, self.edges, self.weights):
            total += weights[np.searchsorted(edges, column, side="right")]
        return 1 / (1 + np.exp(-total))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk by gradient steps over all rows."""
    both = np.concatenate([good, unlabelled])
    shares = np.concatenate([np.linspace(0, 0.2, RANGES // 2), np.linspace(0.3, 1, RANGES - RANGES // 2)])
    edges = np.quantile(both, shares, axis=0).T
    n_features, width = edges.shape[0], RANGES + 1

    def hot(rows: np.ndarray) -> np.ndarray:
        places = [np.searchsorted(e, c, side="right") + k * width for k, (c, e) in enumerate(zip(rows.T, edges))]
        out = np.zeros((len(rows), n_features * width + 1))
        out[np.arange(len(rows))[:, None], np.stack(places, axis=1)] = 1
        out[:, -1] = 1
        return out

    p, u = hot(good), hot(unlabelled)
    weights, first, second = (np.zeros(p.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        on_good, on_all = 1 / (1 + np.exp(-p @ weights)), 1 / (1 + np.exp(-u @ weights))
        # Sigmoid loss: bounded, so that single documents don't rule the fit.
        slope_good, slope_all = on_good * (1 - on_good), on_all * (1 - on_all)
        bad_risk = on_all.mean() - prior * on_good.mean()
        bad_slope = slope_all @ u / len(u) - prior * slope_good @ p / len(p)
        # Below zero the estimate has overfitted: go back up instead of further down.
        gradient = -prior * slope_good @ p / len(p) + bad_slope if bad_risk >= 0 else -bad_slope
        gradient += decay * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(edges, weights[:-1].reshape(n_features, width), float(weights[-1]))


def estimated_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents among unlabelled ones, from trusted good ones and unlabelled ones only.

    Above a high enough score there are good documents only.  There the share of
    unlabelled documents is the class prior times that of good ones, so the
    smallest ratio of the two is taken.  The scores come from a model that was
    fitted on the other half of the rows.
    """
    if len(good) < 2 or len(unlabelled) < 2:
        return 0.5
    model = fit(good[::2], unlabelled[::2], 0.5, steps=200)
    of_good, of_all = model.score(good[1::2]), model.score(unlabelled[1::2])
    limits = np.quantile(of_good, np.linspace(0.05, 0.7, 14))
    return min(1.0, *((of_all >= limit).mean() / (of_good >= limit).mean() for limit in limits))


def _sampled(docs: DataFrame, ids: DataFrame, rows: int) -> np.ndarray:
    """Features of the documents that a hash of the id puts first, ``rows`` at most."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in pieces(batches):
            yield pa.RecordBatch.from_pydict({"features": pa.array(list(text_features(texts)), pa.list_(pa.float64()))})

    picked = written(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "sampled-ids")
    # An id counts once, however many rows have it.
    texts = docs.join(picked, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    found = texts.select("text").mapInArrow(features, "features array<double>")
    # Bounded by ``rows``, as is the driver's part of it.
    return np.array(found.toArrow().column("features").to_pylist(), dtype=np.float64).reshape(-1, N_FEATURES)


def train(docs: DataFrame, reviewed: DataFrame, prior: float | None = None, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit the classifier on about ``sample`` good and as many unlabelled documents, chosen by hash.

    ``reviewed`` has doc_id and quality (1 for good; others aren't looked at).  The
    class prior is estimated from the two samples unless it is given.  Without any
    good document every text scores one half.
    """
    docs = docs.select("doc_id", "text")
    good = _sampled(docs, reviewed.where("quality = 1").select("doc_id").distinct(), sample)
    if not len(good):
        return QualityModel(np.zeros((N_FEATURES, 1)), np.zeros((N_FEATURES, 2)), 0.0)
    unlabelled = _sampled(docs, docs.select("doc_id"), sample)
    return fit(good, unlabelled, estimated_prior(good, unlabelled) if prior is None else prior)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the higher the likelier good, and ``predicted``: 1 from one half on, else 0.

    The score depends on the text alone; null counts as empty.
    """
    own = docs.drop("score", "predicted")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in pieces(batches):
            score = model.score(text_features(texts))
            added = [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "score", "predicted"])

    added = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return own.mapInArrow(rows, T.StructType([*own.schema.fields, *added]))


def only_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores one half or more, with their own columns only."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in pieces(batches):
            yield part.filter(pa.array(model.score(text_features(texts)) >= 0.5))

    return docs.mapInArrow(rows, docs.schema)


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept for testing: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def train_on_labels(spark: SparkSession, docs: DataFrame, tables_dir: str) -> QualityModel:
    """The classifier learned from the labels that aren't held out."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "quality")
    return train(docs, labels.where(~held_out("doc_id")))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with a mark on those whose labels were held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    scored = with_quality(docs, train_on_labels(spark, docs, tables_dir))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
