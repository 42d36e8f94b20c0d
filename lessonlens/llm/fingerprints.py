"""Document fingerprints from closed syncmers.

A 15-byte string of a text is an anchor if the smallest of its eight inner
8-byte strings lies at one of its edges.  Whether a string is an anchor depends on
its own bytes only, so an edit changes only the anchors it touches.  The
fingerprint keeps the anchors with the smallest hashes together with their
places.  Two fingerprints are compared over the smallest hashes of both: the
anchors that match are the most that both texts have in the same order, however
far edits between them have moved them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.llm.storage import written
from lessonlens.llm.text_batches import TextBatch, mixed, pieces
from lessonlens.sources.tables import table_path

INNER, SPAN = 8, 8
ANCHOR = INNER + SPAN - 1
#: Anchors that a fingerprint keeps.
KEPT = 48
#: Documents in a range of ids within which neighbours are found.
RANGE_DOCUMENTS = 1_000
MAX_RANGES = 10_000


def anchors(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every anchor that lies within one text, in order."""
    data = texts.bytes
    if len(data) < ANCHOR:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inner = mixed(np.lib.stride_tricks.sliding_window_view(data, INNER).copy().view("<u8").ravel().astype(np.uint64))
    smallest = inner
    for step in (1, 2, 4):
        smallest = np.minimum(smallest[:-step], smallest[step:])
    first, last = inner[: len(smallest)], inner[SPAN - 1 :]
    at = np.flatnonzero((smallest == first) | (smallest == last))
    text = np.searchsorted(texts.offsets, at, side="right")
    at = at[at + ANCHOR <= texts.offsets[text]]
    return mixed(first[at] + mixed(last[at])) >> np.uint64(32), at


def fingerprints(texts: TextBatch, kept: int = KEPT) -> list[np.ndarray]:
    """For each text its anchors with the smallest hashes, as rows (hash, place), by hash.

    Of equal anchors the first counts.  A text too short for an anchor has a hash
    of all its bytes instead, the empty text nothing.
    """
    hashes, at = anchors(texts)
    bounds = np.searchsorted(at, texts.offsets)
    out = []
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        start, end = texts.offsets[k], texts.offsets[k + 1]
        if a == b and end > start:
            digest = hashlib.blake2b(texts.bytes[start:end].tobytes(), digest_size=4).digest()
            out.append(np.array([[int.from_bytes(digest, "big"), 0]], dtype=np.int64))
            continue
        own, place = hashes[a:b].astype(np.int64), at[a:b] - start
        if len(own) > 4 * kept:  # most anchors of a long text can't be among the smallest
            few = np.flatnonzero(own <= np.partition(own, 4 * kept)[4 * kept])
            if len(np.unique(own[few])) >= kept:
                own, place = own[few], place[few]
        own, firsts = np.unique(own, return_index=True)
        out.append(np.stack([own[:kept], place[firsts[:kept]]], axis=1))
    return out


def as_text(fingerprint: np.ndarray) -> str:
    """Hashes as eight hexadecimal digits each, every one followed by its place and a dot."""
    return "".join(f"{h:08x}{p:x}." for h, p in fingerprint.tolist())


def _longest_increasing(places: list[int]) -> int:
    """How many of these distinct numbers can stay so that each is larger than the one before."""
    ends: list[int] = []  # the smallest number that ends an increasing run of each length
    for place in places:
        k = bisect_left(ends, place)
        ends[k : k + 1] = [place]
    return len(ends)


def likeness(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """Share of the anchors of both texts that match, 0 to 1; an empty text is like another empty one only."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.union1d(a[:, 0], b[:, 0])[:kept]
    shared, in_a, in_b = np.intersect1d(a[:, 0], b[:, 0], assume_unique=True, return_indices=True)
    small = shared <= both[-1]
    if not small.any():
        return 0.0
    in_turn = np.argsort(a[in_a[small], 1])
    matches = _longest_increasing(b[in_b[small], 1][in_turn].tolist())
    return 2 * matches / (len(both) + matches)


def with_next_text(docs: DataFrame, range_documents: int = RANGE_DOCUMENTS) -> DataFrame:
    """(doc_id, text, next_text): beside each document the text of the one with the next smaller doc_id.

    After the smallest id comes the largest; rows without an id come last.  Rows
    with equal ids follow each other by a hash of their text.  Documents are dealt
    out by ranges of ids, and the first of each range also goes to the end of the
    range before it, so no task sees more than its range.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n = max(2, min(MAX_RANGES, -(-own.count() // range_documents)))
    cuts = own.agg(F.percentile_approx("doc_id", [k / n for k in range(1, n)], 100 * n)).first()[0] or [0]
    splits = [-float("inf"), *sorted(set(map(float, cuts))), float("inf")]
    ranges = Bucketizer(splits=splits, inputCol="place", outputCol="range", handleInvalid="keep")
    ranged = ranges.transform(own.withColumn("place", F.col("doc_id").cast("double")))
    # Rows without an id: ranges below 0, from the smallest hashes down.
    of_hash = -1.0 - F.floor((F.col("text_hash") / 2.0**64 + 0.5) * n)
    ranged = ranged.withColumn("text_hash", F.xxhash64("text")).select(
        "doc_id", "text", "text_hash", F.when(F.col("doc_id").isNull(), of_hash).otherwise(F.col("range")).alias("range")
    )

    # One row for each range.
    in_turn = Window.orderBy(F.col("of").desc())
    lowest = F.min("of").over(Window.partitionBy(F.lit(0)))
    heads = ranged.groupBy(F.col("range").alias("of")).agg(F.max(F.struct("doc_id", (-F.col("text_hash")).alias("hash"))).alias("head"))
    heads = written(heads.withColumn("before", F.coalesce(F.lag("of").over(in_turn), lowest)), "range-heads")
    is_head = (F.col("range") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (-F.col("text_hash") == F.col("head.hash"))
    here = F.struct(F.col("range").alias("range"), F.lit(False).alias("extra"))
    there = F.struct(F.col("before").alias("range"), F.lit(True).alias("extra"))
    places = F.when(F.col("before").isNull(), F.array(here)).otherwise(F.array(here, there))
    dealt = ranged.join(heads, is_head, "left").select("doc_id", "text", "text_hash", F.explode(places).alias("at"))
    order = Window.partitionBy("at.range").orderBy("at.extra", F.col("doc_id").desc_nulls_last(), "text_hash")
    return dealt.withColumn("next_text", F.lead("text").over(order)).where("NOT at.extra").drop("at", "text_hash")


def compare_with_edited(docs: DataFrame, kept: int = KEPT) -> DataFrame:
    """Fingerprint each text and an edited form of it that ends with the start of the next document.

    The last third of the characters makes way for as many of the next document,
    or all it has.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited (likeness to the edited text) and near_next (to
    the next document).  A null text counts as empty.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in pieces(batches):
            own, following = (part.column(name).to_pylist() for name in ("text", "next_text"))
            edited = [(a[: len(a) - len(a) // 3] + b[: len(a) // 3]).encode() for a, b in zip(own, following)]
            prints = fingerprints(texts, kept)
            edited_prints = fingerprints(TextBatch(pa.array(edited, pa.large_binary())), kept)
            next_prints = fingerprints(TextBatch(part.column("next_text")), kept)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "n_chars": pa.array(map(len, own), pa.int64()),
                "edited_sha256": [hashlib.sha256(text).hexdigest() for text in edited],
                "fingerprint": [as_text(f) for f in prints],
                "edited_fingerprint": [as_text(f) for f in edited_prints],
                "near_edited": [likeness(a, b, kept) for a, b in zip(prints, edited_prints)],
                "near_next": [likeness(a, b, kept) for a, b in zip(prints, next_prints)],
            })

    return with_next_text(docs).mapInArrow(
        rows,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, tried against edited texts and unrelated neighbours."""
    return compare_with_edited(spark.read.parquet(table_path(tables_dir, "documents")))
