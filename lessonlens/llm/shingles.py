"""Word shingles of texts as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.hash_filter import filter_of, may_hold
from lessonlens.llm.storage import written
from lessonlens.llm.text_batches import SpanHashes, TextBatch, mixed, pieces

#: Ranges of hashes in which the shingles of a set are counted.
RANGES = 32


def shingle_sets(texts: TextBatch, shingle: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles.

    ASCII letters are lower-cased first.  A text with fewer words has its whole
    word sequence as its only shingle, a text without words none.
    """
    data = texts.bytes
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    words = SpanHashes(lower).of(*texts.words)
    runs = np.zeros(len(words), dtype=np.uint64)
    for k in range(min(shingle, len(words))):
        runs[: len(words) - k] = mixed(runs[: len(words) - k] + words[k:])
    for start, end in zip(texts.word_bounds[:-1], texts.word_bounds[1:]):
        if end - start >= shingle:
            yield np.unique(runs[start : end - shingle + 1])
        elif end > start:
            whole = np.zeros(1, dtype=np.uint64)
            for word in words[start:end]:
                whole = mixed(whole + word)
            yield ~whole
        else:
            yield runs[:0]


def set_digests(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes for each set, which together stand for it."""
    return tuple(
        np.array([f(s) for s in sets], dtype=np.uint64).view(np.int64)
        for f in (np.sum, lambda s: np.sum(mixed(s ^ np.uint64(0x5BD1E995))))
    )


def classes_of(digests: DataFrame, *more: str) -> DataFrame:
    """One row for each distinct set: (set_a, set_b, n_shingles, first_id, id), ``id`` being unique.

    ``first_id`` is the smallest doc_id that has the set.  ``id`` only stays the
    same once the result is written.
    """
    groups = digests.groupBy("set_a", "set_b", "n_shingles", *more).agg(F.min("doc_id").alias("first_id"))
    return groups.withColumn("id", F.monotonically_increasing_id())


def class_sets(docs: DataFrame, classes: DataFrame, shingle: int) -> DataFrame:
    """(id, shingles, spread): the set of each class, and how many of it lie in each of ``RANGES`` ranges of hashes.

    Texts are read in place.  A filter leaves out most that no class asks for, and only sets are shuffled.
    """
    key = F.xxhash64("first_id").alias("hash")
    wanted = filter_of(classes.select(key))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = (b.filter(pa.array(may_hold(wanted, b.column("hash").to_numpy().view(np.uint64)))) for b in batches)
        for part, texts in pieces(asked):
            sets = list(shingle_sets(texts, shingle))
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
            hashes = np.concatenate(sets)
            place = np.repeat(np.arange(len(sets)), np.diff(ends)) * RANGES + (hashes % np.uint64(RANGES)).astype(np.int64)
            spread = np.bincount(place, minlength=len(sets) * RANGES).astype(np.int32)
            lists = (
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes.view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * RANGES), pa.array(spread)),
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("first_id"), *map(pa.array, set_digests(sets)), *lists], ["first_id", "set_a", "set_b", "shingles", "spread"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("first_id"), "text").where("first_id IS NOT NULL")
    sets = texts.select("first_id", "text", key).mapInArrow(rows, "first_id long, set_a long, set_b long, shingles array<long>, spread array<int>")
    # Rows may share a doc_id: the digests tell which of their texts a class stands for.
    own = ["first_id", "set_a", "set_b"]
    found = sets.join(classes.select("id", *own), own)
    # An id has one value of each, and rows lie together by them already.
    return found.dropDuplicates(["id", *own]).select("id", "shingles", "spread")


def with_components(digests: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest doc_id in each document's group.

    ``groups`` has id and component_id for linked classes.  A document whose set has
    no class is a group of its own; a row without a doc_id has no group.
    """
    key = ["set_a", "set_b", "n_shingles"]
    grouped = written(classes.join(groups, "id", "left").withColumn("grp", F.coalesce("component_id", "id")), "class-groups")
    smallest = grouped.groupBy("grp").agg(F.min("first_id").alias("smallest"))
    labelled = digests.join(grouped.join(smallest, "grp").select(*key, "smallest"), key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"))
