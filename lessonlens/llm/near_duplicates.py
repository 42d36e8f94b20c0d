"""Groups of near-duplicate documents, by MinHash signatures in a multi-index.

Two documents are linked if their sets of ``SHINGLE``-word shingles overlap by at
least ``similarity`` (intersection over union).  Documents linked directly or
through others form a group.

1. Each document gets a signature of 60 MinHash values of 16 bits.
2. Documents with equal sets form one class; only one of a class is searched.
3. The signature is split into ten chunks of six values.  Signatures that differ
   in at most 19 values have, by the pigeonhole principle, a chunk with at most
   one error.  Each chunk is therefore indexed under the six keys that leave one
   value out, so all such pairs meet under a key.  A pair of similarity 0.8 stays
   apart with a probability of 2 in 100,000, a closer pair with less.
4. Links are confirmed on the whole sets.  First each document is compared with
   the centre it meets most often, which settles large groups with one comparison a
   document.  Documents that still meet others outside their group go through the
   exact join on rare shingles (``ngram_join``), which finds every link between two
   groups without comparing all pairs that meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.llm.ngram_join import Overlap, joining_links, verified
from lessonlens.llm.shingles import class_sets, classes_of, set_digests, shingle_sets, with_components
from lessonlens.llm.storage import written
from lessonlens.llm.text_batches import mixed, pieces
from lessonlens.operators.graph import linked_components
from lessonlens.sources.tables import table_path

SHINGLE = 2
SIMILARITY = 0.8
CHUNKS, CHUNK_VALUES = 10, 6
_FACTORS = np.random.default_rng(7).integers(0, 2**63, CHUNKS * CHUNK_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signature(shingles: np.ndarray) -> bytes:
    smallest = np.full(len(_FACTORS), 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        np.minimum(smallest, (shingles[start : start + 2048, None] * _FACTORS).min(axis=0), out=smallest)
    return (mixed(smallest) >> np.uint64(48)).astype("<u2").tobytes()


def sketch(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, signature); the two hashes stand for the whole set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in pieces(batches):
            sets = list(shingle_sets(texts, shingle))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, set_digests(sets)),
                    pa.array([_signature(s) if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
    )


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """The 60 keys of each signature: for every chunk and each of its values, the chunk without that value."""
    places = np.arange(1, signatures.shape[1] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    values = mixed(signatures.astype(np.uint64) + places).reshape(len(signatures), CHUNKS, CHUNK_VALUES)
    without_one = values.sum(axis=2, keepdims=True) - values
    return mixed(without_one + places.reshape(1, CHUNKS, CHUNK_VALUES)).reshape(len(signatures), -1)


def _index(classes: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u2").reshape(batch.num_rows, -1)
            keys = index_keys(signatures)
            ids = np.repeat(batch.column("id").to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_pydict({"key": keys.ravel().view(np.int64), "id": ids})

    return classes.select("id", "signature").mapInArrow(rows, "key long, id long")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """Assign every document to its group: (doc_id, n_shingles, component_id, kept).

    ``component_id`` is the smallest doc_id of the group, ``kept`` marks that
    document.  Null and empty texts have no shingles and are linked with nothing.
    Rows that share a doc_id but not a text are grouped by their own texts.  A row
    without a doc_id is in no group: its component_id is null and it is kept.
    """
    sketches = written(sketch(docs, shingle), "near-duplicate-sketches")
    classes = written(classes_of(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL"), "signature"), "near-duplicate-classes")
    index = _index(classes)
    met = index.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = written(index.join(met, "key"), "near-duplicate-index")
    sets = class_sets(docs, classes.join(members.select("id").distinct(), "id", "left_semi"), shingle)
    sets = written(sets, "near-duplicate-sets")

    # The member whose other keys are the most common is the closest to what a key's members have in common.
    weights = members.groupBy("id").agg(F.sum("n").alias("weight"))
    centres = members.join(weights, "id").groupBy("key").agg(F.max_by("id", F.struct("weight", "id")).alias("centre"))
    near = members.join(centres, "key").where("id <> centre").groupBy("id", "centre").agg(F.count(F.lit(1)).alias("times"))
    near = near.groupBy("id").agg(F.max_by("centre", F.struct("times", "centre")).alias("b")).select(F.col("id").alias("a"), "b")
    links = written(verified(near, sets, Overlap(similarity)), "near-duplicate-links")
    groups = linked_components(links, "a", "b")

    grouped = members.join(groups, "id", "left").select("key", "id", F.coalesce("component_id", "id").alias("grp"))
    open_keys = grouped.groupBy("key").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high").select("key")
    still = written(grouped.join(open_keys, "key").select("id").distinct(), "near-duplicate-open")
    links = joining_links(sets.join(still, "id", "left_semi"), similarity, links)
    labelled = with_components(sketches.drop("signature"), classes, linked_components(links, "a", "b"))
    return labelled.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with only the first document of each group, and one row for each doc_id in it."""
    groups = written(near_duplicate_groups(docs, shingle, similarity), "near-duplicate-groups")
    gone = groups.where("NOT kept").select("doc_id").distinct()
    twice = written(groups.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    single = docs.join(gone.unionByName(twice), "doc_id", "left_anti").select(*docs.columns)
    rows = docs.join(twice, "doc_id", "left_semi").select("doc_id", F.struct(*docs.columns).alias("row"), "text")
    return single.unionByName(rows.groupBy("doc_id").agg(F.min_by("row", F.struct("text", F.to_json("row"))).alias("row")).select("row.*"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, linked from four fifths of shared word pairs on."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")))
