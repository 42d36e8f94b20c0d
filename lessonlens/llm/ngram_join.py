"""Groups of documents whose word n-grams overlap almost wholly: an exact Jaccard join.

Documents are linked if their sets of ``SHINGLE``-word shingles overlap by at
least ``SIMILARITY`` (intersection over union); documents linked directly or
through others form a group.  Links are found by prefix filtering:

1. Linked sets differ in few shingles.  Cut by hash into somewhat more parts than
   that, they have several parts in common.  A document that shares fewer parts with
   others is done, and in most corpora that is nearly every document.
2. Shingles are ordered from rare to frequent.  Of a linked pair, each document
   has a shared shingle among its first ones (its *prefix*, a tenth of the set at
   similarity 0.9).  The remaining documents are joined on these.  The length filter
   compares sets of like size only; the positional filter counts what can still be
   shared from the shared shingle on; the suffix filter bounds the overlap by the
   numbers of shingles in ranges of hashes.
3. What passes is verified once a pair on the whole sets.

A frequent shingle would bring many documents together, most of them copies of
one text.  Those are first compared with the member that has the fewest rare
shingles, which puts most into one group.  Only pairs from different groups are
looked for then.  If such a pair shares a frequent shingle only, it shares no
rare one at all, as these come first.  Documents with many rare shingles of their
own therefore fit only much smaller ones, and the join asks for that size.  No
link that joins two groups is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.llm.shingles import class_sets, classes_of, set_digests, shingle_sets, with_components
from lessonlens.llm.storage import written
from lessonlens.llm.text_batches import mixed, pieces
from lessonlens.operators.graph import linked_components
from lessonlens.sources.tables import table_path

SHINGLE = 3
SIMILARITY = 0.9
#: A shingle is rare if so many documents have it at most.
RARE = 32
#: Sets are cut into as many parts as others of their size class; the largest of a class is this much larger than the smallest.
CLASS_WIDTH = 1.25
#: Steps of size in which the length filter looks up partners, for a factor of e.
SIZE_STEPS = 100


class Overlap:
    """The conditions that a similarity puts on sets of n and m shingles."""

    def __init__(self, similarity: float):
        self.percent = round(100 * similarity)

    def prefix(self, n: Column) -> Column:
        """How many shingles can't all be missing from a linked document."""
        return n - F.ceil(n * self.percent / 100) + 1

    def enough(self, shared: Column, n: Column, m: Column) -> Column:
        return shared * (100 + self.percent) >= (n + m) * self.percent

    def largest(self, shared: Column, n: Column) -> Column:
        """The largest set that a set of n can be linked with if they share no more than ``shared``."""
        return F.least(F.floor(shared * (100 + self.percent) / self.percent) - n, F.floor(n * 100 / self.percent))

    def parts(self, largest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Into how many parts to cut sets of up to ``largest`` shingles, and how many of them linked sets have in common.

        Each shingle that only one of two sets has spoils one part at most.  More than
        one common part is asked for, as small parts may be equal by chance.
        """
        different = 2 * largest * (100 - self.percent) // (100 + self.percent)
        common = different // 8 + 1
        return different + common, common

    def size_classes(self, largest: int) -> np.ndarray:
        """The smallest size of each class, until one is above ``largest`` by two classes.

        No set is linked with one that is more than one class larger.
        """
        starts = [1]
        while len(starts) < 3 or starts[-3] <= largest:
            starts.append(max(starts[-1] + 1, int(starts[-1] * CLASS_WIDTH), (starts[-1] - 1) * 100 // self.percent + 1))
        return np.array(starts)

    def linked(self, x: np.ndarray, y: np.ndarray) -> bool:
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return shared * (100 + self.percent) >= (len(x) + len(y)) * self.percent


def _size_step(n: Column) -> Column:
    return F.floor(F.log(n.cast("double")) * SIZE_STEPS)


def prefixes(sets: DataFrame, overlap: Overlap) -> DataFrame:
    """The shared shingles in each set's prefix: (id, n, shingle, frequency, rest, spread).

    ``rest`` is the number of the set's shingles from this one on, in the order from
    rare to frequent, ``spread`` how many of them all lie in each range of hashes.
    """
    each = sets.select("id", F.explode("shingles").alias("shingle"))
    frequency = each.groupBy("shingle").agg(F.count(F.lit(1)).cast("int").alias("frequency")).where("frequency > 1")
    own = Window.partitionBy("id")
    known = each.join(frequency, "shingle").withColumns({
        "shared": F.count(F.lit(1)).over(own), "place": F.row_number().over(own.orderBy("frequency", "shingle")),
    })
    # Shingles that no other document has come first.
    heads = known.select("id", "shingle", "frequency", (F.col("shared") - F.col("place") + 1).alias("rest"))
    sizes = sets.select("id", F.size("shingles").cast("long").alias("n"), "spread")
    return heads.join(sizes, "id").where(F.col("n") - F.col("rest") < overlap.prefix(F.col("n")))


def _sides(rows: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    return tuple(rows.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in columns)) for side in "ab")


def verified(pairs: DataFrame, sets: DataFrame, overlap: Overlap) -> DataFrame:
    """The pairs (a, b) that are linked, by their whole sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("of_a", "of_b"):
                lists = batch.column(name)
                ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
                values = lists.flatten().to_numpy().view(np.uint64)
                sides.append([values[a:b] for a, b in zip(ends[:-1], ends[1:])])
            keep = [overlap.linked(x, y) for x, y in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a, b = (sets.select(F.col("id").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def joining_links(sets: DataFrame, similarity: float, known: DataFrame | None = None) -> DataFrame:
    """Links (a, b) that make the same groups as all links between the sets.

    ``sets`` has a unique id, ``shingles`` and ``spread``, as ``class_sets`` makes them; ``known`` may hold links that
    were found before.
    """
    overlap = Overlap(similarity)
    heads = written(prefixes(sets, overlap), "ngram-prefixes")
    frequent = heads.where(F.col("frequency") > RARE)

    # A document's rare shingles all come before its first frequent one.
    centres = frequent.withColumn("all_frequent", F.max("rest").over(Window.partitionBy("id"))).groupBy("shingle").agg(
        F.min_by("id", F.struct(F.col("n") - F.col("all_frequent"), "id")).alias("centre")
    )
    near = frequent.join(centres, "shingle").where("id <> centre").groupBy("id", "centre").agg(F.count(F.lit(1)).alias("times"))
    near = near.groupBy("id").agg(F.max_by("centre", F.struct("times", "centre")).alias("b")).select(F.col("id").alias("a"), "b")
    links = verified(near, sets, overlap)
    links = written(links if known is None else links.unionByName(known), "ngram-links")
    groups = linked_components(links, "a", "b")
    heads = heads.join(groups, "id", "left").withColumn("grp", F.coalesce("component_id", "id")).drop("component_id")
    heads = written(heads, "ngram-prefixes")

    both = F.col("n_a"), F.col("n_b")
    in_ranges = F.aggregate(F.zip_with("spread_a", "spread_b", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    possible = (
        (F.col("grp_a") != F.col("grp_b"))
        & overlap.enough(F.least("rest_a", "rest_b"), *both)
        & overlap.enough(in_ranges, *both)
    )
    columns = ("id", "n", "rest", "spread", "grp")
    a, b = _sides(heads.where(F.col("frequency") <= RARE), *columns)
    by_rare = a.join(b, "shingle").where((F.col("id_a") < F.col("id_b")) & possible)

    frequent = heads.where(F.col("frequency") > RARE)
    sizes = frequent.groupBy("shingle", "grp").agg(F.count(F.lit(1)).alias("members"))
    largest = sizes.groupBy("shingle").agg(F.max_by("grp", F.struct("members", "grp")).alias("largest"))
    a, b = _sides(frequent, *columns)
    outside = a.join(largest, "shingle").where("grp_a <> largest").drop("largest")
    low, high = F.ceil(F.col("n_a") * overlap.percent / 100), overlap.largest(F.col("rest_a"), F.col("n_a"))
    outside = outside.where(low <= high).withColumn("step", F.explode(F.sequence(_size_step(low), _size_step(high))))
    by_frequent = outside.join(b.withColumn("step", _size_step(F.col("n_b"))), ["shingle", "step"]).where(possible)

    pairs = by_rare.select("id_a", "id_b").unionByName(by_frequent.select("id_a", "id_b"))
    pairs = written(pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct(), "ngram-pairs")
    return links.unionByName(verified(pairs, sets, overlap))


def common_parts(sets: list[np.ndarray], overlap: Overlap) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all sets' parts, how many each set has, and how many it has in common with any that it is linked with.

    A set is cut as its size class is, and also as the next larger class if it can
    be linked with sets of that one.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = overlap.size_classes(int(sizes.max(initial=0)))
    own = np.searchsorted(starts, sizes, side="right") - 1
    larger = np.flatnonzero((sizes > 0) & (sizes * 100 // overlap.percent >= starts[own + 1]))
    cut = np.concatenate((np.flatnonzero(sizes), larger))
    size_class = np.concatenate((own[sizes > 0], own[larger] + 1))
    order = np.argsort(cut, kind="stable")
    cut, size_class = cut[order], size_class[order]

    n_parts, _ = overlap.parts(starts[size_class + 1] - 1)
    first = np.concatenate(([0], np.cumsum(n_parts)))
    hashes = np.concatenate([sets[k] for k in cut] or [np.zeros(0, np.uint64)])
    # Hashes are sorted within a set, so each part is a run of them.
    within = (hashes >> np.uint64(32)) * np.repeat(n_parts, sizes[cut]).astype(np.uint64) >> np.uint64(32)
    bounds = np.searchsorted(within.astype(np.int64) + np.repeat(first[:-1], sizes[cut]), np.arange(first[-1] + 1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes), dtype=np.uint64)))[bounds]
    place = np.arange(first[-1]) - np.repeat(first[:-1], n_parts) + (np.repeat(size_class, n_parts) << 40)
    of_set = np.bincount(cut, weights=n_parts, minlength=len(sets)).astype(np.int64)
    return mixed(sums[1:] - sums[:-1] + mixed(place.astype(np.uint64) + np.uint64(1))), of_set, overlap.parts(starts[own + 1] - 1)[1]


def _digests(docs: DataFrame, shingle: int, overlap: Overlap) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, common, parts): what stands for a document's set, and its ``common_parts``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in pieces(batches):
            sets = list(shingle_sets(texts, shingle))
            hashes, n_parts, common = common_parts(sets, overlap)
            ends = np.concatenate(([0], np.cumsum(n_parts))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, set_digests(sets)), pa.array(common), lists],
                ["doc_id", "n_shingles", "set_a", "set_b", "common", "parts"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_a long, set_b long, common long, parts array<long>"
    )


def similar_groups(docs: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """The group of every document: (doc_id, n_shingles, component_id), the smallest doc_id in the group.

    Null and empty texts have no shingles and are linked with nothing.  Rows that
    share a doc_id but not a text are grouped by their own texts.  A row without a
    doc_id counts for nothing: its component_id is null.
    """
    digests = written(_digests(docs, shingle, Overlap(similarity)), "ngram-digests")
    in_play = digests.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Copies have the same set, so they don't keep each other in play.
    alone = (
        in_play.select("set_a", F.explode("parts").alias("part"))
        .groupBy("part").agg(F.min("set_a").alias("set_a"), F.max("set_a").alias("other")).where("set_a = other")
        .groupBy("set_a").agg(F.count(F.lit(1)).alias("alone"))
    )
    distinct = in_play.groupBy("set_a", "set_b", "n_shingles", "common", F.size("parts").alias("n_parts")).agg(
        F.min("doc_id").alias("doc_id"), (F.count(F.lit(1)) > 1).alias("copied")
    )
    in_common = F.col("n_parts") - F.coalesce("alone", F.lit(0))
    distinct = distinct.join(alone, "set_a", "left").withColumn("compared", in_common >= F.col("common"))
    classes = written(classes_of(distinct.where("copied OR compared"), "compared"), "ngram-classes")
    sets = written(class_sets(docs, classes.where("compared"), shingle), "ngram-sets")
    groups = linked_components(joining_links(sets, similarity), "a", "b")
    return with_components(digests.drop("common", "parts"), classes, groups)


def similar_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document, linked from nine tenths of shared three-word shingles on."""
    return similar_groups(spark.read.parquet(table_path(tables_dir, "documents")))
