"""Placing documents on shards by a hash tree of regions, racks and shards.

At each level a document draws one of the branches: branch i gets the score
``-ln(u) / weight``, u being a hash of the document's id and the branch, and the
lowest score wins.  A branch is therefore drawn in proportion to its weight, and
when the weight of one branch grows, documents move into that branch only; the
others keep what they have.  Only the branches of the chosen region and rack are
looked at, so the work grows with the depth of the tree, not with its shards.

Shards are numbered rack by rack and region by region.  A shard added to full
racks and regions opens a region of its own, and takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.llm.storage import written
from lessonlens.sources.tables import table_path

RACK_SHARDS, REGION_RACKS = 5, 4
REGION_SHARDS = RACK_SHARDS * REGION_RACKS
#: Rows of a shard are numbered in so many parts side by side.
SLOT_PARTS = 256


def _drawn(key: Column, level: str, first: Column, branches: int, weight: Callable[[Column], Column]) -> Column:
    """The branch that the key draws among ``branches`` from ``first`` on; those without weight are never drawn."""

    def scored(k: Column) -> Column:
        branch = first + k
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), branch), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.when(weight(branch) > 0, F.struct((-F.log(u) / weight(branch)).alias("score"), branch.alias("branch")))

    return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(branches - 1)), scored))["branch"]


def with_shard(docs: DataFrame, key: str, shards: int, into: str = "shard") -> DataFrame:
    """Add the shard (int, from 0) that each key draws among ``shards`` of equal weight; null is a key like others.

    A column named ``into`` is replaced.  One more shard takes rows only into itself if
    the regions before are full.  In a region that is still filling, the region's
    weight grows with it, so rows that it draws anew spread over all its shards.
    """

    def shards_below(size: int) -> Callable[[Column], Column]:
        return lambda branch: F.least(F.greatest(F.lit(shards) - branch * size, F.lit(0)), F.lit(size))

    id_ = F.coalesce(F.col(key).cast("string"), F.lit(""))
    regions = -(-shards // REGION_SHARDS)
    out = docs.withColumn("__region", _drawn(id_, "region", F.lit(0), regions, shards_below(REGION_SHARDS)))
    out = out.withColumn("__rack", _drawn(id_, "rack", F.col("__region") * REGION_RACKS, REGION_RACKS, shards_below(RACK_SHARDS)))
    drawn = _drawn(id_, "shard", F.col("__rack") * RACK_SHARDS, RACK_SHARDS, shards_below(1)).cast("int")
    # A draw is never null; saying so keeps joins on the shard from testing, and so repeating, the whole tree.
    out = out.withColumn(into, F.coalesce(drawn, F.lit(0)))
    return out.drop("__region", "__rack")


def with_slots(placed: DataFrame, shard: str = "shard", order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Number the rows of each shard without gaps from 0, as ``slot``.

    A shard is numbered in parts: the size of the parts before gives a part's
    first number, so no task sorts a whole shard.  Rows equal in all ``order``
    columns take their numbers in any order.  A column named ``slot`` is replaced.
    """
    parts = placed.withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(SLOT_PARTS)))
    sizes = parts.groupBy(shard, "__part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(shard).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = written(sizes.select(shard, "__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__first")), "shard-parts")
    within = Window.partitionBy(shard, "__part").orderBy(*order)
    numbered = parts.withColumn("__number", F.row_number().over(within))
    return numbered.join(firsts, [shard, "__part"]).withColumn("slot", F.col("__first") + F.col("__number") - 1).drop(
        "__part", "__first", "__number"
    )


def shard_documents_job(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one shard more."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = with_shard(with_shard(docs, "doc_id", shards), "doc_id", shards + 1, "grown_shard")
    return with_slots(placed, order=("doc_id", "text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
