"""Mixing sources to target weights by repeating or thinning out their documents.

Targets are found by capped water-filling: every source gets its weight's share
of the words wanted; sources above their cap (a number of epochs) are held at it,
and the excess goes to the others by weight, until none is above its cap.  A
source then takes its documents once for each whole epoch and a seeded part of
them once more for the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.llm.storage import written
from lessonlens.sources.tables import table_path

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 17
#: The random order of a source's documents is cut into so many parts, summed before any are sorted.
PARTS = 1024


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    blank = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    return F.coalesce(F.size(F.array_remove(F.split(blank, " "), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float) -> DataFrame:
    """(source, source_size, target) for sources with their ``source_size`` in words.

    The sources take the weights in turn, by code point, null last.  If even the
    caps of all sources hold less than is wanted, every source is at its cap.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights)).cast("int") + 1)
    state = written(sizes.withColumns({"weight": weight, "cap": F.col("source_size") * F.lit(float(max_epochs))}), "source-weights")
    wanted = (state.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level = 0.0  # words for each unit of weight
    while True:
        capped = F.col("weight") * F.lit(level) >= F.col("cap")
        held, open_weight = state.agg(
            F.sum(F.when(capped, F.col("cap")).otherwise(0.0)), F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))
        ).first()
        new_level = (wanted - held) / open_weight if open_weight else level
        if new_level <= level * (1 + 1e-12):
            break
        level = new_level
    return state.select("source", "source_size", F.least("cap", F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
    max_epochs: float = MAX_EPOCHS, seed: int = SEED,
) -> DataFrame:
    """Add to each document its size in words, its source's size and target, and how often the mix takes it.

    ``repeats`` is the source's whole epochs, plus one for the documents that a
    seeded order puts first, as long as they fit into what the target still
    lacks; of the documents after those, the one that comes closest to closing
    the gap is taken too, the first in that order if several do.  Reruns agree: of rows
    equal in doc_id and text as many are taken, whichever they are.  Null texts have size 0.
    """
    own = docs.drop("size", "source_size", "target", "repeats")
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    slim = written(own.select("source", word_count("text").alias("size"), order.alias("place")), "mix-sizes")
    slim = slim.withColumn("part", _part("place"))
    parts = written(slim.groupBy("source", "part").agg(F.sum("size").alias("size")), "mix-parts")
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole).withColumn("lacks", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = written(targets.withColumnRenamed("source", "of"), "mix-targets")
    same = F.col("source").eqNullSafe(F.col("of"))

    # The part of the order in which a source's gap closes, and the gap that is left where that part begins.
    running = Window.partitionBy("source").orderBy("part")
    closing = parts.withColumn("through", F.sum("size").over(running)).join(targets, same).where("through > lacks")
    left = (F.col("lacks") - F.col("through") + F.col("size")).alias("gap")
    last = closing.groupBy("of").agg(F.min(F.struct(F.col("part").alias("last_part"), left)).alias("last")).select("of", "last.*")
    last = written(last, "mix-last-parts")
    inside = slim.join(last, same & (F.col("part") == F.col("last_part")))
    through = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    fits = inside.withColumn("through", through).where("through <= gap")
    fits = fits.groupBy("of").agg(F.max("place").alias("upto"), F.max("through").alias("filled"))
    cuts = last.join(fits.withColumnRenamed("of", "fits"), F.col("of").eqNullSafe(F.col("fits")), "left").drop("fits")
    cuts = cuts.withColumn("gap", F.col("gap") - F.coalesce("filled", F.lit(0)))

    # Of equal rows that don't all fit, as many as do.
    next_rows = inside.select("source", "place", "size").join(cuts, same).where(~_comes_first("place") & (F.col("size") > 0))
    next_rows = next_rows.groupBy("of", "place").agg(F.min(F.struct("size", "gap")).alias("row"))
    edge = next_rows.groupBy("of").agg(F.min_by(F.struct("place", F.floor(F.col("row.gap") / F.col("row.size")).alias("rows"), "row.size"), "place").alias("edge"))
    cuts = cuts.join(edge.withColumnRenamed("of", "edges"), F.col("of").eqNullSafe(F.col("edges")), "left").drop("edges")
    taken = F.coalesce(F.col("edge.rows") * F.col("edge.size"), F.lit(0))
    cuts = written(cuts.withColumn("gap", F.col("gap") - taken), "mix-cuts")

    miss = F.abs(F.col("gap") - F.col("size"))
    others = slim.join(cuts, same).where(~_comes_first("place")).where((F.col("size") > 0) & (miss < F.col("gap")))
    closest = others.groupBy("of").agg(F.min_by("place", F.struct(miss, "place")).alias("closest")).withColumnRenamed("of", "closes")
    plan = targets.join(cuts.withColumnRenamed("of", "cut"), F.col("of").eqNullSafe(F.col("cut")), "left")
    plan = plan.join(closest, F.col("of").eqNullSafe(F.col("closes")), "left")
    plan = written(plan.select(F.struct("*").alias("__plan")), "mix-plan")

    rows = own.withColumn("__place", order).join(plan, F.col("source").eqNullSafe(F.col("__plan.of")))
    at_edge, at_closest = (F.coalesce(F.col("__place") == F.col(f"__plan.{place}"), F.lit(False)) for place in ("edge.place", "closest"))
    wanted = F.when(at_edge, F.col("__plan.edge.rows")).otherwise(0) + at_closest.cast("long")
    numbered = rows.where(at_edge | at_closest).withColumn("__number", F.row_number().over(Window.partitionBy("source", "__place").orderBy("__place")))
    first = F.coalesce(_comes_first("__place", "__plan."), F.lit(False))
    taken_again = rows.where(~(at_edge | at_closest)).withColumn("__again", first).unionByName(
        numbered.withColumn("__again", F.col("__number") <= wanted).drop("__number")
    )
    return taken_again.select(
        *own.columns, word_count("text").alias("size"), "__plan.source_size", "__plan.target",
        (F.col("__plan.whole") + F.col("__again").cast("long")).alias("repeats"),
    )


def _part(place: str) -> Column:
    return F.shiftrightunsigned(place, 64 - (PARTS - 1).bit_length())


def _comes_first(place: str, plan: str = "") -> Column:
    """Whether a document lies in the stretch of the order that is taken once more."""
    last, upto = F.col(f"{plan}last_part"), F.col(f"{plan}upto")
    return (_part(place) < last) | ((_part(place) == last) & F.coalesce(F.col(place) <= upto, F.lit(False)))


def repeated(mixed: DataFrame) -> DataFrame:
    """Each document as many times as the mix takes it."""
    return mixed.where("repeats > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("repeats")))).drop("__copy")


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus, at most two epochs of any source, takes of each document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
