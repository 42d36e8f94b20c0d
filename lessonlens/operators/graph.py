"""Iterative graph algorithms on DataFrames: connected components and PageRank.

Both run as a loop of joins and aggregates; the driver only reads one number
per round (a checksum of the links, how far the ranks moved).  Each round's
result is written by a reliable checkpoint into the session's shared
checkpoint folder: the plan of the next round starts from those files, so plans
do not grow with the number of rounds and a lost executor recomputes at most
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.operators.lineage import cut_lineage


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str | None = None) -> DataFrame:
    """Both directions of every edge: (src, dst[, weight])."""
    cols = [F.col(src).alias("src"), F.col(dst).alias("dst")]
    back = [F.col(dst).alias("src"), F.col(src).alias("dst")]
    if weight:
        cols.append(F.col(weight).alias("weight"))
        back.append(F.col(weight).alias("weight"))
    return edges.select(*cols).unionByName(edges.select(*back))


def _contract(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them.

    Links run from the larger to the smaller id.  With ``both_ways`` a node hands
    over its larger neighbours only, else its smaller ones and itself.
    """
    near = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if both_ways else links
    near = near.select(F.col("high").alias("node"), F.col("low").alias("near"))
    centre = near.groupBy("node").agg(F.min("near").alias("centre")).select("node", F.least("node", "centre").alias("centre"))
    moved = near.join(centre, "node")
    if both_ways:
        out = moved.where("near > node").select(F.col("near").alias("high"), F.col("centre").alias("low"))
    else:
        out = moved.select(F.col("near").alias("high"), F.col("centre").alias("low")).unionByName(
            centre.select(F.col("node").alias("high"), F.col("centre").alias("low"))
        )
    return out.where("high > low").distinct()


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Give every linked id the smallest id it can reach: (id, component_id).

    Ids without a link to another id have no row.  Stars of neighbours are contracted
    by turns, so the number of passes grows with the logarithm of the longest chain
    of links, not with its length.
    """
    ends = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).where("high > low")
    stars = cut_lineage(ends.distinct())
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        stars = cut_lineage(_contract(_contract(stars, True), False))
    centres = stars.select(F.col("low").alias("id")).distinct()
    return stars.select(F.col("high").alias("id"), F.col("low").alias("component_id")).unionByName(
        centres.select("id", F.col("id").alias("component_id"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component: (node, component).

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` (either direction).
    """
    found = linked_components(edges, "src", "dst").withColumnRenamed("id", "node")
    return nodes.join(found, "node", "left").select("node", F.coalesce("component_id", "node").alias("component"))


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 500,
) -> DataFrame:
    """PageRank over a weighted graph: (node, rank), ranks positive and summing to 1.

    ``edges`` holds directed weighted links (src, dst, weight); a node's rank is
    passed to its out-neighbours in proportion to the weights.  The rank of
    nodes without out-links is spread evenly over all nodes.  Iterates until the
    summed absolute change of the ranks is below ``tolerance``.
    """
    nodes = cut_lineage(nodes.select("node"))
    edges = cut_lineage(edges.select("src", "dst", "weight"))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank")).limit(0)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    shares = edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_weight")).alias("share")
    )
    # Start from the weighted degrees: on a symmetric graph they are close to the fixed
    # point, so far fewer rounds are needed than from a uniform start.  The start sums to 1.
    total_weight = out_weight.select(F.sum("out_weight")).scalar()
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out"), "out_weight")
    start = F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce(F.col("out_weight") / total_weight, F.lit(0.0))
    ranks = nodes.join(has_out, "node", "left").select(
        "node",
        F.when(total_weight.isNull(), F.lit(1.0 / n)).otherwise(start).alias("rank"),
        F.coalesce(F.col("has_out"), F.lit(False)).alias("has_out"),
    )
    shares = cut_lineage(shares)
    ranks = cut_lineage(ranks)
    for _ in range(max_rounds):
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        received = shares.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("share")).alias("received")
        )
        new_rank = F.lit((1.0 - damping) / n) + F.lit(damping) * (
            F.coalesce(F.col("received"), F.lit(0.0)) + dangling / F.lit(n)
        )
        updated = ranks.join(received.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", new_rank.alias("rank"), "has_out", F.abs(new_rank - F.col("rank")).alias("delta")
        )
        updated = cut_lineage(updated)
        moved = updated.agg(F.sum("delta")).first()[0]
        ranks = updated.select("node", "rank", "has_out")
        if moved < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
