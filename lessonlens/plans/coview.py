"""The course co-viewing graph: courses are linked by the viewers they share.

Nodes are the courses with at least one viewer; the weight of a link is the
number of viewers who watched both courses (``viewing.course_coview_pairs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.operators.graph import connected_components, pagerank, undirected
from lessonlens.operators.lineage import cut_lineage
from lessonlens.plans.viewing import pairs_of_courses, user_courses
from lessonlens.sources import tables

MIN_SHARED = 2


def coview_graph(views: DataFrame, chapters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The graph's nodes, every course with a viewer, and its weighted pairs; the views are read once."""
    courses = cut_lineage(user_courses(views, chapters))
    return courses.select(F.col("course_id").alias("node")).distinct(), cut_lineage(pairs_of_courses(courses))


def course_coview_components(views: DataFrame, chapters: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """(course_id, component_id, size): components of courses linked by at least ``min_shared`` viewers.

    component_id is the smallest course_id of the component; a course without
    links is a component of its own.
    """
    nodes, pairs = coview_graph(views, chapters)
    links = pairs.where(F.col("n_users") >= min_shared).select(
        F.col("course_a").alias("src"), F.col("course_b").alias("dst")
    )
    labels = connected_components(nodes, links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("course_id"), F.col("component").alias("component_id"), "size"
    )


def course_pagerank(views: DataFrame, chapters: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """(course_id, rank): PageRank of the co-viewing graph weighted by shared viewers."""
    nodes, pairs = coview_graph(views, chapters)
    links = undirected(pairs, "course_a", "course_b", "n_users")
    ranks = pagerank(nodes, links, tolerance=tolerance)
    return ranks.select(F.col("node").alias("course_id"), "rank")


def course_coview_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_coview_components(tables.chapter_views(spark, tables_dir), tables.chapters(spark, tables_dir))


def course_pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_pagerank(tables.chapter_views(spark, tables_dir), tables.chapters(spark, tables_dir))
