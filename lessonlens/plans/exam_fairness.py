"""Whether exams are marked and set evenly: grades that don't fit their score, and how hard subjects are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.numbers import percentage
from lessonlens.operators.lineage import cut_lineage
from lessonlens.plans.resits import exam_sittings
from lessonlens.sources import tables


def exam_grade_mismatches(exams: DataFrame) -> DataFrame:
    """(result_id, score, grade, usual_grade): records whose grade differs from that of most records with their score."""
    graded = exams.select("result_id", percentage(F.col("score")).alias("score"), "grade").dropna(subset=["score", "grade"])
    counts = graded.groupBy("score", "grade").agg(F.count(F.lit(1)).alias("n"))
    # At most 101 scores.
    usual = counts.groupBy("score").agg(F.max_by("grade", "n").alias("usual_grade"), F.max("n").alias("most"), F.sum("n").alias("n"))
    usual = usual.where(F.col("most") * 2 > F.col("n")).select("score", "usual_grade")
    return graded.join(usual, "score").where("grade <> usual_grade").select("result_id", "score", "grade", "usual_grade")


def _linked_groups(linked: np.ndarray) -> np.ndarray:
    """Number each row of a symmetric boolean matrix by the group that it is linked with."""
    group = np.arange(len(linked))
    while True:
        smallest = np.where(linked, group, len(linked)).min(axis=1, initial=len(linked))
        smallest = np.minimum(group, smallest)
        if (smallest == group).all():
            return group
        group = smallest


def exam_subject_difficulty(exams: DataFrame) -> DataFrame:
    """(subject, n_students, avg_score, adjusted_score): the score to expect in each subject if everybody sat it.

    Scores are fitted by least squares as a level of the student plus an offset of
    the subject.  Spark adds up, over all students, what the equations for the
    offsets need; these have one unknown a subject, so only sums for each pair of
    subjects of the exam catalog come to the driver.  Students link the subjects
    that they sat; subjects that aren't linked are only compared within their group.
    """
    spark = exams.sparkSession
    own = exam_sittings(exams).groupBy("student_id", "subject").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    students = own.groupBy("student_id").agg(F.sum("n").alias("all_n"), (F.sum("total") / F.sum("n")).alias("mean"))
    own = cut_lineage(own.join(students, "student_id").withColumn("share", F.col("n") / F.col("all_n")))
    sums = own.groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_students"), F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("share").alias("share"),
        F.sum(F.col("n") * F.col("mean")).alias("expected"), F.sum(F.col("share") * F.col("mean")).alias("levels"),
    ).orderBy("subject").toPandas()
    a, b = own.select("student_id", F.col("subject").alias("a"), "n"), own.select("student_id", F.col("subject").alias("b"), "share")
    pairs = a.join(b, "student_id").groupBy("a", "b").agg(F.sum(F.col("n") * F.col("share")).alias("weight")).toPandas()

    place = {subject: k for k, subject in enumerate(sums.subject)}
    shared = np.zeros((len(place), len(place)))
    shared[pairs.a.map(place).to_numpy(int), pairs.b.map(place).to_numpy(int)] = pairs.weight
    offset = np.linalg.lstsq(np.diag(sums.n.to_numpy(float)) - shared, (sums.total - sums.expected).to_numpy(float))[0] if place else np.zeros(0)
    group = _linked_groups(shared > 0)
    # The mean level of a group's students: their mean scores less their subjects' offsets.
    per_group = [np.bincount(group, column, minlength=len(place)) for column in (sums.levels - sums.share * offset, sums.share)]
    adjusted = offset + (per_group[0][group] / per_group[1][group] if place else 0)
    rows = zip(sums.subject, sums.n_students.tolist(), (sums.total / sums.n).astype(float).tolist(), adjusted.tolist())
    return spark.createDataFrame(list(rows), "subject string, n_students long, avg_score double, adjusted_score double")


def exam_grade_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exam_grade_mismatches(tables.exam_results(spark, tables_dir))


def exam_subject_difficulty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exam_subject_difficulty(tables.exam_results(spark, tables_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

EXAM_GRADE_MISMATCHES_SQL = r"""
WITH r AS (SELECT result_id, grade, try_cast(nullif(regexp_extract(score, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS score FROM exam_results),
g AS (SELECT * FROM r WHERE score BETWEEN 0 AND 100 AND grade IS NOT NULL),
c AS (SELECT score, grade AS usual_grade, count(*) AS n FROM g GROUP BY ALL),
u AS (SELECT score, usual_grade FROM c WHERE 2 * n > (SELECT count(*) FROM g WHERE g.score = c.score))
SELECT result_id, score, grade, usual_grade FROM g JOIN u USING (score) WHERE grade <> usual_grade
"""
