"""Whether students do better when they sit an exam again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.numbers import percentage, whole_number
from lessonlens.functions.text import fold_ascii_case
from lessonlens.sources import tables


def exam_sittings(exams: DataFrame) -> DataFrame:
    """(student_id, subject, year, quarter, score): records of one sitting count once, with the highest of their scores.

    Subjects are compared without case and extra spaces.
    """
    subject = F.trim(F.regexp_replace(fold_ascii_case(F.col("subject")), " +", " "))
    records = exams.where(F.col("quarter").isin("1", "2", "3", "4")).select(
        "student_id", subject.alias("subject"), whole_number(F.col("year")).alias("year"), "quarter", percentage(F.col("score")).alias("score")
    )
    return records.dropna().groupBy("student_id", "subject", "year", "quarter").agg(F.max("score").alias("score"))


def exam_resit_gains(exams: DataFrame) -> DataFrame:
    """(subject, n_students, n_improved, avg_gain): latest less first score of students with two sittings or more."""
    when = F.struct("year", "quarter")
    students = exam_sittings(exams).groupBy("student_id", "subject").agg(
        F.count(F.lit(1)).alias("n"), (F.max_by("score", when) - F.min_by("score", when)).alias("gain")
    )
    return students.where("n >= 2").groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_students"), F.count_if(F.col("gain") > 0).alias("n_improved"), F.avg("gain").alias("avg_gain")
    )


def exam_resit_gains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exam_resit_gains(tables.exam_results(spark, tables_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

EXAM_RESIT_GAINS_SQL = r"""
WITH r AS (
  SELECT student_id, trim(regexp_replace(lower(subject), ' +', ' ', 'g')) AS subject, quarter,
         try_cast(nullif(regexp_extract(year, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS year,
         try_cast(nullif(regexp_extract(score, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS score FROM exam_results),
s AS (SELECT student_id, subject, year * 10 + CAST(quarter AS INTEGER) AS sat, max(score) AS score FROM r
      WHERE quarter IN ('1', '2', '3', '4') AND year IS NOT NULL AND score BETWEEN 0 AND 100
        AND student_id IS NOT NULL AND subject IS NOT NULL GROUP BY ALL),
g AS (SELECT subject, arg_max(score, sat) - arg_min(score, sat) AS gain FROM s GROUP BY student_id, subject HAVING count(*) > 1)
SELECT subject, count(*) AS n_students, count(*) FILTER (gain > 0) AS n_improved, avg(gain) AS avg_gain FROM g GROUP BY 1
"""
