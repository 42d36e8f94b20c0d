"""Queries over the exam export.

The export keeps every field as text, as exported; years and scores are read
as whole numbers with ``functions.numbers`` (trimmed, optional sign, ASCII
digits, 32-bit), never compared as text.  Subjects are compared exactly:
``'modern art'`` and ``'Modern Art '`` are other subjects than ``'Modern Art'``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.numbers import percentage, whole_number, whole_number_sql
from lessonlens.operators.profile import issue_rows
from lessonlens.operators.sketches import approx_quantiles
from lessonlens.operators.topk import first_rows, salted_top_k_per_group
from lessonlens.sources import tables
from lessonlens.sources.text import read_csv_with_header

SUBJECT = "Modern Art"
MIN_YEAR = 2007
EXPORT_COLUMNS = ("result_id", "student_id", "exam_center_id", "subject", "year", "quarter", "score", "grade")


# --------------------------------------------------------------------------- one subject from a year on


def subject_from_year(subject: str, min_year: int) -> Column:
    """The qualifying test as column expressions."""
    return (F.col("subject") == F.lit(subject)) & (whole_number(F.col("year")) >= F.lit(min_year))


def rows_for_subject(exams: DataFrame, subject: str = SUBJECT, min_year: int = MIN_YEAR) -> DataFrame:
    """Every record of ``subject`` with a year of at least ``min_year``, all fields as stored.

    The subject equality reaches the Parquet scan as a pushed filter; the year
    test runs right after it in the same stage.
    """
    return exams.where(subject_from_year(subject, min_year))


def rows_for_subject_sql(exams: DataFrame, subject: str = SUBJECT, min_year: int = MIN_YEAR) -> DataFrame:
    """The same selection as SQL text over a named view, with bound parameters."""
    spark = exams.sparkSession
    view = f"exam_export_{uuid.uuid4().hex}"
    exams.createOrReplaceTempView(view)
    selected = spark.sql(
        f"SELECT * FROM {view} WHERE subject = :subject AND {whole_number_sql('year')} >= :min_year",
        args={"subject": subject, "min_year": min_year},
    )
    # The query is analysed when it is created, so the view name is no longer needed.
    spark.catalog.dropTempView(view)
    return selected


def rows_for_subject_by_function(
    exams: DataFrame, subject: str = SUBJECT, min_year: int = MIN_YEAR
) -> DataFrame:
    """The same selection through a per-record Python predicate (the slow path, for custom tests)."""

    def qualifies(row: Row) -> bool:
        year = (row["year"] or "").strip(" \t\n\x0b\f\r")
        digits = year[1:] if year[:1] in "+-" else year
        if not year or not digits.isascii() or not digits.isdigit():
            return False
        value = int(year)
        return row["subject"] == subject and -(2**31) <= value < 2**31 and value >= min_year

    return filter_by_record(exams, qualifies)


def filter_by_record(df: DataFrame, predicate: Callable[[Row], bool]) -> DataFrame:
    """Filter with an arbitrary Python function of the whole record (Arrow-batched transfer)."""
    test = F.udf(lambda r: bool(predicate(r)), "boolean", useArrow=True)
    return df.where(test(F.struct(*[F.col(c) for c in df.columns])))


def exam_years(exams: DataFrame, subject: str = SUBJECT, min_year: int = MIN_YEAR) -> DataFrame:
    """Distinct year strings, exactly as stored, of ``subject`` from ``min_year`` on.

    Named as a view and selected with a parameterised SQL query; the distinct is a
    partial/final aggregate, so only distinct years per task are shuffled.
    """
    return rows_for_subject_sql(exams, subject, min_year).select("year").distinct()


def exam_scores_for_subject(exams: DataFrame, subject: str = SUBJECT, min_year: int = MIN_YEAR) -> DataFrame:
    """Score and year text of every qualifying record, repeats kept."""
    return rows_for_subject(exams, subject, min_year).select("score", "year")


def exam_years_by_subject(exams: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Distinct (subject, year) pairs, both as stored, whose year reads as at least ``min_year``."""
    return exams.where(whole_number(F.col("year")) >= min_year).select("subject", "year").distinct()


# --------------------------------------------------------------------------- looking at the export


def exam_row_count(exams: DataFrame) -> DataFrame:
    """One row: the number of records, repeats counted; 0 for an empty export."""
    return exams.agg(F.count(F.lit(1)).alias("n"))


def preview_exam_rows(exams: DataFrame, n: int = 20) -> DataFrame:
    """The n records with the smallest result_id (a top-k, not a sort of the export)."""
    return first_rows(exams, (F.col("result_id").asc(),), n)


def first_exam_row(exams: DataFrame) -> DataFrame:
    """result_id, subject and numeric year of the record with the smallest result_id.

    A year that is no whole number fails the job.  The check is applied after
    the top-1, so it looks at that record only; an empty export gives no rows.
    """
    first = first_rows(exams, (F.col("result_id").asc(),), 1)
    year_int = whole_number(F.col("year"))
    checked = F.when(year_int.isNotNull(), year_int).otherwise(
        F.raise_error(F.concat(F.lit("year of the first exam record is not a whole number: "),
                               F.coalesce(F.col("year"), F.lit("null"))))
    )
    return first.select("result_id", "subject", checked.cast("int").alias("year_int"))


# --------------------------------------------------------------------------- statistics


def scored(exams: DataFrame) -> DataFrame:
    """Records whose year and score both count, with year_int and score_int."""
    return exams.select(
        *EXPORT_COLUMNS,
        whole_number(F.col("year")).alias("year_int"),
        percentage(F.col("score")).alias("score_int"),
    ).where(F.col("year_int").isNotNull() & F.col("score_int").isNotNull())


def exam_subject_year_stats(exams: DataFrame) -> DataFrame:
    """Per (subject, year_int) of records whose year and score count: records,
    distinct students, mean, least and greatest score."""
    return (
        scored(exams)
        .groupBy("subject", "year_int")
        .agg(
            F.count(F.lit(1)).alias("n_results"),
            F.count_distinct("student_id").alias("n_students"),
            F.avg("score_int").alias("avg_score"),
            F.min("score_int").alias("min_score"),
            F.max("score_int").alias("max_score"),
        )
    )


def exam_grade_distribution(exams: DataFrame) -> DataFrame:
    """Records per (subject, grade) as stored; a null grade is a group of its own."""
    return exams.groupBy("subject", "grade").agg(F.count(F.lit(1)).alias("n"))


def top_exam_scores(exams: DataFrame, k: int = 3, salt_buckets: int = 16) -> DataFrame:
    """The k best records per (subject, year_int) by score, then result_id.

    Ranking is done in two exact steps (see ``salted_top_k_per_group``) so that a
    subject holding a large share of the export is ranked by many tasks.
    """
    best = salted_top_k_per_group(
        scored(exams),
        group=("subject", "year_int"),
        order=(F.col("score_int").desc(), F.col("result_id").asc()),
        k=k,
        salt=F.col("result_id"),
        buckets=salt_buckets,
    )
    return best.select(
        "subject", "year_int", F.col("rank").cast("int").alias("rank"), "result_id", "student_id", "score_int"
    )


def approx_exam_score_quantiles(exams: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of counted scores per subject (fixed memory per subject)."""
    counted = exams.select("subject", percentage(F.col("score")).alias("score_int")).where(
        F.col("score_int").isNotNull()
    )
    q = approx_quantiles("score_int", (0.5, 0.9), accuracy)
    return counted.groupBy("subject").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "subject", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


PASS_MARK = 50


def exam_center_pass_rates(exams: DataFrame, pass_mark: int = PASS_MARK) -> DataFrame:
    """Per (exam_center_id, year_int): counted scores, scores at or above the pass mark, and their share.

    Only records whose year and score both count take part; a missing centre is a group of its own.
    """
    counted = scored(exams)
    return counted.groupBy("exam_center_id", "year_int").agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.count(F.when(F.col("score_int") >= pass_mark, True)).alias("n_pass"),
    ).withColumn("pass_rate", F.col("n_pass") / F.col("n_scores"))


def duplicate_exam_records(exams: DataFrame) -> DataFrame:
    """Groups of records equal in every field but result_id (null equals null): (first_result_id, n)."""
    fields = [c for c in EXPORT_COLUMNS if c != "result_id"]
    groups = exams.groupBy(*fields).agg(
        F.min("result_id").alias("first_result_id"), F.count(F.lit(1)).alias("n")
    )
    return groups.where(F.col("n") >= 2).select("first_result_id", "n")


def exam_quality_report(exams: DataFrame) -> DataFrame:
    """Defects of the exam export: (issue, n, share of all records).

    * ``year_not_a_number``: the year is no whole number (null, empty, 'n/a', '2009.0');
    * ``score_not_counted``: the score is no whole number from 0 to 100 ('absent', '-1', empty, null);
    * ``grade_missing``: no letter grade;
    * ``subject_spacing``: the subject has surrounding or doubled spaces;
    * ``subject_lower_case``: the subject is written all in lower case;
    * ``duplicate_record``: records beyond the first of a group equal in every field but result_id.
    """
    subject = F.col("subject")
    totals = exams.agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(whole_number(F.col("year")).isNull(), True)).alias("bad_year"),
        F.count(F.when(percentage(F.col("score")).isNull(), True)).alias("bad_score"),
        F.count(F.when(F.col("grade").isNull(), True)).alias("no_grade"),
        F.count(F.when(subject != F.trim(F.regexp_replace(subject, " +", " ")), True)).alias("spacing"),
        F.count(F.when((subject == F.lower(subject)) & (subject != F.upper(subject)), True)).alias("lower"),
    )
    groups = duplicate_exam_records(exams).select(F.sum(F.col("n") - 1)).scalar()
    counts = totals.withColumn("copies", F.coalesce(groups, F.lit(0)))
    issues = [
        ("year_not_a_number", "bad_year"),
        ("score_not_counted", "bad_score"),
        ("grade_missing", "no_grade"),
        ("subject_spacing", "spacing"),
        ("subject_lower_case", "lower"),
        ("duplicate_record", "copies"),
    ]
    return issue_rows(counts, issues)


# --------------------------------------------------------------------------- jobs over a tables folder


def _exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.exam_results(spark, tables_dir)


def exam_years_from_export(
    spark: SparkSession, csv_path: str, subject: str = SUBJECT, min_year: int = MIN_YEAR
) -> DataFrame:
    """``exam_years`` over a CSV export with a header, every field read as text."""
    return exam_years(read_csv_with_header(spark, csv_path), subject, min_year)


def exam_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exam_years(_exams(spark, tables_dir))


def exam_rows_for_subject_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows_for_subject(_exams(spark, tables_dir))


def filter_sql_predicate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The qualifying records selected by SQL text over a named view."""
    return rows_for_subject_sql(_exams(spark, tables_dir))


def filter_column_predicate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The qualifying records selected by column expressions."""
    return rows_for_subject(_exams(spark, tables_dir))


def filter_row_predicate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The qualifying records selected by a per-record Python function."""
    return rows_for_subject_by_function(_exams(spark, tables_dir))


def distinct_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct year text of the export, as stored."""
    return _exams(spark, tables_dir).select("year").distinct()


def exam_scores_for_subject_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exam_scores_for_subject(_exams(spark, tables_dir))


def exam_years_by_subject_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exam_years_by_subject(_exams(spark, tables_dir))


def exam_row_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exam_row_count(_exams(spark, tables_dir))


def preview_exam_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview_exam_rows(_exams(spark, tables_dir))


def first_exam_row_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_exam_row(_exams(spark, tables_dir))


def exam_subject_year_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exam_subject_year_stats(_exams(spark, tables_dir))


def exam_grade_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exam_grade_distribution(_exams(spark, tables_dir))


def top_exam_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_exam_scores(_exams(spark, tables_dir))


def approx_exam_score_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_exam_score_quantiles(_exams(spark, tables_dir))


def exam_center_pass_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exam_center_pass_rates(_exams(spark, tables_dir))


def exam_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exam_quality_report(_exams(spark, tables_dir))


def duplicate_exam_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_exam_records(_exams(spark, tables_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

YEAR_INT_SQL = r"TRY_CAST(NULLIF(regexp_extract(year, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1), '') AS INTEGER)"
SCORE_INT_SQL = (
    r"CASE WHEN TRY_CAST(NULLIF(regexp_extract(score, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1), '') AS INTEGER)"
    r" BETWEEN 0 AND 100 THEN TRY_CAST(NULLIF(regexp_extract(score, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1), '') AS INTEGER) END"
)

EXAM_ROWS_FOR_SUBJECT_SQL = f"SELECT * FROM exam_results WHERE subject = 'Modern Art' AND {YEAR_INT_SQL} >= 2007"

EXAM_YEARS_SQL = f"SELECT DISTINCT year FROM ({EXAM_ROWS_FOR_SUBJECT_SQL})"

DISTINCT_YEARS_SQL = "SELECT DISTINCT year FROM exam_results"

EXAM_SCORES_FOR_SUBJECT_SQL = f"SELECT score, year FROM ({EXAM_ROWS_FOR_SUBJECT_SQL})"

EXAM_YEARS_BY_SUBJECT_SQL = f"SELECT DISTINCT subject, year FROM exam_results WHERE {YEAR_INT_SQL} >= 2007"

EXAM_ROW_COUNT_SQL = "SELECT count(*) AS n FROM exam_results"

PREVIEW_EXAM_ROWS_SQL = "SELECT * FROM exam_results ORDER BY result_id LIMIT 20"

FIRST_EXAM_ROW_SQL = f"SELECT result_id, subject, {YEAR_INT_SQL} AS year_int FROM exam_results ORDER BY result_id LIMIT 1"

_SCORED_SQL = f"""
SELECT *, {YEAR_INT_SQL} AS year_int, {SCORE_INT_SQL} AS score_int FROM exam_results
"""

EXAM_SUBJECT_YEAR_STATS_SQL = f"""
SELECT subject, year_int, count(*) AS n_results, count(DISTINCT student_id) AS n_students,
       avg(score_int) AS avg_score, min(score_int) AS min_score, max(score_int) AS max_score
FROM ({_SCORED_SQL}) WHERE year_int IS NOT NULL AND score_int IS NOT NULL
GROUP BY subject, year_int
"""

EXAM_GRADE_DISTRIBUTION_SQL = "SELECT subject, grade, count(*) AS n FROM exam_results GROUP BY subject, grade"

TOP_EXAM_SCORES_SQL = f"""
SELECT subject, year_int, rank, result_id, student_id, score_int FROM (
  SELECT subject, year_int, result_id, student_id, score_int,
         CAST(row_number() OVER (PARTITION BY subject, year_int ORDER BY score_int DESC, result_id) AS INTEGER) AS rank
  FROM ({_SCORED_SQL}) WHERE year_int IS NOT NULL AND score_int IS NOT NULL)
WHERE rank <= 3
"""

DUPLICATE_EXAM_RECORDS_SQL = """
SELECT min(result_id) AS first_result_id, count(*) AS n FROM exam_results
GROUP BY student_id, exam_center_id, subject, year, quarter, score, grade HAVING count(*) >= 2
"""

EXAM_CENTER_PASS_RATES_SQL = f"""
SELECT exam_center_id, year_int, count(*) AS n_scores, count(*) FILTER (WHERE score_int >= 50) AS n_pass,
       CAST(count(*) FILTER (WHERE score_int >= 50) AS DOUBLE) / count(*) AS pass_rate
FROM ({_SCORED_SQL}) WHERE year_int IS NOT NULL AND score_int IS NOT NULL
GROUP BY 1, 2
"""

EXAM_QUALITY_REPORT_SQL = f"""
WITH t AS (
  SELECT count(*) AS records,
         count(*) FILTER (WHERE {YEAR_INT_SQL} IS NULL) AS bad_year,
         count(*) FILTER (WHERE ({SCORE_INT_SQL}) IS NULL) AS bad_score,
         count(*) FILTER (WHERE grade IS NULL) AS no_grade,
         count(*) FILTER (WHERE subject <> trim(regexp_replace(subject, ' +', ' ', 'g'))) AS spacing,
         count(*) FILTER (WHERE subject = lower(subject) AND subject <> upper(subject)) AS lower_case,
         (SELECT coalesce(sum(n - 1), 0) FROM ({DUPLICATE_EXAM_RECORDS_SQL})) AS copies
  FROM exam_results)
SELECT 'year_not_a_number' AS issue, bad_year AS n, CAST(bad_year AS DOUBLE) / records AS share FROM t
UNION ALL SELECT 'score_not_counted', bad_score, CAST(bad_score AS DOUBLE) / records FROM t
UNION ALL SELECT 'grade_missing', no_grade, CAST(no_grade AS DOUBLE) / records FROM t
UNION ALL SELECT 'subject_spacing', spacing, CAST(spacing AS DOUBLE) / records FROM t
UNION ALL SELECT 'subject_lower_case', lower_case, CAST(lower_case AS DOUBLE) / records FROM t
UNION ALL SELECT 'duplicate_record', copies, CAST(copies AS DOUBLE) / records FROM t
"""
