"""Loading raw exports into clean tables, with quarantines for records that cannot be used.

Both loaders are idempotent without deleting anything: a run appends only the
records the target table does not hold yet (an anti join against the table),
so a rerun, or a restart after a failed run, adds no record twice.  Spark's
file commit protocol makes each append all-or-nothing.

The views table is partitioned by the UTC day of ``viewed_at``.  A load first
finds the days it holds (at most ``partition_values``' limit, else the whole
table is checked), so the anti join reads just those folders of the table; a
daily load of new views touches a handful of day folders, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.functions.calendar import utc_date
from lessonlens.functions.numbers import whole_number
from lessonlens.sources import tables
from lessonlens.sources.workspace import fresh_dir

VIEW_COLUMNS = ("user_id", "chapter_id", "viewed_at")


def partition_values(df: DataFrame, column: str, limit: int = 10_000) -> list | None:
    """The distinct values of ``column`` in ``df``, or None when there are more than ``limit``."""
    rows = df.select(column).distinct().limit(limit + 1).collect()
    return None if len(rows) > limit else [r[0] for r in rows]


def in_partitions(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows of ``df`` whose partition column is one of ``values`` (a static partition filter)."""
    cond = F.col(column).isin([v for v in values if v is not None])
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return df.where(cond)


def append_new(
    incoming: DataFrame,
    path: str,
    schema: T.StructType,
    keys: tuple[str, ...],
    partition_by: tuple[str, ...] = (),
    only_partitions: list | None = None,
) -> None:
    """Append the rows of ``incoming`` whose key (nulls equal) is not yet in the table at ``path``.

    ``only_partitions`` lists the values of the first partition column that
    ``incoming`` can hold; the existing table is then read only there.
    """
    existing = tables.read_or_none(incoming.sparkSession, path, schema)
    if existing is not None:
        if only_partitions is not None:
            existing = in_partitions(existing, partition_by[0], only_partitions)
        cond = [incoming[k].eqNullSafe(existing[k]) for k in keys]
        incoming = incoming.join(existing.select(*keys), cond, "left_anti")
    if partition_by:
        # Rebalance on the partition columns: adaptive execution merges small
        # pieces and splits large ones, so each folder gets a few right-sized files.
        incoming = incoming.hint("rebalance", *partition_by)
    writer = incoming.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


VIEWS_TABLE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("chapter_id", T.LongType()),
        T.StructField("viewed_at", T.TimestampType()),
        T.StructField("view_day", T.DateType()),
    ]
)


def ingest_chapter_views(raw: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Append distinct view records to the views table; records without a chapter go to the quarantine.

    Re-watches (another time) stay; records of chapters unknown to the catalog stay.
    """
    dated = raw.select(*VIEW_COLUMNS).withColumn("view_day", utc_date(F.col("viewed_at")))
    valid = dated.where(F.col("chapter_id").isNotNull()).distinct()
    rejected = dated.where(F.col("chapter_id").isNull()).distinct()
    keys = ("view_day", *VIEW_COLUMNS)
    # The days present in the load (one column, a partial aggregate) limit the check
    # against the existing table to those day folders.
    days = partition_values(dated.where(F.col("chapter_id").isNotNull()), "view_day")
    append_new(valid, table_dir, VIEWS_TABLE, keys, partition_by=("view_day",), only_partitions=days)
    append_new(rejected, quarantine_dir, VIEWS_TABLE, keys)


def read_views_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean views table: (user_id, chapter_id, viewed_at)."""
    return spark.read.schema(VIEWS_TABLE).parquet(table_dir).select(*VIEW_COLUMNS)


EXAM_COLUMNS = ("result_id", "student_id", "exam_center_id", "subject", "year_int", "quarter", "score", "grade")

# Stored with the partition column last, as Spark lays out a partitioned table.
EXAMS_TABLE = T.StructType(
    [
        T.StructField("result_id", T.LongType()),
        T.StructField("student_id", T.StringType()),
        T.StructField("exam_center_id", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("grade", T.StringType()),
        T.StructField("year_int", T.IntegerType()),
    ]
)

EXAM_QUARANTINE = T.StructType([T.StructField("result_id", T.LongType()), T.StructField("year", T.StringType())])


def ingest_exam_results(export: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Append records whose year is a whole number, with ``year_int`` in place of the year text;
    the others go to the quarantine as (result_id, year).  Records repeated under another
    result_id stay."""
    parsed = export.withColumn("year_int", whole_number(F.col("year")))
    valid = parsed.where(F.col("year_int").isNotNull()).select(*EXAMS_TABLE.fieldNames())
    rejected = parsed.where(F.col("year_int").isNull()).select("result_id", "year")
    # The table is partitioned by year; a record keeps its year from one export to the
    # next, so the check against existing records reads only the years in this load.
    years = partition_values(valid, "year_int")
    append_new(valid, table_dir, EXAMS_TABLE, ("year_int", "result_id"), ("year_int",), years)
    append_new(rejected, quarantine_dir, EXAM_QUARANTINE, ("result_id",))


# --------------------------------------------------------------------------- jobs over a tables folder


def ingest_chapter_views_job(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Load the view records into a clean views table (a fresh one unless named); returns the table."""
    table_dir = table_dir or fresh_dir(spark, "views_table")
    quarantine_dir = quarantine_dir or fresh_dir(spark, "views_quarantine")
    ingest_chapter_views(tables.chapter_views(spark, tables_dir), table_dir, quarantine_dir)
    return read_views_table(spark, table_dir)


def ingest_exam_results_job(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Load the exam export into a clean results table (a fresh one unless named); returns the table."""
    table_dir = table_dir or fresh_dir(spark, "exam_table")
    quarantine_dir = quarantine_dir or fresh_dir(spark, "exam_quarantine")
    ingest_exam_results(tables.exam_results(spark, tables_dir), table_dir, quarantine_dir)
    return read_exams_table(spark, table_dir)


def read_exams_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean exam table, columns in export order with year_int in place of year."""
    return spark.read.schema(EXAMS_TABLE).parquet(table_dir).select(*EXAM_COLUMNS)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

INGEST_CHAPTER_VIEWS_SQL = (
    "SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views WHERE chapter_id IS NOT NULL"
)

INGEST_EXAM_RESULTS_SQL = r"""
SELECT result_id, student_id, exam_center_id, subject,
       TRY_CAST(NULLIF(regexp_extract(year, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1), '') AS INTEGER) AS year_int,
       quarter, score, grade
FROM exam_results
WHERE TRY_CAST(NULLIF(regexp_extract(year, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1), '') AS INTEGER) IS NOT NULL
"""
