"""Fixed schemas and loaders for the platform's Parquet tables.

Every loader reads ``<tables_dir>/<name>.parquet`` with an explicit schema, so
a job never depends on schema inference and Spark can prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHAPTER_VIEWS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("chapter_id", T.LongType()),
        T.StructField("viewed_at", T.TimestampType()),
    ]
)

CHAPTERS = T.StructType(
    [
        T.StructField("chapter_id", T.LongType()),
        T.StructField("course_id", T.LongType()),
    ]
)

CHAPTER_POSITIONS = T.StructType(
    [
        T.StructField("course_id", T.LongType()),
        T.StructField("chapter_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
)

COURSE_TITLES = T.StructType(
    [
        T.StructField("course_id", T.LongType()),
        T.StructField("title", T.StringType()),
    ]
)

BORING_WORDS = T.StructType([T.StructField("word", T.StringType())])

EXAM_RESULTS = T.StructType(
    [
        T.StructField("result_id", T.LongType()),
        T.StructField("student_id", T.StringType()),
        T.StructField("exam_center_id", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("grade", T.StringType()),
    ]
)

SUBTITLE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("course_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

SCHEMAS = {
    "chapter_views": CHAPTER_VIEWS,
    "chapters": CHAPTERS,
    "chapter_positions": CHAPTER_POSITIONS,
    "course_titles": COURSE_TITLES,
    "boring_words": BORING_WORDS,
    "exam_results": EXAM_RESULTS,
    "subtitle_lines": SUBTITLE_LINES,
    "log_lines": LOG_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the platform's tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path`` with ``schema``, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def chapter_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chapter_views")


def chapters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chapters")


def chapter_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chapter_positions")


def course_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "course_titles")


def boring_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "boring_words")


def exam_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exam_results")


def subtitle_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subtitle_lines")


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def register_views(spark: SparkSession, tables_dir: str, names=tuple(SCHEMAS)) -> list[str]:
    """Name the platform's tables as temporary views, for analysts who query them in SQL.

    Each view reads its table with the fixed schema; returns the view names.
    """
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return list(names)
