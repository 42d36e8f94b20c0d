"""Text, CSV and table input/output.

Readers:

* ``read_text_lines``: one row per line, blank lines included (``value``).
* ``read_csv_with_header``: a CSV export with column names from its header and
  every field kept as text (no type inference).
* ``read_positional``: headerless comma-separated lines split by position with
  no quoting, surplus fields ignored and whitespace kept; a short line or a bad
  id in a used column fails the job.  A glob path reads many shards as one table.
* ``read_positional_or_set_aside``: the same, with unreadable lines written elsewhere.
* ``read_word_set``: one word per line as a set, neither trimmed nor case-folded.

Writers write text lines or Parquet tables to a folder the caller names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRAILING_COMMAS = r",+\z"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


#: A null is an empty field without quotes, so that an empty text ("") stays one; no field holds this mark.
CSV_NULL = "\\N"


def read_csv_with_header(spark: SparkSession, path: str, breaks_in_fields: bool = False) -> DataFrame:
    """CSV with names from the header; every column is a nullable string.

    With ``breaks_in_fields``, quoted fields may hold line breaks and doubled
    quotes, and every field reads back as ``write_csv_with_header`` was given it.
    Spark then reads each file in one task, so exports should have many files.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    if breaks_in_fields:
        reader = reader.options(multiLine=True, escape='"', nullValue=CSV_NULL)
    return reader.csv(path)


def write_csv_with_header(df: DataFrame, path: str) -> None:
    """Write an export that ``read_csv_with_header`` reads back unchanged with ``breaks_in_fields``."""
    df.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def _field_or_fail(parts: Column, i: int, name: str) -> Column:
    return F.when(F.size(parts) > i, parts.getItem(i)).otherwise(
        F.raise_error(F.concat(F.lit(f"line has no field {i} ({name})")))
    )


def read_positional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Split comma-separated lines by position into ``schema``'s fields.

    Trailing empty fields are dropped before splitting (so ``'4,'`` has one
    field and fails), fields are not trimmed, and integer fields are cast
    strictly, so a bad id fails the job rather than turning into null.
    """
    lines = spark.read.text(path)
    parts = F.split(F.regexp_replace(F.col("value"), TRAILING_COMMAS, ""), ",")
    cols = []
    for i, field in enumerate(schema.fields):
        raw = _field_or_fail(parts, i, field.name)
        if isinstance(field.dataType, T.StringType):
            cols.append(raw.alias(field.name))
        else:
            cols.append(
                F.when(raw.try_cast(field.dataType).isNotNull(), raw.try_cast(field.dataType))
                .otherwise(F.raise_error(F.concat(F.lit(f"bad {field.name}: "), raw)))
                .alias(field.name)
            )
    return lines.select(*cols)


def read_positional_or_set_aside(spark: SparkSession, path: str, schema: T.StructType, unreadable_dir: str) -> DataFrame:
    """``read_positional`` for lines of an id and a second field that sets aside what it can't read.

    A line whose second field is empty or missing, or that has an id that is no
    whole number, is written to ``unreadable_dir`` instead of failing the job.
    """
    parts = F.split("value", ",")
    lines = spark.read.text(path).select("value", *(F.get(parts, F.lit(i)).alias(f.name) for i, f in enumerate(schema.fields)))
    fields = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    readable = F.coalesce(F.col(schema.fields[1].name) != "", F.lit(False))
    for name, field in zip(schema.names, fields):
        readable = readable & field.isNotNull()
    write_lines(lines.where(~readable).select("value"), unreadable_dir)
    return lines.where(readable).select(*fields)


def read_word_set(spark: SparkSession, path: str) -> DataFrame:
    """One word per line as a distinct set: (word)."""
    return spark.read.text(path).select(F.col("value").alias("word")).distinct()


def format_lines(df: DataFrame, template: str, *cols: str) -> DataFrame:
    """Each row as one text line (``value``) from a printf-style template, e.g.
    ``format_lines(counts, "(%d,%s)", "n", "word")`` or ``"key %s has %d elements"``."""
    return df.select(F.format_string(template, *[F.col(c) for c in cols]).alias("value"))


def write_lines(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a one-column string DataFrame as text lines; every task writes its own part.

    ``single_file`` is for bounded reports (one line per course, say).
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table_dir(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
