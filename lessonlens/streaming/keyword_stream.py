"""Running counts of non-boring subtitle words while subtitle lines arrive as a stream.

The stream is tokenised like the batch keyword jobs, boring words are removed
with a stream-static anti join against the (broadcast) list, and the counts are
a streaming aggregation whose per-word totals live in the checkpointed state
store.  Each micro-batch's updated totals are committed once to an append-only
table; the newest total of every word is its count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.plans.keywords import KEPT_TOKENS_SQL, remove_boring, subtitle_tokens
from lessonlens.sources import tables
from lessonlens.sources.workspace import fresh_dir
from lessonlens.streaming.common import commit_once, latest_per_key, read_committed, run_available, stream_table

COUNTS = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("n", T.LongType()), T.StructField("batch_id", T.LongType())]
)


def keyword_counts(stream: DataFrame, boring_words: DataFrame) -> DataFrame:
    """Running counts of non-boring words of a stream of subtitle lines."""
    tokens = remove_boring(subtitle_tokens(stream, keep=()), boring_words)
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def keyword_counts_stream(stream: DataFrame, boring_words: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Run the word counts over what has arrived; updated counts go to ``output_dir``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        commit_once(batch, output_dir, batch_id)

    run_available(keyword_counts(stream, boring_words), checkpoint_dir, handle, output_mode="update")


def current_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """(word, n): the newest count of every word."""
    log = read_committed(spark, output_dir, COUNTS)
    if log is None:
        return spark.createDataFrame([], "word string, n long")
    return latest_per_key(log, ("word",))


def keyword_counts_stream_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_dir(spark, "keyword_counts_stream")
    keyword_counts_stream(
        stream_table(spark, tables_dir, "subtitle_lines"),
        tables.boring_words(spark, tables_dir),
        f"{work}/counts",
        f"{work}/checkpoint",
    )
    return current_counts(spark, f"{work}/counts")


KEYWORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({KEPT_TOKENS_SQL}) GROUP BY word"
