"""Stream sources, once-per-batch sinks and the run loop shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.sources.tables import SCHEMAS, read_or_none


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (oldest files first)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One of the platform's tables, read as a stream of its files."""
    return stream_files(spark, tables_dir, SCHEMAS[name], f"{name}.parquet", max_files_per_trigger)


COMMITS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])


def commit_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Add ``df`` to the table at ``path`` as batch ``batch_id``, unless that batch is already committed.

    The rows are written first, under the id of this attempt; one row in the list
    of commits then makes them count.  If a run stops in between, whatever part of
    the rows it left is never read, and the replayed batch is written whole.  A
    batch that was committed before is still computed, as that is what brings the
    query's own state up to date, but its rows never count.
    """
    spark = df.sparkSession
    attempt = uuid.uuid4().hex
    df.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{path}/rows/batch_id={batch_id}")
    commits = read_or_none(spark, f"{path}/commits", COMMITS)
    if commits is None or commits.where(F.col("batch_id") == batch_id).isEmpty():
        spark.createDataFrame([(batch_id, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def read_committed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The rows of all committed batches with their ``batch_id``, or None before the first commit."""
    commits = read_or_none(spark, f"{path}/commits", COMMITS)
    if commits is None:
        return None
    rows = spark.read.schema(T.StructType([*schema.fields, COMMITS["attempt"]])).parquet(f"{path}/rows")
    return rows.join(commits, ["batch_id", "attempt"], "left_semi").select(*schema.names)


def newest_batch(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """The rows of the newest committed batch (older than ``before``, if given); older batches aren't read."""
    commits = read_or_none(spark, f"{path}/commits", COMMITS)
    if commits is None:
        return None
    newest = commits.where(F.col("batch_id") < before if before is not None else F.lit(True)).agg(F.max("batch_id")).first()[0]
    return None if newest is None else read_committed(spark, path, schema).where(F.col("batch_id") == newest)


def latest_per_key(log: DataFrame, keys: tuple[str, ...], order: str = "batch_id") -> DataFrame:
    """The newest row of every key of an append-only log."""
    newest = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return log.withColumn("newest", F.row_number().over(newest)).where("newest = 1").drop("newest", order)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(
    stream: DataFrame,
    checkpoint_dir: str,
    handle_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    sink_path: str | None = None,
) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint_dir``.

    With ``handle_batch`` the stream goes to a ``foreachBatch`` sink; otherwise
    it is appended to the Parquet folder ``sink_path`` by the exactly-once file sink.
    State is kept in RocksDB, on the executors' disks rather than in their heaps.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).outputMode(output_mode)
    if handle_batch is not None:
        writer = writer.foreachBatch(handle_batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    conf, key = stream.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(key, None)
    conf.set(key, ROCKSDB)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        conf.unset(key) if before is None else conf.set(key, before)
    query.awaitTermination()
