"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and returns a DataFrame
with the columns of the documents table; the last returns the places of the
documents' token pieces in the training sequences.  Columns beyond those of the
documents table travel along, whatever their names.  An empty table stays empty.
Null and empty texts are documents too: each stage treats them as its operator does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.llm.near_duplicates import one_of_each_group
from lessonlens.llm.packing import pack_documents
from lessonlens.llm.quality_model import only_good, train_on_labels
from lessonlens.llm.repeated_passages import without_repeated
from lessonlens.llm.source_mix import mix_sources, repeated
from lessonlens.llm.storage import written
from lessonlens.sources.tables import table_path

#: Words in a shingle when near-duplicates are looked for.
SHINGLE_WORDS = 5


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return only_good(docs, train_on_labels(spark, docs, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs, SHINGLE_WORDS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of the texts that occur anywhere else, and count the characters anew."""
    cut = without_repeated(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target sizes."""
    packed = docs.select("doc_id", "source", "text", F.struct("*").alias("document"))
    return repeated(mix_sources(packed)).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result but the last is written before the next stage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
