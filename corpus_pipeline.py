"""From raw documents to token ids, in five stages.

Each stage takes the documents that the stage before it kept and works on all of them. Between
stages the documents are written as a table and read again, so that a stop costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.config import run_folder, table_path
from zonecast.llm.bpe import encode_texts
from zonecast.llm.decontamination import without_passages
from zonecast.llm.line_dedup import drop_repeated_lines
from zonecast.llm.near_duplicates import without_near_duplicates
from zonecast.llm.queries import TOXIC_SCORE, held_out
from zonecast.llm.toxicity import fit_toxicity, toxicity_score, training_rows


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half; the model learns from four fifths of the labels."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out(F.col("doc_id")))
    model = fit_toxicity(training_rows(docs, labels))
    return docs.where(toxicity_score(model, F.col("text")) < TOXIC_SCORE)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that three or more of them share, except in the last."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids, packed as little-endian 32-bit integers."""
    return encode_texts(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
