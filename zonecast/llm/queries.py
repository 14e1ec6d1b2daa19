"""Jobs over the document table that need no more than one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.config import table_path
from zonecast.llm.bpe import decode_texts, encode_texts
from zonecast.llm.line_dedup import drop_repeated_lines
from zonecast.llm.near_duplicates import near_duplicate_groups
from zonecast.llm.token_counts import token_count
from zonecast.llm.toxicity import fit_toxicity, toxicity_score, training_rows

CONTEXT_TOKENS = 4096
TOXIC_SCORE = 0.5


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after repeated lines have gone: line counts and a digest of the rest."""
    kept = drop_repeated_lines(_documents(spark, data_dir).select("doc_id", "text"),
                               n_lines_col="n_lines", n_dropped_col="n_dropped")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fifth of the labels."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out(F.col("doc_id")))
    model = fit_toxicity(training_rows(docs, labels))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and which one stays."""
    groups = near_duplicate_groups(_documents(spark, data_dir), shingle_words=2)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         (F.col("id") == F.col("component_id")).alias("kept"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it outgrows a context."""
    counted = _documents(spark, data_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    encoded = encode_texts(_documents(spark, data_dir).select("doc_id", "text")).drop("text")
    return decode_texts(encoded).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
