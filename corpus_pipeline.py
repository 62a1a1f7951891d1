"""Prepare a corpus of documents for training a language model.

``STAGES`` clean the table ``documents`` one after another: toxic documents go,
one document of each group of near duplicates stays, documents with benchmark
passages go, personal data is redacted, and the rest is encoded as pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.batches import read_table
from vitalspark.llm.decontamination import without_benchmark
from vitalspark.llm.personal_data import redact
from vitalspark.llm.pieces import encode_documents
from vitalspark.llm.simhash import without_near_duplicates
from vitalspark.llm.toxicity import fit_toxicity, without_toxic
from vitalspark.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted on the table ``labels`` finds toxic."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, sf_dir, "labels", "doc_id", "toxic").where(~held_out)
    return without_toxic(docs, fit_toxicity(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHashes over 3-word shingles differ in 2 bits or fewer."""
    return without_near_duplicates(docs, shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark", "item_id", "text"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets and bring ``n_chars`` up to date."""
    length = F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return redact(docs).withColumn("n_chars", length)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids, ready for training."""
    return encode_documents(docs).withColumn("n_pieces", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared scratch folder and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
