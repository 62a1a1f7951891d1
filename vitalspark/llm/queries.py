"""The operators applied to the tables of a folder, each to every row and whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.batches import read_table
from vitalspark.llm.centroids import cluster_vectors
from vitalspark.llm.decontamination import benchmark_passages
from vitalspark.llm.language_model import score_texts
from vitalspark.llm.personal_data import KINDS, with_personal_data
from vitalspark.llm.pieces import decode_documents, encode_documents
from vitalspark.llm.secret_scan import RULES, scan_unseen, secrets_by_path
from vitalspark.llm.sharding import shard_documents
from vitalspark.llm.simhash import near_duplicates
from vitalspark.llm.token_automaton import decode_ids, encode_texts
from vitalspark.llm.toxicity import fit_toxicity, score_toxicity
from vitalspark.llm.vector_links import near_vectors
from vitalspark.llm.whitening import whiten


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, equal texts together."""
    placed = shard_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), shards=24)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash over 3-word shingles and its group at 2 or fewer differing bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"), shingle=3, max_bits=2)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents holding passages of benchmark items, with the items and how much of them was found."""
    return benchmark_passages(
        read_table(spark, tables_dir, "documents", "doc_id", "text"),
        read_table(spark, tables_dir, "benchmark", "item_id", "text"),
    )


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _digest(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.sha2(_joined(F.filter(spans, lambda s: s["kind"].isin(*kinds))).cast("binary"), 256)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, found through a fresh ledger of distinct texts.

    ``base_sha256`` covers the assigned passwords and tokens, access keys and
    long hexadecimal strings; ``spans`` lists these and all further kinds.
    """
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = secrets_by_path(docs, scan_unseen(docs), key="doc_id")
    base = tuple(rule.kind for rule in RULES[:3])
    spans = F.col("spans")
    return found.select(
        "doc_id",
        *(_count(spans, kind) for kind in base),
        _digest(spans, base).alias("base_sha256"),
        _joined(spans).alias("spans"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document.

    ``base_sha256`` covers e-mail and IP addresses, payment cards and phone
    numbers; ``spans`` lists these and bank accounts. ``top_score`` is the
    highest score of a span after its context was weighed, null without spans.
    """
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    base = tuple(kind.name for kind in KINDS[:4])
    spans = F.col("spans")
    return with_personal_data(docs).select(
        "doc_id",
        *(_count(spans, kind) for kind in base),
        _digest(spans, base).alias("base_sha256"),
        _joined(spans).alias("spans"),
        F.array_max(F.transform(spans, lambda s: s["score"])).alias("top_score"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth of the ids."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels", "doc_id", "toxic").where(~held_out)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, with the CRC-32 of the text they decode to as a check on the round trip."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return decode_documents(encoded).select(
        "doc_id", F.size("ids").alias("n_pieces"), "ids", F.crc32(F.col("text").cast("binary")).alias("decoded_crc32")
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its links at a cosine of 0.9 or more and its group."""
    return near_vectors(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"), least=0.9)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from all but a held-out seventh of the ids."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs.withColumn("training", ~held_out)).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's whitened coordinates along the 32 directions of greatest variance, one row each.

    ``deviation`` is null where it does not fit 64 bits.
    """
    whitened = whiten(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"), components=32)
    coordinates = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return whitened.select(
        "vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", coordinates
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "value.whitened",
        "value.explained",
        "identity_error",
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's byte-level BPE tokens, as a count and checksums of the ids and of the text they decode to."""
    decoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents", "doc_id", "text")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster after five rounds around 40 centroids."""
    clustered = cluster_vectors(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"), clusters=40, rounds=5)
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256")
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)
