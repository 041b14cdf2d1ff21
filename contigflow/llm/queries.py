"""One function per operator, taking (spark, folder) with Parquet tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contigflow.llm import (
    byte_pairs,
    embedding_duplicates,
    exact_duplicates,
    fill_in_middle,
    mixing,
    near_duplicates,
    packing,
    quality,
    secrets,
    sharding,
    source_divergence,
    token_files,
    toxicity,
)
from contigflow.sources.workspace import fresh_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents tied by at least 0.9 similarity of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=3, percent=90)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of one and a half times the corpus."""
    return mixing.mix_sources(_table(spark, folder, "documents")).drop("source")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 40 shards of equally many rows."""
    placed = sharding.shard_rows(_table(spark, folder, "documents"), shards=40)
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, and the row that stays."""
    return exact_duplicates.copy_groups(_table(spark, folder, "documents")).drop("n_chars")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from the labelled ones."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids, and return each document's place and checksum as read back."""
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), size=4096, end_id=1).drop("ids")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document."""
    return secrets.find_secrets(_table(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return embedding_duplicates.embedding_duplicates(_table(spark, folder, "embeddings"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each document's byte-pair ids, and of the text that they decode to."""
    encoded = byte_pairs.encode_documents(_table(spark, folder, "documents"), with_text=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def fill_in_middle_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of each document's fill-in-the-middle text, its checksum, and that of the text restored from it."""
    done = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return done.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For each source of each language, how far the others are from it and which words it uses most."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"))
