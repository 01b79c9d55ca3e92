"""Queries that run each operator with production settings on a folder of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetime.llm import (
    chat,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    pieces,
    sharding,
)
from ridetime.llm.expressions import null_to_empty
from ridetime.llm.neighbours import nearest_neighbours
from ridetime.llm.repeated_lines import remove_repeated_lines
from ridetime.llm.token_counts import count_tokens

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
SHARDS = 24
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Return the path to a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_weights(
    docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS
) -> DataFrame:
    """Return ``(source, weight)``, cycling through ``weights`` in source order with nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = docs.select("source").distinct()
    return sources.withColumn("weight", F.lit(list(weights))[source_idx % len(weights)])


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates."""
    return near_duplicates.near_duplicate_classes(
        read_table(spark, folder, "documents")
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding 25% out of training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    filters = language.train_language_filters(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, filters)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that duplicate earlier ones and count the removals per document."""
    return remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a fingerprint for each document."""
    fingerprinted = fingerprints.fingerprint_documents(
        read_table(spark, folder, "documents")
    )
    return fingerprinted.select("doc_id", "fingerprint")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with the spans included in the loss."""
    return chat.format_conversations(read_table(spark, folder, "conversations")).drop(
        "segments"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context length."""
    token_counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER)
    )
    return token_counts.select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how many words to take from each document for a mix 1.5 times the corpus size."""
    docs = read_table(spark, folder, "documents")
    mix_plan = mixing.plan_mix(docs, source_weights(docs))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of each record's size, checksum, shard and slot.

    ``grown_shard`` is the shard the record would be assigned to if one more shard were added.
    """
    content = null_to_empty("text").cast("binary")
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        # Each record is an 8-byte length prefix followed by the text.
        (F.octet_length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(records, SHARDS)
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Compute SHA-256 digests of each document's SentencePiece ids and decoded text."""
    encoded = pieces.round_trip(
        read_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL)
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
