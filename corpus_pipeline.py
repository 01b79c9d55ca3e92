"""Five-stage pipeline that turns raw documents into a tokenized training mix.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_PATH

Each stage takes the Spark session, the previous stage's output, and the input folder.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.llm import (
    language,
    mixing,
    near_duplicates,
    pieces,
    queries,
    repeated_lines,
)
from ridetime.llm.expressions import null_to_empty
from ridetime.sources.scratch import checkpoint_to_parquet, working_copies

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents and drop documents that match none."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return language.filter_identified_languages(
        docs, language.train_language_filters(docs)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    cleaned = repeated_lines.remove_repeated_lines(docs, drop_emptied=True)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mixing.mix_sources(docs, queries.source_weights(docs)).select(
        *DOCUMENT_COLUMNS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and flag whether the round trip is lossless."""
    encoded = pieces.round_trip(docs, queries.tokenizer_file(queries.PIECE_MODEL))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == null_to_empty("text")).alias("is_lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with working_copies(spark, "corpus_stages") as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        name, last_stage = STAGES[-1]
        return checkpoint_to_parquet(last_stage(spark, docs, sf_dir), name)


if __name__ == "__main__":
    input_folder, output_path = sys.argv[1:]
    run(SparkSession.builder.getOrCreate(), input_folder).write.parquet(output_path)
