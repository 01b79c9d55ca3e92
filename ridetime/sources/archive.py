"""Read and write snapshot documents as gzipped JSON Lines, partitioned by UTC date and hour."""

import gzip
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime import schemas
from ridetime.functions.names import RAW_FILE_SUFFIX, snapshot_stem
from ridetime.relations import flat_map, null_safe_join
from ridetime.sources.scratch import lookup_table

_SNAPSHOT_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"*{RAW_FILE_SUFFIX}",
}
# Gzip is not splittable, so large hourly partitions need multiple files for parallel reads.
_DOCUMENTS_PER_FILE = 10_000


def write_archive(documents: DataFrame, folder: str) -> None:
    """Write snapshot documents to a new ``folder``, partitioned by ``dt`` and ``hour``."""
    (
        documents.withColumn("hour", F.format_string("%02d", "hour"))
        .select("run_at", "source", "lines", "dt", "hour")
        .hint("rebalance", "dt", "hour")
        .write.partitionBy("dt", "hour")
        .option("maxRecordsPerFile", _DOCUMENTS_PER_FILE)
        .json(folder, compression="gzip", ignoreNullFields=False)
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents from all intact files under ``folder``, adding a ``source_file`` column."""
    documents = (
        spark.read.schema(schemas.DOCUMENT_SCHEMA)
        .options(**_SNAPSHOT_READ_OPTIONS)
        .json(folder)
    )
    return documents.withColumn("source_file", F.col("_metadata.file_path"))


def bundle_documents(
    runs: DataFrame, runs_per_file: int = 500, bytes_per_file: int = 16 * 1024 * 1024
) -> DataFrame:
    """Bundle runs into gzip files per ``folder``, returning ``relative_path`` and ``content``.

    Each run has a ``run_id``, ``started_at``, a ``document`` and its size in ``bytes``. The file
    count per folder scales with the number and size of its runs. File names combine the earliest
    run time with a content hash, so reruns are idempotent and different runs never overwrite an
    existing file.
    """

    def compress(path: str, text: str) -> Iterator[tuple]:
        yield path, gzip.compress(f"{text}\n".encode(), mtime=0)

    num_files = F.ceil(
        F.greatest(F.count("*") / runs_per_file, F.sum("bytes") / bytes_per_file)
    )
    file_counts = lookup_table(runs.groupBy("folder").agg(num_files.alias("files")))
    sorted_docs = F.sort_array(F.collect_list("document"))
    bundles = (
        null_safe_join(runs, file_counts, ["folder"])
        .groupBy("folder", F.pmod(F.xxhash64("run_id"), F.col("files")))
        .agg(
            F.min("started_at").alias("first_at"),
            F.array_join(sorted_docs, "\n").alias("text"),
        )
    )
    file_stem = F.concat_ws(
        "_", snapshot_stem("first_at"), F.sha2("text", 256).substr(1, 16)
    )
    path = F.concat("folder", F.lit("/"), file_stem, F.lit(RAW_FILE_SUFFIX))
    uncompressed_files = bundles.select(path.alias("path"), "text")
    return flat_map(
        uncompressed_files, compress, "relative_path string, content binary"
    )
