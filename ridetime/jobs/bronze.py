"""Ingest landing files into the bronze table exactly once.

Tasks list the landing folder and append new paths to a manifest, and a stream over that manifest
loads the files. The stream's checkpoint therefore tracks a few manifest files instead of every raw
file (one per collector per minute). Each manifest file is one micro-batch, so a large backlog is
committed incrementally and an interrupted run resumes after the last committed batch.
"""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime import schemas
from ridetime.operators.manifests import filter_partitions_since, pending_files
from ridetime.operators.raw_files import (
    TEXT_BLOCK_SCHEMA,
    decode_snapshots,
    filter_snapshot_files,
    unpack_rows,
)
from ridetime.sources.files import flat_map_files, list_files
from ridetime.sources.paths import HadoopPath
from ridetime.sources.tables import TableSpec, Table

log = logging.getLogger(__name__)

SNAPSHOTS = TableSpec(
    "Every collector run as it was archived, still nested, with its file and time of ingestion.",
    schemas.BRONZE_SCHEMA,
    timed_by="run_at",
)

_MANIFEST_SCHEMA = "relative_path string"


def ingest(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    table: str,
    since: date | None = None,
    files_per_batch: int = 500_000,
) -> int:
    """Ingest all pending files, then stop and return the table's total row count.

    If ``since`` is set, new files in earlier date partitions are left for a run without it.
    """
    manifest = HadoopPath(spark, checkpoint) / "manifest"
    _record_new_files(spark, landing, manifest, since, files_per_batch)

    bronze_table = Table.open(spark, table, SNAPSHOTS)
    (
        bronze_table.laid_out(stream_snapshots(spark, landing, str(manifest)))
        .writeStream.format("parquet")
        .partitionBy(SNAPSHOTS.partition)
        .trigger(availableNow=True)
        .toTable(table, checkpointLocation=f"{checkpoint}/stream")
        .awaitTermination()
    )
    row_count = bronze_table.read().count()
    log.info("%s holds %d snapshots.", table, row_count)
    return row_count


def stream_snapshots(spark: SparkSession, landing: str, manifest: str) -> DataFrame:
    """Read the files listed in ``manifest`` as a stream of bronze snapshot rows."""
    reader = spark.readStream.schema(_MANIFEST_SCHEMA).option("maxFilesPerTrigger", 1)
    paths = reader.parquet(manifest, recursiveFileLookup=True)
    return decode_snapshots(
        flat_map_files(paths, landing, unpack_rows, TEXT_BLOCK_SCHEMA)
    )


def with_collector(snapshots: DataFrame) -> DataFrame:
    """Add a ``collector`` column derived from each bronze row's source file path.

    The collector is the parent folder of the ``dt=`` partition, or the top-level folder if there is
    no such partition. A single-collector bucket may have its date partitions at the root, in which
    case the name is empty.
    """
    path = F.concat(F.lit("/"), "source_file")
    partition_parent = F.substring_index(F.substring_index(path, "/dt=", 1), "/", -1)
    top_level_folder = F.substring_index("source_file", "/", 1)
    collector = F.when(path.contains("/dt="), partition_parent).otherwise(
        top_level_folder
    )
    return snapshots.withColumn("collector", collector)


def _record_new_files(
    spark: SparkSession,
    landing: str,
    manifest: HadoopPath,
    since: date | None,
    per_file: int,
) -> None:
    new_files = filter_snapshot_files(list_files(spark, landing, since)).select(
        "relative_path"
    )
    if manifest.exists():
        known_files = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            str(manifest), recursiveFileLookup=True
        )
        new_files = pending_files(
            new_files, filter_partitions_since(known_files, since)
        )
    # Hash-partition by path so that a retried task that finds more files can't record one twice.
    writer = new_files.hint("rebalance", "relative_path").write.option(
        "maxRecordsPerFile", per_file
    )
    writer.parquet(str(manifest / uuid.uuid4().hex))
