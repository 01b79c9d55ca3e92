"""Mirror raw files into the landing folder, copying only those that aren't there yet."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.config import RAW_PREFIX
from ridetime.functions.names import folder_prefix
from ridetime.operators.manifests import (
    bucket_manifest,
    filter_partitions_since,
    flag_path_presence,
)
from ridetime.relations import broadcast_if_small, ensure_min_parallelism
from ridetime.sources.files import copy_files, list_files, write_files
from ridetime.sources.scratch import checkpoint_df

log = logging.getLogger(__name__)

# An object store URI or folder path, or a DataFrame of objects (object_key and content).
Bucket = str | DataFrame


@dataclass(frozen=True)
class SyncReport:
    """Counts of objects under the prefix, files already landed, and files copied by this run."""

    seen: int
    existing: int
    copied: int


def sync_bucket(
    spark: SparkSession,
    bucket: Bucket,
    landing: str,
    prefix: str = RAW_PREFIX,
    inventory: DataFrame | None = None,
    since: date | None = None,
) -> SyncReport:
    """Copy every object under ``prefix`` whose path is missing from ``landing``, byte for byte.

    Only paths are compared, so a run with nothing to copy reads no content. ``inventory`` lists
    files to treat as landed even though they aren't in the folder, such as those in cold storage.
    If ``since`` is set, earlier date partitions are ignored in both source and destination.
    """
    landed_paths = list_files(spark, landing, since).select("relative_path")
    if inventory is not None:
        landed_paths = landed_paths.unionByName(inventory.select("relative_path"))
    # Checkpoint so that a retried task doesn't list the folder again while it is being written to.
    paths = checkpoint_df(
        flag_path_presence(_list_bucket(spark, bucket, prefix, since), landed_paths)
    )

    is_pending = ~F.col("has_landed")
    counts = paths.agg(
        F.count_if("at_source"), F.count_if("has_landed"), F.count_if(is_pending)
    )
    source_count, existing_count, pending_count = counts.first()
    pending_paths = paths.filter(is_pending).select("relative_path")
    report = SyncReport(
        source_count,
        existing_count,
        _copy_objects(pending_paths, bucket, prefix, landing) if pending_count else 0,
    )
    log.info("Mirrored into %s: %s", landing, report)
    return report


def _list_bucket(
    spark: SparkSession, bucket: Bucket, prefix: str, since: date | None
) -> DataFrame:
    if isinstance(bucket, str):
        return list_files(spark, folder_prefix(bucket) + prefix, since)
    return filter_partitions_since(bucket_manifest(bucket, prefix), since)


def _copy_objects(paths: DataFrame, bucket: Bucket, prefix: str, landing: str) -> int:
    if isinstance(bucket, str):
        return copy_files(paths, folder_prefix(bucket) + prefix, landing)
    objects = ensure_min_parallelism(bucket_manifest(bucket, prefix))
    pending_objects = objects.join(
        broadcast_if_small(paths), "relative_path", "left_semi"
    )
    return write_files(pending_objects, landing)
