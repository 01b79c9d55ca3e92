"""Quarantine data that ingestion and cleaning would silently drop, so that it can be inspected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import RAW_PREFIX, CleaningRules
from ridetime.operators.manifests import bucket_manifest
from ridetime.operators.quality import rejected_reports
from ridetime.operators.raw_files import (
    CORRUPT_STATUSES,
    classify_files,
    mark_duplicates,
)
from ridetime.relations import broadcast_if_small
from ridetime.sources.scratch import checkpoint_df
from ridetime.sources.tables import TableSpec, Table

BROKEN_FILES = TableSpec(
    "Raw files that can't be loaded in full, with their bytes.",
    "relative_path string, status string, modified_at timestamp, content binary",
    split_by="status",
)
REJECTED_REPORTS = TableSpec(
    "Vehicle reports that cleaning rejects, with the first rule that each breaks.",
    "source_file string, run_at timestamp, line string, direction int, vehicle string, "
    "time_text string, lat double, lon double, reason string",
    split_by="reason",
)


def quarantine_files(
    objects: DataFrame, table: str, prefix: str = RAW_PREFIX
) -> DataFrame:
    """Write corrupt files under ``prefix`` to ``table`` and return every checked file's status."""
    files = bucket_manifest(objects, prefix)
    classified_files = checkpoint_df(classify_files(files))
    corrupt_files = classified_files.filter(
        F.col("status").isin(*CORRUPT_STATUSES)
    ).select("relative_path", "status")
    quarantine_table = Table.open(objects.sparkSession, table, BROKEN_FILES)
    quarantine_table.replace(
        files.join(broadcast_if_small(corrupt_files), "relative_path")
    )
    return mark_duplicates(classified_files)


def quarantine_reports(
    snapshots: DataFrame, table: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Write the rejected reports in ``snapshots`` to ``table`` and return the stored rows."""
    quarantine_table = Table.open(snapshots.sparkSession, table, REJECTED_REPORTS)
    quarantine_table.replace(rejected_reports(snapshots, rules))
    return quarantine_table.read()
