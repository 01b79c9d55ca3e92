"""Raw file queries: sync, ingestion, validation and archiving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.functions.documents import (
    count_distinct_vehicles,
    count_entries,
    count_reports,
)
from ridetime.jobs import bronze, daily, export, gold, quarantine, sync
from ridetime.operators import drift, manifests
from ridetime.plans.inputs import Inputs, scratch_storage, scratch_table
from ridetime.sources.files import list_files, read_files
from ridetime.sources.scratch import new_scratch_path
from ridetime.sources.tables import Table


def sync_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize source, landed and pending files as a dry run of the sync."""
    inputs = Inputs(spark, folder)
    return manifests.sync_summary(inputs.bucket_files(), inputs.landed_files())


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files that the next sync would copy."""
    inputs = Inputs(spark, folder)
    pending = manifests.pending_files(inputs.bucket_files(), inputs.landed_files())
    return pending.select("relative_path", "size_bytes", "modified_at")


def landing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the bucket against the landing folder, including differences the sync misses."""
    inputs = Inputs(spark, folder)
    return manifests.diff_manifests(inputs.bucket_files(), inputs.landed_files())


def sync_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Sync pending objects and return the size and checksum of each stored copy."""
    inputs = Inputs(spark, folder)
    landing_path = new_scratch_path(spark, "landing")
    sync.sync_bucket(
        spark,
        inputs.table("bucket_objects"),
        landing_path,
        inventory=inputs.landed_files(),
    )
    # Exclude any temporary files left behind by failed tasks.
    synced_files = list_files(spark, landing_path).join(
        inputs.bucket_files(), "relative_path", "left_semi"
    )
    return read_files(synced_files, landing_path).select(
        "relative_path",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the bucket's files, stream them into bronze and return a summary of each stored row."""
    root = new_scratch_path(spark, "ingest")
    table = scratch_table(spark, "bronze_snapshots")
    sync.sync_bucket(
        spark, Inputs(spark, folder).table("bucket_objects"), f"{root}/landing"
    )
    bronze.ingest(spark, f"{root}/landing", f"{root}/checkpoint", table)
    return (
        Table.existing(spark, table, bronze.SNAPSHOTS)
        .read()
        .select(
            "source_file",
            "run_at",
            "source",
            count_entries("lines").alias("polls"),
            count_reports().alias("reports"),
            count_distinct_vehicles().alias("distinct_vehicles"),
        )
    )


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full daily job on empty storage and return the published statistics."""
    inputs = Inputs(spark, folder)
    storage = scratch_storage(spark)
    daily.refresh(spark, inputs.table("bucket_objects"), storage, inputs.zones)
    return Table.existing(spark, storage.stats, gold.STATS).read()


def raw_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine corrupt raw files and return the status of every file."""
    objects = Inputs(spark, folder).table("bucket_objects")
    return quarantine.quarantine_files(objects, scratch_table(spark, "broken_files"))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the fields and types observed in the feed with the declared schema."""
    return drift.schema_drift(Inputs(spark, folder).bucket_files())


def snapshot_archive_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export all snapshots to a verified archive and summarize each date and hour partition."""
    raw_snapshots = Inputs(spark, folder).table("raw_snapshots")
    return export.export_snapshots(raw_snapshots, new_scratch_path(spark, "archive"))
