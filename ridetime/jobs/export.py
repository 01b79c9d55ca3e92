"""Export the snapshot history to a compact archive and verify it against the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime import schemas
from ridetime.functions.documents import count_entries, count_reports
from ridetime.functions.fingerprints import fingerprint
from ridetime.functions.instants import parse_iso_timestamp, utc_date, to_local_time
from ridetime.sources.archive import read_archive, write_archive
from ridetime.sources.scratch import checkpoint_df

_PARTITION_PATH_PATTERN = r"/dt=([^/]+)/hour=(\d\d)/[^/]+$"


class ArchiveMismatchError(RuntimeError):
    """Raised when the archive's contents don't match the exported documents."""


def export_snapshots(raw_snapshots: DataFrame, folder: str) -> DataFrame:
    """Archive unparsed snapshots in a new ``folder``; return the :func:`verify_archive` totals."""
    write_archive(_with_partition_columns(raw_snapshots), folder)
    return verify_archive(raw_snapshots, folder)


def verify_archive(raw_snapshots: DataFrame, folder: str) -> DataFrame:
    """Reconcile the archive with ``raw_snapshots`` and return its totals per date and hour.

    Partitions are compared by row count and a sum of document hashes to avoid shuffling documents.
    Raises :class:`ArchiveMismatchError` if any partition differs.
    """
    archived = read_archive(raw_snapshots.sparkSession, folder).withColumns(
        {
            "dt": F.regexp_extract("source_file", _PARTITION_PATH_PATTERN, 1).cast(
                "date"
            ),
            "hour": F.regexp_extract("source_file", _PARTITION_PATH_PATTERN, 2).cast(
                "int"
            ),
        }
    )
    archive_totals = checkpoint_df(_aggregate_partition_totals(archived))
    combined_totals = archive_totals.unionByName(
        _aggregate_partition_totals(_with_partition_columns(raw_snapshots))
    )
    match_counts = combined_totals.groupBy(
        "dt", "hour_utc", "snapshots", "fingerprint"
    ).count()
    mismatch = match_counts.filter(F.col("count") != 2).first()
    if mismatch is not None:
        raise ArchiveMismatchError(
            f"{folder} differs on {mismatch.dt} in hour {mismatch.hour_utc}."
        )
    return archive_totals.drop("fingerprint")


def _with_partition_columns(raw_snapshots: DataFrame) -> DataFrame:
    timestamp = F.coalesce(parse_iso_timestamp("run_at"), "landed_at")
    return raw_snapshots.withColumns(
        {"dt": utc_date(timestamp), "hour": F.hour(to_local_time(timestamp))}
    )


def _aggregate_partition_totals(documents: DataFrame) -> DataFrame:
    return documents.groupBy("dt", F.col("hour").alias("hour_utc")).agg(
        F.count("*").alias("snapshots"),
        F.sum(count_entries("lines")).alias("polls"),
        F.sum(count_entries(F.array_compact("lines.error"))).alias("errors"),
        F.sum(count_reports()).alias("reports"),
        F.sum(fingerprint(schemas.DOCUMENT_SCHEMA)).alias("fingerprint"),
    )
