"""Archive fetched runs as raw snapshots, one nested JSON document per run."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import RAW_PREFIX
from ridetime.functions.documents import encode_document
from ridetime.functions.instants import format_iso_timestamp
from ridetime.functions.names import snapshot_folder, snapshot_key
from ridetime.operators.collector import assemble_snapshots, attach_results_by_edition
from ridetime.operators.monitoring import health_columns
from ridetime.operators.routes import missing_routes, with_edition
from ridetime.sources.archive import bundle_documents
from ridetime.sources.files import write_files
from ridetime.sources.scratch import checkpoint_df, working_copies

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CollectReport:
    """Result of archiving collector runs.

    ``health`` has one row per run. ``unresolved`` lists the watched routes that couldn't be polled.
    """

    files: int
    health: DataFrame
    unresolved: DataFrame


def archive_runs(
    runs: DataFrame,
    results: DataFrame,
    routes: DataFrame,
    registry: DataFrame,
    bucket: str,
    prefix: str = RAW_PREFIX,
) -> CollectReport:
    """Write each run's document under ``prefix`` in ``bucket``.

    No cleaning is applied. Failed polls are stored as data, and routes missing from the registry
    are reported without blocking the others.
    """
    runs_with_edition = with_edition(runs, registry)
    snapshots = assemble_snapshots(
        runs, attach_results_by_edition(runs_with_edition, results, routes, registry)
    )
    snapshots_with_paths = snapshots.withColumns(
        {
            "object_key": snapshot_key(prefix, "collector", "run_at"),
            "folder": snapshot_folder(prefix, "collector", "run_at"),
            "started_at": F.col("run_at"),
            "run_at": format_iso_timestamp("run_at"),
        }
    )
    health = F.struct("run_id", "object_key", *health_columns()).alias("health")
    document = encode_document().alias("document")
    encoded = snapshots_with_paths.select(
        "run_id", "folder", "started_at", document, health
    )
    with working_copies(runs.sparkSession, "documents") as materialize:
        encoded = materialize(encoded.withColumn("bytes", F.octet_length("document")))
        file_count = write_files(bundle_documents(encoded), bucket)
        run_health = checkpoint_df(encoded.select("health.*"))

    used_editions = runs_with_edition.select("source", "published_at").distinct()
    unresolved = missing_routes(routes, registry).join(
        used_editions, used_editions.columns, "left_semi"
    )
    if unresolved_count := unresolved.count():
        log.warning(
            "%d watched routes are missing from a registry edition in use.",
            unresolved_count,
        )
    return CollectReport(file_count, run_health, unresolved)
