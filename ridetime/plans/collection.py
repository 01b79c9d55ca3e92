"""Collector queries: route coverage, poll results and reliability metrics."""

from pyspark.sql import DataFrame, SparkSession

from ridetime.functions.documents import count_entries
from ridetime.jobs import code_history, collect
from ridetime.operators import cleaning, collector, monitoring, routes, watch_lists
from ridetime.plans.inputs import Inputs, scratch_table
from ridetime.sources.scratch import new_scratch_path


def resolve_line_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each watched route's provider code and headsigns in every registry version."""
    inputs = Inputs(spark, folder)
    return routes.resolve_codes(
        inputs.table("watched_routes"), inputs.table("line_registry")
    )


def missing_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the watched routes missing from each registry version."""
    inputs = Inputs(spark, folder)
    return routes.missing_routes(
        inputs.table("watched_routes"), inputs.table("line_registry")
    )


def line_code_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge registry versions into a history table and return its validity periods."""
    registry = Inputs(spark, folder).table("line_registry")
    return code_history.merge_editions(
        registry, scratch_table(spark, "line_code_history")
    )


def outdated_code_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Find collectors that kept polling a code after the registry changed or removed it."""
    inputs = Inputs(spark, folder)
    return routes.outdated_code_polls(inputs.outlines(), inputs.table("line_registry"))


def watch_list_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the last stage each watched or polled route reaches: polls, positions or rides."""
    inputs = Inputs(spark, folder)
    return watch_lists.audit_routes(
        inputs.table("watched_routes"), inputs.snapshots(), inputs.zones
    )


def poll_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the poll result or failure reason for each route in each fetched run."""
    return collector.poll_outcomes(
        collector.attach_results(*Inputs(spark, folder).fetched_runs())
    )


def collect_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Archive fetched runs as raw snapshots and return their keys and health metrics."""
    bucket = new_scratch_path(spark, "bucket")
    return collect.archive_runs(*Inputs(spark, folder).fetched_runs(), bucket).health


def snapshot_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten archived snapshots to one row per poll, with its error or report count."""
    fields = ("line", "direction", "code", "error")
    polls = cleaning.explode_polls(
        Inputs(spark, folder).outlines(), *fields, "response.vs"
    )
    return polls.select(
        "source_file", "run_at", *fields, count_entries("vs").alias("reports")
    )


def run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return poll, vehicle report and failure counts for each archived run."""
    return monitoring.run_health(Inputs(spark, folder).outlines())


def run_duration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each collector's run duration relative to its one-minute polling interval."""
    return monitoring.run_durations(Inputs(spark, folder).snapshots())


def poll_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize failed polls by feed, date and error type."""
    return monitoring.poll_errors(Inputs(spark, folder).snapshots())


def route_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's outages (consecutive failed runs) and recovery times."""
    return monitoring.route_outages(Inputs(spark, folder).snapshots())


def collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minutes each collector missed. Missed runs are never backfilled."""
    return monitoring.collection_gaps(Inputs(spark, folder).snapshots())


def collection_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each collector's daily completeness against the expected one run per minute."""
    return monitoring.collection_coverage(Inputs(spark, folder).outlines())


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report metrics for late-arriving and out-of-order snapshots."""
    return monitoring.late_files(Inputs(spark, folder).snapshots())
