"""Position queries: cleaning, report data quality and vehicle movement."""

from pyspark.sql import DataFrame, SparkSession

from ridetime.jobs import quarantine, silver, summaries
from ridetime.operators import cleaning, gap_filling, quality, smoothing, tracks
from ridetime.plans.inputs import Inputs, scratch_table
from ridetime.sources.scratch import working_copies
from ridetime.sources.tables import Table


def silver_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the silver table, with one row per valid vehicle position."""
    table = scratch_table(spark, "silver_positions")
    silver.rebuild(Inputs(spark, folder).snapshots(), table)
    return Table.existing(spark, table, silver.POSITIONS).read()


def valid_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return reports that pass the error, location and freshness checks, before deduplication."""
    return Inputs(spark, folder).reports()


def cleaning_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count input snapshots, input reports and the positions remaining after cleaning."""
    return quality.cleaning_yield(Inputs(spark, folder).snapshots())


def rejected_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid reports and return them with their rejection reasons."""
    snapshots = Inputs(spark, folder).snapshots()
    return quarantine.quarantine_reports(
        snapshots, scratch_table(spark, "rejected_reports")
    )


def position_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize report cleaning outcomes by line and date."""
    return quality.report_outcomes(Inputs(spark, folder).snapshots())


def conflicting_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find positions whose duplicate reports have conflicting coordinates."""
    return quality.conflicting_reports(Inputs(spark, folder).reports())


def frozen_gps_units(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which the feed repeated the same GPS fix for a vehicle."""
    return quality.frozen_units(Inputs(spark, folder).snapshots())


def vehicle_clock_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's clock offset and whether it causes the freshness check to fail."""
    return quality.clock_offsets(Inputs(spark, folder).snapshots())


def report_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quantiles of report age at collection time for each line."""
    return quality.report_ages(Inputs(spark, folder).snapshots())


def vehicle_minute_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each track to one position per minute."""
    return tracks.minute_positions(Inputs(spark, folder).points())


def gps_spike_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Write the positions with GPS spikes removed and return the spikes."""
    table = scratch_table(spark, "denoised_positions")
    with working_copies(spark, "positions") as materialize:
        positions = materialize(Inputs(spark, folder).positions())
        return silver.remove_spikes(positions, table, f"{table}_spikes")


def smooth_gps_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the smoothed location, speed and heading at each position."""
    return smoothing.smooth_tracks(Inputs(spark, folder).points())


def route_gap_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Impute a position along the route for each missing track minute, or give a failure reason."""
    smoothed = smoothing.as_positions(smooth_gps_tracks(spark, folder))
    with working_copies(spark, "smoothed") as materialize:
        return gap_filling.fill_gaps(materialize(smoothed))


def vehicle_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods during which each bus served a given line and direction."""
    return tracks.vehicle_assignments(Inputs(spark, folder).reports())


def fleet_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the buses in service per line and hour."""
    return tracks.fleet_activity(Inputs(spark, folder).positions())


def speed_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate bus speeds by grid cell and time to identify slowdowns."""
    return tracks.speed_grid(Inputs(spark, folder).points())


def distinct_vehicles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily vehicle sketches per line and merge them into approximate distinct counts."""
    table = scratch_table(spark, "fleet_summaries")
    positions = cleaning.position_keys(Inputs(spark, folder).snapshots())
    summaries.store_fleet_summaries(positions, table)
    summary_table = Table.existing(spark, table, summaries.FLEET_SUMMARIES)
    return summaries.distinct_vehicles(summary_table.read())
