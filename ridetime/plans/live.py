"""Streaming queries that populate live tables by replaying snapshots in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from ridetime.plans.inputs import Inputs, scratch_table
from ridetime.sources.scratch import new_scratch_path
from ridetime.streaming.health import LiveCollectorAlerts, LiveFeedHealth
from ridetime.streaming.live import LiveTable
from ridetime.streaming.positions import (
    AppendedPositions,
    LatestPositions,
    MergedPositions,
)
from ridetime.streaming.trips import LiveRideTimes, LiveTrips, LiveTripStats
from ridetime.streaming.zones import LiveVisits, LiveZoneTraffic


def silver_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each micro-batch into the silver table."""
    return _replay(
        MergedPositions(spark, scratch_table(spark, "silver_positions")), folder
    )


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the trips table and its statistics, and return the trips."""
    zones = Inputs(spark, folder).zones
    return _replay(
        LiveTripStats(spark, scratch_table(spark, "gold_trips"), zones), folder
    )


def stream_clean_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and append valid positions as they arrive."""
    return _replay(AppendedPositions(spark, scratch_table(spark, "positions")), folder)


def stream_latest_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the last known position of each bus."""
    return _replay(
        LatestPositions(spark, scratch_table(spark, "latest_positions")), folder
    )


def stream_zone_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Update visits to the home and park zones as sightings arrive."""
    zones = Inputs(spark, folder).zones
    return _replay(LiveVisits(spark, scratch_table(spark, "visits"), zones), folder)


def stream_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Publish rides as they complete and correct them for late-arriving files."""
    zones = Inputs(spark, folder).zones
    return _replay(LiveTrips(spark, scratch_table(spark, "trips"), zones), folder)


def stream_live_ride_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute p50 and p90 ride times over a one-hour window sliding every 15 minutes."""
    zones = Inputs(spark, folder).zones
    return _replay(LiveRideTimes(spark, scratch_table(spark, "trips"), zones), folder)


def stream_zone_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Count the buses passing through each zone per 15-minute window."""
    zones = Inputs(spark, folder).all_zones()
    return _replay(
        LiveZoneTraffic(spark, scratch_table(spark, "zone_traffic"), zones), folder
    )


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count runs, polls, failures and reports per feed and 15-minute window."""
    return _replay(LiveFeedHealth(spark, scratch_table(spark, "feed_health")), folder)


def stream_collector_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Open alerts for collectors that stop reporting and close them on recovery."""
    return _replay(
        LiveCollectorAlerts(spark, scratch_table(spark, "collector_alerts")), folder
    )


def _replay(live_table: LiveTable, folder: str) -> DataFrame:
    history = Inputs(live_table.spark, folder).table(
        "raw_snapshots", live_table.input_schema
    )
    return live_table.replay(history, new_scratch_path(live_table.spark, "stream"))
