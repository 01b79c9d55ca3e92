"""Queries for rides between the home and park zones: detection, statistics and lookups."""

from pyspark.sql import DataFrame, SparkSession

from ridetime.jobs import gold, silver, summaries
from ridetime.operators import (
    headways,
    lookups,
    ride_stats,
    sensitivity,
    trips,
    unfinished,
)
from ridetime.plans.inputs import Inputs, scratch_table
from ridetime.schemas import TRACK_KEY
from ridetime.sources.tables import Table, create_scratch_database


def ride_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute p50 and p90 ride times directly from snapshots, without writing any tables."""
    return ride_stats.ride_time_stats(Inputs(spark, folder).trips())


def gold_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the silver table and the downstream trips table, and return the stored trips."""
    return Table.existing(
        spark, f"{_store_trips(spark, folder)}.trips", gold.TRIPS
    ).read()


def gold_ride_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the silver, trips and statistics tables, and return the stored statistics."""
    database = _store_trips(spark, folder)
    gold.rebuild_stats(spark, f"{database}.trips", f"{database}.stats")
    return Table.existing(spark, f"{database}.stats", gold.STATS).read()


def trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ride count and median ride time for each direction."""
    return ride_stats.trip_summary(Inputs(spark, folder).trips())


def interpolated_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate ride times between zone boundaries to correct for one-minute sampling error."""
    inputs = Inputs(spark, folder)
    return trips.interpolate_trips(inputs.points(), inputs.zones)


def trip_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well the position data supports each detected ride."""
    inputs = Inputs(spark, folder)
    return trips.trip_evidence(inputs.points(), inputs.zones)


def ride_progress_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute p50 and p90 travel times for each kilometre of a ride."""
    inputs = Inputs(spark, folder)
    return trips.progress_profile(inputs.points(), inputs.zones)


def lost_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Find rides missed by trip detection because the bus changed its headsign en route."""
    return trips.find_missed_rides(Inputs(spark, folder).sightings())


def unfinished_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Return departures whose track ends mid-ride, with the observed duration and the cause."""
    inputs = Inputs(spark, folder)
    return unfinished.unfinished_rides(inputs.points(), inputs.zones).selectExpr(
        "trip",
        *TRACK_KEY,
        "departed_at",
        "position_at AS last_seen_at",
        "minutes_seen",
        "outcome",
    )


def unfinished_ride_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the bias that collection pauses introduce into the published percentiles."""
    inputs = Inputs(spark, folder)
    return unfinished.pause_bias(
        unfinished.classify_departures(inputs.points(), inputs.zones)
    )


def zone_radius_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the sensitivity of detected rides to the zone radius."""
    inputs = Inputs(spark, folder)
    return sensitivity.by_zone_radius(inputs.points(), inputs.zones)


def polling_interval_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the sensitivity of detected rides to the polling interval."""
    inputs = Inputs(spark, folder)
    return sensitivity.by_polling_interval(inputs.reports(), inputs.zones)


def slowest_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten slowest rides per day and direction."""
    return ride_stats.slowest_rides(Inputs(spark, folder).trips())


def ride_time_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the ride-time statistics for the hour of each request."""
    requests = Inputs(spark, folder).table("ride_requests")
    return lookups.typical_ride_lookup(requests, ride_time_stats(spark, folder))


def recent_ride_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each request's ride time from recently completed rides, as of the request time."""
    inputs = Inputs(spark, folder)
    return lookups.recent_ride_lookup(inputs.table("ride_requests"), inputs.trips())


def ride_stats_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact ride-time statistics at every aggregation level."""
    return ride_stats.dashboard(Inputs(spark, folder).trips())


def ride_stats_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% confidence interval for each published percentile."""
    return ride_stats.confidence_limits(Inputs(spark, folder).trips())


def line_ride_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank lines by median ride time to check whether pooling them is justified."""
    return ride_stats.line_ranking(Inputs(spark, folder).trips())


def ride_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and rolling seven-day ride-time trends."""
    return ride_stats.daily_trend(Inputs(spark, folder).trips())


def weekly_ride_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect week-over-week changes in ride time for each line."""
    return ride_stats.weekly_shifts(Inputs(spark, folder).trips())


def departure_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each line's departure headways, their regularity and the expected wait time."""
    inputs = Inputs(spark, folder)
    return headways.departure_headways(
        inputs.trips(), headways.collection_pauses(inputs.snapshots())
    )


def bad_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates on which unusually many rides were slow relative to their hourly baseline."""
    return ride_stats.bad_days(Inputs(spark, folder).trips())


def estimate_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each morning's estimates against that day's actual ride times."""
    return ride_stats.backtest(Inputs(spark, folder).trips())


def ride_quantile_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily ride-time summaries and merge them into weekly percentiles."""
    table = scratch_table(spark, "ride_summaries")
    summaries.store_ride_summaries(Inputs(spark, folder).trips(), table)
    summary_table = Table.existing(spark, table, summaries.RIDE_SUMMARIES)
    return summaries.weekly_ride_quantiles(summary_table.read())


def _store_trips(spark: SparkSession, folder: str) -> str:
    inputs = Inputs(spark, folder)
    database = create_scratch_database(spark, "gold")
    silver.rebuild(inputs.snapshots(), f"{database}.positions")
    gold.rebuild_trips(
        spark, f"{database}.positions", f"{database}.trips", inputs.zones
    )
    return database
