"""Reports that each read one stored table, to avoid re-cleaning all snapshots for every query."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ridetime.config import RideRules, Zone
from ridetime.jobs import summaries
from ridetime.jobs.bronze import SNAPSHOTS, with_collector
from ridetime.jobs.gold import TRIPS
from ridetime.jobs.silver import POSITIONS
from ridetime.operators import (
    gap_filling,
    graphs,
    headways,
    monitoring,
    quality,
    ride_stats,
    sensitivity,
    smoothing,
    tracks,
    trips,
    unfinished,
    visits,
)
from ridetime.operators.geofence import sightings
from ridetime.sources.tables import TableSpec, Table

# Maps each report name to its input table spec and the operator that computes it.
REPORTS: dict[str, tuple[TableSpec, Callable[[DataFrame], DataFrame]]] = {
    "run-health": (SNAPSHOTS, monitoring.run_health),
    "run-durations": (SNAPSHOTS, monitoring.run_durations),
    "poll-errors": (SNAPSHOTS, monitoring.poll_errors),
    "route-outages": (SNAPSHOTS, monitoring.route_outages),
    "collection-gaps": (SNAPSHOTS, monitoring.collection_gaps),
    "collection-coverage": (SNAPSHOTS, monitoring.collection_coverage),
    "cleaning-yield": (SNAPSHOTS, quality.cleaning_yield),
    "position-quality": (SNAPSHOTS, quality.report_outcomes),
    "frozen-units": (SNAPSHOTS, quality.frozen_units),
    "clock-offsets": (SNAPSHOTS, quality.clock_offsets),
    "report-ages": (SNAPSHOTS, quality.report_ages),
    "minute-positions": (POSITIONS, tracks.minute_positions),
    "assignments": (POSITIONS, tracks.vehicle_assignments),
    "fleet-activity": (POSITIONS, tracks.fleet_activity),
    "speed-grid": (POSITIONS, tracks.speed_grid),
    "dwell-areas": (POSITIONS, graphs.dwell_areas),
    "smooth-tracks": (POSITIONS, smoothing.smooth_tracks),
    "filled-gaps": (POSITIONS, gap_filling.fill_gaps),
    "summary": (TRIPS, ride_stats.trip_summary),
    "dashboard": (TRIPS, ride_stats.dashboard),
    "confidence": (TRIPS, ride_stats.confidence_limits),
    "line-ranking": (TRIPS, ride_stats.line_ranking),
    "trend": (TRIPS, ride_stats.daily_trend),
    "weekly-shifts": (TRIPS, ride_stats.weekly_shifts),
    "headways": (TRIPS, headways.departure_headways),
    "bad-days": (TRIPS, ride_stats.bad_days),
    "backtest": (TRIPS, ride_stats.backtest),
    "slowest-rides": (TRIPS, ride_stats.slowest_rides),
    "weekly-quantiles": (summaries.RIDE_SUMMARIES, summaries.weekly_ride_quantiles),
    "distinct-vehicles": (summaries.FLEET_SUMMARIES, summaries.distinct_vehicles),
}

# Reports over the silver table that also depend on the zones and ride rules.
ZONE_REPORTS: dict[str, Callable[[DataFrame, Sequence[Zone], RideRules], DataFrame]] = {
    "visits": lambda df, zones, rules: visits.find_visits(sightings(df, zones), rules),
    "dwell-times": lambda df, zones, rules: visits.dwell_stats(
        visits.collapse_visits(sightings(df, zones), rules), rules
    ),
    "interpolated-trips": trips.interpolate_trips,
    "trip-evidence": trips.trip_evidence,
    "progress-profile": trips.progress_profile,
    "lost-rides": lambda df, zones, rules: trips.find_missed_rides(
        sightings(df, zones), rules
    ),
    "unfinished-rides": unfinished.unfinished_rides,
    "zone-radii": lambda df, zones, rules: sensitivity.by_zone_radius(
        df, zones, rules=rules
    ),
}


def run_report(
    spark: SparkSession,
    name: str,
    table: str,
    zones: Sequence[Zone] = (),
    rules: RideRules = RideRules(),
) -> DataFrame:
    """Run the report ``name`` on ``table``. Only ``ZONE_REPORTS`` use ``zones`` and ``rules``."""
    if name in ZONE_REPORTS:
        return ZONE_REPORTS[name](
            Table.existing(spark, table, POSITIONS).read(), zones, rules
        )
    spec, report_fn = REPORTS[name]
    df = Table.existing(spark, table, spec).read()
    return report_fn(with_collector(df) if spec is SNAPSHOTS else df)
