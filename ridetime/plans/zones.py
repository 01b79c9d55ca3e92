"""Zone queries: sightings, visits, zone-to-zone rides and candidate zone discovery."""

from pyspark.sql import DataFrame, SparkSession

from ridetime.operators import geofence, graphs, ride_stats, trips, visits
from ridetime.plans.inputs import Inputs


def zone_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Return positions in the home or park zone, each with its track's previous sighting."""
    return visits.with_previous_sighting(Inputs(spark, folder).sightings())


def visit_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a visit ID to each sighting so visits can be traced back to their positions."""
    return visits.assign_visit_ids(Inputs(spark, folder).sightings())


def zone_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each track's visits to the home and park zones."""
    return visits.find_visits(Inputs(spark, folder).sightings())


def visit_pair_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report why each pair of consecutive visits was accepted or rejected as a trip."""
    return visits.pair_visits(zone_visits(spark, folder))


def zone_dwell_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistics for zone dwell time, which is excluded from ride time."""
    return visits.dwell_stats(visits.collapse_visits(Inputs(spark, folder).sightings()))


def many_zone_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each position with its best-matching zone from the full zones table."""
    inputs = Inputs(spark, folder)
    return geofence.label_many_zones(inputs.points(), inputs.all_zones())


def zone_pair_ride_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ride-time statistics for each pair of consecutively visited zones."""
    return ride_stats.zone_pair_stats(trips.find_rides(many_zone_labels(spark, folder)))


def fastest_zone_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shortest paths between all connected zones, weighted by median ride time."""
    return graphs.fastest_paths(zone_pair_ride_stats(spark, folder))


def discover_dwell_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected areas where buses are stationary, such as terminals."""
    return graphs.dwell_areas(Inputs(spark, folder).points())
