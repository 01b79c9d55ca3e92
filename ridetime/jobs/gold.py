"""Build the published gold tables: trips and ride-time statistics. Neither contains coordinates."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from ridetime import schemas
from ridetime.config import RideRules, Zone
from ridetime.functions.instants import utc_date
from ridetime.jobs.silver import POSITIONS
from ridetime.operators.ride_stats import ride_time_stats, trip_summary
from ridetime.operators.trips import find_trips
from ridetime.sources.tables import TableSpec, Table, date_partitions_in_range

log = logging.getLogger(__name__)

TRIPS = TableSpec(
    "Rides that buses were seen to make between the zones.",
    schemas.TRIP_SCHEMA,
    timed_by="departed_at",
)
STATS = TableSpec(
    "How long the ride takes, usually (p50) and at worst (p90), by day type and local hour.",
    schemas.RIDE_TIME_STATS_SCHEMA,
    split_by="trip",
)


def rebuild_trips(
    spark: SparkSession,
    silver_table: str,
    trips_table: str,
    zones: Sequence[Zone],
    rules: RideRules = RideRules(),
) -> int:
    """Rebuild ``trips_table`` from the positions in ``silver_table`` and return the trip count."""
    positions = Table.existing(spark, silver_table, POSITIONS).read()
    trip_count = Table.redefine(spark, trips_table, TRIPS).replace(
        find_trips(positions, zones, rules)
    )
    log.info("Rebuilt %s with %d trips.", trips_table, trip_count)
    return trip_count


def backfill_trips(
    spark: SparkSession,
    silver_table: str,
    trips_table: str,
    first: date,
    last: date,
    zones: Sequence[Zone],
    rules: RideRules = RideRules(),
) -> int:
    """Recompute the trips that may include positions from the UTC dates ``first`` to ``last``.

    This includes trips that departed shortly before the range. Returns the number of trips written;
    other date partitions are unchanged.
    """
    partitions = date_partitions_in_range(first, last, before=rules.reach)
    positions_table = Table.existing(spark, silver_table, POSITIONS)
    trips = trips_between(
        positions_table, date.fromisoformat(partitions[0]), last, zones, rules
    )
    trip_count = Table.open(spark, trips_table, TRIPS).replace(trips, partitions)
    log.info(
        "Replaced %s to %s of %s by %d trips.",
        partitions[0],
        last,
        trips_table,
        trip_count,
    )
    return trip_count


def trips_between(
    positions_table: Table,
    first: date,
    last: date,
    zones: Sequence[Zone],
    rules: RideRules,
) -> DataFrame:
    """Return trips departing on the UTC dates ``first`` to ``last``, regardless of arrival date."""
    positions = positions_table.read(
        date_partitions_in_range(first, last, after=rules.reach)
    )
    return find_trips(positions, zones, rules).filter(
        utc_date("departed_at").between(first, last)
    )


def rebuild_stats(spark: SparkSession, trips_table: str, stats_table: str) -> list[Row]:
    """Rebuild ``stats_table`` from ``trips_table``; return the ride count and median per trip."""
    trips = Table.existing(spark, trips_table, TRIPS).read()
    Table.redefine(spark, stats_table, STATS).replace(ride_time_stats(trips))
    summary_rows = sorted(trip_summary(trips).collect())
    log.info("Rebuilt %s: %s", stats_table, summary_rows)
    return summary_rows
