"""Audit watch-list routes against their polls, positions and rides."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.config import HOME, CleaningRules, RideRules, Zone
from ridetime.operators.cleaning import (
    POSITION_COLUMNS,
    deduplicate,
    explode_polls,
    explode_reports,
    filter_valid_reports,
)
from ridetime.operators.geofence import sightings
from ridetime.operators.routes import ROUTE_KEY
from ridetime.operators.trips import find_rides


def audit_routes(
    routes: DataFrame,
    snapshots: DataFrame,
    zones: Sequence[Zone],
    cleaning_rules: CleaningRules = CleaningRules(),
    ride_rules: RideRules = RideRules(),
) -> DataFrame:
    """Return counts and a ``status`` for each watched or polled route of a feed.

    ``status`` identifies the first pipeline stage with no data, if any. A position is attributed to
    the feed of the record kept by deduplication, and a ride to the feed of its departure.
    """
    reports = filter_valid_reports(explode_reports(snapshots), cleaning_rules).select(
        *POSITION_COLUMNS, "source"
    )
    positions = deduplicate(reports)
    rides = find_rides(sightings(positions, zones), ride_rules, carry=["source"])
    trip_counter = F.when(F.col("origin") == HOME, "trips_to_park").otherwise(
        "trips_to_home"
    )

    def tag_with_counter(df: DataFrame, counter: Column) -> DataFrame:
        return df.select(*ROUTE_KEY, counter.alias("counter"))

    tagged_dfs = [
        tag_with_counter(routes, F.lit("watched")),
        tag_with_counter(explode_polls(snapshots, "line", "direction"), F.lit("polls")),
        tag_with_counter(positions, F.lit("positions")),
        tag_with_counter(
            rides.withColumn("source", F.col("from_source")), trip_counter
        ),
    ]
    counters = ("polls", "positions", "trips_to_park", "trips_to_home")
    status = (
        F.when(~F.col("watched"), "unwatched")
        .when(F.col("polls") == 0, "never_polled")
        .when(F.col("positions") == 0, "no_positions")
        .when(F.col("trips_to_park") + F.col("trips_to_home") == 0, "no_rides")
        .otherwise("ok")
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.bool_or(F.col("counter") == "watched").alias("watched"),
            *(F.count_if(F.col("counter") == name).alias(name) for name in counters),
        )
        .withColumn("status", status)
    )
