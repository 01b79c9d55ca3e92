"""Detect rides between zones, from the last sighting in one to the first sighting in the next.

The end of a visit and the start of the following one are consecutive sightings, so rides are
derived directly from sightings, in one pass and without building visits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridetime.config import RideRules, Zone
from ridetime.functions.geo import haversine_m
from ridetime.functions.instants import (
    elapsed_minutes,
    elapsed_seconds,
    ride_minutes,
    to_local_time,
)
from ridetime.functions.names import trip_label
from ridetime.operators.cleaning import POINT_COLUMNS, deduplicate_by_vehicle_time
from ridetime.operators.geofence import distance_outside_zone_m, label_zones, sightings
from ridetime.operators.quantiles import integer_quantiles
from ridetime.operators.sequences import (
    IS_OWN_ROW,
    SLICE,
    slice_with_overlap,
    with_bounded_lag,
)
from ridetime.schemas import TRACK_KEY


def ride_seconds() -> Column:
    """Return the duration from ``departed_at`` to ``arrived_at`` in whole seconds."""
    return elapsed_seconds("departed_at", "arrived_at")


def is_ride(rules: RideRules) -> Column:
    """Return whether two sightings are in different zones and a valid ride duration apart."""
    duration_bounds = int(rules.min_ride.total_seconds()), int(
        rules.max_ride.total_seconds()
    )
    return F.expr("origin != destination") & ride_seconds().between(*duration_bounds)


def find_rides(
    sightings_df: DataFrame,
    rules: RideRules = RideRules(),
    keys: Sequence[str] = TRACK_KEY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Detect rides between consecutive sightings of each key.

    Returns the arrival rows, with ``origin``, ``destination``, ``trip``, ``departed_at``,
    ``arrived_at``, ``ride_minutes`` and the departure's ``carry`` columns as ``from_<name>``.
    """
    departure_cols = {"origin": "zone", "departed_at": "position_at"}
    departure_cols |= {f"from_{name}": name for name in carry}
    pairs = with_bounded_lag(
        sightings_df, keys, "position_at", rules.reach, departure_cols
    )
    pairs = pairs.withColumnsRenamed(
        {"zone": "destination", "position_at": "arrived_at"}
    )
    return _with_trip_columns(pairs.filter(is_ride(rules)))


def find_trips(
    positions: DataFrame, zones: Sequence[Zone], rules: RideRules = RideRules()
) -> DataFrame:
    """Return each track's rides between ``zones`` in the published schema, without coordinates."""
    return find_rides(sightings(positions, zones), rules).select(
        "trip",
        *TRACK_KEY,
        "departed_at",
        "arrived_at",
        "ride_minutes",
        to_local_time("departed_at", rules.time_zone).alias("departed_local"),
    )


def find_missed_rides(
    sightings_df: DataFrame, rules: RideRules = RideRules()
) -> DataFrame:
    """Return rides that per-track detection misses because the bus changed line or direction."""
    route_cols = ("line", "direction")
    rides = find_rides(
        deduplicate_by_vehicle_time(sightings_df),
        rules,
        keys=["vehicle"],
        carry=route_cols,
    )
    same_line, same_direction = (
        F.col(name).eqNullSafe(F.col(f"from_{name}")) for name in route_cols
    )
    return rides.filter(~(same_line & same_direction)).select(
        "trip",
        "vehicle",
        "departed_at",
        "arrived_at",
        "ride_minutes",
        "from_line",
        "from_direction",
        F.col("line").alias("to_line"),
        F.col("direction").alias("to_direction"),
    )


def ride_steps(
    positions: DataFrame, zones: Sequence[Zone], rules: RideRules = RideRules()
) -> DataFrame:
    """Return each trip's steps: the positions after departure, up to and including the arrival.

    Each row has the position, the previous one (``prev_at``, ``prev_lat``, ``prev_lon``) and the
    columns of :func:`find_rides`. The steps of a trip share a ``SLICE``, so grouping by slice,
    track and departure needs no further shuffle, and no range join is required.
    """
    return _steps(_slice_for_rides(positions, zones, rules), rules)


def interpolate_trips(
    positions: DataFrame, zones: Sequence[Zone], rules: RideRules = RideRules()
) -> DataFrame:
    """Return each trip with ``refined_minutes``, the estimated time between zone boundaries.

    A bus leaves its zone some time after the last sighting there, and enters the next some time
    before the first. Both crossing times are interpolated from distances to the zone's centre.
    """
    prev_point = ("prev_lat", "prev_lon")
    current_point = ("lat", "lon")
    step_minutes = elapsed_minutes("prev_at", "position_at")
    minutes_in_origin = F.when(
        F.col("prev_at") == F.col("departed_at"),
        step_minutes * _fraction_in_zone(zones, "origin", prev_point, current_point),
    )
    minutes_in_destination = F.when(
        F.col("position_at") == F.col("arrived_at"),
        step_minutes
        * _fraction_in_zone(zones, "destination", current_point, prev_point),
    )
    total_minutes = F.max(elapsed_minutes("departed_at", "arrived_at"))
    return (
        ride_steps(positions, zones, rules)
        .groupBy(SLICE, "trip", *TRACK_KEY, "departed_at", "ride_minutes")
        .agg(
            (
                total_minutes - F.max(minutes_in_origin) - F.max(minutes_in_destination)
            ).alias("refined_minutes")
        )
        .drop(SLICE)
    )


def trip_evidence(
    positions: DataFrame, zones: Sequence[Zone], rules: RideRules = RideRules()
) -> DataFrame:
    """Compute coverage metrics per trip, and count its bus's mid-trip positions on other routes."""
    sliced_df = sliced_by_vehicle(_slice_for_rides(positions, zones, rules))
    # With running counts per vehicle, the number of positions in a time range is a subtraction.
    vehicle_window = Window.partitionBy("vehicle", SLICE).orderBy("position_at")
    counted_df = sliced_df.withColumns(
        {
            "seen_before": F.rank().over(vehicle_window) - 1,
            "seen_until": F.count("*").over(vehicle_window),
        }
    )
    intermediate_count = F.count("*") - 1
    other_route_count = (
        F.max("seen_before") - F.min("prev_seen_until") - intermediate_count
    )
    return (
        _steps(counted_df, rules, carry=["seen_until"])
        .groupBy(SLICE, "trip", *TRACK_KEY, "departed_at")
        .agg(
            (F.count("*") + 1).alias("positions"),
            F.max(elapsed_seconds("prev_at", "position_at")).alias("longest_gap_s"),
            (F.sum(haversine_m("prev_lat", "prev_lon", "lat", "lon")) / 1000).alias(
                "path_km"
            ),
            F.when(F.col("vehicle").isNotNull(), other_route_count).alias(
                "positions_elsewhere"
            ),
        )
        .drop(SLICE)
    )


def progress_profile(
    positions: DataFrame, zones: Sequence[Zone], rules: RideRules = RideRules()
) -> DataFrame:
    """Compute the median and p90 seconds spent in each kilometre from the destination.

    A step is bucketed by the kilometre in which it ends, measured from the destination's boundary.
    Buckets where ``p90_s`` far exceeds ``p50_s`` show where delays occur.
    """
    km_left = F.greatest(
        F.floor(distance_outside_zone_m(zones, "destination") / 1000), F.lit(0)
    )
    per_km_df = (
        ride_steps(positions, zones, rules)
        .groupBy(SLICE, "trip", *TRACK_KEY, "departed_at", km_left.alias("km_left"))
        .agg(F.sum(elapsed_seconds("prev_at", "position_at")).alias("seconds"))
    )
    percentiles = {"p50_s": 50, "p90_s": 90}
    return integer_quantiles(
        per_km_df, ["trip", "km_left"], "seconds", percentiles, "rides"
    )


def sliced_by_vehicle(sliced_df: DataFrame) -> DataFrame:
    """Add the route to ``SLICE`` where the vehicle id is null, as those rows span many buses."""
    fallback_key = F.when(F.col("vehicle").isNull(), F.struct("line", "direction"))
    return sliced_df.withColumn(SLICE, F.struct(SLICE, fallback_key))


def _with_trip_columns(rides: DataFrame) -> DataFrame:
    return rides.withColumns(
        {
            "trip": trip_label("origin", "destination"),
            "ride_minutes": ride_minutes(ride_seconds()),
        }
    )


def _slice_for_rides(
    positions: DataFrame, zones: Sequence[Zone], rules: RideRules
) -> DataFrame:
    """Label positions by zone and slice them so each ride is contained in its departure's slice."""
    labelled_df = label_zones(positions.select(*POINT_COLUMNS), zones)
    return slice_with_overlap(labelled_df, "position_at", after=rules.reach)


def _track_window() -> WindowSpec:
    return Window.partitionBy("vehicle", SLICE, "line", "direction").orderBy(
        "position_at"
    )


def _steps(
    sliced_df: DataFrame, rules: RideRules, carry: Sequence[str] = ()
) -> DataFrame:
    track_window = _track_window()
    sighting = F.when(
        F.col("zone").isNotNull(), F.struct("zone", "position_at", IS_OWN_ROW)
    )
    windowed_df = sliced_df.withColumn("sighting", sighting).withColumns(
        {
            "start": F.expr("lag(sighting) IGNORE NULLS").over(track_window),
            "end": F.coalesce(
                "sighting", F.expr("lead(sighting) IGNORE NULLS").over(track_window)
            ),
            "prev_at": F.lag("position_at").over(track_window),
            **{
                f"prev_{name}": F.lag(name).over(track_window)
                for name in ("lat", "lon", *carry)
            },
        }
    )
    steps = windowed_df.filter(F.col("start")[IS_OWN_ROW]).withColumns(
        {
            "origin": F.col("start.zone"),
            "departed_at": F.col("start.position_at"),
            "destination": F.col("end.zone"),
            "arrived_at": F.col("end.position_at"),
        }
    )
    return _with_trip_columns(steps.filter(is_ride(rules))).drop(
        "sighting", "start", "end", "zone", IS_OWN_ROW
    )


def _fraction_in_zone(
    zones: Sequence[Zone],
    zone_col: str,
    inner_point: tuple[str, str],
    outer_point: tuple[str, str],
) -> Column:
    """Return the fraction of the step from ``inner_point`` to ``outer_point`` inside the zone."""
    inner_m, outer_m = (
        distance_outside_zone_m(zones, zone_col, *point)
        for point in (inner_point, outer_point)
    )
    return F.when(
        outer_m > inner_m, F.least(-inner_m / (outer_m - inner_m), F.lit(1.0))
    ).otherwise(0.0)
