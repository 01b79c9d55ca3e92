"""Classify departure outcomes and measure how collection gaps bias the published ride times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.config import MotionRules, RideRules, Zone
from ridetime.functions.instants import (
    elapsed_micros,
    elapsed_seconds,
    to_micros,
    ride_minutes,
)
from ridetime.functions.names import trip_label
from ridetime.operators.cleaning import POINT_COLUMNS
from ridetime.operators.geofence import distance_outside_zone_m, label_zones
from ridetime.operators.sequences import IS_OWN_ROW, SLICE, slice_with_overlap
from ridetime.operators.trips import sliced_by_vehicle

# The outcomes of departures that are published as trips.
PUBLISHED_OUTCOMES = ("arrived", "doubtful")

# Floating-point tolerance for a cumulative share that should equal a percentile exactly.
_ROUNDING_TOLERANCE = 1e-11


def classify_departures(
    positions: DataFrame,
    zones: Sequence[Zone],
    rules: RideRules = RideRules(),
    motion_rules: MotionRules = MotionRules(),
) -> DataFrame:
    """Return the last position and ``outcome`` of each departure towards the other of two zones.

    A trip is ``arrived`` if one bus was observed crossing both zone boundaries and on no other
    route in between. Otherwise it is ``doubtful``: usually two separate runs of a bus, merged
    across a collection gap.

    A track that doesn't arrive within the maximum ride duration is included if it ends closer to
    the destination than it began. Its outcome is the first that applies:

    * ``unidentified``: it has no vehicle id.
    * ``changed_sign``: the bus was observed on another line or direction.
    * ``overran``: it kept reporting beyond the maximum ride duration.
    * ``unseen_start``: it left during a reporting gap, so its start is unknown.
    * ``stalled``: it had stopped approaching before its reports ended.
    * ``cut_off``: it was still approaching when the bus stopped reporting on every route.

    ``minutes_seen`` is rounded the same way as ``ride_minutes``.
    """
    max_ride_seconds = rules.max_ride.total_seconds()

    def is_within_max_step(start_col: str, end_col: str) -> Column:
        return elapsed_micros(start_col, end_col) <= to_micros(motion_rules.max_step)

    def is_within_max_ride(time_col: str) -> Column:
        return (
            elapsed_seconds("departed_at", time_col) <= max_ride_seconds
        ).eqNullSafe(True)

    def compute_progress_m(from_col: str) -> Column:
        initial_distance_m = distance_outside_zone_m(
            zones, "destination", f"{from_col}.lat", f"{from_col}.lon"
        )
        return initial_distance_m - distance_outside_zone_m(zones, "destination")

    observed_seconds = elapsed_seconds("departed_at", "position_at")
    is_trip = F.expr("zone = destination") & (
        observed_seconds >= rules.min_ride.total_seconds()
    )
    ends_en_route = (
        F.isnull("zone")
        & ~is_within_max_ride("next_at")
        & (compute_progress_m("start") > 0)
    )
    seen_on_other_route = F.col("elsewhere") > F.col("start.elsewhere")
    is_departure_observed = is_within_max_step("departed_at", "start.next_at")
    is_confirmed = (
        is_departure_observed
        & is_within_max_step("prev_at", "position_at")
        & ~seen_on_other_route
    )
    keeps_reporting = is_within_max_ride("bus_next_at") | is_within_max_step(
        "position_at", "bus_next_at"
    )
    continues_on_other_route = keeps_reporting & ~F.expr("bus_next_at <=> next_at")
    arrives_on_other_route = is_within_max_ride("start.bus_in_zone_at")
    outcome = (
        F.when(is_trip & is_confirmed & F.isnotnull("vehicle"), "arrived")
        .when(is_trip, "doubtful")
        .when(F.isnull("vehicle"), "unidentified")
        .when(
            seen_on_other_route | continues_on_other_route | arrives_on_other_route,
            "changed_sign",
        )
        .when(keeps_reporting, "overran")
        .when(~is_departure_observed, "unseen_start")
        .when(compute_progress_m("lately") <= 2 * motion_rules.standing_m, "stalled")
        .otherwise("cut_off")
    )

    labelled_df = label_zones(positions.select(*POINT_COLUMNS), zones)
    sliced_df = slice_with_overlap(
        labelled_df, "position_at", after=rules.reach + motion_rules.max_step
    )
    other_zones = [F.when(F.col("origin") != zone.name, zone.name) for zone in zones]
    return (
        _with_context(sliced_by_vehicle(sliced_df), motion_rules)
        .filter(f"start.{IS_OWN_ROW}")
        .withColumns(
            {"origin": F.col("start.zone"), "departed_at": F.col("start.position_at")}
        )
        .withColumn("destination", F.coalesce(*other_zones))
        .filter(is_within_max_ride("position_at") & (is_trip | ends_en_route))
        .select(
            trip_label("origin", "destination").alias("trip"),
            *POINT_COLUMNS,
            "origin",
            "destination",
            "departed_at",
            ride_minutes(observed_seconds).alias("minutes_seen"),
            outcome.alias("outcome"),
        )
    )


def unfinished_rides(
    positions: DataFrame, zones: Sequence[Zone], rules: RideRules = RideRules()
) -> DataFrame:
    """Return the rows of :func:`classify_departures` that are not published as trips.

    For the latest positions, these are the rides still in progress.
    """
    return classify_departures(positions, zones, rules).filter(
        ~F.col("outcome").isin(*PUBLISHED_OUTCOMES)
    )


def pause_bias(
    departures: DataFrame, percentiles: Sequence[int] = (50, 90)
) -> DataFrame:
    """Compute published and bias-corrected percentiles per trip from :func:`classify_departures`.

    Collection gaps bias ride times in both directions. They add ``doubtful`` trips, which are slow;
    ``watched_p<pct>_minutes`` excludes those. They also cut off long rides more often than short
    ones, so the remaining trips look too fast. The Kaplan-Meier estimate
    ``adjusted_p<pct>_minutes`` corrects for this by treating ``cut_off`` rides as right-censored.
    It is null if too few rides finished.
    """
    outcome_groups = {
        "trips": PUBLISHED_OUTCOMES,
        "arrived": ["arrived"],
        "cut_off": ["cut_off"],
    }
    histogram = departures.groupBy("trip", "minutes_seen").agg(
        *(
            F.count_if(F.col("outcome").isin(*outcomes)).alias(name)
            for name, outcomes in outcome_groups.items()
        )
    )
    running_window = Window.partitionBy("trip").orderBy("minutes_seen")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exit_count = F.col("arrived") + F.col("cut_off")
    at_risk = (
        F.sum(exit_count).over(full_window)
        - F.sum(exit_count).over(running_window)
        + exit_count
    )

    def compute_cdf(count_col: str) -> Column:
        return F.try_divide(
            F.sum(count_col).over(running_window), F.sum(count_col).over(full_window)
        )

    # Cumulative distribution of ride duration for each estimator.
    cdfs = {
        "p": compute_cdf("trips"),
        "watched_p": compute_cdf("arrived"),
        "adjusted_p": 1 - F.product(1 - F.col("hazard")).over(running_window),
    }
    percentile_aggs = [
        F.min(
            F.when(
                F.col(cdf_col) > pct / 100 - _ROUNDING_TOLERANCE, F.col("minutes_seen")
            )
        ).alias(f"{cdf_col}{pct}_minutes")
        for pct in percentiles
        for cdf_col in cdfs
    ]
    return (
        histogram.withColumn("hazard", F.try_divide("arrived", at_risk))
        .withColumns(cdfs)
        .groupBy("trip")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(F.col("trips") - F.col("arrived")).alias("doubtful"),
            F.sum("cut_off").alias("cut_off"),
            *percentile_aggs,
        )
    )


def _with_context(sliced_df: DataFrame, motion_rules: MotionRules) -> DataFrame:
    """Add window columns per vehicle across all routes (``bus_...``) and per track.

    ``start`` is the track's previous sighting. ``lately`` is its latest position at least
    ``max_step`` earlier, or ``start`` if that is more recent. ``elsewhere`` is a running count of
    the timestamps at which the bus appeared only on other tracks.
    """
    vehicle_window = Window.partitionBy("vehicle", SLICE)
    lookahead_window = vehicle_window.orderBy(F.desc("micros")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    track_window = Window.partitionBy("vehicle", SLICE, "line", "direction").orderBy(
        "micros"
    )
    lookback_window = track_window.rangeBetween(
        Window.unboundedPreceding, -to_micros(motion_rules.max_step)
    )
    position_cols = "position_at", "lat", "lon"
    sighting = F.struct(
        *position_cols, "zone", "next_at", "elsewhere", "bus_in_zone_at", IS_OWN_ROW
    )
    vehicle_cols = {
        "bus_next_at": F.min("position_at").over(lookahead_window),
        "bus_in_zone_at": F.min(F.when(F.isnotnull("zone"), F.col("position_at"))).over(
            lookahead_window
        ),
        "bus_instants": F.dense_rank().over(vehicle_window.orderBy("micros")),
    }
    track_cols = {
        "prev_at": F.lag("position_at").over(track_window),
        "next_at": F.lead("position_at").over(track_window),
        "elsewhere": F.col("bus_instants") - F.row_number().over(track_window),
        "lately": F.last(F.struct(*position_cols)).over(lookback_window),
    }
    return (
        sliced_df.withColumn("micros", F.unix_micros("position_at"))
        .withColumns(vehicle_cols)
        .withColumns(track_cols)
        .withColumn("sighting", F.when(F.isnotnull("zone"), sighting))
        .withColumn("start", F.expr("lag(sighting) IGNORE NULLS").over(track_window))
        .withColumn(
            "lately",
            F.greatest(
                "lately", F.struct(*(f"start.{name}" for name in position_cols))
            ),
        )
    )
