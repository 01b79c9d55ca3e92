"""Vehicle activity and movement metrics derived from cleaned positions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import LOCAL_TIME_ZONE, MotionRules
from ridetime.functions.geo import haversine_m, grid_cell, speed_kmh
from ridetime.functions.instants import (
    HOUR,
    MINUTE,
    elapsed_micros,
    floor_to,
    time_of_week,
    to_local_time,
)
from ridetime.operators.cleaning import (
    POINT_COLUMNS,
    drop_missing_vehicle_ids,
    deduplicate_by_vehicle_time,
)
from ridetime.operators.sequences import (
    sessionize_events,
    with_lag_lead,
    with_bounded_lag,
)
from ridetime.relations import evaluated_once
from ridetime.schemas import POSITION_KEY, TRACK_KEY

LAG_COLUMNS = {"prev_at": "position_at", "prev_lat": "lat", "prev_lon": "lon"}
_LEAD_COLUMNS = {"next_at": "position_at", "next_lat": "lat", "next_lon": "lon"}


def with_steps(positions: DataFrame, max_step: timedelta) -> DataFrame:
    """Add the previous position, ``step_m`` and ``step_micros`` to each position.

    These are null where the track's previous position is more than ``max_step`` earlier. Positions
    without a vehicle id are dropped.
    """
    points = drop_missing_vehicle_ids(positions).select(*POINT_COLUMNS)
    lagged_df = with_bounded_lag(
        points, TRACK_KEY, "position_at", max_step, LAG_COLUMNS
    )
    return lagged_df.select(
        "*",
        evaluated_once(haversine_m("prev_lat", "prev_lon", "lat", "lon")).alias(
            "step_m"
        ),
        elapsed_micros("prev_at", "position_at").alias("step_micros"),
    )


def minute_positions(positions: DataFrame) -> DataFrame:
    """Downsample to the latest position per track and minute, with a ``positions`` count."""
    latest_coords = {
        name: F.max_by(name, "position_at").alias(name) for name in ("lat", "lon")
    }
    return positions.groupBy(
        *TRACK_KEY, floor_to("position_at", MINUTE).alias("minute_at")
    ).agg(
        F.max("position_at").alias("position_at"),
        *latest_coords.values(),
        F.count("*").alias("positions")
    )


def find_spikes(positions: DataFrame, rules: MotionRules = MotionRules()) -> DataFrame:
    """Return positions whose incoming and outgoing speeds both exceed the limit, with both speeds.

    Each position is checked once, against its original neighbours. Track endpoints and positions
    without a vehicle id are never spikes.
    """
    speeds = {
        "speed_in_kmh": speed_kmh(
            haversine_m("prev_lat", "prev_lon", "lat", "lon"),
            elapsed_micros("prev_at", "position_at"),
        ),
        "speed_out_kmh": speed_kmh(
            haversine_m("lat", "lon", "next_lat", "next_lon"),
            elapsed_micros("position_at", "next_at"),
        ),
    }
    too_fast_in, too_fast_out = (F.col(name) > rules.max_speed_kmh for name in speeds)
    points = drop_missing_vehicle_ids(positions).select(*POINT_COLUMNS)
    windowed_df = with_lag_lead(
        points, TRACK_KEY, "position_at", LAG_COLUMNS, _LEAD_COLUMNS
    )
    return (
        windowed_df.withColumns(speeds)
        .filter(too_fast_in & too_fast_out)
        .select(*POINT_COLUMNS, *speeds)
    )


def vehicle_assignments(
    positions: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each bus's positions by line and direction, splitting at gaps over ``max_gap``."""
    timeline = deduplicate_by_vehicle_time(positions.select(*POSITION_KEY))
    return sessionize_events(
        timeline,
        ["vehicle"],
        "position_at",
        "positions",
        ["line", "direction"],
        max_gap,
    )


def fleet_activity(positions: DataFrame) -> DataFrame:
    """Count the buses in service per line and UTC hour, and how many of them are accessible."""
    per_vehicle_df = positions.groupBy(
        "line", floor_to("position_at", HOUR).alias("hour_start"), "vehicle"
    ).agg(F.count("*").alias("positions"), F.bool_or("accessible").alias("accessible"))
    has_vehicle_id = F.col("vehicle").isNotNull()
    return (
        per_vehicle_df.groupBy("line", "hour_start")
        .agg(
            F.sum("positions").alias("positions"),
            F.sum(F.when(has_vehicle_id, 0).otherwise(F.col("positions"))).alias(
                "unidentified"
            ),
            F.count("vehicle").alias("vehicles"),
            F.count_if(has_vehicle_id & F.col("accessible")).alias(
                "accessible_vehicles"
            ),
        )
        .withColumn("accessible_share", F.try_divide("accessible_vehicles", "vehicles"))
    )


def speed_grid(
    positions: DataFrame,
    cells_per_degree: int = 200,
    rules: MotionRules = MotionRules(),
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Compute mean speed by the grid cell, day type and local hour in which each step starts."""
    steps = with_steps(positions, rules.max_step)
    cell_cols = grid_cell("prev_lat", "prev_lon", cells_per_degree)
    time_cols = time_of_week(to_local_time("prev_at", time_zone))
    mean_kmh = speed_kmh(F.sum("step_m"), F.sum(F.col("step_micros").cast("double")))
    return (
        steps.filter(
            speed_kmh(F.col("step_m"), F.col("step_micros")) <= rules.max_speed_kmh
        )
        .withColumns(cell_cols | time_cols)
        .groupBy(*cell_cols, *time_cols)
        .agg(F.count("*").alias("segments"), mean_kmh.alias("mean_kmh"))
    )
