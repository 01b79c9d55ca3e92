"""Predict the remaining minutes for a bus in transit between zones.

Remaining distance is the strongest predictor, followed by the pace of the ride so far.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import RideRules, Zone
from ridetime.functions.instants import (
    MINUTE,
    elapsed_minutes,
    time_of_week,
    to_local_time,
)
from ridetime.models.effects import (
    Effects,
    from_log_units,
    clamp_and_round,
    to_log_units,
)
from ridetime.operators.cleaning import POINT_COLUMNS, drop_missing_vehicle_ids
from ridetime.operators.geofence import distance_outside_zone_m
from ridetime.operators.trips import ride_steps
from ridetime.operators.unfinished import unfinished_rides
from ridetime.schemas import BUCKET_KEY, TRACK_KEY
from ridetime.sources.scratch import working_copies
from ridetime.sources.tables import TableSpec, Table

FACTORS = (
    ("trip", "quarter_km_left"),
    ("trip", "km_left", "pace"),
    ("trip", "line", "km_left"),
    BUCKET_KEY,
)
EFFECTS = TableSpec(
    "Remaining-time model: the effect of each level of each factor, in thousandths of a logarithm.",
    "stage int, trip string, line string, quarter_km_left bigint, km_left bigint, pace bigint, "
    "day_type string, hour_local int, effect bigint",
    split_by="stage",
)

# Pace is noisy at the start of a ride, so it is smoothed with this prior time and distance.
_HEAD_START_MINUTES, _HEAD_START_M = 2, 800


def build_training_examples(
    positions: DataFrame, zones: Sequence[Zone], rules: RideRules = RideRules()
) -> DataFrame:
    """Return the positions strictly between departure and arrival, with ``remaining_minutes``."""
    steps = ride_steps(positions, zones, rules)
    in_transit = steps.filter(F.col("position_at") < F.col("arrived_at"))
    remaining = elapsed_minutes("position_at", "arrived_at").alias("remaining_minutes")
    ride_columns = ("origin", "destination", "departed_at", "arrived_at")
    return in_transit.select("trip", *POINT_COLUMNS, *ride_columns, remaining)


def train(
    examples: DataFrame,
    zones: Sequence[Zone],
    table: str,
    rules: RideRules = RideRules(),
) -> None:
    """Fit the model to the output of :func:`build_training_examples` and store it in ``table``."""
    target = to_log_units(F.col("remaining_minutes") + 1).alias("target")
    columns = sorted({name for factor in FACTORS for name in factor})
    features = _with_features(examples, zones, rules).select(*columns, target)
    with working_copies(examples.sparkSession, "features") as materialize:
        effects = Effects.fit(materialize(features), F.col("target"), FACTORS)
    effects.store(Table.open(examples.sparkSession, table, EFFECTS))


def predict(
    buses: DataFrame, zones: Sequence[Zone], table: str, rules: RideRules = RideRules()
) -> DataFrame:
    """Add ``predicted_minutes`` to ``buses`` using the model stored in ``table``.

    Uses each row's position, line and trip (with ``origin``, ``destination`` and ``departed_at``).
    """
    effects = Effects.load(Table.existing(buses.sparkSession, table, EFFECTS), FACTORS)
    minutes = clamp_and_round(
        from_log_units(F.col("expected")) - 1, 0.0, rules.max_ride / MINUTE
    )
    scored = effects.apply(_with_features(buses, zones, rules))
    return scored.select(*buses.columns, minutes.alias("predicted_minutes"))


def predict_arrivals(
    positions: DataFrame,
    now: datetime,
    zones: Sequence[Zone],
    table: str,
    rules: RideRules = RideRules(),
    max_staleness: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Return the buses in transit at ``now`` with their predicted arrival times."""
    position_at = F.col("position_at")
    recent = drop_missing_vehicle_ids(positions).filter(
        position_at.between(now - max_staleness - rules.reach, now)
    )
    is_current = (position_at >= now - max_staleness) & (
        F.col("outcome") != "changed_sign"
    )
    in_transit = unfinished_rides(recent, zones, rules).filter(is_current)
    remaining_seconds = F.rint(F.col("predicted_minutes") * 60).cast("bigint")
    return predict(in_transit, zones, table, rules).select(
        "trip",
        *TRACK_KEY,
        "departed_at",
        position_at.alias("last_seen_at"),
        F.timestamp_seconds(F.unix_seconds(position_at) + remaining_seconds).alias(
            "expected_at"
        ),
    )


def _with_features(
    buses: DataFrame, zones: Sequence[Zone], rules: RideRules
) -> DataFrame:
    smoothed_minutes = (
        elapsed_minutes("departed_at", "position_at") + _HEAD_START_MINUTES
    )
    pace = smoothed_minutes / (distance_outside_zone_m(zones, "origin") + _HEAD_START_M)
    return buses.withColumn(
        "left_m", distance_outside_zone_m(zones, "destination")
    ).withColumns(
        {
            "quarter_km_left": F.floor(F.col("left_m") / 250),
            "km_left": F.floor(F.col("left_m") / 1000),
            "pace": F.floor(F.log(pace) * 10),
            **time_of_week(to_local_time("departed_at", rules.time_zone)),
        }
    )
