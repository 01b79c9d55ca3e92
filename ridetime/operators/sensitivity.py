"""Sensitivity analysis: recompute ride times under different parameter values.

The parameter is added as an extra key, so all values share one query plan and the snapshots are
read only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import RideRules, Zone
from ridetime.functions.instants import MINUTE, period_number
from ridetime.operators.cleaning import POINT_COLUMNS, deduplicate
from ridetime.operators.geofence import sightings
from ridetime.operators.ride_stats import summarise_rides
from ridetime.operators.trips import find_rides
from ridetime.schemas import TRACK_KEY


def by_zone_radius(
    positions: DataFrame,
    zones: Sequence[Zone],
    percentages: Sequence[int] = (50, 75, 100, 125, 150),
    rules: RideRules = RideRules(),
) -> DataFrame:
    """Compute ride counts and times with every zone radius scaled to each of ``percentages``."""
    expanded = positions.withColumn("radius_pct", F.explode(F.lit(list(percentages))))
    zone_sightings = sightings(expanded, zones, "radius_pct / 100")
    return summarise_rides(
        find_rides(zone_sightings, rules, ["radius_pct", *TRACK_KEY]),
        ["radius_pct", "trip"],
    )


def by_polling_interval(
    reports: DataFrame,
    zones: Sequence[Zone],
    intervals: Sequence[int] = (1, 2, 5, 10),
    rules: RideRules = RideRules(),
) -> DataFrame:
    """Compute ride counts and times with runs downsampled to each of ``intervals``, in minutes.

    Expects valid reports before deduplication, because a position from a skipped run may also
    appear in a sampled run.
    """
    interval_col = "interval_minutes"
    sampled = reports.select(
        *POINT_COLUMNS, "run_at", F.explode(F.lit(list(intervals))).alias(interval_col)
    ).filter(F.pmod(period_number("run_at", MINUTE), F.col(interval_col)) == 0)
    zone_sightings = sightings(
        deduplicate(sampled, within=[interval_col]).drop("run_at"), zones
    )
    return summarise_rides(
        find_rides(zone_sightings, rules, [interval_col, *TRACK_KEY]),
        [interval_col, "trip"],
    )
