"""Estimate p50 and p90 ride times for every hour, including hours with few or no rides.

Each bucket's histogram is smoothed with weighted rides from similar buckets. The smoothing weight
is capped, so an hour with many rides converges to its own empirical percentiles.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.config import HOME, PARK
from ridetime.operators.quantiles import (
    merge_histogram_quantiles,
    ride_histogram,
    with_ranks,
)
from ridetime.operators.ride_stats import with_calendar
from ridetime.schemas import BUCKET_KEY
from ridetime.sources.scratch import checkpoint_df

TRIP_LABELS = (f"{HOME}_to_{PARK.name}", f"{PARK.name}_to_{HOME}")
DAY_TYPES = ("weekday", "weekend")

# A bucket contributes at most this many rides of weight to a neighbour, times their similarity.
_MAX_SMOOTHING_RIDES = 40
_SIMILARITY_BY_HOUR_DISTANCE = {0: 1.0, 1: 0.5, 2: 0.1}
_OTHER_TRIP_SIMILARITY = 0.5
_OTHER_DAY_TYPE_SIMILARITY = 0.1
# Weights are integers, in millionths of a ride, so their sums don't depend on row order.
_WEIGHT_SCALE = 1_000_000


def estimate_quantiles(
    trips: DataFrame, labels: tuple[str, str] = TRIP_LABELS
) -> DataFrame:
    """Return ``training_trips``, ``p50_minutes`` and ``p90_minutes`` for both trips' 96 buckets.

    A bucket that is still empty after smoothing falls back to the global percentiles.
    """
    histogram = checkpoint_df(ride_histogram(with_calendar(trips), BUCKET_KEY))
    trip_counts = histogram.groupBy(*BUCKET_KEY).agg(
        F.sum("trips").alias("training_trips")
    )
    bucket_quantiles = merge_histogram_quantiles(
        _smooth_histogram(histogram, labels), BUCKET_KEY, [50, 90]
    ).drop("trips")
    pooled = histogram.withColumn("all", F.col("trips") > 0)
    global_quantiles = merge_histogram_quantiles(pooled, ["all"], [50, 90]).first()

    hours = trips.sparkSession.range(24, numPartitions=1)
    buckets = hours.select(F.col("id").cast("int").alias("hour_local"))
    for name, values in (("trip", labels), ("day_type", DAY_TYPES)):
        buckets = buckets.withColumn(name, F.explode(F.lit(list(values))))
    estimates = buckets.join(trip_counts, list(BUCKET_KEY), "left").join(
        bucket_quantiles, list(BUCKET_KEY), "left"
    )
    fallback = (
        {name: global_quantiles[name] for name in ("p50_minutes", "p90_minutes")}
        if global_quantiles
        else {}
    )
    return estimates.fillna({"training_trips": 0, **fallback})


def _smooth_histogram(histogram: DataFrame, labels: tuple[str, str]) -> DataFrame:
    """Explode each histogram row into weighted rows for its own bucket and its neighbours."""
    neighbour = F.col("loan")
    neighbour_weight = neighbour["likeness"] * F.least(
        _MAX_SMOOTHING_RIDES / F.col("total"), F.lit(1.0)
    )
    weight = (
        F.when(neighbour["likeness"] == 1, 1.0).otherwise(neighbour_weight)
        * _WEIGHT_SCALE
    )
    return (
        with_ranks(histogram, BUCKET_KEY, "ride_minutes", "trips")
        .withColumn("loan", F.explode(_neighbour_offsets()))
        .select(
            _swap_value_if("trip", labels, neighbour["other_trip"]),
            _swap_value_if("day_type", DAY_TYPES, neighbour["other_day_type"]),
            F.pmod(F.col("hour_local") + neighbour["hours"], F.lit(24)).alias(
                "hour_local"
            ),
            "ride_minutes",
            F.ceil(weight * F.col("trips")).alias("trips"),
        )
    )


def _neighbour_offsets() -> Column:
    max_offset = max(_SIMILARITY_BY_HOUR_DISTANCE)
    offsets = itertools.product(
        range(-max_offset, max_offset + 1), (False, True), (False, True)
    )
    return F.array(*[_neighbour_offset(*offset) for offset in offsets])


def _neighbour_offset(
    hour_offset: int, other_trip: bool, other_day_type: bool
) -> Column:
    similarity = _SIMILARITY_BY_HOUR_DISTANCE[abs(hour_offset)]
    similarity *= (
        _OTHER_TRIP_SIMILARITY**other_trip * _OTHER_DAY_TYPE_SIMILARITY**other_day_type
    )
    return F.struct(
        F.lit(hour_offset).alias("hours"),
        F.lit(other_trip).alias("other_trip"),
        F.lit(other_day_type).alias("other_day_type"),
        F.lit(similarity).alias("likeness"),
    )


def _swap_value_if(name: str, values: tuple[str, str], swap: Column) -> Column:
    return (
        F.when((F.col(name) == values[0]) != swap, values[0])
        .otherwise(values[1])
        .alias(name)
    )
