"""Batch lookups of typical and recent ride times for a table of requests."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import LOCAL_TIME_ZONE
from ridetime.functions.instants import (
    HOUR,
    add_interval,
    to_tenths,
    time_of_week,
    to_local_time,
)
from ridetime.operators.sequences import with_running_aggregates
from ridetime.schemas import BUCKET_KEY
from ridetime.sources.scratch import lookup_table


def typical_ride_lookup(
    requests: DataFrame, stats: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Join requests to ride statistics on trip, day type and hour; ``trips`` is 0 if unmatched."""
    keyed_requests = requests.distinct().withColumns(
        time_of_week(to_local_time("asked_at", time_zone))
    )
    enriched = keyed_requests.join(
        lookup_table(stats), list(BUCKET_KEY), "left"
    ).fillna({"trips": 0})
    return enriched.select(
        "request_id", "day_type", "hour_local", "trips", "p50_minutes", "p90_minutes"
    )


def recent_ride_lookup(
    requests: DataFrame, trips: DataFrame, window: timedelta = HOUR
) -> DataFrame:
    """Return recent ride statistics and the latest ride for each request's trip.

    The statistics cover rides that ended within ``window`` before the request.
    """
    arrivals = trips.select(
        "trip",
        "arrived_at",
        add_interval("arrived_at", window).alias("stale_at"),
        F.lit(1).alias("recent_trips"),
        to_tenths("ride_minutes").alias("recent_tenths"),
        # Negate the duration so that max picks the latest arrival, then the fastest ride on ties.
        F.struct("arrived_at", (-F.col("ride_minutes")).alias("negated")).alias("last"),
    )
    sums = ["recent_trips", "recent_tenths"]
    totals = recent_totals(
        requests, "asked_at", arrivals, ["trip"], sums, maxima=["last"]
    )
    enriched = (
        requests.distinct().join(totals, ["trip", "asked_at"], "left").fillna(0, sums)
    )
    return enriched.select(
        "request_id",
        "recent_trips",
        (F.try_divide("recent_tenths", "recent_trips") / 10).alias(
            "recent_mean_minutes"
        ),
        F.col("last.arrived_at").alias("last_arrived_at"),
        (-F.col("last.negated")).alias("last_ride_minutes"),
    )


def recent_totals(
    probes: DataFrame,
    time_col: str,
    arrivals: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Aggregate arrivals as of each distinct ``keys`` and ``time_col`` value in ``probes``.

    The integer columns ``sums`` are summed over arrivals with ``arrived_at <= time_col < stale_at``;
    ``maxima`` are taken over all arrivals up to ``time_col``.

    To avoid a range join, each arrival emits a positive delta at ``arrived_at`` and a negative one
    at ``stale_at``. The running total then gives the result at each probe timestamp.
    """
    sign = F.col("sign")
    deltas = arrivals.withColumn("sign", F.explode(F.lit([1, -1]))).select(
        *keys,
        F.when(sign > 0, F.col("arrived_at"))
        .otherwise(F.col("stale_at"))
        .alias(time_col),
        *[(sign * F.col(name)).alias(name) for name in sums],
        *maxima,
    )
    probe_times = probes.select(*keys, time_col).dropna()
    aggregates = {name: (F.sum, name) for name in sums} | {
        name: (F.max, name) for name in maxima
    }
    timeline = (
        deltas.unionByName(probe_times, allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(*[agg_func(name).alias(name) for agg_func, name in aggregates.values()])
    )
    return with_running_aggregates(timeline, keys, time_col, aggregates).select(
        *keys, time_col, *aggregates
    )
