"""Departure headways, bus bunching and expected wait times for each line."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import CleaningRules
from ridetime.functions.instants import (
    DAY,
    MINUTE,
    elapsed_micros,
    elapsed_seconds,
    to_micros,
)
from ridetime.operators.cleaning import drop_failed_polls, explode_polls
from ridetime.operators.monitoring import snapshots_with_run_time
from ridetime.operators.ride_stats import with_calendar
from ridetime.operators.sequences import with_lag_lead, with_running_aggregates
from ridetime.sources.scratch import checkpoint_df


def collection_pauses(
    snapshots: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return ``(line, paused_at, resumed_at)`` for consecutive successful polls of a line that are
    more than ``rules.max_age`` apart, so valid reports can't cover the whole interval.
    """
    polls = drop_failed_polls(
        explode_polls(snapshots_with_run_time(snapshots), "line", "error")
    )
    runs = polls.select("line", F.col("run_at").alias("resumed_at")).distinct()
    intervals = with_lag_lead(
        runs, ["line"], "resumed_at", {"paused_at": "resumed_at"}, span=DAY
    )
    return intervals.filter(
        elapsed_micros("paused_at", "resumed_at") > to_micros(rules.max_age)
    )


def departure_headways(
    trips: DataFrame,
    pauses: DataFrame | None = None,
    bunched_within: timedelta = 2 * MINUTE,
) -> DataFrame:
    """Compute headway statistics per trip, line and day type.

    A headway is the time between consecutive departures in whole seconds, with no lower or upper
    limit. Departures may be missed during collection ``pauses``, so a headway that overlaps one
    only counts towards ``interrupted``. ``wait_minutes`` is the expected wait for a rider arriving
    at a random time: half the mean headway, or more if buses bunch.
    """
    route_key = ["trip", "line"]
    departure_counts = (
        with_calendar(trips).groupBy(*route_key, "day_type", "departed_at").count()
    )
    intervals = with_lag_lead(
        departure_counts, route_key, "departed_at", {"prev_at": "departed_at"}, span=DAY
    )
    is_interrupted = F.lit(False)
    if pauses is not None:
        intervals = _with_latest_resumption(intervals, pauses)
        is_interrupted = (F.col("resumed_at") > F.col("prev_at")).eqNullSafe(True)

    seconds = F.when(
        ~is_interrupted, elapsed_seconds("prev_at", "departed_at").cast("double")
    )
    # Each additional departure at the same timestamp counts as a zero-second headway.
    zero_headways = F.sum(F.col("count") - 1)
    headway_count = F.count(seconds) + zero_headways
    total_seconds = F.coalesce(F.sum(seconds), F.lit(0))
    bunched_count = F.count_if(seconds < bunched_within.total_seconds()) + zero_headways
    return (
        intervals.groupBy(*route_key, "day_type")
        .agg(
            headway_count.alias("headways"),
            (F.try_divide(total_seconds, headway_count) / 60).alias("mean_minutes"),
            (F.try_divide(F.sum(seconds * seconds), total_seconds) / 120).alias(
                "wait_minutes"
            ),
            F.try_divide(bunched_count, headway_count).alias("bunched_share"),
            F.count_if(is_interrupted).alias("interrupted"),
        )
        .filter("headways + interrupted > 0")
    )


def _with_latest_resumption(intervals: DataFrame, pauses: DataFrame) -> DataFrame:
    """Add ``resumed_at`` from the line's latest pause that began before each departure."""
    departures = intervals.select(
        "line", F.col("departed_at").alias("at"), F.struct("*").alias("gap")
    )
    timeline = (
        departures.unionByName(
            pauses.withColumnRenamed("paused_at", "at"), True
        ).groupBy("line", "at")
        # The list is bounded: at most one entry per trip label for each line and timestamp.
        .agg(
            F.collect_list("gap").alias("gaps"), F.max("resumed_at").alias("resumed_at")
        )
    )
    aggregates = {"resumed_at": (F.max, "resumed_at")}
    cumulative = with_running_aggregates(
        checkpoint_df(timeline), ["line"], "at", aggregates, inclusive=False, span=DAY
    )
    return cumulative.select(F.inline("gaps"), "resumed_at")
