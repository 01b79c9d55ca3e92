"""Group a track's consecutive sightings in one zone into visits.

Only sightings are considered, so leaving a zone and returning within the visit gap does not start
a new visit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import RideRules
from ridetime.functions.instants import (
    DAY,
    elapsed_micros,
    elapsed_seconds,
    to_micros,
    time_of_week,
    to_local_time,
)
from ridetime.operators.quantiles import integer_quantiles
from ridetime.operators.sequences import (
    sessionize_events,
    with_lag_lead,
    with_running_aggregates,
)
from ridetime.schemas import POSITION_KEY, TRACK_KEY
from ridetime.sources.scratch import checkpoint_df


def with_previous_sighting(sightings_df: DataFrame) -> DataFrame:
    """Add ``prev_zone`` and ``prev_at`` from the track's previous sighting, regardless of age."""
    lag_cols = {"prev_zone": "zone", "prev_at": "position_at"}
    return with_lag_lead(
        sightings_df.select(*POSITION_KEY, "zone"), TRACK_KEY, "position_at", lag_cols
    )


def assign_visit_ids(
    sightings_df: DataFrame, rules: RideRules = RideRules()
) -> DataFrame:
    """Label each sighting with the ``visit_id`` that :func:`find_visits` assigns to its visit."""
    within_visit_gap = elapsed_micros("prev_at", "position_at") <= to_micros(
        rules.visit_gap
    )
    new_visit_flag = F.when(
        (F.col("prev_zone") == F.col("zone")) & within_visit_gap, 0
    ).otherwise(1)
    flagged_df = with_previous_sighting(sightings_df).withColumn(
        "starts", new_visit_flag
    )
    numbered_df = with_running_aggregates(
        flagged_df, TRACK_KEY, "position_at", {"visit_id": (F.sum, "starts")}
    )
    return numbered_df.select(*POSITION_KEY, "zone", "visit_id")


def collapse_visits(
    sightings_df: DataFrame, rules: RideRules = RideRules()
) -> DataFrame:
    """Return one row per visit: ``zone``, ``entered_at``, ``left_at`` and a ``sightings`` count."""
    visits = sessionize_events(
        sightings_df, TRACK_KEY, "position_at", "sightings", ["zone"], rules.visit_gap
    )
    return visits.withColumnsRenamed(
        {"started_at": "entered_at", "ended_at": "left_at"}
    )


def find_visits(sightings_df: DataFrame, rules: RideRules = RideRules()) -> DataFrame:
    """Apply :func:`collapse_visits` and add a sequential ``visit_id`` per track, starting at 1."""
    # Checkpoint the visits: numbering reads them twice, and they are far fewer than the sightings.
    visits = checkpoint_df(collapse_visits(sightings_df, rules)).withColumn(
        "one", F.lit(1)
    )
    numbered_df = with_running_aggregates(
        visits, TRACK_KEY, "entered_at", {"visit_id": (F.sum, "one")}, span=DAY
    )
    return numbered_df.select(
        *TRACK_KEY, "visit_id", "zone", "entered_at", "left_at", "sightings"
    )


def pair_visits(visits: DataFrame, rules: RideRules = RideRules()) -> DataFrame:
    """Pair each numbered visit with the track's next one and classify the pair's ``outcome``.

    Visit ids are contiguous, so each visit is emitted under both its own id and the previous one.
    A single aggregation then builds the pairs, regardless of track length.
    """
    exploded_df = visits.withColumn(
        "is_next", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    is_next = F.col("is_next")
    pairs = (
        exploded_df.groupBy(
            *TRACK_KEY, (F.col("visit_id") - is_next.cast("int")).alias("visit_id")
        )
        .agg(
            F.max(F.when(~is_next, F.col("zone"))).alias("zone"),
            F.max(F.when(~is_next, F.col("left_at"))).alias("left_at"),
            F.max(F.when(is_next, F.col("zone"))).alias("next_zone"),
            F.max(F.when(is_next, F.col("entered_at"))).alias("next_entered_at"),
        )
        .filter(F.col("visit_id") > 0)
        .withColumn("gap_s", elapsed_seconds("left_at", "next_entered_at"))
    )
    outcome = (
        F.when(F.col("next_zone").isNull(), "last_visit")
        .when(F.col("next_zone") == F.col("zone"), "same_zone")
        .when(F.col("gap_s") < rules.min_ride.total_seconds(), "too_short")
        .when(F.col("gap_s") > rules.max_ride.total_seconds(), "too_long")
        .otherwise("trip")
    )
    return pairs.withColumn("outcome", outcome)


def dwell_stats(visits: DataFrame, rules: RideRules = RideRules()) -> DataFrame:
    """Compute dwell time percentiles by zone, day type and local hour of entry."""
    dwell_times = visits.withColumns(
        {
            **time_of_week(to_local_time("entered_at", rules.time_zone)),
            "dwell_s": elapsed_seconds("entered_at", "left_at"),
            "single_sightings": F.col("sightings") == 1,
        }
    )
    return integer_quantiles(
        dwell_times,
        ["zone", "day_type", "hour_local"],
        "dwell_s",
        {"p50_dwell_s": 50, "p90_dwell_s": 90},
        count="visits",
        flags=["single_sightings"],
    )
