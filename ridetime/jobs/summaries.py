"""Small, mergeable daily aggregates for querying longer periods without scanning detail rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import LOCAL_TIME_ZONE
from ridetime.functions.instants import to_local_time, week_start
from ridetime.operators.quantiles import merge_histogram_quantiles, ride_histogram
from ridetime.operators.ride_stats import with_calendar
from ridetime.sources.tables import TableSpec, Table

RIDE_SUMMARIES = TableSpec(
    "Per trip, line and local date: how many rides took each number of minutes.",
    "trip string, line string, local_date date, rides map<double, bigint>",
    split_by="local_date",
)
FLEET_SUMMARIES = TableSpec(
    "Per line and local date: the number of positions and a HyperLogLog sketch of the vehicles.",
    "line string, local_date date, positions bigint, vehicles binary",
    split_by="local_date",
)

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_SKETCH_LG_K = 14


def store_ride_summaries(trips: DataFrame, table: str) -> int:
    """Write a histogram per trip, line and date, overwriting the date partitions in ``trips``.

    Ride times are bounded and have one decimal place, so the histograms are both small and exact.
    """
    group_keys = ["trip", "line", "local_date"]
    histogram = F.map_from_entries(F.collect_list(F.struct("ride_minutes", "trips")))
    summaries = (
        ride_histogram(with_calendar(trips), group_keys)
        .groupBy(*group_keys)
        .agg(histogram.alias("rides"))
    )
    return Table.open(trips.sparkSession, table, RIDE_SUMMARIES).replace(
        summaries, partitions=[]
    )


def weekly_ride_quantiles(
    summaries: DataFrame, pcts: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles per trip and week across all lines, using only the ride summaries.

    Weeks start on Monday.
    """
    histograms = summaries.select(
        "trip",
        week_start("local_date").alias("week_start"),
        F.explode("rides").alias("ride_minutes", "trips"),
    )
    return merge_histogram_quantiles(histograms, ["trip", "week_start"], pcts)


def store_fleet_summaries(
    positions: DataFrame, table: str, time_zone: str = LOCAL_TIME_ZONE
) -> int:
    """Write a vehicle HLL sketch per line and date, overwriting the dates in ``positions``."""
    # Hash first so that an empty vehicle ID is counted; the sketch skips empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("vehicle"), _SKETCH_LG_K)
    summaries = (
        positions.dropna(subset=["line", "vehicle"])
        .groupBy(
            "line",
            to_local_time("position_at", time_zone).cast("date").alias("local_date"),
        )
        .agg(F.count("*").alias("positions"), sketch.alias("vehicles"))
    )
    summary_table = Table.open(positions.sparkSession, table, FLEET_SUMMARIES)
    return summary_table.replace(summaries, partitions=[])


def distinct_vehicles(summaries: DataFrame) -> DataFrame:
    """Estimate distinct vehicles by line, date, both and overall, using only fleet summaries."""
    return summaries.cube("line", "local_date").agg(
        F.sum("positions").alias("positions"),
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles"),
    )
