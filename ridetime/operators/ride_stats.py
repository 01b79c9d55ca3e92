"""Trip statistics: the published ride times and reports on their reliability."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.functions.instants import (
    HOUR,
    QUARTER_HOUR,
    to_tenths,
    time_of_week,
    week_start,
)
from ridetime.operators.quantiles import (
    histogram_quantiles,
    minutes_quantiles,
    quantile_rank,
    ride_histogram,
    value_at_rank,
    with_ranks,
)
from ridetime.relations import top_per_group
from ridetime.schemas import BUCKET_KEY, TRACK_KEY

_Z_95 = 1.96


def with_calendar(trips: DataFrame) -> DataFrame:
    """Add ``local_date``, ``day_type`` and ``hour_local``, derived from the departure time."""
    departed_local = F.col("departed_local")
    return trips.withColumns(
        {"local_date": departed_local.cast("date"), **time_of_week(departed_local)}
    )


def summarise_rides(
    trips: DataFrame, keys: Sequence[Column | str], pcts: Sequence[int] = (50, 90)
) -> DataFrame:
    """Compute the number of ``trips`` and exact ride time percentiles per group."""
    return trips.groupBy(*keys).agg(
        F.count("*").alias("trips"), *minutes_quantiles(*pcts)
    )


def ride_time_stats(trips: DataFrame) -> DataFrame:
    """Compute p50 and p90 ride times by trip, day type and local hour."""
    return summarise_rides(with_calendar(trips), BUCKET_KEY)


def trip_summary(trips: DataFrame) -> DataFrame:
    """Compute the ride count and median ride time per trip."""
    return summarise_rides(trips, ["trip"], pcts=[50])


def dashboard(trips: DataFrame) -> DataFrame:
    """Aggregate ride times at each level from bucket to grand total; rolled-up columns are null."""
    grouping_sets = [
        BUCKET_KEY,
        ("trip", "day_type"),
        ("trip", "hour_local"),
        ("trip",),
        (),
    ]
    mean = F.sum(to_tenths("ride_minutes")) / F.count("*") / 10
    return (
        with_calendar(trips)
        .groupingSets(grouping_sets, *BUCKET_KEY)
        .agg(
            F.count("*").alias("trips"),
            mean.alias("mean_minutes"),
            *minutes_quantiles(50, 90),
        )
    )


def confidence_limits(trips: DataFrame, pcts: Sequence[int] = (50, 90)) -> DataFrame:
    """Compute distribution-free 95% confidence intervals for each bucket's percentiles.

    The number of rides below a true percentile is binomial, so the bounds are two order
    statistics. A bound is null if the bucket is too small to contain that rank.
    """
    histogram = ride_histogram(with_calendar(trips), BUCKET_KEY)
    q, n = F.col("pct") / 100, F.col("total")
    margin = _Z_95 * F.sqrt(n * q * (1 - q))
    ranks = {
        "estimate_minutes": quantile_rank(F.col("pct")),
        "low_minutes": F.floor(n * q - margin),
        "high_minutes": F.ceil(n * q + margin) + 1,
    }
    return (
        with_ranks(histogram, BUCKET_KEY, "ride_minutes", "trips")
        .withColumn("pct", F.explode(F.lit(list(pcts))))
        .groupBy(*BUCKET_KEY, "pct")
        .agg(
            F.sum("trips").alias("trips"),
            *[
                value_at_rank("ride_minutes", rank).alias(name)
                for name, rank in ranks.items()
            ],
        )
    )


def line_ranking(trips: DataFrame) -> DataFrame:
    """Rank each trip's lines by median ride time, fastest first, and add the pooled median.

    Ranks are derived from line counts per median, so no task has to sort all the lines of a trip.
    """
    histogram = ride_histogram(trips, ["trip", "line"])
    line_stats = histogram_quantiles(histogram, ["trip", "line"], [50, 90])
    pooled = histogram.groupBy("trip", "ride_minutes").agg(
        F.sum("trips").alias("trips")
    )
    pooled_medians = histogram_quantiles(pooled, ["trip"], [50]).select(
        "trip", F.col("p50_minutes").alias("pooled_p50_minutes")
    )
    tie_counts = line_stats.groupBy("trip", "p50_minutes").agg(
        F.count("*").alias("tied")
    )
    ranks = with_ranks(tie_counts, ["trip"], "p50_minutes", "tied").select(
        "trip",
        "p50_minutes",
        (F.col("last_rank") - F.col("tied") + 1).cast("int").alias("speed_rank"),
    )
    return line_stats.join(
        ranks.join(pooled_medians, "trip"), ["trip", "p50_minutes"]
    ).select(
        "trip",
        "line",
        "trips",
        "p50_minutes",
        "p90_minutes",
        "pooled_p50_minutes",
        "speed_rank",
    )


def daily_trend(trips: DataFrame, days: int = 7) -> DataFrame:
    """Compute the daily median and rolling percentiles over the trailing ``days`` calendar days."""
    keys = ["trip", "local_date"]
    histogram = ride_histogram(with_calendar(trips), keys)
    rolling_counts = (
        histogram.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("local_date", F.date_add("local_date", F.col("later")))
        .groupBy(*keys, "ride_minutes")
        .agg(
            F.sum(F.when(F.col("later") == 0, F.col("trips")).otherwise(0)).alias(
                "day"
            ),
            F.sum("trips").alias("week"),
        )
    )
    at_or_above_median = F.col("last_rank") >= quantile_rank(50)
    by_day = with_ranks(rolling_counts, keys, "ride_minutes", "day").filter(
        F.col("total") > 0
    )
    by_day = by_day.withColumn(
        "from_median", F.when(at_or_above_median, F.col("ride_minutes"))
    )
    return (
        with_ranks(by_day, keys, "ride_minutes", "week")
        .groupBy(*keys)
        .agg(
            F.sum("day").alias("trips"),
            F.min("from_median").alias("p50_minutes"),
            F.sum("week").alias("week_trips"),
            value_at_rank("ride_minutes", quantile_rank(50)).alias("week_p50_minutes"),
            value_at_rank("ride_minutes", quantile_rank(90)).alias("week_p90_minutes"),
        )
    )


def weekly_shifts(trips: DataFrame) -> DataFrame:
    """Test whether each line's rides became ``slower`` or ``faster`` week over week.

    ``slower_chance`` is the probability that a ride took longer than one from the previous week,
    with ties counting as half. Significance is determined by a tie-corrected Mann-Whitney U test at
    95% confidence. Both are computed from the weekly histograms, avoiding a pairwise join of rides.
    """
    week_keys = ["trip", "line", "week_start"]
    trips_with_week = with_calendar(trips).withColumn(
        "week_start", week_start("local_date")
    )
    is_current_week = F.col("days_later") == 0
    aligned_histograms = (
        ride_histogram(trips_with_week, week_keys)
        .withColumn("days_later", F.explode(F.lit([0, 7])))
        .withColumn("week_start", F.date_add("week_start", F.col("days_later")))
        .groupBy(*week_keys, "ride_minutes")
        .agg(
            F.sum(F.when(is_current_week, F.col("trips")).otherwise(0)).alias("now"),
            F.sum(F.when(is_current_week, 0).otherwise(F.col("trips"))).alias("before"),
        )
    )
    prev_faster_count = F.col("last_rank") - F.col("before") / 2
    n = F.col("trips").cast("double")
    m = F.col("previous_trips")
    z = F.col("z_score")
    tie_count = (F.col("now") + F.col("before")).cast("double")
    variance = (n + m + 1 - F.col("ties") / ((n + m) * (n + m - 1))) / (12 * n * m)
    z_score = F.when(
        variance > 0, (F.col("slower_chance") - 0.5) / F.sqrt(variance)
    ).otherwise(0.0)
    shift = F.when(z > _Z_95, "slower").when(z < -_Z_95, "faster").otherwise("none")
    return (
        with_ranks(aligned_histograms, week_keys, "ride_minutes", "before")
        .groupBy(*week_keys)
        .agg(
            F.sum("now").alias("trips"),
            F.sum("before").alias("previous_trips"),
            F.sum(F.col("now") * prev_faster_count).alias("slower_pairs"),
            F.sum(tie_count**3 - tie_count).alias("ties"),
        )
        .filter(n * m > 0)
        .withColumn("slower_chance", F.col("slower_pairs") / (n * m))
        .withColumn("z_score", z_score)
        .withColumn("shift", shift)
        .drop("slower_pairs", "ties")
    )


def bad_days(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Compute each date's share of rides above their bucket's p90.

    A date is flagged as bad if it has at least ``min_trips`` rides and the share exceeds 20%.
    A ride is above p90 exactly when the count of faster rides in its bucket reaches the p90 rank.
    """
    histogram = ride_histogram(with_calendar(trips), [*BUCKET_KEY, "local_date"])
    histogram = histogram.withColumn("tenths", to_tenths("ride_minutes"))
    window = Window.partitionBy(*BUCKET_KEY).orderBy("tenths")
    ride_count = F.col("trips")
    slow_count = F.col("slow_trips")
    faster_count = F.sum(ride_count).over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_ranks(histogram, BUCKET_KEY, "tenths", "trips")
        .withColumn(
            "slow_trips",
            F.when(faster_count >= quantile_rank(90), ride_count).otherwise(0),
        )
        .groupBy("local_date")
        .agg(F.sum(ride_count).alias("trips"), F.sum(slow_count).alias("slow_trips"))
        .withColumn("slow_share", slow_count / ride_count)
        .withColumn("is_bad", (ride_count >= min_trips) & (slow_count * 5 > ride_count))
    )


def backtest(trips: DataFrame) -> DataFrame:
    """Score each date's rides against percentiles computed from earlier dates only.

    Daily histograms are zero-padded so that every date in a bucket has all of the bucket's values.
    A running sum over the preceding dates then gives each date its historical histogram.
    """
    day_keys = [*BUCKET_KEY, "local_date"]
    histogram = ride_histogram(with_calendar(trips), day_keys)
    # Each day's map of counts is bounded: at most one entry per possible ride time.
    daily_counts = histogram.groupBy(*day_keys).agg(
        F.map_from_entries(F.collect_list(F.struct("ride_minutes", "trips"))).alias(
            "counts"
        )
    )
    bucket_values = histogram.groupBy(*BUCKET_KEY).agg(
        F.collect_set("ride_minutes").alias("values")
    )
    padded = (
        daily_counts.join(bucket_values, list(BUCKET_KEY))
        .withColumn("ride_minutes", F.explode("values"))
        .withColumn(
            "trips", F.coalesce(F.try_element_at("counts", "ride_minutes"), F.lit(0))
        )
        .drop("counts", "values")
    )

    history_window = (
        Window.partitionBy(*BUCKET_KEY, "ride_minutes")
        .orderBy("local_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = padded.withColumn("history", F.sum("trips").over(history_window))
    estimates = {
        f"p{pct}": value_at_rank("ride_minutes", quantile_rank(pct)).over(
            Window.partitionBy(*day_keys)
        )
        for pct in (50, 90)
    }
    ride_count = F.col("trips")
    scored_count = F.sum(F.when(F.col("p50").isNotNull(), ride_count).otherwise(0))
    total_abs_error = (
        F.sum(ride_count * F.abs(to_tenths("ride_minutes") - to_tenths("p50"))) / 10
    )
    covered_count = F.sum(
        ride_count * (F.col("ride_minutes") <= F.col("p90")).cast("int")
    )
    return (
        with_ranks(history, day_keys, "ride_minutes", "history")
        .withColumns(estimates)
        .groupBy("trip", "local_date")
        .agg(
            F.sum(ride_count).alias("trips"),
            scored_count.alias("scored"),
            F.try_divide(total_abs_error, scored_count).alias("mae_minutes"),
            F.try_divide(covered_count, scored_count).alias("p90_coverage"),
        )
    )


def slowest_rides(trips: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` slowest rides per trip and local date, with their rank as ``place``."""
    order_by = [F.desc("ride_minutes"), "departed_at", *TRACK_KEY]
    slowest = top_per_group(
        with_calendar(trips), ["trip", "local_date"], order_by, count, "place"
    )
    return slowest.select(
        "trip", "local_date", "place", *TRACK_KEY, "departed_at", "ride_minutes"
    )


def sliding_ride_times(trips: DataFrame) -> DataFrame:
    """Summarise ride times by arrival time over one-hour windows that slide every 15 minutes."""
    duration, slide = (
        f"{span.total_seconds():.0f} seconds" for span in (HOUR, QUARTER_HOUR)
    )
    windowed = trips.withColumn(
        "window_start", F.window("arrived_at", duration, slide)["start"]
    )
    return summarise_rides(windowed, ["window_start", "trip"])


def zone_pair_stats(rides: DataFrame) -> DataFrame:
    """Compute ride time statistics and the distinct line count per origin-destination pair."""
    pair_keys = ["origin", "destination"]
    by_line = ride_histogram(rides, [*pair_keys, "line"])
    # Count each line only at its fastest ride time, so line counts are additive like ride counts.
    fastest = F.min("ride_minutes").over(Window.partitionBy(*pair_keys, "line"))
    histogram = (
        by_line.withColumn(
            "counted_line", F.when(F.col("ride_minutes") == fastest, F.col("line"))
        )
        .groupBy(*pair_keys, "ride_minutes")
        .agg(F.sum("trips").alias("trips"), F.count("counted_line").alias("lines"))
    )
    stats = histogram_quantiles(
        histogram, pair_keys, [50, 90], F.sum("lines").alias("distinct_lines")
    )
    return stats.select(
        *pair_keys, "trips", "distinct_lines", "p50_minutes", "p90_minutes"
    )
