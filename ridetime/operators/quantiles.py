"""Exact nearest-rank quantiles: the observed value at ascending rank ``ceil(q * n)``.

To avoid sorting entire groups, values are counted before the shuffle and quantiles are computed
from the resulting histogram. Ride times have one decimal place and are bounded by the ride duration
limits, so by default their histogram has at most 1,151 entries regardless of the number of rides.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.functions.instants import floor_div
from ridetime.relations import null_safe_join

_VALUES_PER_BAND = 4096


def minutes_quantiles(*pcts: int) -> list[Column]:
    """Return percentile aggregates of ``ride_minutes``, each named ``p<pct>_minutes``.

    ``percentile_disc`` keeps one counter per distinct value and merges them across tasks.
    """
    return [
        F.expr(
            f"percentile_disc({pct / 100}) WITHIN GROUP (ORDER BY ride_minutes)"
        ).alias(f"p{pct}_minutes")
        for pct in pcts
    ]


def ride_histogram(trips: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count ``trips`` per group and ``ride_minutes``. Histograms can be merged by summing."""
    return trips.groupBy(*keys, "ride_minutes").agg(F.count("*").alias("trips"))


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add ``last_rank``, the cumulative count up to each value, and the group's ``total``."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "last_rank": F.sum(weight_col).over(window),
            "total": F.sum(weight_col).over(full_window),
        }
    )


def quantile_rank(pct: Column | int) -> Column:
    """Compute ``ceil(pct / 100 * total)`` using integer arithmetic."""
    return floor_div(F.col("total") * pct + 99, 100)


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate :func:`with_ranks` rows to the value at ``rank``, or null if out of range."""
    return F.min(F.when(rank.between(1, F.col("last_rank")), F.col(value_col)))


def histogram_quantiles(
    histogram: DataFrame, keys: Sequence[str], pcts: Sequence[int], *extra_aggs: Column
) -> DataFrame:
    """Compute ``trips`` and ``p<pct>_minutes`` for each group of a :func:`ride_histogram`.

    ``extra_aggs`` are evaluated over the histogram's rows in the same aggregation.
    """
    quantiles = [
        value_at_rank("ride_minutes", quantile_rank(pct)).alias(f"p{pct}_minutes")
        for pct in pcts
    ]
    ranked = with_ranks(histogram, keys, "ride_minutes", "trips")
    return ranked.groupBy(*keys).agg(
        F.sum("trips").alias("trips"), *quantiles, *extra_aggs
    )


def merge_histogram_quantiles(
    histograms: DataFrame, keys: Sequence[str], pcts: Sequence[int]
) -> DataFrame:
    """Roll up finer-grained histograms to ``keys`` and apply :func:`histogram_quantiles`."""
    merged = histograms.groupBy(*keys, "ride_minutes").agg(
        F.sum("trips").alias("trips")
    )
    return histogram_quantiles(merged, keys, pcts)


def integer_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    pcts: Mapping[str, int],
    count: str,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles of a non-null integer column of arbitrary cardinality.

    The first pass bins values into bands and finds the band containing each target rank. The second
    ranks only the values in those bands. Returns ``keys``, the group size as ``count``, the number
    of true values for each boolean column in ``flags``, and one column per entry of ``pcts``.
    """
    # Group by the flags too, so both passes use the same histogram and share its shuffle.
    histogram = (
        df.groupBy(*keys, value_col, *flags)
        .agg(F.count("*").alias(count))
        .withColumn("band", floor_div(F.col(value_col), _VALUES_PER_BAND))
    )
    flag_counts = [
        F.sum(F.when(F.col(flag), F.col(count)).otherwise(0)).alias(flag)
        for flag in flags
    ]
    band_sizes = histogram.groupBy(*keys, "band").agg(
        F.sum(count).alias(count), *flag_counts
    )
    bands = with_ranks(band_sizes, keys, "band", count).withColumns(
        {
            "below": F.col("last_rank") - F.col(count),
            **{flag: F.sum(flag).over(Window.partitionBy(*keys)) for flag in flags},
        }
    )
    has_target_rank = F.exists(
        F.array(*map(quantile_rank, pcts.values())),
        lambda rank: rank.between(F.col("below") + 1, F.col("last_rank")),
    )
    target_bands = bands.filter(has_target_rank).select(
        *keys, "band", "below", "total", *flags
    )

    band_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    return (
        null_safe_join(histogram.drop(*flags), target_bands, [*keys, "band"])
        .withColumn("last_rank", F.col("below") + F.sum(count).over(band_window))
        .groupBy(*keys, F.col("total").alias(count), *flags)
        .agg(
            *[
                value_at_rank(value_col, quantile_rank(pct)).alias(name)
                for name, pct in pcts.items()
            ]
        )
    )
