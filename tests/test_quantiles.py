"""Test histogram-based quantiles against a sort-based reference."""

import random

import pytest

from ridetime.operators import quantiles
from ridetime.operators.ride_stats import summarise_rides
from tests.builders import make_dataframe, collect_sorted_rows

PERCENTILES = (1, 50, 90, 99, 100)


def _compute_expected_percentiles(groups: dict[int, list]) -> list[tuple]:
    return [
        (
            key,
            len(values),
            *[sorted(values)[-(-pct * len(values) // 100) - 1] for pct in PERCENTILES],
        )
        for key, values in groups.items()
    ]


def _flatten_groups(groups: dict[int, list]) -> list[tuple]:
    return [(key, value) for key, values in groups.items() for value in values]


def test_ride_percentiles_are_exact_at_every_group_size(spark):
    rng = random.Random(3)
    groups = {
        n: [rng.randint(50, 1200) / 10 for _ in range(n)]
        for n in [*range(1, 131), 20_000]
    }
    trips = make_dataframe(
        spark, _flatten_groups(groups), "key int, ride_minutes double"
    )
    assert collect_sorted_rows(
        summarise_rides(trips, ["key"], PERCENTILES)
    ) == _compute_expected_percentiles(groups)
    histogram = quantiles.ride_histogram(trips, ["key"])
    assert collect_sorted_rows(
        quantiles.histogram_quantiles(histogram, ["key"], PERCENTILES)
    ) == _compute_expected_percentiles(groups)


@pytest.mark.parametrize("spread", [3, 5000, 10**15])
def test_integer_quantiles_are_exact_across_value_ranges(spark, spread):
    rng = random.Random(4)
    group_sizes = {None: 7, 1: 1, 2: 2, 3: 100, 4: 9000}
    groups = {
        key: [rng.randint(-spread, spread) for _ in range(n)]
        for key, n in group_sizes.items()
    }
    df = make_dataframe(spark, _flatten_groups(groups), "key int, value bigint")
    actual = quantiles.integer_quantiles(
        df, ["key"], "value", {f"p{p}": p for p in PERCENTILES}, "n"
    )
    assert collect_sorted_rows(actual) == _compute_expected_percentiles(groups)
