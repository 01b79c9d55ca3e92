"""Model tests for holdout accuracy, data leakage and reproducibility."""

import random
from statistics import mean, median_low

import pytest
from pyspark.sql import functions as F

from ridetime.models import hourly_quantiles, remaining_time, ride_time
from ridetime.operators.ride_stats import with_calendar
from ridetime.operators.trips import find_trips
from ridetime.plans.inputs import Inputs
from ridetime.plans.predictions import CUT_OFF
from ridetime.schemas import BUCKET_KEY
from tests.builders import NOON, at, collect_sorted_rows, make_trips


@pytest.fixture(scope="module")
def data(spark, data_root) -> Inputs:
    return Inputs(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def points(data):
    return data.points().checkpoint()


@pytest.fixture(scope="module")
def trips(data, points):
    return find_trips(points, data.zones).checkpoint()


def _split(df):
    return df.filter(F.col("arrived_at") < CUT_OFF), df.filter(
        F.col("departed_at") >= CUT_OFF
    )


def _compute_relative_mae(
    pairs: list[tuple[float, float]], train_labels: list[float]
) -> float:
    """Return the MAE of (label, prediction) pairs relative to a training-median baseline."""
    baseline = median_low(train_labels)
    return mean(abs(label - pred) for label, pred in pairs) / mean(
        abs(label - baseline) for label, _ in pairs
    )


def test_ride_time_model_beats_median_baseline(trips, database):
    train_df, test_df = _split(trips)
    ride_time.train(train_df, f"{database}.model")
    predictions = ride_time.predict(test_df, trips, f"{database}.model")
    pairs = collect_sorted_rows(predictions, "ride_minutes", "predicted_minutes")
    assert (
        _compute_relative_mae(pairs, collect_sorted_rows(train_df, "ride_minutes"))
        < 0.9
    )


def test_remaining_time_model_beats_median_baseline(data, points, database):
    train_df, test_df = _split(
        remaining_time.build_training_examples(points, data.zones).checkpoint()
    )
    remaining_time.train(train_df, data.zones, f"{database}.model")
    in_progress_df = test_df.drop("arrived_at")
    predictions = remaining_time.predict(
        in_progress_df, data.zones, f"{database}.model"
    )
    pairs = collect_sorted_rows(predictions, "remaining_minutes", "predicted_minutes")
    assert (
        _compute_relative_mae(pairs, collect_sorted_rows(train_df, "remaining_minutes"))
        < 0.6
    )


def test_estimated_quantiles_are_calibrated_on_holdout_rides(trips):
    train_df, test_df = _split(trips)
    scored_df = with_calendar(test_df).join(
        hourly_quantiles.estimate_quantiles(train_df), list(BUCKET_KEY)
    )
    rows = collect_sorted_rows(scored_df, "ride_minutes", "p50_minutes", "p90_minutes")
    assert 0.4 < mean(minutes <= p50 for minutes, p50, _ in rows) < 0.6
    assert 0.85 < mean(minutes <= p90 for minutes, _, p90 in rows) < 0.96
    assert (
        _compute_relative_mae(
            [row[:2] for row in rows], collect_sorted_rows(train_df, "ride_minutes")
        )
        < 1
    )


def test_hour_without_rides_is_estimated_from_nearby_hours(spark):
    history = make_trips(spark, *[(NOON, 50)] * 30, *[(at(8 * 3600), 10)] * 60)
    estimates = hourly_quantiles.estimate_quantiles(history)
    weekday_estimates = estimates.filter(
        "trip = 'home_to_park' AND day_type = 'weekday'"
    )
    by_hour = collect_sorted_rows(
        weekday_estimates, "hour_local", "training_trips", "p50_minutes"
    )
    assert [by_hour[hour] for hour in (3, 10, 11)] == [
        (3, 0, 10.0),
        (10, 30, 50.0),
        (11, 0, 50.0),
    ]


def test_prediction_uses_recent_rides_and_ignores_future_rides_and_row_order(
    spark, database
):
    rng = random.Random(9)
    daily_ride_minutes = [rng.uniform(20, 40) for _ in range(10)]
    history = make_trips(
        spark, *[(at(-900 * n), daily_ride_minutes[n // 96]) for n in range(40, 960)]
    )

    def predict(model_table: str, *extra_trips: tuple) -> float:
        full_history = history.unionByName(make_trips(spark, *extra_trips))
        return (
            ride_time.predict(make_trips(spark, (NOON, 5)), full_history, model_table)
            .first()
            .predicted_minutes
        )

    ride_time.train(history, f"{database}.model")
    ride_time.train(history.repartition(5), f"{database}.again")
    baseline = predict(f"{database}.model")
    assert predict(f"{database}.model", *[(at(-3600), 60)] * 5) > baseline
    assert predict(f"{database}.again", *[(at(-3599), 60)] * 5) == baseline


def test_prediction_is_null_without_training_data(spark, database):
    ride_time.train(make_trips(spark), f"{database}.model")
    departures = make_trips(spark, (NOON, 20))
    predictions = ride_time.predict(departures, departures, f"{database}.model")
    assert collect_sorted_rows(predictions, "predicted_minutes") == [None]
