"""Test that time-bucketed windows exactly match a single window partitioned only by key."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from ridetime.functions.instants import HOUR, elapsed_micros, to_micros
from ridetime.operators import sequences
from tests.builders import at, make_dataframe, collect_sorted_rows
from tests.compare import assert_same_rows


def _over_unbucketed_window(expr: Column) -> Column:
    return expr.over(Window.partitionBy("key").orderBy("at"))


@pytest.fixture(scope="module")
def events(spark):
    """Build events for three keys, with bursts, multi-bucket gaps and bucket-boundary times."""
    rng = random.Random(2)
    rows = [("lone", at(0), "a", 1)]
    for key in ("busy", None):
        offset_s, state = -7200, "a"
        for _ in range(600):
            offset_s += rng.choice([300] * 8 + [900, 1800, 2100, 3600, 90_000])
            state = rng.choice([state] * 5 + ["a", "b", None])
            rows.append((key, at(offset_s), state, rng.choice([None, *range(-5, 9)])))
    return make_dataframe(
        spark, rows, "key string, at timestamp, state string, value bigint"
    )


def test_lag_and_lead_match_unbucketed_window(events):
    actual = sequences.with_lag_lead(
        events, ["key"], "at", {"was": "state"}, {"next": "value"}
    )
    expected_columns = {
        "was": _over_unbucketed_window(F.lag("state")),
        "next": _over_unbucketed_window(F.lead("value")),
    }
    assert_same_rows(actual, events.withColumns(expected_columns))


@pytest.mark.parametrize("reach", [timedelta(minutes=15), HOUR])
def test_bounded_lag_returns_previous_row_only_within_lookback(events, reach):
    actual = sequences.with_bounded_lag(events, ["key"], "at", reach, {"was": "value"})
    within_lookback = elapsed_micros(
        _over_unbucketed_window(F.lag("at")), "at"
    ) <= to_micros(reach)
    expected_lag = F.when(within_lookback, _over_unbucketed_window(F.lag("value")))
    assert_same_rows(actual, events.withColumn("was", expected_lag))


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("backwards", [True, False])
def test_running_aggregates_accumulate_across_buckets(events, inclusive, backwards):
    aggregates = {
        "total": (F.sum, "value"),
        "least": (F.min, "value"),
        "most": (F.max, "state"),
    }
    actual = sequences.with_running_aggregates(
        events, ["key"], "at", aggregates, inclusive, backwards
    )
    running_window = (
        Window.partitionBy("key")
        .orderBy(F.desc("at") if backwards else "at")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    expected = events.withColumns(
        {
            alias: agg_fn(column).over(running_window)
            for alias, (agg_fn, column) in aggregates.items()
        }
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("max_gap", [None, timedelta(minutes=30), 3 * HOUR])
def test_sessions_are_merged_across_buckets(events, max_gap):
    expected = []
    for key, event_time, state in collect_sorted_rows(events, "key", "at", "state"):
        same_key_and_state = (
            expected and expected[-1][0] == key and expected[-1][3] == state
        )
        if same_key_and_state and (
            max_gap is None or event_time - expected[-1][2] <= max_gap
        ):
            _, started_at, _, _, count = expected.pop()
            expected.append((key, started_at, event_time, state, count + 1))
        else:
            expected.append((key, event_time, event_time, state, 1))
    actual = sequences.sessionize_events(events, ["key"], "at", "n", ["state"], max_gap)
    assert (
        collect_sorted_rows(actual, "key", "started_at", "ended_at", "state", "n")
        == expected
    )
