"""Tests for visits, trips and their statistics on hand-written tracks."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ridetime.config import PARK, RideRules
from ridetime.functions.geo import METRES_PER_DEGREE
from ridetime.operators import headways, lookups, ride_stats, trips, unfinished, visits
from ridetime.operators.geofence import sightings
from tests.builders import (
    HOME,
    NOON,
    PLACES,
    POINT_SCHEMA,
    ZONES,
    at,
    document,
    make_dataframe,
    make_input_table,
    poll,
    collect_sorted_rows,
    make_trips,
    snapshots,
    make_tracks,
)

# Maps each track to its expected visit count and ride durations in minutes.
CASES = {
    "H0 H120 O600 P1200 P1260": (2, [18.0]),
    "H0 O300 H600": (1, []),
    "H0 H1800": (1, []),
    "H0 H1800.1 P2400": (3, [10.0]),
    "H0 P299": (2, []),
    "H0 P300": (2, [5.0]),
    "H0 P303": (2, [5.1]),
    "H0 P7200.9": (2, [120.0]),
    "H0 P7201": (2, []),
    "H0 P600 H1200": (3, [10.0, 10.0]),
    "H0 P60 P2400": (3, []),
    "H0.9 P300.1": (2, [5.0]),
    "H-1 P0 H1": (3, []),
    "O0 O600": (0, []),
}


def test_ride_spans_last_origin_sighting_to_first_destination_sighting(spark):
    actual = collect_sorted_rows(
        trips.find_trips(make_tracks(spark, *CASES), ZONES), "vehicle", "ride_minutes"
    )
    assert actual == sorted(
        (track, m) for track, (_, minutes) in CASES.items() for m in minutes
    )


def test_visits_end_on_zone_change_or_long_gap(spark):
    visits_df = visits.find_visits(sightings(make_tracks(spark, *CASES), ZONES))
    expected_ids = [
        (track, n + 1) for track, (count, _) in CASES.items() for n in range(count)
    ]
    assert collect_sorted_rows(visits_df, "vehicle", "visit_id") == sorted(expected_ids)


def test_pair_visits_matches_find_trips(spark):
    positions_df = make_tracks(spark, *CASES)
    pairs_df = visits.pair_visits(visits.find_visits(sightings(positions_df, ZONES)))
    paired_trips = collect_sorted_rows(
        pairs_df.filter("outcome = 'trip'"), "vehicle", "left_at", "next_entered_at"
    )
    trips_df = trips.find_trips(positions_df, ZONES)
    assert paired_trips == collect_sorted_rows(
        trips_df, "vehicle", "departed_at", "arrived_at"
    )


def test_max_duration_ride_is_detected_at_any_time_of_day(spark):
    positions_df = make_tracks(
        spark, *[f"H{s} O{s + 9} P{s + 7200.9}" for s in range(0, 86_400, 173)]
    )
    num_tracks = len(range(0, 86_400, 173))
    assert (
        collect_sorted_rows(trips.find_trips(positions_df, ZONES), "ride_minutes")
        == [120.0] * num_tracks
    )
    assert (
        collect_sorted_rows(trips.trip_evidence(positions_df, ZONES), "positions")
        == [3] * num_tracks
    )


def test_ride_limits_and_time_zone_are_configurable(spark):
    rules = RideRules(
        timedelta(minutes=1), timedelta(hours=9), time_zone="Asia/Kolkata"
    )
    trips_df = trips.find_trips(make_tracks(spark, "H0 P60 H30060"), ZONES, rules)
    assert collect_sorted_rows(trips_df, "trip", "ride_minutes", "departed_local") == [
        ("home_to_park", 1.0, datetime(2019, 2, 5, 17, 30)),
        ("park_to_home", 500.0, datetime(2019, 2, 5, 17, 31)),
    ]


def test_ride_with_direction_change_is_excluded_and_reported_as_missed(spark):
    positions_df = make_tracks(spark, "H0 P600").withColumn(
        "direction", F.when(F.col("position_at") == NOON, 1)
    )
    assert trips.find_trips(positions_df, ZONES).isEmpty()
    missed_rides_df = trips.find_missed_rides(sightings(positions_df, ZONES))
    assert collect_sorted_rows(
        missed_rides_df, "ride_minutes", "from_direction", "to_direction"
    ) == [(10.0, 1, None)]


def _make_trip_positions(
    vehicle: str, *samples: tuple[float, float], direction: int = 1
) -> list[tuple]:
    """Build position rows from (offset in seconds, progress) pairs.

    Progress is 0 at the home zone boundary and 1 at the park zone boundary.
    """
    start_lat = HOME.lat + (HOME.radius_m - 1) / METRES_PER_DEGREE
    end_lat = PARK.lat - (PARK.radius_m - 1) / METRES_PER_DEGREE
    return [
        (
            "L",
            direction,
            vehicle,
            at(offset_seconds),
            start_lat + progress * (end_lat - start_lat),
        )
        + (HOME.lon + progress * (PARK.lon - HOME.lon),)
        for offset_seconds, progress in samples
    ]


def test_ride_is_unfinished_when_track_ends_en_route(spark):
    expected_minutes = {
        "H0 O300 O603": 10.1,
        "H0 O600 P7201": 10.0,
        "H0 P600 O900 O7801": 5.0,
    }
    excluded_tracks = ["H0", "O0 O60", "H0 O300 H600", "H0 O600 P7200.9", "H0 O7201"]
    unfinished_df = unfinished.unfinished_rides(
        make_tracks(spark, *expected_minutes, *excluded_tracks), ZONES
    )
    assert (
        dict(collect_sorted_rows(unfinished_df, "vehicle", "minutes_seen"))
        == expected_minutes
    )


def test_vehicle_heading_away_from_other_zone_has_no_unfinished_ride(spark):
    southbound_rows = [
        ("L", 1, "bus", at(60 * n), HOME.lat - n / 100, HOME.lon) for n in range(4)
    ]
    assert unfinished.unfinished_rides(
        make_dataframe(spark, southbound_rows, POINT_SCHEMA), ZONES
    ).isEmpty()
    assert unfinished.unfinished_rides(make_tracks(spark, "P0 O300"), [PARK]).isEmpty()


def test_departure_is_cut_off_only_when_reports_stop_during_approach(spark):
    initial_samples = (0, 0), (60, 0.1), (300, 0.4)
    rows = [
        *_make_trip_positions("arrived", *initial_samples, (500, 0.9), (600, 1)),
        *_make_trip_positions("doubtful", *initial_samples, (6000, 1)),
        *_make_trip_positions("cut_off", *initial_samples),
        *_make_trip_positions("stalled", *initial_samples, (500, 0.4), (700, 0.401)),
        *_make_trip_positions("overran", *initial_samples, (7190, 0.6), (7250, 0.7)),
        *_make_trip_positions("unseen_start", (0, 0), (6000, 0.3), (6060, 0.4)),
        *_make_trip_positions("changed_sign", *initial_samples),
        *_make_trip_positions("changed_sign", (3000, 1), direction=2),
        *_make_trip_positions(None, *initial_samples),
    ]
    departures_df = unfinished.classify_departures(
        make_dataframe(spark, rows, POINT_SCHEMA), ZONES
    )
    outcomes = sorted({row[2] for row in rows} - {None})
    assert collect_sorted_rows(departures_df, "vehicle", "outcome") == [
        (None, "unidentified"),
        *zip(outcomes, outcomes),
    ]


def test_recovers_true_percentiles_from_censored_tracks(spark):
    rng, rows = random.Random(3), []
    # Rides take 10 to 60 minutes, and the collection cutoff is independent of ride duration.
    for n in range(3000):
        duration, cutoff = rng.randrange(600, 3600), rng.randrange(4800)
        samples = [
            (s, s / duration)
            for s in [*range(0, duration, 60), duration]
            if s <= cutoff
        ]
        rows += _make_trip_positions(f"bus {n}", *samples)
    for n in range(300):
        rows += _make_trip_positions(
            f"parked {n}", (0, 0), *((s, 0.2) for s in range(60, 6500, 240))
        )
        rows += _make_trip_positions(
            f"renamed {n}", *((s, s / 9000) for s in range(0, 6000, 240))
        )
        rows += _make_trip_positions(f"renamed {n}", (6100, 0.7), direction=2)
        rows += _make_trip_positions(f"next circuit {n}", (0, 0), (7000, 1))

    departures_df = unfinished.classify_departures(
        make_dataframe(spark, rows, POINT_SCHEMA), ZONES
    )
    (stats,) = unfinished.pause_bias(departures_df).collect()
    assert (stats.doubtful, stats.p90_minutes) == (300, 116.7)
    assert stats.watched_p50_minutes < 31 and stats.watched_p90_minutes < 53
    assert stats.adjusted_p50_minutes == pytest.approx(35, abs=1)
    assert stats.adjusted_p90_minutes == pytest.approx(55, abs=1)


def test_trip_evidence_counts_positions_on_other_routes_during_trip(spark):
    samples = [
        ("A", 0, "H"),
        ("B", 0, "O"),
        ("B", 100, "O"),
        ("A", 200, "O"),
        ("A", 900, "P"),
    ]
    rows = [
        (line, 1, vehicle, at(s), *PLACES[p])
        for line, s, p in samples
        for vehicle in ("bus", None)
    ]
    evidence_df = trips.trip_evidence(make_dataframe(spark, rows, POINT_SCHEMA), ZONES)
    assert collect_sorted_rows(
        evidence_df, "vehicle", "positions", "longest_gap_s", "positions_elsewhere"
    ) == [
        (None, 3, 700, None),
        ("bus", 3, 700, 1),
    ]


def test_interpolation_recovers_travel_time_between_zone_boundaries(spark):
    north_m = (PARK.lat - HOME.lat) * METRES_PER_DEGREE
    speed = 6.0
    rows = [
        ("L1-10", 1, "bus", at(s), HOME.lat + s * speed / METRES_PER_DEGREE, -46.659)
        for s in range(7, 1400, 120)
    ]
    (ride,) = trips.interpolate_trips(
        make_dataframe(spark, rows, POINT_SCHEMA), ZONES
    ).collect()
    expected_minutes = (north_m - HOME.radius_m - PARK.radius_m) / speed / 60
    assert ride.refined_minutes == pytest.approx(expected_minutes, abs=0.1)
    assert ride.ride_minutes > expected_minutes + 0.4


def test_percentiles_are_observed_values(spark):
    stats_df = ride_stats.ride_time_stats(
        make_trips(spark, *[(NOON, m) for m in (10, 20, 30, 40)])
    )
    assert collect_sorted_rows(stats_df) == [
        ("home_to_park", "weekday", 10, 4, 20.0, 40.0)
    ]


def test_time_buckets_use_local_time(spark):
    days = [(2024, 1, 6), (2024, 1, 8), (2018, 1, 6)]
    departures = [(datetime(*day, 2, tzinfo=UTC), 10 + n) for n, day in enumerate(days)]
    stats_df = ride_stats.ride_time_stats(make_trips(spark, *departures))
    assert collect_sorted_rows(stats_df, "p50_minutes", "day_type", "hour_local") == [
        (10.0, "weekday", 23),
        (11.0, "weekend", 23),
        (12.0, "weekend", 0),
    ]


def test_lookup_uses_only_rides_completed_as_of_request_time(spark):
    trips_df = make_trips(spark, (at(-600), 10), (at(-1200), 20), (at(-5400), 30))
    request_times = [at(-0.000001), NOON, at(3600), None]
    requests = [
        (n, timestamp, "home_to_park") for n, timestamp in enumerate(request_times)
    ]
    result_df = lookups.recent_ride_lookup(
        make_input_table(spark, "ride_requests", requests * 2), trips_df
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 30.0, at(-3600), 30.0),
        (1, 2, 15.0, NOON, 10.0),
        (2, 0, None, NOON, 10.0),
        (3, 0, None, None, None),
    ]


@pytest.mark.parametrize(
    ("seconds", "expected"),
    [
        ((0, 600, 1200), (2, 10.0, 5.0, 0.0, 0)),
        ((0, 60, 1200), (2, 10.0, 9.05, 0.5, 0)),
        ((0, 0, 1200), (2, 10.0, 10.0, 0.5, 0)),
        ((0, 5400, 10_800), (2, 90.0, 45.0, 0.0, 0)),
    ],
    ids=["even", "bunched", "together", "rare"],
)
def test_all_headways_are_counted_and_bunching_increases_wait_time(
    spark, seconds, expected
):
    (row,) = collect_sorted_rows(
        headways.departure_headways(make_trips(spark, *[(at(s), 20) for s in seconds]))
    )
    assert row[3:] == expected


def test_headway_spanning_collection_pause_is_counted_as_interrupted(spark):
    def make_document(minute: int) -> dict:
        return document(
            at(60 * minute), poll(error="Boom" if 100 < minute < 110 else None)
        )

    pauses_df = headways.collection_pauses(
        snapshots(spark, *map(make_document, range(181)))
    )
    departures_df = make_trips(
        spark, *[(at(offset_seconds), 20) for offset_seconds in (0, 5400, 10_800)]
    )
    assert collect_sorted_rows(pauses_df, "paused_at", "resumed_at") == [
        (at(6000), at(6600))
    ]
    headways_df = headways.departure_headways(departures_df, pauses_df)
    assert collect_sorted_rows(
        headways_df, "headways", "mean_minutes", "interrupted"
    ) == [(1, 90.0, 1)]


def test_weekly_shifts_flags_slower_week_despite_ties(spark):
    weekly_durations = [[20] * 30, [20] * 30, [20] * 24 + [21] * 6]
    departures = [
        (at(n * 7 * 86_400), m)
        for n, minutes in enumerate(weekly_durations)
        for m in minutes
    ]
    shifts_df = ride_stats.weekly_shifts(make_trips(spark, *departures))
    assert collect_sorted_rows(shifts_df, "slower_chance", "shift") == [
        (0.5, "none"),
        (0.6, "slower"),
    ]


def test_weekly_shifts_flags_slower_week_but_not_unchanged_week(spark):
    weekly_durations = [range(20, 40), range(20, 40), range(30, 50)]
    departures = [
        (at(n * 7 * 86_400), m)
        for n, minutes in enumerate(weekly_durations)
        for m in minutes
    ]
    shifts_df = ride_stats.weekly_shifts(make_trips(spark, *departures))
    assert collect_sorted_rows(shifts_df, "slower_chance", "shift") == [
        (0.5, "none"),
        (0.875, "slower"),
    ]


def test_every_dashboard_aggregation_level_covers_all_rides(spark):
    dashboard_df = ride_stats.dashboard(
        make_trips(spark, *[(at(n * 9000), 5 + n) for n in range(60)])
    )
    totals_by_level = Counter()
    for *key, count in collect_sorted_rows(
        dashboard_df, "trip", "day_type", "hour_local", "trips"
    ):
        totals_by_level[tuple(value is None for value in key)] += count
    assert list(totals_by_level.values()) == [60] * 5
