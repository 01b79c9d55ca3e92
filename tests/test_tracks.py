"""Tests for denoising, smoothing and gap filling on synthetic tracks with known ground truth."""

import math
import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from ridetime.config import MotionRules
from ridetime.functions.geo import METRES_PER_DEGREE, haversine_m
from ridetime.functions.instants import MINUTE, floor_to, period_number
from ridetime.operators import smoothing
from ridetime.operators.gap_filling import fill_gaps
from ridetime.operators.tracks import find_spikes
from ridetime.plans.inputs import Inputs
from ridetime.relations import BROADCAST_LIMIT
from ridetime.schemas import TRACK_KEY
from tests.brute_force import distance_m
from tests.builders import (
    NOON,
    POINT_SCHEMA,
    at,
    make_dataframe,
    collect_sorted_rows,
    make_tracks,
)
from tests.compare import assert_same_rows
from tests.work import setting

SPEED_M_PER_S = 5.0


def _offset_to_lat_lon(north_m: float, east_m: float = 0.0) -> tuple[float, float]:
    return north_m / METRES_PER_DEGREE, east_m / METRES_PER_DEGREE


def _get_corner_route_position(
    offset_seconds: float, turn: float = 600
) -> tuple[float, float]:
    """Return the position on a route that heads north for ``turn`` seconds, then east."""
    return _offset_to_lat_lon(
        min(offset_seconds, turn) * SPEED_M_PER_S,
        max(offset_seconds - turn, 0) * SPEED_M_PER_S,
    )


def _make_noisy_track(
    vehicle: str | None, speed: float, num_reports: int
) -> list[tuple]:
    rng = random.Random(7)
    offsets = [n * 20 + rng.uniform(0, 15) for n in range(num_reports)]
    return [
        (
            "L",
            1,
            vehicle,
            at(s),
            *_offset_to_lat_lon(s * speed + rng.gauss(0, 10), rng.gauss(0, 10)),
        )
        for s in offsets
    ]


def _compute_position_errors(
    smoothed_df, speed: float, *coordinate_cols: str
) -> list[float]:
    return [
        distance_m(
            position, _offset_to_lat_lon((timestamp - NOON).total_seconds() * speed)
        )
        for timestamp, *position in collect_sorted_rows(
            smoothed_df, "position_at", *coordinate_cols
        )
    ]


def test_spike_requires_excessive_incoming_and_outgoing_speed(spark):
    positions_df = make_tracks(spark, "H-60 P0 H60 P120", "H0 P60 H900", "P0 H60 H120")
    assert collect_sorted_rows(find_spikes(positions_df), "vehicle", "position_at") == [
        ("H-60 P0 H60 P120", at(0)),
        ("H-60 P0 H60 P120", at(60)),
    ]


@pytest.mark.parametrize(
    ("speed", "most_error_left"), [(0.0, 0.5), (SPEED_M_PER_S, 0.95)]
)
def test_smoothing_reduces_position_error(spark, speed, most_error_left):
    smoothed_df = smoothing.smooth_tracks(
        make_dataframe(spark, _make_noisy_track("bus", speed, 700), POINT_SCHEMA)
    )
    raw_errors = _compute_position_errors(smoothed_df, speed, "lat", "lon")
    smoothed_errors = _compute_position_errors(
        smoothed_df, speed, "smooth_lat", "smooth_lon"
    )
    assert len(smoothed_errors) == 700
    assert mean(smoothed_errors) < most_error_left * mean(raw_errors)
    assert mean(collect_sorted_rows(smoothed_df, "speed_kmh")) == pytest.approx(
        speed * 3.6, abs=0.5
    )


def test_smoothing_corrects_single_outlier(spark):
    rows = _make_noisy_track("bus", SPEED_M_PER_S, 30)
    rows[12] = (*rows[12][:4], *_offset_to_lat_lon(4000, 3000))
    smoothed_df = smoothing.smooth_tracks(make_dataframe(spark, rows, POINT_SCHEMA))
    assert collect_sorted_rows(smoothed_df.filter("is_outlier"), "position_at") == [
        rows[12][3]
    ]
    assert (
        max(
            _compute_position_errors(
                smoothed_df, SPEED_M_PER_S, "smooth_lat", "smooth_lon"
            )
        )
        < 40
    )


def _inject_outliers(rows: list[tuple], spike_indices: list[int]) -> list[tuple]:
    return [
        (*row[:5], _offset_to_lat_lon(0, 5000)[1]) if n in spike_indices else row
        for n, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "spikes", [[5, 14, 23, 32, 41], [0, 9, 11, 20, 21, 30, 36, 47]]
)
def test_smoothing_corrects_multiple_outliers(spark, spikes):
    rows = _inject_outliers(_make_noisy_track("bus", SPEED_M_PER_S, 48), spikes)
    smoothed_df = smoothing.smooth_tracks(make_dataframe(spark, rows, POINT_SCHEMA))
    assert collect_sorted_rows(smoothed_df.filter("is_outlier"), "position_at") == [
        rows[n][3] for n in spikes
    ]
    assert (
        max(
            _compute_position_errors(
                smoothed_df, SPEED_M_PER_S, "smooth_lat", "smooth_lon"
            )
        )
        < 60
    )


def test_smoothing_corrects_spike_at_any_index_of_dense_track(spark):
    def make_track_with_spike(spike_index: int) -> list[tuple]:
        clean_rows = [
            (
                "L",
                1,
                str(spike_index),
                at(10 * n),
                *_offset_to_lat_lon(10 * n * SPEED_M_PER_S),
            )
            for n in range(400)
        ]
        return _inject_outliers(clean_rows, [spike_index])

    rows = [
        row for spike_index in range(400) for row in make_track_with_spike(spike_index)
    ]
    outliers_df = (
        smoothing.smooth_tracks(make_dataframe(spark, rows, POINT_SCHEMA))
        .filter("is_outlier")
        .checkpoint()
    )
    assert collect_sorted_rows(outliers_df, "position_at", "vehicle") == [
        (at(10 * n), str(n)) for n in range(400)
    ]
    assert (
        max(
            _compute_position_errors(
                outliers_df, SPEED_M_PER_S, "smooth_lat", "smooth_lon"
            )
        )
        < 5
    )
    assert (
        collect_sorted_rows(outliers_df, "speed_kmh")
        == [pytest.approx(SPEED_M_PER_S * 3.6, abs=1)] * 400
    )


def test_smoothing_is_independent_of_partitioning_and_batch_size(spark, monkeypatch):
    rows = [
        row
        for vehicle in ("a", "b", None)
        for row in _make_noisy_track(vehicle, SPEED_M_PER_S, 500)
    ]
    expected = smoothing.smooth_tracks(
        make_dataframe(spark, rows, POINT_SCHEMA)
    ).toArrow()

    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.shuffle.partitions", "1")
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    monkeypatch.setattr(smoothing, "_ROWS_AT_ONCE", 150)
    assert_same_rows(
        smoothing.smooth_tracks(
            make_dataframe(small_batch_session, rows, POINT_SCHEMA)
        ),
        expected,
    )


def test_smoothing_preserves_positions_without_neighbours_or_vehicle_id(spark):
    rows = _make_noisy_track(None, SPEED_M_PER_S, 5) + _make_noisy_track(
        "lone", SPEED_M_PER_S, 1
    )
    smoothed_df = smoothing.smooth_tracks(make_dataframe(spark, rows, POINT_SCHEMA))
    assert collect_sorted_rows(
        smoothed_df, "smooth_lat", "smooth_lon"
    ) == collect_sorted_rows(smoothed_df, "lat", "lon")
    assert collect_sorted_rows(smoothed_df, "speed_kmh") == [None] * 6


def test_gap_filling_follows_path_of_same_route(spark):
    reference_rows = [
        ("L", 1, f"bus {n}", at(s), *_get_corner_route_position(s))
        for n in range(12)
        for s in range(n * 5, 1200, 60)
    ]
    gap_endpoint_rows = [
        (line, 1, vehicle, at(s), *_get_corner_route_position(s))
        for line, vehicle in (("L", "silent"), ("other line", "silent"), ("L", None))
        for s in (270, 990)
    ]
    filled_df = fill_gaps(
        make_dataframe(spark, reference_rows + gap_endpoint_rows, POINT_SCHEMA)
    ).filter("vehicle IS NOT NULL")

    errors = {"route": [], "straight": []}
    rows = collect_sorted_rows(filled_df, "line", "method", "position_at", "lat", "lon")
    for line, method, timestamp, *position in rows:
        assert method == ("route" if line == "L" else "straight")
        errors[method].append(
            distance_m(
                position, _get_corner_route_position((timestamp - NOON).total_seconds())
            )
        )
    assert len(errors["route"]) == len(errors["straight"]) == 11
    assert max(errors["route"]) < 100 < 1000 < max(errors["straight"])


def test_half_hour_gap_follows_bend_far_from_straight_line(spark):
    def get_true_position(offset_seconds: float) -> tuple[float, float]:
        return _get_corner_route_position(offset_seconds, turn=1200)

    rows = [
        ("L", 1, f"bus {n}", at(s), *get_true_position(s))
        for n in range(12)
        for s in range(n * 5, 2400, 60)
    ]
    # The corner is 3.2 km from the straight line between these two gap endpoints.
    rows += [("L", 1, "silent", at(s), *get_true_position(s)) for s in (300, 2100)]
    filled_rows = collect_sorted_rows(
        fill_gaps(make_dataframe(spark, rows, POINT_SCHEMA)),
        "method",
        "position_at",
        "lat",
        "lon",
    )
    errors = [
        distance_m(position, get_true_position((t - NOON).total_seconds()))
        for _, t, *position in filled_rows
    ]
    assert [method for method, *_ in filled_rows] == ["route"] * 29
    assert max(errors) < 150


def test_finds_waypoint_between_endpoints_for_any_gap_length(spark):
    rng = random.Random(3)
    rows = []
    for n in range(200):
        lat, lon = rng.uniform(-70, 70), rng.uniform(-170, 170)
        length_m = 300 * 1.03**n
        heading = rng.uniform(0, math.tau)
        gap_vector = (
            complex(math.cos(heading), math.sin(heading)) * length_m / METRES_PER_DEGREE
        )
        # The waypoint has close to the maximum lateral offset for a point between the endpoints.
        start, end, waypoint = (
            (lat + offset.real, lon + offset.imag / math.cos(math.radians(lat)))
            for offset in (
                0j,
                gap_vector,
                gap_vector * complex(0.5, rng.choice([-0.83, 0.83])),
            )
        )
        rows += [
            (f"L{n}", 1, f"silent {n}", at(s), *p) for s, p in ((0, start), (120, end))
        ]
        rows += [
            (f"L{n}", 1, f"{vehicle} {n}", at(0), *waypoint)
            for vehicle in ("one", "other")
        ]
    filled_df = fill_gaps(
        make_dataframe(spark, rows, POINT_SCHEMA), MotionRules(max_speed_kmh=math.inf)
    )
    assert collect_sorted_rows(filled_df, "method") == ["route"] * 200


def test_many_waypoints_fit_within_small_broadcast_limit(spark, capsys):
    rows = [
        ("L", 1, vehicle, at(n), *_offset_to_lat_lon(n // 30 * 120, n % 30 * 120))
        for vehicle in ("one", "other")
        for n in range(900)
    ]
    rows += [("L", 1, "silent", at(s), *_offset_to_lat_lon(s * 5)) for s in (0, 180)]
    with setting(spark, BROADCAST_LIMIT, 30_000):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
            filled_df = fill_gaps(make_dataframe(spark, rows, POINT_SCHEMA))
            filled_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert collect_sorted_rows(filled_df, "method") == ["route"] * 2


def test_other_route_counts_only_strictly_inside_multi_hour_gap(spark):
    rows = [
        ("L", 1, vehicle, at(s), *_offset_to_lat_lon(0))
        for vehicle in ("ends", "inside")
        for s in (0, 20_000)
    ]
    rows += [
        ("M", 1, "ends", at(0), *_offset_to_lat_lon(0)),
        ("N", 1, "ends", at(20_000), *_offset_to_lat_lon(0)),
    ]
    rows += [("M", 1, "inside", at(8000), *_offset_to_lat_lon(0))]
    assert collect_sorted_rows(
        fill_gaps(make_dataframe(spark, rows, POINT_SCHEMA)), "vehicle", "reason"
    ) == [
        ("ends", "break_in_service"),
        ("inside", "other_route"),
    ]


def test_fills_long_mid_ride_gap_and_reports_reason_for_unfilled_gaps(spark):
    def make_positions(
        vehicle: str | None, *offsets: int, line: str = "L"
    ) -> list[tuple]:
        return [
            (line, 1, vehicle, at(s), *_get_corner_route_position(s % 30_000))
            for s in offsets
        ]

    rows = make_positions("steady", *range(0, 3000, 30)) + make_positions(
        "hole", 300, 1560
    )
    rows += make_positions("night", 2900, 30_000)
    rows += (
        make_positions("away", 0, 900)
        + make_positions("away", 400, line="M")
        + make_positions(None, 0, 120)
    )
    grouped_gaps = fill_gaps(make_dataframe(spark, rows, POINT_SCHEMA)).groupBy(
        "vehicle", "reason"
    )
    assert collect_sorted_rows(
        grouped_gaps.agg(
            F.sum("minutes").alias("missed"), F.count("lat").alias("filled")
        )
    ) == [
        (None, "no_vehicle_id", 1, 0),
        ("away", "other_route", 14, 0),
        ("hole", None, 20, 20),
        ("night", "break_in_service", 451, 0),
    ]


def test_gap_filling_outperforms_linear_interpolation_on_held_out_positions(
    spark, data_root
):
    points_df = Inputs(spark, str(data_root / "sf0.01")).points()
    positions_df = smoothing.as_positions(
        smoothing.smooth_tracks(points_df)
    ).checkpoint()
    is_held_out = (period_number("position_at", MINUTE) + F.crc32("vehicle")) % 30 < 8
    ground_truth_df = positions_df.filter(
        is_held_out & (F.unix_seconds("position_at") % 60).between(27, 33)
    )
    ground_truth_df = ground_truth_df.withColumn(
        "minute_at", floor_to("position_at", MINUTE)
    )
    ground_truth_df = ground_truth_df.withColumnsRenamed(
        {"lat": "true_lat", "lon": "true_lon"}
    )

    def compute_mean_error(rules: MotionRules) -> float:
        filled_df = fill_gaps(positions_df.filter(~is_held_out), rules=rules)
        mean_error = F.avg(haversine_m("lat", "lon", "true_lat", "true_lon"))
        return (
            filled_df.join(ground_truth_df, [*TRACK_KEY, "minute_at"])
            .agg(mean_error)
            .first()[0]
        )

    no_waypoint_rules = MotionRules(max_speed_kmh=0)
    assert compute_mean_error(MotionRules()) < 0.8 * compute_mean_error(
        no_waypoint_rules
    )
