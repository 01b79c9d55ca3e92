"""Geofencing tests, including a brute-force distance check of every position-zone pair."""

import math
import random

import pytest

from ridetime.config import Zone
from ridetime.operators.geofence import containing_zones, label_many_zones, label_zones
from tests.brute_force import distance_m
from tests.builders import (
    NOON,
    PLACES,
    POINT_SCHEMA,
    make_dataframe,
    make_input_table,
    collect_sorted_rows,
    make_tracks,
)


def test_first_matching_zone_is_used_and_zero_radius_zone_contains_its_centre(spark):
    zones = [Zone("spot", *PLACES["O"], 0.0), Zone("city", *PLACES["H"], 5000.0)]
    labelled_df = label_zones(make_tracks(spark, "H0", "O0", "P0"), zones)
    assert collect_sorted_rows(labelled_df, "vehicle", "zone") == [
        ("H0", "city"),
        ("O0", "spot"),
        ("P0", None),
    ]


def test_overlapping_zones_are_resolved_by_priority_then_name(spark):
    zones = [
        ("apple", *PLACES["H"], 10.0, 2),
        ("Zebra", *PLACES["O"], 9000.0, 2),
        ("wide", *PLACES["P"], 1e9, 3),
        ("negative", *PLACES["H"], -1.0, 0),
        ("undefined", math.nan, 0.0, 1e9, 0),
    ]
    labelled_df = label_many_zones(
        make_tracks(spark, "H0"), make_input_table(spark, "geo_zones", zones)
    )
    assert collect_sorted_rows(labelled_df, "zone", "zones") == [("Zebra", 3)]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**25])
def test_grid_join_matches_brute_force_including_poles_and_antimeridian(
    spark, max_broadcast_bytes
):
    rng = random.Random(1)
    areas = [PLACES["H"], (0.0, 180.0), (89.9, 0.0), (-89.9, 45.0), (0.0, 0.0)]

    def sample_point() -> tuple[float, float]:
        lat, lon = rng.choice(areas)
        return (
            lat + rng.uniform(-0.1, 0.1),
            (lon + rng.uniform(-0.1, 0.1) + 180) % 360 - 180,
        )

    zones = [
        (f"z{n}", *sample_point(), 10 ** rng.uniform(1, 7.4), 1) for n in range(150)
    ]
    points = [("L", 1, f"v{n}", NOON, *sample_point()) for n in range(400)]
    expected = [
        (vehicle, zone)
        for _, _, vehicle, _, *point in points
        for zone, *centre, radius, _ in zones
        if distance_m(point, centre) <= radius
    ]
    matches_df = containing_zones(
        make_dataframe(spark, points, POINT_SCHEMA),
        make_input_table(spark, "geo_zones", zones),
        max_broadcast_bytes,
    )
    assert collect_sorted_rows(matches_df, "vehicle", "zone") == sorted(expected)
