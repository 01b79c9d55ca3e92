"""Tests that compare the iterative graph operators with reference results."""

import itertools
import math
import random

from ridetime.operators import graphs
from tests.builders import POINT_SCHEMA, at, make_dataframe, collect_sorted_rows


def test_fastest_paths_match_floyd_warshall(spark):
    rng = random.Random(5)
    zones = [f"z{n}" for n in range(25)]
    edge_weights = {
        tuple(rng.sample(zones, 2)): rng.choice([51, 102, 153, 999]) for _ in range(55)
    }

    shortest = {pair: (tenths, 1) for pair, tenths in edge_weights.items()}
    for via, start, end in itertools.permutations(zones, 3):
        if (start, via) in shortest and (via, end) in shortest:
            candidate = tuple(map(sum, zip(shortest[start, via], shortest[via, end])))
            shortest[start, end] = min(
                candidate, shortest.get((start, end), (math.inf,))
            )

    rows = [(*pair, tenths / 10) for pair, tenths in edge_weights.items()]
    edges_df = make_dataframe(
        spark, rows, "origin string, destination string, p50_minutes double"
    )
    expected = [(*pair, tenths / 10, hops) for pair, (tenths, hops) in shortest.items()]
    assert collect_sorted_rows(graphs.fastest_paths(edges_df)) == sorted(expected)


def test_connected_components_of_long_chain_star_and_ring(spark):
    nodes = random.Random(6).sample(range(-5000, 5000), 900)
    chain = nodes[:600]
    star = nodes[600:890]
    ring = nodes[890:]
    edges = [
        *itertools.pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        *itertools.pairwise(ring * 2),
    ]
    components_df = graphs.connected_components(
        make_dataframe(spark, edges, "a bigint, b bigint")
    )
    roots = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots if node != root
    )


def test_dwell_areas_merge_diagonally_adjacent_cells(spark):
    minutes_by_cell = {(0, 1): 6, (1, 0): 6, (2, 1): 6, (2, 3): 6, (2, 2): 5}
    rows = [
        ("L", 1, f"{y} {x}", at(60 * minute), -23.5995 + y / 1000, -46.5995 + x / 1000)
        for (y, x), minutes in minutes_by_cell.items()
        for minute in range(minutes)
    ]
    areas_df = graphs.dwell_areas(make_dataframe(spark, rows, POINT_SCHEMA))
    assert collect_sorted_rows(areas_df, "cell_y", "cell_x", "cells", "standing") == [
        (-23600, -46599, 3, 15),
        (-23598, -46597, 1, 5),
    ]
