"""Graph algorithms: shortest paths between zones and connected components of adjacent grid cells.

Both iterate a join until convergence. Each pass is checkpointed to the cluster's shared directory,
so query plans stay small and losing an executor costs at most one pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import MotionRules
from ridetime.functions.geo import grid_cell
from ridetime.functions.instants import to_tenths
from ridetime.operators.tracks import with_steps
from ridetime.sources.scratch import checkpoint_df, lookup_table

# A path's cost is tenths * _LEG_RANGE + legs, so ties on duration are broken by fewest legs.
_LEG_RANGE = 2**24
_LEGS_PER_PASS = 5
# A cell's id is cell_y * _ROW_WIDTH + cell_x, which orders ids by cell_y and then by cell_x.
_ROW_WIDTH = 2**32


def fastest_paths(legs: DataFrame) -> DataFrame:
    """Return the minimum total ``p50_minutes`` and its leg count for each pair of connected zones.

    Runs Bellman-Ford from all origins at once, extending only paths improved by the previous step.
    Paths stay partitioned by origin, so a pass shuffles only once if the legs fit in a broadcast.
    """
    path_key = ["origin", "destination"]
    cost = to_tenths("p50_minutes") * _LEG_RANGE + 1
    paths = checkpoint_df(
        legs.select(*path_key, cost.alias("cost"), F.lit(True).alias("improved"))
    )
    transitions = lookup_table(_build_transitions(paths))
    while not paths.filter("improved").isEmpty():
        paths = paths.repartition("origin")
        for _ in range(_LEGS_PER_PASS):
            paths = _extend_paths(paths, transitions)
        paths = checkpoint_df(paths)

    leg_count = F.col("cost") % _LEG_RANGE
    minutes = (F.col("cost") - leg_count) / _LEG_RANGE / 10
    return paths.select(
        *path_key, minutes.alias("minutes"), leg_count.cast("int").alias("legs")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``edges`` has two integer columns. Uses the alternating large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of passes is
    polylogarithmic in the size of a component, regardless of its shape.
    """
    src, dst = (F.col(name) for name in edges.columns)
    links = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        links = checkpoint_df(_small_star(_large_star(links)))
        if _is_star_forest(links):
            return links


def dwell_areas(
    positions: DataFrame,
    cells_per_degree: int = 1000,
    min_standing: int = 5,
    rules: MotionRules = MotionRules(),
) -> DataFrame:
    """Cluster adjacent cells where buses are mostly stationary, as candidates for new zones."""
    is_stationary = F.col("step_m") <= rules.standing_m
    dwell_cells = checkpoint_df(
        with_steps(positions, rules.max_step)
        .withColumns(grid_cell("lat", "lon", cells_per_degree))
        .groupBy("cell_y", "cell_x")
        .agg(
            F.count("*").alias("positions"),
            F.count_if(is_stationary).alias("standing"),
            F.sum(F.when(is_stationary, F.col("lat"))).alias("lat_sum"),
            F.sum(F.when(is_stationary, F.col("lon"))).alias("lon_sum"),
        )
        .filter(
            (F.col("standing") >= min_standing)
            & (F.col("standing") * 2 >= F.col("positions"))
        )
        .withColumn(
            "node", F.col("cell_y").cast("bigint") * _ROW_WIDTH + F.col("cell_x")
        )
    )

    # Adjacency is symmetric, so only four of the eight neighbours need checking.
    offsets = [1, _ROW_WIDTH - 1, _ROW_WIDTH, _ROW_WIDTH + 1]
    neighbour = F.explode(F.array(*[F.col("node") + offset for offset in offsets]))
    edges = dwell_cells.select("node", neighbour.alias("other")).join(
        dwell_cells.select(F.col("node").alias("other")), "other", "left_semi"
    )
    return (
        dwell_cells.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("root", "node").alias("area"))
        .agg(
            F.min_by("cell_y", "node").alias("cell_y"),
            F.min_by("cell_x", "node").alias("cell_x"),
            F.count("*").alias("cells"),
            F.sum("standing").alias("standing"),
            (F.sum("lat_sum") / F.sum("standing")).alias("lat"),
            (F.sum("lon_sum") / F.sum("standing")).alias("lon"),
        )
        .drop("area")
    )


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Return outgoing edges for ``improved`` paths, plus zero-cost self-loops for all paths."""
    destinations = edges.select("destination").distinct()
    return edges.toDF("destination", "next_zone", "leg_cost", "improved").unionByName(
        destinations.select(
            "destination",
            F.col("destination").alias("next_zone"),
            F.lit(0).alias("leg_cost"),
            F.explode(F.lit([False, True])).alias("improved"),
        )
    )


def _extend_paths(paths: DataFrame, transitions: DataFrame) -> DataFrame:
    best_cost = F.min(F.col("cost") + F.col("leg_cost"))
    previous_cost = F.min(F.when(F.col("leg_cost") == 0, F.col("cost")))
    return (
        paths.join(transitions, ["destination", "improved"])
        .filter(F.col("origin") != F.col("next_zone"))
        .groupBy("origin", F.col("next_zone").alias("destination"))
        .agg(
            best_cost.alias("cost"),
            (~best_cost.eqNullSafe(previous_cost)).alias("improved"),
        )
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    min_neighbours = links.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("smallest")
    )
    relinked = links.withColumnRenamed("root", "via").join(
        min_neighbours, "via", "left"
    )
    return relinked.select(
        "node", F.coalesce("smallest", "via").alias("root")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("smallest"))
    relinked = links.join(min_neighbours, "node").select(
        F.explode(F.array("node", "root")).alias("node"),
        F.col("smallest").alias("root"),
    )
    return relinked.filter(F.col("node") != F.col("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one link."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    has_extra_links = (F.max("points") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(has_extra_links.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
