"""Interpolate positions for a track's missing minutes along the path of its route.

A route's path is inferred as *waypoints*: the mean position in each small grid cell visited by
several of its buses. A gap is split into short *segments* (the ``stretch`` column) and routed
through the best-fitting waypoint of each. Candidates come from an equi-join on route and on the map
tiles covering the area between the gap's endpoints. Longer gaps use larger tiles, not more of them.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.config import MotionRules
from ridetime.functions.geo import (
    METRES_PER_DEGREE,
    cartesian_m,
    haversine_m,
    grid_cell,
    equirectangular_m,
    speed_kmh,
)
from ridetime.functions.instants import (
    MINUTE,
    elapsed_micros,
    to_micros,
    period_number,
    period_start,
    add_interval,
)
from ridetime.operators.cleaning import POINT_COLUMNS, drop_missing_vehicle_ids
from ridetime.operators.sequences import IS_OWN_ROW, SLICE, slice_with_previous_row
from ridetime.operators.tracks import LAG_COLUMNS
from ridetime.relations import broadcast_by_size, null_safe_join
from ridetime.schemas import POSITION_KEY, TRACK_KEY
from ridetime.sources.scratch import checkpoint_df, lookup_table, working_copies

_ROUTE = ("line", "direction")
# Cells are about 110 m wide, and level 0 tiles about 1.1 km.
_CELLS_PER_DEGREE = 1000
_TILES_PER_DEGREE = 100
# Tile width grows by this factor at each level.
_TILE_GROWTH = 4
_SENTINEL_TILE = 2**62
_TILE_KEY = (*_ROUTE, "level", "tile_y", "tile_x")
# A task holds all segments of its gaps in memory.
_GAPS_PER_TASK = 20_000
_SEGMENT_LENGTH_M = 150
# Cost of a metre of detour, relative to a metre of offset from the segment's midpoint.
_DETOUR_PENALTY = 0.25


def fill_gaps(positions: DataFrame, rules: MotionRules = MotionRules()) -> DataFrame:
    """Return a row at the midpoint of each missing minute, or a single row per unfillable gap.

    ``method`` is ``route``, or ``straight`` if no waypoint is reachable in time. Speed is assumed
    constant from ``gap_start`` to ``gap_end``. An ``unfilled`` row has a ``reason`` (see
    :func:`find_gaps`) instead of coordinates and covers ``minutes`` minutes from ``minute_at``.
    ``positions`` is scanned three times.
    """
    gaps = find_gaps(positions, rules)
    fillable = gaps.filter("reason IS NULL").drop("reason")
    minute_at = period_start(F.col("minute"), MINUTE)
    midpoint_at = add_interval(minute_at, MINUTE / 2)
    travelled_mm = F.floor(
        F.col("gap_mm")
        * (elapsed_micros("prev_at", midpoint_at) / F.col("step_micros"))
    )
    gap_bounds = F.col("prev_at").alias("gap_start"), F.col("position_at").alias(
        "gap_end"
    )
    filled = (
        _build_legs(fillable, route_waypoints(positions), rules)
        .withColumn("minute", F.explode(F.sequence("first_missed", "last_missed")))
        .withColumn("share", (travelled_mm - F.col("start_mm")) / F.col("leg_mm"))
        .filter("share >= 0 AND share < 1")
        .select(
            *TRACK_KEY,
            minute_at.alias("minute_at"),
            midpoint_at.alias("position_at"),
            F.expr("from_lat + share * (to_lat - from_lat) AS lat"),
            F.expr("from_lon + share * (to_lon - from_lon) AS lon"),
            F.expr("if(leg_mm < gap_mm, 'route', 'straight') AS method"),
            *gap_bounds,
            F.lit(1).alias("minutes"),
        )
    )
    unfilled = gaps.filter("reason IS NOT NULL").select(
        *TRACK_KEY,
        period_start(F.col("first_missed"), MINUTE).alias("minute_at"),
        F.lit("unfilled").alias("method"),
        *gap_bounds,
        F.expr("last_missed - first_missed + 1 AS minutes"),
        "reason",
    )
    return filled.unionByName(unfilled, allowMissingColumns=True)


def find_gaps(positions: DataFrame, rules: MotionRules = MotionRules()) -> DataFrame:
    """Return the track steps that skip a minute, with a ``reason`` for those that can't be filled.

    * ``no_vehicle_id``: the track mixes several buses.
    * ``other_route``: the bus reported another line or direction during the gap.
    * ``break_in_service``: at the route's mean speed, there was time to cover both the gap and the
      full route. The bus must have paused or made extra circuits, so its location is unknown.
    """
    step_metrics = {
        "step_m": haversine_m("prev_lat", "prev_lon", "lat", "lon"),
        "step_micros": elapsed_micros("prev_at", "position_at"),
        "first_missed": period_number("prev_at", MINUTE) + 1,
        "last_missed": period_number("position_at", MINUTE) - 1,
    }
    excess_micros = F.greatest(
        F.col("step_micros") - to_micros(rules.max_step), F.lit(1)
    )
    could_cover_route = speed_kmh(
        F.col("step_m") + F.col("route_m"), excess_micros
    ) < F.col("route_kmh")
    reason = (
        F.when(F.isnull("vehicle"), "no_vehicle_id")
        .when(F.col("seen_at") > F.col("prev_at"), "other_route")
        .when(could_cover_route & (excess_micros > 1), "break_in_service")
    )
    with working_copies(positions.sparkSession, "steps") as materialize:
        steps = materialize(_with_previous_position(positions)).withColumns(
            step_metrics
        )
        gaps = _gaps_with_last_seen(steps)
        gaps_with_stats = null_safe_join(
            gaps, lookup_table(_route_speed_stats(steps, rules)), _ROUTE, "left"
        )
        return checkpoint_df(
            gaps_with_stats.select(*steps.columns, reason.alias("reason"))
        )


def route_waypoints(positions: DataFrame) -> DataFrame:
    """Return the centroid (``way_lat``, ``way_lon``) per route and cell with at least two buses."""
    cell = grid_cell("lat", "lon", _CELLS_PER_DEGREE)
    vehicle_hash = F.xxhash64("vehicle")
    return (
        drop_missing_vehicle_ids(positions)
        .groupBy(*_ROUTE, *cell.values())
        .agg(
            F.avg("lat").alias("way_lat"),
            F.avg("lon").alias("way_lon"),
            (F.min(vehicle_hash) != F.max(vehicle_hash)).alias("shared"),
        )
        .filter("shared")
        .select(*_ROUTE, "way_lat", "way_lon")
    )


def waypoints_by_tile(waypoints: DataFrame, levels: list[int]) -> DataFrame:
    """Collect ``way_lats`` and ``way_lons`` arrays per route and tile at each of ``levels``.

    In this layout a waypoint takes only two numbers, so far more of them fit in a broadcast.
    """
    tile_cols = {"tile_y": _tile_index("way_lat"), "tile_x": _tile_index("way_lon")}
    tiles = checkpoint_df(
        waypoints.withColumn("level", F.explode(F.lit(levels).cast("array<long>")))
        .withColumns(tile_cols)
        .groupBy(*_TILE_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("way_lat", "way_lon"))).alias("ways"))
        .selectExpr(*_TILE_KEY, "ways.way_lat AS way_lats", "ways.way_lon AS way_lons")
    )
    estimated_bytes = F.sum(
        F.octet_length(F.to_json(F.struct(*_TILE_KEY))) + 16 * (F.size("way_lats") + 2)
    )
    return broadcast_by_size(tiles, tiles.agg(estimated_bytes).first()[0] or 0)


def _with_previous_position(positions: DataFrame) -> DataFrame:
    """Add the timestamp and coordinates of the previous position in the same track."""
    points = positions.select(*POINT_COLUMNS)
    sliced = slice_with_previous_row(points, TRACK_KEY, "position_at", ["lat", "lon"])
    track_window = Window.partitionBy("vehicle", SLICE, *_ROUTE).orderBy("position_at")
    lag_exprs = {
        alias: F.lag(source_col).over(track_window)
        for alias, source_col in LAG_COLUMNS.items()
    }
    return sliced.withColumns(lag_exprs).filter(IS_OWN_ROW).drop(SLICE, IS_OWN_ROW)


def _gaps_with_last_seen(steps: DataFrame) -> DataFrame:
    """Return steps that skip a minute; ``seen_at`` is the vehicle's previous time on any route."""
    is_gap = F.expr("first_missed <= last_missed")
    gap = F.when(is_gap, F.struct(*steps.drop("vehicle", "position_at").columns)).alias(
        "gap"
    )
    observations = drop_missing_vehicle_ids(steps).select("vehicle", "position_at", gap)
    preceding_window = (
        Window.partitionBy("vehicle", SLICE)
        .orderBy(F.unix_micros("position_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        slice_with_previous_row(observations, ["vehicle"], "position_at")
        .withColumn("seen_at", F.max("position_at").over(preceding_window))
        .filter("gap IS NOT NULL")
        .select("vehicle", "position_at", "gap.*", "seen_at")
        .unionByName(
            steps.filter(is_gap & F.isnull("vehicle")), allowMissingColumns=True
        )
    )


def _route_speed_stats(steps: DataFrame, rules: MotionRules) -> DataFrame:
    """Compute each route's mean speed and estimated length.

    The length is that of a straight line with the same variance as the route's positions.
    """
    step_m = F.col("step_m")
    step_micros = F.col("step_micros").cast("double")
    is_valid = (step_micros <= to_micros(rules.max_step)) & (
        speed_kmh(step_m, step_micros) <= rules.max_speed_kmh
    )
    mean_kmh = speed_kmh(
        F.sum(F.when(is_valid, step_m)), F.sum(F.when(is_valid, step_micros))
    )
    variance = sum(map(F.var_pop, cartesian_m("lat", "lon").values()))
    by_route = drop_missing_vehicle_ids(steps).groupBy(*_ROUTE)
    return by_route.agg(
        F.greatest(mean_kmh, F.lit(rules.min_route_kmh)).alias("route_kmh"),
        F.sqrt(12 * variance).alias("route_m"),
    )


def _build_legs(gaps: DataFrame, waypoints: DataFrame, rules: MotionRules) -> DataFrame:
    """Build the path across each gap: one row per leg, with its endpoints, length and start offset.

    Lengths are whole millimetres and never 0, so every point on the path lies on exactly one leg.
    """
    axes = ("lat", "lon")
    gap_window = Window.partitionBy("position_at", *TRACK_KEY).orderBy(
        F.asc_nulls_last("stretch")
    )
    running_window = gap_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = gap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    end_coords = [
        F.coalesce(F.min_by(f"way_{c}", "misfit"), c).alias(f"to_{c}") for c in axes
    ]
    start_coords = {
        f"from_{c}": F.coalesce(F.lag(f"to_{c}").over(gap_window), f"prev_{c}")
        for c in axes
    }
    leg_mm = (
        F.floor(equirectangular_m("from_lat", "from_lon", "to_lat", "to_lon") * 1000)
        + 1
    )
    return (
        _find_candidate_waypoints(gaps, waypoints, rules)
        .groupBy(*gaps.drop("step_m").columns, "stretch")
        .agg(*end_coords)
        .withColumns(start_coords)
        .withColumn("leg_mm", leg_mm)
        .withColumn("start_mm", F.sum("leg_mm").over(running_window) - F.col("leg_mm"))
        .withColumn("gap_mm", F.sum("leg_mm").over(full_window))
    )


def _find_candidate_waypoints(
    gaps: DataFrame, waypoints: DataFrame, rules: MotionRules
) -> DataFrame:
    """Join each gap to the waypoints between its endpoints that are reachable in time.

    A waypoint's cost (``misfit``) grows with its detour and its offset from the midpoint of its
    segment (``stretch``). Each gap also gets a sentinel row, with no waypoint, that marks its end.
    """
    distances = {
        "before_m": equirectangular_m("prev_lat", "prev_lon", "way_lat", "way_lon"),
        "after_m": equirectangular_m("lat", "lon", "way_lat", "way_lon"),
    }
    before_m, after_m = map(F.col, distances)
    is_sentinel = F.col("tile_y") == _SENTINEL_TILE
    is_in_bbox = F.expr(
        "way_lat BETWEEN south AND north AND way_lon BETWEEN west AND east"
    )
    is_between = F.greatest(before_m, after_m) < F.col("step_m")
    is_reachable = (
        speed_kmh(before_m + after_m, F.col("step_micros")) <= rules.max_speed_kmh
    )
    progress_m = F.col("step_m") * before_m / (before_m + after_m)
    midpoint_offset_m = F.abs(
        F.col("progress_m") - (F.col("stretch") + 0.5) * _SEGMENT_LENGTH_M
    )

    gaps_with_bbox = gaps.withColumn("reach", _search_bbox()).withColumn(
        "level", _bbox_tile_level()
    )
    levels, gap_count = gaps_with_bbox.agg(F.collect_set("level"), F.count("*")).first()
    parallelism = gaps.sparkSession.sparkContext.defaultParallelism
    partitioned = gaps_with_bbox.repartition(
        max(parallelism, math.ceil(gap_count / _GAPS_PER_TASK)), *POSITION_KEY
    )
    gap_tiles = partitioned.select(
        *gaps.columns, "level", "reach.*", F.inline(_tiles_in_bbox())
    )
    candidates = (
        null_safe_join(
            gap_tiles, waypoints_by_tile(waypoints, levels), _TILE_KEY, "left"
        )
        .select("*", F.posexplode_outer("way_lats").alias("nth", "way_lat"))
        .withColumn("way_lon", F.get("way_lons", "nth"))
        .filter(is_sentinel | is_in_bbox)
        .withColumns(distances)
        .filter(is_sentinel | (is_between & is_reachable))
    )
    return (
        candidates.withColumns(
            {"progress_m": progress_m, "detour_m": before_m + after_m - F.col("step_m")}
        )
        .withColumn("stretch", F.floor(F.col("progress_m") / _SEGMENT_LENGTH_M))
        .withColumn("misfit", midpoint_offset_m + _DETOUR_PENALTY * F.col("detour_m"))
    )


def _search_bbox() -> Column:
    """Return a bounding box, in degrees, of all points within a gap's length of both endpoints."""
    # Pad by one metre so that floating-point error can't shrink the box.
    radius_deg = f"(step_m + 1) / {METRES_PER_DEGREE}D"
    start_lon_radius, end_lon_radius = (
        f"{radius_deg} / abs(cos(radians({lat})))" for lat in ("prev_lat", "lat")
    )
    return F.struct(
        F.expr(f"greatest(prev_lat, lat) - {radius_deg} AS south"),
        F.expr(f"least(prev_lat, lat) + {radius_deg} AS north"),
        F.expr(
            f"greatest(prev_lon - {start_lon_radius}, lon - {end_lon_radius}) AS west"
        ),
        F.expr(f"least(prev_lon + {start_lon_radius}, lon + {end_lon_radius}) AS east"),
    )


def _bbox_tile_level() -> Column:
    """Return the finest level at which the ``reach`` box is at most ``_TILE_GROWTH`` tiles wide."""
    extent_deg = F.expr("greatest(reach.north - reach.south, reach.east - reach.west)")
    level = F.ceil(F.log(float(_TILE_GROWTH), extent_deg * _TILES_PER_DEGREE)) - 1
    return F.greatest(level, F.lit(0))


def _tile_index(degrees: str) -> Column:
    """Return the tile row for a latitude, or the tile column for a longitude, at ``level``."""
    return F.expr(
        f"floor({degrees} * {_TILES_PER_DEGREE} / pow({_TILE_GROWTH}, level))"
    )


def _tiles_in_bbox() -> Column:
    """Return all tiles that overlap the ``reach`` box, plus a sentinel tile with no waypoints."""

    def make_tile(y: Column, x: Column) -> Column:
        return F.struct(y.alias("tile_y"), x.alias("tile_x"))

    y_indices = F.sequence(_tile_index("reach.south"), _tile_index("reach.north"))
    # For a gap that crosses the antimeridian, the box is empty and west is greater than east.
    x_indices = F.sequence(
        _tile_index("reach.west"), _tile_index("greatest(reach.west, reach.east)")
    )
    tiles = F.flatten(
        F.transform(
            y_indices, lambda y: F.transform(x_indices, lambda x: make_tile(y, x))
        )
    )
    return F.array_append(
        tiles, make_tile(F.lit(_SENTINEL_TILE), F.lit(_SENTINEL_TILE))
    )
