"""Match positions to zones, using an expression for a few zones or a grid join for a zone table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.config import Zone
from ridetime.functions.geo import (
    EARTH_RADIUS_M,
    Number,
    cartesian_m,
    haversine_m,
    is_within_radius,
)
from ridetime.relations import broadcast_if_small, evaluated_once
from ridetime.schemas import POSITION_KEY

# The spatial index is a grid of cubes, finest at level 0 and _LEVEL_FACTOR times wider per level.
_FINEST_CUBE_M = 1000.0
_LEVEL_FACTOR = 8


def zone_of(zones: Sequence[Zone], radius_scale: Number = 1) -> Column:
    """Return the name of the first zone that contains ``lat`` and ``lon``, or null if none does."""

    def contains_point(zone: Zone) -> Column:
        radius_m = f"({radius_scale}) * double('{zone.radius_m}')"
        return is_within_radius("lat", "lon", zone.lat, zone.lon, radius_m)

    return F.coalesce(
        *[F.when(contains_point(zone), zone.name) for zone in zones],
        F.expr("string(NULL)"),
    )


def distance_outside_zone_m(
    zones: Sequence[Zone], zone_col: str, lat: str = "lat", lon: str = "lon"
) -> Column:
    """Return the signed distance to the boundary of the zone in ``zone_col``; negative inside."""
    distances = [
        F.when(
            F.col(zone_col) == zone.name,
            haversine_m(zone.lat, zone.lon, lat, lon) - zone.radius_m,
        )
        for zone in zones
    ]
    return F.coalesce(*distances)


def label_zones(
    positions: DataFrame, zones: Sequence[Zone], radius_scale: Number = 1
) -> DataFrame:
    """Add ``zone`` to every position."""
    return positions.withColumn("zone", evaluated_once(zone_of(zones, radius_scale)))


def sightings(
    positions: DataFrame, zones: Sequence[Zone], radius_scale: Number = 1
) -> DataFrame:
    """Return the positions inside a zone, with ``zone`` in place of their coordinates."""
    return (
        label_zones(positions, zones, radius_scale)
        .filter("zone IS NOT NULL")
        .drop("lat", "lon")
    )


def containing_zones(
    positions: DataFrame, zones: DataFrame, max_broadcast_bytes: int | None = None
) -> DataFrame:
    """Join positions to all containing zones, adding ``zone``, ``priority`` and ``distance_m``.

    Each zone is indexed by the cubes it overlaps, at the level where a cube is at least as wide as
    its radius, giving at most 27 entries regardless of size. A position probes one cube per level
    in use, and the few candidate zones are then filtered by exact distance.
    """
    zone_index = _index_zones_by_cube(zones)
    # Six levels cover the whole planet, so this collects at most six rows.
    levels = [row.level for row in zone_index.select("level").distinct().collect()]
    cube_ids = [
        _cube_id(level, *_cube_index_exprs(level)) for level in sorted(levels) or [0]
    ]

    probes = positions.withColumns(cartesian_m("lat", "lon")).select(
        *positions.columns, F.explode(F.array(*cube_ids)).alias("cube")
    )
    candidates = probes.join(
        broadcast_if_small(zone_index, max_broadcast_bytes), "cube"
    )
    return candidates.filter(
        is_within_radius("lat", "lon", "zone_lat", "zone_lon", "radius_m")
    ).select(
        *positions.columns,
        "zone",
        "priority",
        haversine_m("zone_lat", "zone_lon", "lat", "lon").alias("distance_m"),
    )


def label_many_zones(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the positions inside any zone, with the best match and the match count (``zones``).

    The best match has the lowest priority value, with ties broken by the smallest name.
    """
    return (
        containing_zones(positions, zones)
        .groupBy(*POSITION_KEY)
        .agg(
            F.min(F.struct("priority", "zone", "distance_m")).alias("winner"),
            F.count("*").cast("int").alias("zones"),
        )
        .select(*POSITION_KEY, "winner.zone", "winner.distance_m", "zones")
    )


def _index_zones_by_cube(zones: DataFrame) -> DataFrame:
    centre_is_finite = F.abs(F.col("lat") + F.col("lon")) < math.inf
    valid_zones = zones.filter(
        centre_is_finite & F.col("radius_m").between(0, math.inf)
    )
    # A chord is no longer than its arc or the Earth's diameter. Pad by a metre for numeric error.
    search_radius_m = F.least("radius_m", F.lit(2 * EARTH_RADIUS_M)) + 1
    level = F.greatest(
        F.ceil(F.log(float(_LEVEL_FACTOR), search_radius_m / _FINEST_CUBE_M)), F.lit(0)
    )

    cubes = valid_zones.withColumns(
        {**cartesian_m("lat", "lon"), "level": level, "reach": search_radius_m}
    )
    for axis, low, high in zip(
        "ijk", _cube_index_exprs("level", "-reach"), _cube_index_exprs("level", "reach")
    ):
        cubes = cubes.withColumn(axis, F.expr(f"explode(sequence({low}, {high}))"))
    return cubes.select(
        _cube_id("level", "i", "j", "k").alias("cube"),
        "level",
        "zone",
        "priority",
        F.col("lat").alias("zone_lat"),
        F.col("lon").alias("zone_lon"),
        "radius_m",
    )


def _cube_index_exprs(level: str | int, offset_m: str | int = 0) -> list[str]:
    width = f"({_FINEST_CUBE_M}D * pow({_LEVEL_FACTOR}, {level}))"
    return [f"floor(({axis} + {offset_m}) / {width})" for axis in "xyz"]


def _cube_id(level: str | int, i: str, j: str, k: str) -> Column:
    # Every index is below 2**15 in absolute value, so cube ids never collide.
    return F.expr(
        f"((bigint({level}) * {2**16} + {i}) * {2**16} + {j}) * {2**16} + {k}"
    )
