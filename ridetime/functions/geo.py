"""Distances on a spherical Earth.

The formulas are SQL strings, so each reaches the JVM in one call. Building one distance from Column
operators takes hundreds of Py4J calls, which a stream would repeat for every micro-batch.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180

# A numeric literal, or a SQL expression such as a column name.
Number = str | float


def haversine_m(lat1: Number, lon1: Number, lat2: Number, lon2: Number) -> Column:
    """Return the great-circle distance in metres for points in degrees; null if any input is null."""
    return F.expr(_haversine_sql(*_to_sql_operands(lat1, lon1, lat2, lon2)))


def equirectangular_m(lat1: Number, lon1: Number, lat2: Number, lon2: Number) -> Column:
    """Return the equirectangular distance in metres: cheap, and accurate to 0.1% at city scale."""
    lat1, lon1, lat2, lon2 = _to_sql_operands(lat1, lon1, lat2, lon2)
    dy = f"{lat2} - {lat1}"
    dx = f"({lon2} - {lon1}) * cos(radians({lat1}))"
    return F.expr(f"{METRES_PER_DEGREE}D * sqrt(pow({dy}, 2) + pow({dx}, 2))")


def is_within_radius(
    lat: Number, lon: Number, lat0: Number, lon0: Number, radius_m: Number
) -> Column:
    """Check whether a point is within ``radius_m`` of ``(lat0, lon0)``, inclusive.

    A latitude pre-filter skips the trigonometry for most points.
    """
    lat, lon, lat0, lon0, radius = _to_sql_operands(lat, lon, lat0, lon0, radius_m)
    in_lat_band = f"abs({lat} - {lat0}) * {METRES_PER_DEGREE}D <= {radius} + 1"
    return F.expr(
        f"{in_lat_band} AND {_haversine_sql(lat0, lon0, lat, lon)} <= {radius}"
    )


def cartesian_m(lat: Number, lon: Number) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z``, avoiding pole and antimeridian edge cases."""
    phi, lam = (f"radians({degrees})" for degrees in _to_sql_operands(lat, lon))
    return {
        "x": F.expr(f"{EARTH_RADIUS_M}D * cos({phi}) * cos({lam})"),
        "y": F.expr(f"{EARTH_RADIUS_M}D * cos({phi}) * sin({lam})"),
        "z": F.expr(f"{EARTH_RADIUS_M}D * sin({phi})"),
    }


def grid_cell(lat: Number, lon: Number, cells_per_degree: int) -> dict[str, Column]:
    """Return a point's ``cell_y`` and ``cell_x`` indices on a regular latitude/longitude grid."""
    return {
        name: F.expr(f"int(floor({degrees} * {cells_per_degree:d}))")
        for name, degrees in zip(("cell_y", "cell_x"), _to_sql_operands(lat, lon))
    }


def speed_kmh(metres: Column, microseconds: Column) -> Column:
    """Compute speed in km/h from a distance and an elapsed time."""
    return metres / (microseconds / 1e6) * 3.6


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    def haversine_term(degrees: str) -> str:
        return f"pow(sin(radians({degrees}) / 2), 2)"

    lat_term = haversine_term(f"{lat2} - {lat1}")
    lon_term = haversine_term(f"{lon2} - {lon1}")
    half_chord = (
        f"sqrt({lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * {lon_term})"
    )
    # Near the antipode, floating-point error can push the half chord past 1, where asin is NaN.
    metres = f"{2 * EARTH_RADIUS_M}D * asin(least({half_chord}, 1D))"
    return f"if(isnull({lat1} + {lon1} + {lat2} + {lon2}), NULL, {metres})"


def _to_sql_operands(*values: Number) -> list[str]:
    return [f"({v})" if isinstance(v, str) else f"double('{float(v)}')" for v in values]
