"""Great-circle distance and spatial keys as Spark column expressions.

All of these are built-in expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
# Distances are reported on a sphere of this diameter (twice the radius above).
EARTH_DIAMETER_M = 12_742_000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _haversine_term(lat1, lon1, lat2, lon2) -> Column:
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    return F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)


def haversine_a(lat1, lon1, lat2, lon2) -> Column:
    """The haversine term a = sin²(Δlat/2) + cos lat1 · cos lat2 · sin²(Δlon/2).

    Rounding can push ``a`` a hair above 1 near antipodes; it is clamped to 1
    (null stays null), so the distance is never NaN for finite inputs.
    """
    a = _haversine_term(lat1, lon1, lat2, lon2)
    return F.when(a > 1.0, F.lit(1.0)).otherwise(a)


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Unrounded great-circle distance in metres between two points in degrees."""
    return _metres(haversine_a(lat1, lon1, lat2, lon2))


def _metres(a: Column) -> Column:
    return F.atan2(F.sqrt(a), F.sqrt(1.0 - a)) * F.lit(EARTH_DIAMETER_M)


def whole_metres(distance) -> Column:
    """Truncate a non-negative distance to whole metres; NaN and null give null."""
    d = _col(distance)
    return F.when(~F.isnan(d), F.floor(d)).cast("int")


def distance_whole_m(lat1, lon1, lat2, lon2) -> Column:
    return whole_metres(haversine_m(lat1, lon1, lat2, lon2))


def chord_m(metres: float) -> float:
    """Length of the straight line between two places that are ``metres`` apart on the sphere."""
    return EARTH_DIAMETER_M * math.sin(min(metres / EARTH_DIAMETER_M, math.pi / 2))


def squared_chord(place, other) -> Column:
    """Square of the straight line in metres between two places given by their ``unit_xyz``."""
    east, north, up = [a - b for a, b in zip(place, other)]
    return east * east + north * north + up * up


def within_whole_m(lat1, lon1, lat2, lon2, radius_m: float, chord=None) -> Column:
    """Whether two valid positions are at most ``radius_m`` whole metres apart; the same answer as by ``distance_whole_m``.

    The straight line between them alone decides it, except in the metre around
    the limit, where the distance itself does. With ``chord``, their
    ``squared_chord`` from coordinates computed before, a comparison takes no
    trigonometry, which makes it a cheap join condition.
    """
    if chord is None:
        chord = squared_chord(unit_xyz(lat1, lon1), unit_xyz(lat2, lon2))

    def limit(metres: float) -> float:
        return chord_m(metres) ** 2 if metres < EARTH_DIAMETER_M * math.pi / 2 else math.inf

    # Spark repeats an expression for each use of it in a join condition, and leaves very long ones uncompiled.
    exact = _metres(F.least(_haversine_term(lat1, lon1, lat2, lon2), F.lit(1.0))) < math.floor(radius_m) + 1
    return F.when(chord < limit(radius_m), True).when(chord <= limit(radius_m + 2), exact).otherwise(False)


def valid_position(lat, lon) -> Column:
    """Finite latitude in [-90, 90] and longitude in [-180, 180]; false for null."""
    lat, lon = _col(lat), _col(lon)
    return F.coalesce(
        (~F.isnan(lat)) & (~F.isnan(lon)) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0),
        F.lit(False),
    )


def unit_xyz(lat, lon) -> tuple[Column, Column, Column]:
    """Earth-centred coordinates in metres of a point on the sphere."""
    lat, lon = F.radians(_col(lat)), F.radians(_col(lon))
    r = F.lit(EARTH_RADIUS_M)
    return (r * F.cos(lat) * F.cos(lon), r * F.cos(lat) * F.sin(lon), r * F.sin(lat))


def cube_side_m(radius_m: float) -> float:
    """Side of the 3-D cells used to prune the radius join.

    A whole-metre distance of ``radius_m`` means a true distance below
    ``radius_m + 1``; one more metre absorbs floating-point error. The chord
    between two points is never longer than their arc, so two points within the
    radius differ by less than half a side on every axis.
    """
    return 2.0 * (radius_m + 2.0)


def point_cell(lat, lon, radius_m: float) -> list[Column]:
    """The single cube cell (cx, cy, cz) holding a point."""
    side = cube_side_m(radius_m)
    return [F.floor(v / side) for v in unit_xyz(lat, lon)]


def circle_cells(lat, lon, radius_m: float) -> list[Column]:
    """Per axis, the one or two cell indexes a circle of ``radius_m`` reaches.

    Returns three array columns; exploding all three yields at most eight
    cells, which together hold every point within the radius.
    """
    side = cube_side_m(radius_m)
    half = side / 2.0
    return [
        F.array_distinct(F.array(F.floor((v - half) / side), F.floor((v + half) / side)))
        for v in unit_xyz(lat, lon)
    ]


def cell_meets_surface(cx, cy, cz, radius_m: float) -> Column:
    """Whether the Earth's surface crosses a cube cell, give or take a metre; no point lies in any other cell."""
    side = cube_side_m(radius_m)
    spans = [(_col(c) * side, (_col(c) + 1) * side) for c in (cx, cy, cz)]
    nearest = sum(F.pow(F.greatest(low, -high, F.lit(0.0)), 2) for low, high in spans)
    farthest = sum(F.pow(F.greatest(-low, high), 2) for low, high in spans)
    return (nearest <= (EARTH_RADIUS_M + 1) ** 2) & (farthest >= (EARTH_RADIUS_M - 1) ** 2)


def grid_cell(lat, lon, cells_per_degree: int = 100) -> tuple[Column, Column]:
    """Fixed lat/lon grid cell: floor(degrees × cells_per_degree) as integers."""
    return (
        F.floor(_col(lat) * cells_per_degree).cast("int"),
        F.floor(_col(lon) * cells_per_degree).cast("int"),
    )
