"""Stored routes that follow the same way, such as one journey uploaded twice.

Two routes are alike when two walkers, one on each, can go from the first
vertices to the last ones without turning back and never be further apart than
the limit (the discrete Fréchet distance). Close routes start, end and reach
their outermost points close to each other, so routes are keyed by cells of those
places and only routes that share a key are walked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopush.functions.geo import EARTH_DIAMETER_M, unit_xyz, valid_position, whole_metres
from geopush.plans.routes import parse_polyline, unique_routes, vertex_number
from geopush.plans.workspace import scratch_dir

ALIKE_M = 500


def least_gap_m(lat: np.ndarray, lon: np.ndarray, other_lat: np.ndarray, other_lon: np.ndarray, limit_m: float) -> float | None:
    """Least possible greatest distance of two walkers on two ways, in metres; None above ``limit_m``.

    Places of the walkers are taken up in the order of the steps made by both
    together. Places beyond the limit are never entered, so ways that part
    are given up early and long ways cost little more than their length.
    """
    lat, lon, other_lat, other_lon = (np.radians(np.asarray(v, float)) for v in (lat, lon, other_lat, other_lon))
    n, m = len(lat), len(other_lat)
    most = np.sin(min(limit_m / EARTH_DIAMETER_M, np.pi / 2)) ** 2 * (1 + 1e-9)
    # gap[i + 1]: least gap with the first walker at i, after one step less and two steps less
    last, older = np.full(n + 1, np.inf), np.full(n + 1, np.inf)
    reached, reached_before = (0, 0), (n, -1)
    for steps in range(n + m - 1):
        low = max(steps - m + 1, min(reached[0], reached_before[0] + 1))
        high = min(steps, n - 1, max(reached[1], reached_before[1]) + 1)
        if low > high:
            return None
        a, b = slice(low, high + 1), slice(steps - high, steps - low + 1)
        lat_b, lon_b = other_lat[b][::-1], other_lon[b][::-1]
        apart = np.sin((lat_b - lat[a]) / 2) ** 2 + np.cos(lat[a]) * np.cos(lat_b) * np.sin((lon_b - lon[a]) / 2) ** 2
        if steps:
            before = np.minimum(np.minimum(last[low : high + 1], last[low + 1 : high + 2]), older[low : high + 1])
            apart = np.maximum(apart, before)
        apart[apart > most] = np.inf
        now = np.full(n + 1, np.inf)
        now[low + 1 : high + 2] = apart
        inside = np.flatnonzero(apart < np.inf)
        older, last = last, now
        reached_before, reached = reached, (low + int(inside[0]), low + int(inside[-1])) if len(inside) else (n, -1)
    gap = min(last[n], 1.0) if last[n] < np.inf else None
    return None if gap is None else float(np.arctan2(np.sqrt(gap), np.sqrt(1 - gap)) * EARTH_DIAMETER_M)


def _gap(limit_m: float):
    @F.pandas_udf("double")
    def gap(lat: pd.Series, lon: pd.Series, other_lat: pd.Series, other_lon: pd.Series) -> pd.Series:
        return pd.Series([least_gap_m(*ways, limit_m) for ways in zip(lat, lon, other_lat, other_lon, strict=True)], dtype="float64")

    return gap


def _marks(vertices: Column) -> Column:
    """Twelve earth-centred coordinates in metres: of the first and last vertex, and the least and greatest of all."""
    places = F.transform(vertices, lambda v: F.struct(*[c.alias(n) for c, n in zip(unit_xyz(v["lat"], v["lon"]), "xyz", strict=True)]))
    ends = [F.element_at(places, at)[axis] for at in (1, -1) for axis in "xyz"]
    return F.array(*ends, *[of(places[axis]) for of in (F.array_min, F.array_max) for axis in "xyz"])


def usable_ways(routes: DataFrame) -> DataFrame:
    """``route_id``, usable vertices in order as ``lat`` and ``lon``, their ``marks`` and a digest ``way`` of them."""
    vertices = F.transform(
        parse_polyline(F.col("polyline")), lambda v: F.struct(vertex_number(v, 0).alias("lat"), vertex_number(v, 1).alias("lon")))
    found = routes.select("route_id", F.filter(vertices, lambda v: valid_position(v["lat"], v["lon"])).alias("_v")).where(F.size("_v") > 0)
    return found.select(
        "route_id", F.col("_v.lat").alias("lat"), F.col("_v.lon").alias("lon"), _marks(F.col("_v")).alias("marks"),
        F.unhex(F.sha2(F.to_json("_v"), 256)).alias("way"))


def close_marks(marks: DataFrame, limit_m: float) -> DataFrame:
    """Pairs ``a < b`` of ``id`` whose ``marks`` all differ by at most the limit.

    One side has the cell of its marks, the other all cells within the
    limit; cells twelve limits wide keep those few. A crowded cell is an
    ordinary join key, which Spark splits when it is skewed.
    """
    reach, cell = limit_m + 2.0, 12.0 * (limit_m + 2.0)
    one = marks.select(F.col("id").alias("a"), F.col("marks").alias("_a"), F.transform("marks", lambda v: F.floor(v / cell)).alias("_cell"))
    other = marks.select(F.col("id").alias("b"), F.col("marks").alias("_b"), F.array().cast("array<bigint>").alias("_cell"))
    for i in range(12):
        at = F.col("_b")[i]
        cells = F.array_distinct(F.array(F.floor((at - reach) / cell), F.floor((at + reach) / cell)))
        other = other.select("b", "_b", "_cell", F.explode(cells).alias("_next")).select("b", "_b", F.array_append("_cell", F.col("_next")).alias("_cell"))
    close = F.forall(F.zip_with("_a", "_b", lambda x, y: F.abs(x - y) <= reach), lambda near: near)
    return one.join(other, "_cell").where((F.col("a") < F.col("b")) & close).select("a", "b")


def alike_pairs(routes: DataFrame, folder: str, limit_m: int = ALIKE_M) -> DataFrame:
    """Pairs of routes at most ``limit_m`` whole metres apart all the way: ``route_id``, ``other_route_id``, ``gap_m``.

    ``routes`` has one row for each ``route_id``. Vertices without a usable
    position are passed over; routes without any other vertex have no pair.
    Routes with the same vertices are compared with others once, by their
    smallest id, and are 0 m apart. Parsed routes are kept in the new ``folder``.
    """
    spark = routes.sparkSession
    usable_ways(routes).write.parquet(folder)
    ways = spark.read.parquet(folder)
    first = ways.groupBy("way").agg(F.min("route_id").alias("id"))
    members = ways.select("route_id", "way").join(first, "way").select("id", "route_id")
    marks = ways.join(first.select(F.col("id").alias("route_id")), "route_id").select(F.col("route_id").alias("id"), "marks")

    def vertices(name: str) -> DataFrame:
        return ways.select(F.col("route_id").alias(name), F.col("lat").alias(f"lat_{name}"), F.col("lon").alias(f"lon_{name}"))

    walked = close_marks(marks, limit_m).join(vertices("a"), "a").join(vertices("b"), "b")
    gaps = walked.select("a", "b", whole_metres(_gap(limit_m + 1.0)("lat_a", "lon_a", "lat_b", "lon_b")).alias("gap_m"))
    gaps = gaps.where(F.col("gap_m") <= limit_m)
    left, right = (members.select(F.col("id").alias(name), F.col("route_id").alias(f"route_{name}")) for name in "ab")
    between = gaps.join(left, "a").join(right, "b").select("route_a", "route_b", "gap_m")
    same = left.join(right, (F.col("a") == F.col("b")) & (F.col("route_a") < F.col("route_b")))
    return between.union(same.select("route_a", "route_b", F.lit(0))).select(
        F.least("route_a", "route_b").alias("route_id"), F.greatest("route_a", "route_b").alias("other_route_id"), "gap_m")


def routes_alike(spark: SparkSession, root: str, limit_m: int = ALIKE_M) -> DataFrame:
    """Pairs of stored routes that follow the same way; publishing both would turn one client into two."""
    return alike_pairs(unique_routes(spark, root), scratch_dir(spark, "ways"), limit_m)
