"""Whole-metre haversine distance, the radius rule and the cell-keyed radius join."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geopush.functions.geo import distance_whole_m, haversine_m
from geopush.operators.proximity import radius_join

# (client lat, lon, campaign lat, lon, expected whole metres)
EDGE_CASES = [
    (0.0, 0.0, 0.0, 0.0, 0),
    (0.0, 0.0, 0.01798, 0.0, 1999),
    (0.0, 0.0, 0.01799, 0.0, 2000),
    (0.0, 0.0, 0.018, 0.0, 2001),
    (60.0, 10.0, 60.0, 10.03, 1667),
    (0.0, 179.995, 0.0, -179.995, 1111),
    (89.995, 0.0, 89.995, 180.0, 1111),
    (0.0, 0.0, 1.0, 0.0, 111194),
    (0.08, 0.0, -0.08, 180.0, 20015086),
]


def test_edge_distances(spark):
    df = spark.createDataFrame(EDGE_CASES, "lat1 double, lon1 double, lat2 double, lon2 double, expected int")
    got = df.select("expected", distance_whole_m("lat1", "lon1", "lat2", "lon2").alias("d")).collect()
    assert [r.d for r in got] == [r.expected for r in got]


def test_distance_laws(spark):
    df = spark.createDataFrame([(12.5, 100.25, -33.0, -70.5)], "a double, b double, c double, d double")
    r = df.select(
        distance_whole_m("a", "b", "c", "d").alias("ab"),
        distance_whole_m("c", "d", "a", "b").alias("ba"),
        distance_whole_m("a", "b", "a", "b").alias("same"),
        distance_whole_m("a", F.col("b") - 360, "c", "d").alias("shifted"),
    ).first()
    assert r.ab == r.ba and r.same == 0 and r.shifted == r.ab


def _brute_matches(points, circles, radius):
    out = set()
    for pid, plat, plon in points:
        for cid, clat, clon in circles:
            p1, p2 = math.radians(plat), math.radians(clat)
            a = math.sin(math.radians(clat - plat) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
                math.radians(clon - plon) / 2
            ) ** 2
            d = math.atan2(math.sqrt(min(a, 1.0)), math.sqrt(1 - min(a, 1.0))) * 12_742_000
            if int(d) <= radius:
                out.add((pid, cid))
    return out


coords = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


@settings(max_examples=8, deadline=None)
@given(
    centre=coords,
    offsets=st.lists(st.tuples(st.floats(-0.05, 0.05), st.floats(-0.05, 0.05)), min_size=1, max_size=30),
    circle_offsets=st.lists(st.tuples(st.floats(-0.05, 0.05), st.floats(-0.05, 0.05)), min_size=1, max_size=6),
)
def test_cell_join_equals_brute_force(spark, centre, offsets, circle_offsets):
    def clamp(lat, lon):
        lat = max(-90.0, min(90.0, lat))
        lon = ((lon + 180.0) % 360.0) - 180.0
        return lat, lon

    points = [(i, *clamp(centre[0] + a, centre[1] + b)) for i, (a, b) in enumerate(offsets)]
    circles = [(f"c{i}", *clamp(centre[0] + a, centre[1] + b)) for i, (a, b) in enumerate(circle_offsets)]
    pdf = spark.createDataFrame(points, "pid int, client_point_lat double, client_point_lon double")
    cdf = spark.createDataFrame(circles, "cid string, adv_campaign_point_lat double, adv_campaign_point_lon double")
    got = {(r.pid, r.cid) for r in radius_join(pdf, cdf, 2000).collect()}
    assert got == _brute_matches(points, circles, 2000)


def test_salted_shuffle_path_equals_broadcast_path(spark):
    points = [(i, 55.75 + i * 0.001, 37.61 + (i % 7) * 0.002) for i in range(200)]
    circles = [(f"c{i}", 55.75 + i * 0.01, 37.615) for i in range(10)]
    pdf = spark.createDataFrame(points, "pid int, client_point_lat double, client_point_lon double")
    cdf = spark.createDataFrame(circles, "cid string, adv_campaign_point_lat double, adv_campaign_point_lon double")
    broadcast = {tuple(r) for r in radius_join(pdf, cdf, 2000).select("pid", "cid", "client_distance").collect()}
    shuffled = {
        tuple(r)
        for r in radius_join(pdf, cdf, 2000, broadcast_max_rows=0).select("pid", "cid", "client_distance").collect()
    }
    assert broadcast == shuffled and broadcast == {
        (p, c, d) for (p, c, d) in broadcast
    } and {(p, c) for p, c, _ in broadcast} == _brute_matches(points, circles, 2000)


def test_unrounded_distance_is_symmetric(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0)], "a double, b double, c double, d double")
    r = df.select(haversine_m("a", "b", "c", "d").alias("x"), haversine_m("c", "d", "a", "b").alias("y")).first()
    assert r.x == pytest.approx(r.y, rel=1e-12)
