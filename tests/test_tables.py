"""Plan-level checks over small tables built by the tests, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geopush.plans import pings, routes
from geopush.sources import campaigns as store
from geopush.sources import schemas, tables

UTC = dt.timezone.utc


def _campaign(cid, day, written, start=1.0, end=2e9, lat=55.7, lon=37.6, desc="d"):
    return (cid, f"Offer {cid}", desc, "p1", "Provider ", start, end, lat, lon, day, written)


@pytest.fixture()
def snapshot_root(spark, tmp_path):
    w1 = dt.datetime(2025, 6, 1, 0, 5, tzinfo=UTC)
    w2 = dt.datetime(2025, 6, 1, 7, 0, tzinfo=UTC)
    w3 = dt.datetime(2025, 6, 2, 0, 5, tzinfo=UTC)
    rows = [
        _campaign("a", "20250601", w1, end=1.0e9),  # stale write of the day
        _campaign("a", "20250601", w2),
        _campaign("a", "20250601", w2),  # exact repeat within a write
        _campaign("b", "20250601", w2, start=None),
        _campaign("c", "20250601", w2, start=5.0, end=1.0),
        _campaign("d", "20250601", w2, lat=float("nan")),
        _campaign("a", "20250602", w3, desc="changed"),
        _campaign("e", "20250602", w3, lon=200.5),
    ]
    root = str(tmp_path / "tables")
    spark.createDataFrame(rows, schemas.CAMPAIGN_SNAPSHOT_LOG).write.parquet(tables.table_path(root, "campaign_snapshots"))
    return root


@pytest.fixture()
def route_root(spark, tmp_path):
    t0 = dt.datetime(2025, 6, 1, tzinfo=UTC)
    rows = [
        (1, "c1", "[[55.7, 37.6], [55.71, 37.61, 120.0]]", t0, 10.0),
        (2, "c2", "[[1,2,3],[4]]", t0, 5.0),
        (3, "c3", "[]", t0, 5.0),
        (4, "c4", None, t0, 5.0),
        (5, "c5", "[[1.0, 2.0], [3.0", t0, 5.0),
        (6, None, "[[1.0, 2.0]]", t0, 5.0),
        (1, "c1", "[[55.7, 37.6], [55.71, 37.61, 120.0]]", t0, 10.0),  # repeated row
    ]
    root = str(tmp_path / "r")
    spark.createDataFrame(rows, schemas.ROUTES).write.parquet(tables.table_path(root, "routes"))
    spark.createDataFrame([("[[5e1, 3.7E1]]", "old.json")], schemas.ROUTE_ARCHIVE).write.parquet(
        tables.table_path(root, "route_archive")
    )
    return root


def test_route_points_tolerate_broken_polylines(spark, route_root):
    got = sorted(tuple(r) for r in routes.route_points(spark, route_root).collect())
    assert got == [(1, 0, 55.7, 37.6), (1, 1, 55.71, 37.61), (2, 0, 1.0, 2.0), (2, 1, 4.0, None), (6, 0, 1.0, 2.0)]


def test_route_quarantine(spark, route_root):
    got = {(r.route_id, r.reason) for r in routes.route_quarantine(spark, route_root).collect()}
    assert got == {(2, "short_vertex"), (3, "empty"), (4, "null"), (5, "malformed")}


def test_publish_pings_round_trip(spark, route_root):
    pub = routes.routes_publish_pings(spark, route_root).collect()
    # route 1 is stored twice, so it is published twice; route 6 has no client id
    assert sorted((r.route_id, r.pos) for r in pub) == [(1, 0), (1, 0), (1, 1), (1, 1), (2, 0)]
    parsed = spark.createDataFrame([(r.value,) for r in pub], "v string").select(
        F.from_json("v", "timestamp double, lat double, lon double").alias("p")
    )
    assert sorted(tuple(r.p) for r in parsed.collect()) == sorted((r.ping_epoch, r.lat, r.lon) for r in pub)
    assert {r.key for r in pub if r.route_id == 1} == {'"c1"'}


def test_route_union_aligns_columns(spark, route_root):
    u = routes.route_union(spark, route_root)
    assert u.columns == routes.ROUTE_UNION_COLUMNS and u.count() == 8
    assert u.where(F.col("source") == "old.json").first().route_id is None


def test_offset_gaps(spark, tmp_path):
    t0 = dt.datetime(2025, 6, 1, tzinfo=UTC)
    offsets = [(0, o) for o in (3, 4, 7, 8, 8, 12)] + [(1, o) for o in (0, 1, 2)]
    rows = [(b"k", b"v", "pings", p, o, t0, 0) for p, o in offsets]
    root = str(tmp_path / "g")
    spark.createDataFrame(rows, schemas.TOPIC_RECORD).write.parquet(tables.table_path(root, "ping_envelopes"))
    got = sorted(tuple(r) for r in pings.envelope_offset_gaps(spark, root, bucket_size=4).collect())
    assert got == [("pings", 0, 5, 6, 2), ("pings", 0, 9, 11, 3)]


def test_flagship_fails_for_a_day_without_snapshot(spark, snapshot_root):
    from geopush.plans import flagship

    with pytest.raises(store.MissingSnapshotError, match="20250611"):
        flagship.geo_pushes_batch(spark, snapshot_root, day="20250611")
