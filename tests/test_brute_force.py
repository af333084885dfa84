"""Queries over sf0.01 compared with plain-Python reimplementations of their rules."""

import json
import math

import pyarrow.parquet as pq

from geopush.plans import common, pings, routes

MAX_EPOCH = 253402300800


def _reason(key: bytes | None, value: bytes | None) -> str:
    if key is None:
        return "null_key"
    k = key.decode("utf-8", errors="replace")
    if k.startswith('"'):
        try:
            cid = json.loads(k)
        except ValueError:
            return "bad_key"
        if not isinstance(cid, str):
            return "bad_key"
    else:
        cid = k
    if cid == "":
        return "bad_key"
    if value is None:
        return "bad_json"
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "bad_json"
    fields = [obj.get(f) for f in ("timestamp", "lat", "lon")]
    if any(f is None for f in fields):
        return "missing_field"
    if any(isinstance(f, bool) or not isinstance(f, (int, float)) for f in fields):
        return "bad_type"
    ts, lat, lon = (float(f) for f in fields)
    if not all(math.isfinite(v) for v in (ts, lat, lon)):
        return "out_of_range"
    if not (-90 <= lat <= 90 and -180 <= lon <= 180 and 0 <= ts < MAX_EPOCH):
        return "out_of_range"
    return "valid"


def test_envelope_reasons_match_python(spark, sf001):
    table = pq.read_table(f"{sf001}/ping_envelopes.parquet", columns=["partition", "offset", "key", "value"]).to_pylist()
    expected = {(r["partition"], r["offset"]): _reason(r["key"], r["value"]) for r in table}
    classified = common.classified_envelopes(spark, sf001).select("partition", "offset", "reason").collect()
    got = {(r.partition, r.offset): r.reason for r in classified}
    assert got == expected
    counts = {r.reason: r.n for r in pings.ping_reject_counts(spark, sf001).collect()}
    assert sum(counts.values()) == len(table)


def _vertices(polyline):
    if polyline is None:
        return None
    try:
        v = json.loads(polyline)
    except ValueError:
        return None
    if not isinstance(v, list) or not all(isinstance(x, list) for x in v):
        return None
    return v


def _num(x, i):
    if len(x) > i and isinstance(x[i], (int, float)) and not isinstance(x[i], bool):
        return float(x[i])
    return None


def test_route_points_and_problems_match_python(spark, sf001):
    rows = {r["route_id"]: r for r in pq.read_table(f"{sf001}/routes.parquet").to_pylist()}
    expected_points, expected_reasons = set(), {}
    for rid, r in rows.items():
        v = _vertices(r["polyline"])
        for pos, x in enumerate(v or []):
            expected_points.add((rid, pos, _num(x, 0), _num(x, 1)))
        if r["polyline"] is None:
            expected_reasons[rid] = "null"
        elif v is None:
            expected_reasons[rid] = "malformed"
        elif not v:
            expected_reasons[rid] = "empty"
        elif any(_num(x, 0) is None or _num(x, 1) is None for x in v):
            expected_reasons[rid] = "short_vertex"
    got_points = {tuple(r) for r in routes.route_points(spark, sf001).collect()}
    assert got_points == expected_points
    got_reasons = {r.route_id: r.reason for r in routes.route_quarantine(spark, sf001).collect()}
    assert got_reasons == expected_reasons


def _hav(lat1, lon1, lat2, lon2):
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(
        math.radians(lat2)
    ) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    a = min(a, 1.0)
    return math.atan2(math.sqrt(a), math.sqrt(1 - a)) * 12_742_000


def _day_campaigns(sf, day, as_of):
    rows = [r for r in pq.read_table(f"{sf}/campaign_snapshots.parquet").to_pylist() if r["snapshot_date"] == day]
    latest = max(r["written_at"] for r in rows)

    def ok(r):
        s, e, lat, lon = r["start_time"], r["end_time"], r["point_lat"], r["point_lon"]
        return (
            r["written_at"] == latest and s is not None and e is not None and s <= as_of <= e
            and lat is not None and lon is not None and math.isfinite(lat) and math.isfinite(lon)
            and -90 <= lat <= 90 and -180 <= lon <= 180
        )

    return [r for r in rows if ok(r)]


def test_route_lengths_match_python(spark, sf001):
    pts = {}
    for r in routes.route_points(spark, sf001).collect():
        if r.lat is not None and r.lon is not None:
            pts.setdefault(r.route_id, []).append((r.pos, r.lat, r.lon))
    got = {r.route_id: (r.n_points, r.length_m) for r in routes.route_lengths(spark, sf001).collect()}
    assert got.keys() == pts.keys()
    for rid, p in pts.items():
        p.sort()
        length = sum(_hav(a[1], a[2], b[1], b[2]) for a, b in zip(p, p[1:]))
        assert got[rid][0] == len(p) and math.isclose(got[rid][1], length, rel_tol=1e-9, abs_tol=1e-6)


def test_encoded_pings_decode_back(spark, sf001):
    from geopush.operators import pings as ping_ops
    from geopush.sources.schemas import TOPIC_RECORD
    from pyspark.sql import functions as F

    enc = pings.encode_pings(spark, sf001)
    records = enc.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_RECORD.fields])
    back = ping_ops.decode_pings(records).select("client_id", "client_device_epoch", "client_point_lat", "client_point_lon")
    orig = pings.dedup_pings(spark, sf001).select("client_id", "client_device_epoch", "client_point_lat", "client_point_lon")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_route_campaign_passes_match_python(spark, sf001):
    import datetime as dt

    snaps = pq.read_table(f"{sf001}/campaign_snapshots.parquet").to_pylist()
    latest = {}
    for r in snaps:
        latest[r["snapshot_date"]] = max(latest.get(r["snapshot_date"], r["written_at"]), r["written_at"])
    valid = {}
    for r in snaps:
        s, e, lat, lon = r["start_time"], r["end_time"], r["point_lat"], r["point_lon"]
        if (
            r["written_at"] == latest[r["snapshot_date"]] and s is not None and e is not None and s <= e
            and lat is not None and lon is not None and math.isfinite(lat) and math.isfinite(lon)
            and -90 <= lat <= 90 and -180 <= lon <= 180
        ):
            valid.setdefault(r["snapshot_date"], set()).add((r["id"], s, e, lat, lon))
    routes_rows = {r["route_id"]: r for r in pq.read_table(f"{sf001}/routes.parquet").to_pylist()}
    expected = {}
    for rid, r in routes_rows.items():
        if r["started_at"] is None:
            continue
        start = r["started_at"].replace(tzinfo=dt.timezone.utc).timestamp() if r["started_at"].tzinfo is None else r["started_at"].timestamp()
        day = dt.datetime.fromtimestamp(start, dt.timezone.utc).strftime("%Y%m%d")
        camps = [c for c in valid.get(day, ()) if c[1] <= start <= c[2]]
        for pos, x in enumerate(_vertices(r["polyline"]) or []):
            lat, lon = _num(x, 0), _num(x, 1)
            if lat is None or lon is None:
                continue
            for cid, _, _, clat, clon in camps:
                d = int(_hav(lat, lon, clat, clon))
                if d <= 2000:
                    k = (rid, cid)
                    old = expected.get(k)
                    expected[k] = (min(d, old[0]), min(pos, old[1])) if old else (d, pos)
    got = {(r.route_id, r.adv_campaign_id): (r.min_distance, r.first_pos) for r in routes.route_campaign_passes(spark, sf001).collect()}
    assert got == expected
