"""Nearest offers against a comparison with every campaign, anywhere on the globe."""

import datetime as dt
import math
import random

from geopush.plans import offers

NOON = dt.datetime(2025, 6, 5, 12, tzinfo=dt.timezone.utc)


def metres(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = min(1.0, math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2)
    return int(math.atan2(math.sqrt(h), math.sqrt(1 - h)) * 12_742_000)


def test_nearest_offers_equal_a_full_comparison(spark):
    rng = random.Random(6)
    spot = lambda: rng.choice([(rng.uniform(-90, 90), rng.uniform(-180, 180)), (rng.uniform(88, 90), rng.uniform(-180, 180)), (rng.uniform(-5, 5), rng.choice([-180.0, 180.0, 179.9, -179.9])), (50 + rng.random() / 50, 10.0)])
    places = {f"a{i:02}": spot() for i in range(40)} | {"twin b": (50.0, 10.0), "twin a": (50.0, 10.0)}
    clients = {f"c{i}": spot() for i in range(40)} | {"pole": (90.0, 0.0), "south": (-90.0, 0.0), "line": (0.0, 180.0)}
    begin, end = NOON.timestamp() - 9, NOON.timestamp() + 9
    rows = [(c, *p, begin, end, "20250605", 1) for c, p in places.items()]
    rows += [("a00", 10.0, 10.0, begin, end, "20250605", 2), ("over", 50.0, 10.0, begin, begin + 1, "20250605", 1), ("other day", 50.0, 10.0, begin, end, "20250604", 1)]
    campaigns = spark.createDataFrame(rows, "id string, point_lat double, point_lon double, start_time double, end_time double, snapshot_date string, row_key int")
    pings = spark.createDataFrame([(c, NOON.date(), NOON, *p) for c, p in clients.items()], "client_id string, day date, client_device_timestamp timestamp, client_point_lat double, client_point_lon double")
    places_of = {c: [p] for c, p in places.items()}
    places_of["a00"].append((10.0, 10.0))
    found = {(r["client_id"], r["offer_rank"]): (r["adv_campaign_id"], r["client_distance"]) for r in offers.nearest_offers(pings, campaigns).collect()}
    assert len(found) == 5 * len(clients)
    for client, at in clients.items():
        order = sorted((min(metres(at, p) for p in own), c) for c, own in places_of.items())[:5]
        for rank, (distance, campaign) in enumerate(order, 1):
            got = found[client, rank]
            assert got == (campaign, distance) or abs(got[1] - distance) <= 1  # a last bit may decide between two metres


def test_few_active_campaigns_give_few_offers(spark):
    campaigns = spark.createDataFrame([("only", 0.0, 0.0, 0.0, 9e9, "20250605", 1)], "id string, point_lat double, point_lon double, start_time double, end_time double, snapshot_date string, row_key int")
    schema = "client_id string, day date, client_device_timestamp timestamp, client_point_lat double, client_point_lon double"
    pings = spark.createDataFrame([("far", NOON.date(), NOON, 0.0, 180.0), ("next day", NOON.date() + dt.timedelta(1), NOON + dt.timedelta(1), 0.0, 0.0)], schema)
    assert [(r["client_id"], r["offer_rank"], r["client_distance"]) for r in offers.nearest_offers(pings, campaigns).collect()] == [("far", 1, 20_015_086)]
    assert offers.nearest_offers(pings.limit(0), campaigns).collect() == []
