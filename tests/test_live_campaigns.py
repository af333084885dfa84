"""Pushes for campaigns that come and go: required and allowed pairs, and what stays in the state."""

import datetime as dt

from pyspark.sql import functions as F

from geopush.functions.time import day_key, ts_epoch, utc_day
from geopush.operators import pings as ping_ops
from geopush.operators.proximity import radius_join
from geopush.plans import common
from geopush.sources import schemas, tables
from geopush.streaming import jobs, live

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _ping(client, minute, offset):
    at = DAY + dt.timedelta(minutes=minute)
    value = f'{{"timestamp": {at.timestamp()}, "lat": 55.75, "lon": 37.62}}'
    return (f'"{client}"'.encode(), value.encode(), "pings", 0, offset, at, 0)


def _campaign(name, day, minute, start=0, end=10_000, lat=55.75):
    begin = DAY.timestamp()
    made = DAY + dt.timedelta(minutes=minute)
    return (name, name, None, "p", "Provider", begin + 60 * start, begin + 60 * end, lat, 37.62, day, made)


def test_a_client_who_stays_gives_one_match(spark):
    """The client is made up; the campaign stands in two writes, of which one is in force at a time."""
    pings = spark.createDataFrame(
        [("stays", 55.75 + minute / 10_000, 37.62, DAY + dt.timedelta(minutes=minute)) for minute in range(2, 30)],
        "client_id string, client_point_lat double, client_point_lon double, broker_timestamp timestamp")
    campaigns = spark.createDataFrame([_campaign("here", "20240101", 1), _campaign("here", "20240101", 9)], schemas.CAMPAIGN_SNAPSHOT_LOG)
    found = live.matches_in_force(pings, campaigns, live.writes_in_force(campaigns), 2000).collect()
    assert [(r["client_id"], r["adv_campaign_id"], r["trigger_timestamp"], r["client_distance"]) for r in found] == [("stays", "here", DAY.timestamp() + 120, 22)]


def test_replay_finds_required_pairs_and_no_others(spark, sf001):
    """Against a batch search that looks up each ping's write by itself."""
    log = tables.campaign_snapshots(spark, sf001)
    writes = [tuple(r) for r in log.select("snapshot_date", "written_at").distinct().orderBy("snapshot_date", "written_at").collect()]
    pings = common.valid_pings(spark, sf001).withColumn("t", ts_epoch("broker_timestamp"))
    own = F.lit(None).cast("string")
    for number, (day, made) in enumerate(writes):  # later ones win
        own = F.when((F.lit(day) <= day_key(utc_day("broker_timestamp"))) & (F.lit(made) <= F.col("broker_timestamp")), str(number)).otherwise(own)
    numbers = spark.createDataFrame([(*w, str(i)) for i, w in enumerate(writes)], "snapshot_date string, written_at timestamp, number string")
    listed = log.join(numbers, ["snapshot_date", "written_at"]).selectExpr(
        "number", "id", "start_time", "end_time", "point_lat", "point_lon")
    near = radius_join(
        pings.withColumn("own", own), common.circles(listed.withColumn("row_key", F.lit(0)).where("abs(point_lat) <= 90 AND abs(point_lon) <= 180"), ["number", "start_time", "end_time"]),
        extra_keys=[("own", "number")], extra_condition=lambda p, c: p["t"].between(c["start_time"], c["end_time"]) & ~F.isnan(c["end_time"]))
    near = near.select("client_id", "client_device_timestamp", "partition", "offset", "adv_campaign_id", "t", "client_distance").distinct().persist()
    allowed = {tuple(r) for r in near.select("client_id", "adv_campaign_id", "t", "client_distance").collect()}
    late = ping_ops.late_pings(pings).select("partition", "offset", F.lit(True).alias("late"))
    second = ["client_id", "client_device_timestamp"]
    everyone = pings.groupBy(*second).agg(F.count("*").alias("n"))
    required = near.join(late, ["partition", "offset"], "left").groupBy(*second, "adv_campaign_id").agg(
        F.count("*").alias("matching"), F.count_if(F.col("late").isNull()).alias("in_time"))
    required = required.join(everyone, second).where("matching = n AND in_time > 0").select("client_id", "adv_campaign_id").distinct()

    rows = jobs.geo_pushes_live_campaigns(spark, sf001).collect()
    pairs = {(r["client_id"], r["adv_campaign_id"]) for r in rows}
    assert len(pairs) == len(rows) > 0
    assert {(r["client_id"], r["adv_campaign_id"], r["trigger_timestamp"], r["client_distance"]) for r in rows} <= allowed
    assert {tuple(r) for r in required.collect()} <= pairs
