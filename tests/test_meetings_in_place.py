"""Meetings of clients and campaigns are summed up where they arise, and come out whole wherever a campaign lies."""

import random
import re

from pyspark.sql import functions as F

from geopush.operators.proximity import MEETING_COLS, meetings_in_place, radius_join
from geopush.plans import common, routes


def test_meetings_equal_the_radius_join(spark):
    """Places made up for the test: a dense town, the date line and a pole."""
    rng = random.Random(3)
    towns = [(50.0, 10.0), (-17.0, 180.0), (89.98, 0.0)]
    spots = [(lat + rng.uniform(-0.02, 0.02), lon + rng.uniform(-0.05, 0.05)) for lat, lon in towns for _ in range(60)]
    spots = [(lat, lon - 360 if lon > 180 else lon) for lat, lon in spots]
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(spots[::2])], "pid int, lat double, lon double")
    circles = spark.createDataFrame([(i, *p) for i, p in enumerate(spots[1::2])], "cid int, lat double, lon double")
    met = meetings_in_place(points, circles, "pid", 2000, lambda point, circle: F.lit(True))
    every = radius_join(points, circles.select("cid", F.col("lat").alias("a"), F.col("lon").alias("b")), 2000, "lat", "lon", "a", "b", "distance")
    columns = ["pid", "cid", "distance"]
    assert sorted(met.select(columns).collect()) == sorted(every.select(columns).collect())
    assert met.count() > 500
    assert met.groupBy("cid").agg(F.count_distinct(*MEETING_COLS[:3]).alias("n")).where("n > 1").isEmpty()


def test_spans_join_days_that_list_a_campaign_unchanged(spark, sf001):
    spans = common.listed_spans(spark, sf001, 2000)
    days = spans.select("adv_campaign_id", F.explode(F.sequence("first_day", "last_day")).alias("day")).distinct()
    listed = common.valid_current_campaigns(spark, sf001).select("id", "snapshot_date").distinct()
    assert days.count() == listed.count() > spans.count()
