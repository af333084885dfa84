"""Matches are many times the pings, so they are reduced where they arise: not sorted, copied or sent on one by one."""

import re

from geopush.operators.proximity import radius_join
from geopush.plans import flagship
from geopush.sources.schemas import CAMPAIGN_SNAPSHOT_LOG, PUSH, TOPIC_RECORD
from geopush.streaming.queries import geo_push_stream


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _aggregates(frame, word: str) -> list[str]:
    return [line for line in _plan(frame).splitlines() if "Aggregate" in line and word in line]


def test_large_campaign_sides_are_not_copied(spark):
    pings = spark.createDataFrame([(1, 10.0, 20.0)], "pid int, client_point_lat double, client_point_lon double")
    circles = spark.createDataFrame([("a", 10.0, 20.0)], "cid string, adv_campaign_point_lat double, adv_campaign_point_lon double")
    joined = radius_join(pings, circles, broadcast_max_rows=0)
    assert "_salt" not in _plan(joined)
    assert [tuple(r)[:1] for r in joined.select("cid", "client_distance").collect()] == [("a",)]


def test_first_matches_are_found_without_sorting_the_matches(spark, sf001):
    found = _aggregates(flagship.geo_pushes_batch(spark, sf001), "min_by")
    assert found and all("HashAggregate" in line for line in found)


def test_one_row_of_each_pair_is_looked_up_among_those_sent(spark, tmp_path):
    spark.createDataFrame([], TOPIC_RECORD).write.parquet(f"{tmp_path}/topic")
    records = spark.readStream.schema(TOPIC_RECORD).parquet(f"{tmp_path}/topic")
    campaigns = spark.createDataFrame([], CAMPAIGN_SNAPSHOT_LOG)
    pushes = geo_push_stream(records, campaigns, 0.0, sent=spark.createDataFrame([], PUSH))
    plan = pushes._jdf.queryExecution().analyzed().toString()
    deduplicated = sum("Deduplicate" in line for line in plan.splitlines())
    assert deduplicated == 3, "the pings, the pairs they meet and the pairs sent before"
