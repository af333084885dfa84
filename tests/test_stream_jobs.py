"""Stream runs over the replayed sf0.01 ping table, checked against their batch definitions."""

from pyspark.sql import functions as F

from geopush.plans import common, pings
from geopush.streaming import jobs


def test_late_side_output_holds_only_strictly_late_pings(spark, sf001):
    side = {(r.partition, r.offset) for r in jobs.stream_late_ping_side_output(spark, sf001).collect()}
    late = {(r.partition, r.offset) for r in pings.late_ping_report(spark, sf001).collect()}
    assert side and side <= late


def test_stream_dedup_covers_every_key_with_a_timely_ping(spark, sf001):
    got = jobs.stream_dedup_pings(spark, sf001)
    keys = {(r.client_id, r.client_device_timestamp) for r in got.collect()}
    assert len(keys) == got.count()
    all_keys = {(r.client_id, r.client_device_timestamp) for r in common.unique_pings(spark, sf001).collect()}
    late = pings.late_ping_report(spark, sf001).select("partition", "offset")
    timely = common.valid_pings(spark, sf001).join(late, ["partition", "offset"], "left_anti")
    timely_keys = {(r.client_id, r.client_device_timestamp) for r in timely.select("client_id", "client_device_timestamp").distinct().collect()}
    assert timely_keys <= keys <= all_keys


def test_ingestion_lands_or_quarantines_every_envelope_once(spark, sf001):
    landed = jobs.ping_ingest_stream(spark, sf001)
    decoded = pings.decode_pings(spark, sf001)
    assert landed.count() == decoded.count()
    assert landed.select("partition", "offset").subtract(decoded.select("partition", "offset")).count() == 0
    assert landed.where(F.col("day") != F.to_date("client_device_timestamp")).count() == 0


def test_flagship_stream_pairs_lie_between_timely_and_all_matches(spark, sf001):
    from geopush.operators import pings as ping_ops
    from geopush.operators.campaigns import with_row_key
    from geopush.operators.proximity import radius_join
    from geopush.plans import flagship

    streamed = jobs.geo_pushes_stream(spark, sf001)
    got = {(r.client_id, r.adv_campaign_id, r.client_distance) for r in streamed.collect()}
    assert len(got) == streamed.count()
    campaigns = common.flagship_campaigns(spark, sf001, common.FLAGSHIP_DAY, common.FLAGSHIP_AS_OF)
    valid = common.valid_pings(spark, sf001)
    late = pings.late_ping_report(spark, sf001).select("partition", "offset")
    timely = ping_ops.dedup_pings(valid.join(late, ["partition", "offset"], "left_anti"))
    lower = {(r.client_id, r.adv_campaign_id) for r in flagship.geo_pushes(timely, campaigns, common.FLAGSHIP_AS_OF).collect()}
    every = radius_join(valid, common.circles(with_row_key(campaigns)))
    upper = {(r.client_id, r.adv_campaign_id, r.client_distance) for r in every.select("client_id", "adv_campaign_id", "client_distance").distinct().collect()}
    assert lower <= {(c, a) for c, a, _ in got}
    assert got <= upper
    assert all(r.trigger_timestamp == common.FLAGSHIP_AS_OF for r in streamed.collect())
