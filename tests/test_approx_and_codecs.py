"""Approximate reports against exact counts, and push-record encoding round trips."""

import math

from pyspark.sql import functions as F

from geopush.functions.time import utc_day
from geopush.operators import pushes as push_ops
from geopush.plans import common, pings
from geopush.sources.schemas import PUSH_COLUMNS, TOPIC_RECORD


def test_approx_daily_clients_within_bounds(spark, sf001):
    approx = {r.day: r.clients_approx for r in pings.approx_daily_clients(spark, sf001).collect()}
    v = common.valid_pings(spark, sf001).withColumn("day", utc_day(F.col("client_device_timestamp")))
    exact = {r.day: r.n for r in v.groupBy("day").agg(F.count_distinct("client_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        if n >= 100:
            assert abs(approx[day] - n) <= 0.05 * n
        else:
            assert abs(approx[day] - n) <= 5


def test_push_records_round_trip(spark):
    # Made-up push rows: one with a quote in the id and a null description.
    rows = [
        ('c"1', 15, "a1", "Offer  X", "p1", "Provider ", None, 1.7487e9, 1.7497e9, 1749124800.0),
        ("c2", 0, "a2", "Ünïcode", None, "P", "long " * 50, 0.0, 1.0, 1749124800.0),
    ]
    pushes = spark.createDataFrame(rows, ",".join(f"{c} {t}" for c, t in zip(PUSH_COLUMNS, [
        "string", "int", "string", "string", "string", "string", "string", "double", "double", "double"])))
    enc = push_ops.encode_push_records(pushes)
    assert all('"adv_campaign_description"' not in r.value for r in enc.collect() if r.client_id == 'c"1')
    records = enc.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("pushes").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records = spark.createDataFrame(records.collect(), TOPIC_RECORD)
    back = push_ops.decode_push_records(records).select(*PUSH_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_quoted_client_ids_from_earlier_runs_are_unwrapped(spark):
    import datetime as dt

    # Made-up records: an earlier run sent the id still wrapped in JSON quotes.
    t = dt.datetime(2025, 5, 25, tzinfo=dt.timezone.utc)
    recs = [
        (b'{"client_id":"\\"abc\\""}', b'{"client_distance":5,"adv_campaign_id":"a1"}', "pushes", 0, 0, t, 0),
        (b'{"client_id":"abc"}', b'{"client_distance":5,"adv_campaign_id":"a1"}', "pushes", 0, 1, t, 0),
        (b'{"client_id":7}', b'{"adv_campaign_id":"a1"}', "pushes", 0, 2, t, 0),
        (b'oops', b'{"adv_campaign_id":"a1"}', "pushes", 0, 3, t, 0),
    ]
    got = push_ops.decode_push_records(spark.createDataFrame(recs, TOPIC_RECORD)).collect()
    assert sorted((r.offset, r.client_id) for r in got) == [(0, "abc"), (1, "abc")]


def test_push_delivery_lag_quantiles(spark, sf001):
    from geopush.plans import pushlog

    got = {r.trigger_timestamp: r for r in pushlog.push_delivery_lag(spark, sf001).collect()}
    d = pushlog.decode_push_log(spark, sf001).where(F.col("trigger_timestamp").isNotNull())
    lag = (F.unix_micros("broker_timestamp") / 1e6 - F.col("trigger_timestamp")).alias("lag")
    lists = {r.trigger_timestamp: sorted(r.l) for r in d.groupBy("trigger_timestamp").agg(F.collect_list(lag).alias("l")).collect()}
    assert got.keys() == lists.keys()
    for t, values in lists.items():
        n = len(values)
        assert got[t].records == n and got[t].max_lag_s == values[-1]
        tol = max(1, math.ceil(0.01 * n))
        for p, v in ((0.5, got[t].p50_lag_s), (0.95, got[t].p95_lag_s)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - math.ceil(p * n)) <= tol for r in ranks)
