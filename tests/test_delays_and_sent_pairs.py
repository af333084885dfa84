"""Watermark delays against exact ranks, and a push stream that takes over pairs already sent."""

import datetime as dt
import json

from geopush.operators import pings as ping_ops
from geopush.plans import common, pings
from geopush.streaming import queries


def test_delays_keep_their_share_of_pings(spark, sf001):
    rows = ping_ops.prior_max_device_second(common.valid_pings(spark, sf001)).selectExpr(
        "date(broker_timestamp) day", "greatest(coalesce(prior_max - unix_seconds(client_device_timestamp), 0), 0) late").toPandas()
    found = pings.watermark_delay_choice(spark, sf001).collect()
    assert len(found) == rows["day"].nunique() + 1
    for r in found:
        late = rows["late"] if r["received_day"] is None else rows["late"][rows["day"] == r["received_day"]]
        n = len(late)
        assert r["n_pings"] == n
        for share, delay in ((0.9, r["delay_90"]), (0.95, r["delay_95"]), (0.99, r["delay_99"])):
            assert (late == delay).any()
            assert (late < delay).sum() <= (share + 0.005) * n + 1 and (late <= delay).sum() >= (share - 0.005) * n - 1


def test_no_pings_no_delays(spark):
    none = spark.createDataFrame([], "broker_timestamp timestamp, client_device_timestamp timestamp")
    assert pings.delays_from_sketches(pings.lateness_sketches(none)).collect() == []
