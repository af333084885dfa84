"""Windowed streams over a finite replay emit every window that timely pings need, the last ones included."""

import collections

import pytest

from geopush.operators import pings as ping_ops
from geopush.operators.proximity import radius_join
from geopush.plans import common
from geopush.streaming import jobs
from geopush.streaming import queries as sq


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def timely_and_all(spark, root):
    """Distinct (client, device time) pings that are not strictly late, and all of them."""
    valid = common.valid_pings(spark, root)
    late = ping_ops.late_pings(valid).select("partition", "offset")
    return [ping_ops.dedup_pings(p).persist() for p in (valid.join(late, ["partition", "offset"], "left_anti"), valid)]


def seconds(pings):
    return [(r[0], r[1]) for r in pings.selectExpr("client_id", "unix_seconds(client_device_timestamp)").collect()]


def test_minute_counts_hold_the_last_windows(spark, root, timely_and_all):
    rows = jobs.stream_client_minute_counts(spark, root).selectExpr("client_id", "unix_seconds(window_start) div 60", "n_pings").collect()
    found = {(r[0], r[1]): r[2] for r in rows}
    least, most = (collections.Counter((c, s // 60) for c, s in seconds(p)) for p in timely_and_all)
    assert len(found) == len(rows) and least.keys() <= found.keys() <= most.keys()
    assert all(least[k] <= n <= most[k] for k, n in found.items())


def test_hourly_reach_holds_the_last_windows(spark, root, timely_and_all):
    rows = jobs.stream_campaign_reach_hourly(spark, root).selectExpr("adv_campaign_id", "unix_seconds(window_start) div 3600", "clients").collect()
    found = {(r[0], r[1]): r[2] for r in rows}
    campaigns = sq.match_side(common.flagship_campaigns(spark, root, common.FLAGSHIP_DAY, common.FLAGSHIP_AS_OF))
    bounds = []
    for pings in timely_and_all:
        met = radius_join(pings, campaigns, common.RADIUS_M).selectExpr("adv_campaign_id", "unix_seconds(client_device_timestamp) div 3600", "client_id").distinct()
        bounds.append(collections.Counter((r[0], r[1]) for r in met.collect()))
    least, most = bounds
    assert len(found) == len(rows) and least.keys() <= found.keys()
    assert all(least[k] <= n for k, n in found.items())
    assert sum(found.values()) <= sum(most.values())


def test_sessions_cover_every_timely_ping(spark, root, timely_and_all):
    rows = jobs.stream_client_sessions(spark, root).selectExpr("client_id", "unix_seconds(session_start)", "unix_seconds(session_end)", "n_pings").collect()
    spans = collections.defaultdict(list)
    for client, start, end, _ in rows:
        spans[client].append((start, end))
    timely, every = map(seconds, timely_and_all)
    assert all(any(a <= s <= b for a, b in spans[c]) for c, s in timely)
    assert len(timely) <= sum(r[3] for r in rows) <= len(every)
