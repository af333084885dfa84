"""Decoding, validation reasons, deduplication and lateness of pings."""

import datetime as dt
import statistics

from pyspark.sql import functions as F

from geopush.operators import pings as ping_ops
from geopush.operators.sequences import consecutive_pairs, exact_median
from geopush.plans.pings import encode_ping_records, sessionize
from geopush.sources.schemas import TOPIC_RECORD

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def envelopes(spark, rows):
    """Topic records from (key text, value text) pairs; broker time rises with the row index."""
    data = [
        (None if k is None else k.encode(), None if v is None else v.encode(), "pings", 0, i, T0 + dt.timedelta(seconds=i), 0)
        for i, (k, v) in enumerate(rows)
    ]
    return spark.createDataFrame(data, TOPIC_RECORD)


GOOD = '{"timestamp": 1704067200.1, "lat": 55.7, "lon": 37.6}'
# (key, value, expected reason) covering each validation outcome; the ids are made up for the test.
CASES = [
    ('"c1"', GOOD, "valid"),
    ("c1", '{"lon": 37.6, "lat": 55.7, "timestamp": 1704067200.1, "acc": 3.5}', "valid"),
    (None, GOOD, "null_key"),
    ('""', GOOD, "bad_key"),
    ('"unclosed', GOOD, "bad_key"),
    ("", GOOD, "bad_key"),
    ('"c1"', "oops", "bad_json"),
    ('"c1"', "", "bad_json"),
    ('"c1"', None, "bad_json"),
    ('"c1"', '{"timestamp": 1704067200.1, "lat": 5', "bad_json"),
    ('"c1"', "[1, 2]", "bad_json"),
    ('"c1"', '{"timestamp": 1704067200.1, "lat": 55.7}', "missing_field"),
    ('"c1"', '{"timestamp": 1704067200.1, "lat": null, "lon": 37.6}', "missing_field"),
    ('"c1"', '{"timestamp": 1704067200.1, "lat": "55.7", "lon": 37.6}', "bad_type"),
    ('"c1"', '{"timestamp": 1704067200.1, "lat": true, "lon": 37.6}', "bad_type"),
    ('"c1"', '{"timestamp": 1704067200.1, "lat": NaN, "lon": 37.6}', "out_of_range"),
    ('"c1"', '{"timestamp": 1704067200.1, "lat": 91, "lon": 37.6}', "out_of_range"),
    ('"c1"', '{"timestamp": 1704067200.1, "lat": 55.7, "lon": 200.5}', "out_of_range"),
    ('"c1"', '{"timestamp": 1e17, "lat": 55.7, "lon": 37.6}', "out_of_range"),
    ('"c1"', '{"timestamp": -1, "lat": 55.7, "lon": 37.6}', "out_of_range"),
]


def test_each_envelope_gets_its_first_failing_reason(spark):
    got = ping_ops.classify_envelopes(envelopes(spark, [(k, v) for k, v, _ in CASES])).orderBy("offset")
    assert [r.reason for r in got.collect()] == [r for _, _, r in CASES]


def test_valid_and_rejected_cover_every_envelope_once(spark):
    classified = ping_ops.classify_envelopes(envelopes(spark, [(k, v) for k, v, _ in CASES]))
    valid = {r.offset for r in ping_ops.valid_pings(classified).collect()}
    rejected = {r.offset for r in ping_ops.rejected_envelopes(classified).collect()}
    assert valid.isdisjoint(rejected) and valid | rejected == set(range(len(CASES)))


def test_keys_are_unquoted_and_values_exact(spark):
    rows = ping_ops.decode_pings(envelopes(spark, [('"c1"', GOOD), ("c1", GOOD), ('"a\\u00e9"', GOOD)])).collect()
    assert [r.client_id for r in rows] == ["c1", "c1", "aé"]
    assert rows[0].client_device_epoch == 1704067200.1
    assert rows[0].client_device_timestamp == dt.datetime(2024, 1, 1, 0, 0, 0)


def test_dedup_keeps_least_ping_per_second(spark):
    vals = [
        '{"timestamp": 1704067200.987, "lat": 1.0, "lon": 1.0}',
        '{"timestamp": 1704067200.1, "lat": 2.0, "lon": 2.0}',
        '{"timestamp": 1704067200.1, "lat": 2.0, "lon": 2.0}',
        '{"timestamp": 1704067201.5, "lat": 3.0, "lon": 3.0}',
    ]
    pings = ping_ops.decode_pings(envelopes(spark, [('"c1"', v) for v in vals]))
    d = ping_ops.dedup_pings(pings).orderBy("client_device_timestamp").collect()
    assert [(r.client_device_epoch, r.client_point_lat) for r in d] == [(1704067200.1, 2.0), (1704067201.5, 3.0)]
    full = ping_ops.dedup_pings_full_precision(pings).collect()
    assert len(full) == 3


def test_repeating_input_changes_no_dedup_row(spark):
    base = [('"c1"', '{"timestamp": %d.25, "lat": 1.0, "lon": 2.0}' % (1704067200 + i)) for i in range(5)]
    once = ping_ops.dedup_pings(ping_ops.decode_pings(envelopes(spark, base))).collect()
    twice = ping_ops.dedup_pings(ping_ops.decode_pings(envelopes(spark, base + base))).collect()
    assert sorted(once) == sorted(twice)


def test_encode_then_decode_round_trips(spark):
    vals = [('"c\\"x"', '{"timestamp": 1704067200.123456, "lat": -16.0093952, "lon": 179.9477766}')]
    pings = ping_ops.dedup_pings(ping_ops.decode_pings(envelopes(spark, vals)))
    enc = encode_ping_records(pings).select("key", "value").collect()
    back = ping_ops.decode_pings(envelopes(spark, [(r.key, r.value) for r in enc])).collect()
    orig = pings.collect()
    assert [(r.client_id, r.client_device_epoch, r.client_point_lat, r.client_point_lon) for r in back] == [
        (r.client_id, r.client_device_epoch, r.client_point_lat, r.client_point_lon) for r in orig
    ]


def test_late_pings_match_brute_force(spark):
    # (device second offset) per broker-ordered ping; one client, made-up track
    devs = [0, 10, 100, 30, 200, 139, 141, 500, 5000, 300, 4939, 4940]
    rows = [('"c%d"' % (i % 3), '{"timestamp": %d.5, "lat": 1.0, "lon": 2.0}' % (1704067200 + d)) for i, d in enumerate(devs)]
    pings = ping_ops.decode_pings(envelopes(spark, rows))
    got = {r.offset: r.lag_seconds for r in ping_ops.late_pings(pings, 60).collect()}
    expected = {}
    for i, d in enumerate(devs):
        prior = max(devs[:i], default=None)
        if prior is not None and prior - d > 60:
            expected[i] = prior - d
    assert got == expected


def test_consecutive_pairs_across_buckets_match_brute_force(spark):
    rows = [("k", t) for t in [1, 2, 5, 9, 10, 11, 30, 31]] + [("j", t) for t in [3, 4]]
    df = spark.createDataFrame(rows, "key string, t long")
    pairs = consecutive_pairs(df, ["key"], ["t"], F.floor(F.col("t") / 4), ["t"]).collect()
    got = sorted((r.key, r.prev_t, r.t) for r in pairs)
    expected = []
    for key in ("j", "k"):
        ts = sorted(t for k, t in rows if k == key)
        expected += [(key, a, b) for a, b in zip(ts, ts[1:])]
    assert got == sorted(expected)


def test_exact_median_matches_statistics(spark):
    rows = [("hot", float(v)) for v in [5, 1, 9, 3, 7, 2, 8, 2]] + [("odd", 4.0), ("odd", 1.0), ("odd", 10.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in exact_median(df, "k", "v", width=0.5).collect()}
    assert got == {
        "hot": statistics.median([5, 1, 9, 3, 7, 2, 8, 2]),
        "odd": statistics.median([4.0, 1.0, 10.0]),
    }


def test_sessions_split_on_gaps_longer_than_ten_minutes(spark):
    secs = [0, 100, 700, 1301, 1302, 5000]
    rows = [("c1", T0 + dt.timedelta(seconds=s), 0.0, 0.001 * i) for i, s in enumerate(secs)]
    pings = spark.createDataFrame(rows, "client_id string, client_device_timestamp timestamp, client_point_lat double, client_point_lon double")
    got = sorted((r.session_start, r.n_pings) for r in sessionize(pings, 600).collect())
    starts = [T0.replace(tzinfo=None) + dt.timedelta(seconds=s) for s in (0, 1301, 5000)]
    assert got == list(zip(starts, [3, 2, 1]))
