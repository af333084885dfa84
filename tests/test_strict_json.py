"""Topic texts and polylines count as JSON only as a whole."""

import pytest
from pyspark.sql import functions as F

from geopush.functions import jsonio
from geopush.operators import pings, pushes
from geopush.plans import routes
from geopush.sources.schemas import TOPIC_RECORD

GOOD = '{"timestamp": 1.5, "lat": 2, "lon": 3}'


def records(spark, pairs):
    rows = [(k.encode(), v.encode(), "t", 0, i, None, 0) for i, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_ping_envelopes_hold_one_json_object_each(spark):
    # deliberately corrupted texts, made up for this test
    cases = [
        ("a", GOOD, "valid"), ("a", f" {GOOD}\n", "valid"), ('"a\\u0062"', GOOD, "valid"),
        ("a", GOOD + " trailing", "bad_json"), ("a", GOOD + GOOD, "bad_json"), ("a", GOOD + "," + GOOD, "bad_json"),
        ("a", GOOD + "}", "bad_json"), ("a", GOOD + "] x", "bad_json"), ("a", GOOD + ', "x": 1', "bad_json"), ("a", f"[{GOOD}]", "bad_json"),
        ("a", GOOD.replace('"', "'"), "bad_json"), ("a", "", "bad_json"), ("a", "7", "bad_json"), ("a", "null", "bad_json"),
        ("a", "{}", "missing_field"), ("a", GOOD.replace("2", "null"), "missing_field"),
        ("a", GOOD.replace("2", '"2"'), "bad_type"), ("a", GOOD.replace("2", '"NaN"'), "bad_type"), ("a", GOOD.replace("2", "[2]"), "bad_type"),
        ("a", GOOD.replace("2", "200"), "out_of_range"),
        ('"abc" x', GOOD, "bad_key"), ('"a\tb"', GOOD, "bad_key"), ('"', GOOD, "bad_key"), ('"a"b"', GOOD, "bad_key"),
    ]
    found = pings.classify_envelopes(records(spark, [c[:2] for c in cases])).orderBy("offset").collect()
    assert [(k, v, r["reason"]) for (k, v, _), r in zip(cases, found, strict=True)] == cases
    assert found[2]["client_id"] == "ab"


def test_push_records_hold_one_json_object_each(spark):
    key, value = '{"client_id": "c"}', '{"adv_campaign_id": "7", "client_distance": 5, "adv_campaign_name": "n"}'
    cases = [(key, value), (key + " x", value), (key, value + "{}"), (key, value.replace("5", '"far"'))]
    found = {r["offset"]: (r["client_distance"], r["adv_campaign_name"]) for r in pushes.decode_push_records(records(spark, cases)).collect()}
    assert found == {0: (5, "n"), 3: (None, "n")}


@pytest.mark.parametrize(
    ("polyline", "problem"),
    [("[[1,2]]", None), ("[]", "empty"), ("[[1,2]] x", "malformed"), ("[[1,2],null]", "malformed"), ("[[1,2],3]", "malformed"), ("[[1]]", "short_vertex"), ("null", "malformed"), (None, "null")],
)
def test_polylines_are_lists_of_vertices(spark, polyline, problem):
    row = spark.createDataFrame([(polyline,)], "polyline string")
    assert row.select(routes.route_problem(F.col("polyline"))).first()[0] == problem
    assert routes.explode_vertices(row).count() == (1 if problem in (None, "short_vertex") else 0)


def test_only_whole_json_strings_are_unquoted(spark):
    rows = spark.createDataFrame([('"a"',), ('"a" b',), ("a",)], "text string")
    assert [r[0] for r in rows.select(jsonio.unquote_if_json_string("text")).collect()] == ["a", '"a" b', "a"]
