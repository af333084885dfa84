"""Exact medians, connected components, the watermark's edge and campaign bounds, on small made-up rows."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from geopush import DEFAULT_WATERMARK
from geopush.operators.campaigns import active_campaigns
from geopush.operators.graph import connected_components
from geopush.operators.sequences import exact_median


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_exact_median_does_not_depend_on_the_plan(spark, reuse):
    rng = random.Random(1)
    values = {"hot": [rng.gauss(0, 50) for _ in range(2000)], "even": [1.0, 2.0, 9.0, 40.0], "one": [-3.5]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        found = {r["k"]: r["median"] for r in exact_median(rows, "k", "v").collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert found == pytest.approx({k: statistics.median(vs) for k, vs in values.items()})


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(3000)
    edges = chain.where("id > 0").select(F.col("id").alias("src"), (F.col("id") - 1).alias("dst"))
    labels = connected_components(chain.union(spark.range(5000, 5001)), edges).groupBy("component").count().collect()
    assert {r["component"]: r["count"] for r in labels} == {0: 3000, 5000: 1}


def test_nan_end_time_is_inactive(spark):
    rows = spark.createDataFrame([(0.0, float("nan")), (0.0, 9.0)], "start_time double, end_time double")
    assert active_campaigns(rows, 5.0).count() == 1


def test_watermark_is_a_little_more_than_a_minute():
    assert DEFAULT_WATERMARK == "1 minute 1 millisecond"
