"""First matches are found without comparing every ping of a client that stays in one place."""

from pyspark.sql import functions as F

from geopush.operators.proximity import radius_join
from geopush.plans.flagship import first_matches


def test_pings_from_the_same_place_do_not_match_again(spark):
    """A client made up for the test walks 4 km in short steps past ten campaigns."""
    pings = spark.range(2000).select(
        F.lit("a").alias("client_id"),
        F.lit(1).alias("day"),
        F.timestamp_seconds("id").alias("client_device_timestamp"),
        (F.col("id") * 0.000018).alias("client_point_lat"),
        F.lit(179.999).alias("client_point_lon"),
    )
    circles = spark.range(10).select(
        F.col("id").alias("cid"), (F.col("id") * 0.004).alias("adv_campaign_point_lat"), F.lit(-179.995).alias("adv_campaign_point_lon")
    )
    every, few = radius_join(pings, circles), first_matches(pings, circles, 2000)
    first = F.min("client_device_timestamp").alias("at")
    assert sorted(few.groupBy("cid").agg(first).collect()) == sorted(every.groupBy("cid").agg(first).collect())
    assert few.count() < every.count() / 3
