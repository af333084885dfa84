"""The nearest offers for each client, however far away.

Campaigns are looked for within a small radius first. A client that finds
enough of them is done, since no other can be nearer; the rest look again
within a larger radius, up to the far side of the Earth. So nobody is compared
with all campaigns unless hardly any are active.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopush.functions.time import utc_day
from geopush.plans import common, flagship
from geopush.plans.campaigns import CURRENT_WRITES_SQL
from geopush.plans.common import RADIUS_M
from geopush.plans.pings import DEDUP_PINGS_SQL, haversine_sql
from geopush.plans.workspace import scratch_dir

#: Each search reaches this many times as far as the one before.
GROWTH = 4
#: Beyond the distance of any two places.
FARTHEST_M = 20_100_000


def last_pings(pings: DataFrame) -> DataFrame:
    """Each client's last deduplicated ping of each UTC day."""
    place = ["client_device_timestamp", "client_point_lat", "client_point_lon"]
    latest = F.max_by(F.struct(*place), "client_device_timestamp").alias("last")
    return pings.groupBy("client_id", utc_day(F.col("client_device_timestamp")).alias("day")).agg(latest).select("client_id", "day", "last.*")


def _nearest(pings: DataFrame, campaigns: DataFrame, radius_m: float, offers: int) -> DataFrame:
    """Up to ``offers`` campaigns within the radius of each ping; ``found`` says how many there are of these."""
    near = flagship.event_time_matches(pings, radius_m, campaigns).groupBy("client_id", "day", "adv_campaign_id").agg(
        F.min("client_distance").alias("client_distance"), F.first("client_device_timestamp").alias("seen_at")
    )
    ping = Window.partitionBy("client_id", "day")
    ranked = near.withColumn("offer_rank", F.row_number().over(ping.orderBy("client_distance", "adv_campaign_id"))).where(F.col("offer_rank") <= offers)
    return ranked.withColumn("found", F.count("*").over(ping))


def nearest_offers(pings: DataFrame, campaigns: DataFrame, offers: int = 5, first_radius_m: float = RADIUS_M) -> DataFrame:
    """The ``offers`` nearest campaigns to each row of ``last_pings``, of those listed on its day and active at its second.

    ``campaigns`` has the form of ``event_time_campaigns``. Campaigns at the
    same distance stand in the order of their ids. A ping gets fewer rows when
    fewer campaigns are active, and none without any.
    """
    spark, folder = pings.sparkSession, scratch_dir(pings.sparkSession, "offers")
    pings.write.parquet(f"{folder}/pings")
    campaigns.select("id", "row_key", "point_lat", "point_lon", "start_time", "end_time", "snapshot_date").write.parquet(f"{folder}/campaigns")
    searching, campaigns = spark.read.parquet(f"{folder}/pings"), spark.read.parquet(f"{folder}/campaigns")
    radius, parts = first_radius_m, []
    while True:
        radius = min(radius, FARTHEST_M)
        _nearest(searching, campaigns, radius, offers).write.parquet(f"{folder}/within-{int(radius)}")
        near = spark.read.parquet(f"{folder}/within-{int(radius)}")
        if radius == FARTHEST_M:
            parts.append(near)
            break
        done = near.where(F.col("found") == offers)
        parts.append(done)
        searching = searching.join(done.where("offer_rank = 1").select("client_id", "day"), ["client_id", "day"], "left_anti")
        if searching.isEmpty():
            break
        radius *= GROWTH
    return reduce(DataFrame.unionByName, parts).select("client_id", "day", "offer_rank", "adv_campaign_id", "client_distance", "seen_at")


def nearest_offers_daily(spark: SparkSession, root: str) -> DataFrame:
    """For each client and UTC day, the five active campaigns nearest to where the client was last seen."""
    return nearest_offers(last_pings(common.unique_pings(spark, root)), flagship.event_time_campaigns(spark, root))


# DuckDB statement of the five nearest offers: every last ping against every campaign of its day.
NEAREST_OFFERS_DAILY_SQL = f"""
WITH p AS (
  SELECT *, CAST(timezone('UTC', client_device_timestamp) AS DATE) AS day, epoch(client_device_timestamp) AS sec FROM ({DEDUP_PINGS_SQL})
  QUALIFY row_number() OVER (PARTITION BY client_id, CAST(timezone('UTC', client_device_timestamp) AS DATE) ORDER BY client_device_timestamp DESC) = 1
),
near AS (
  SELECT client_id, day, id AS adv_campaign_id, client_device_timestamp AS seen_at,
         min(CAST(trunc({haversine_sql("client_point_lat", "client_point_lon", "point_lat", "point_lon")}) AS INTEGER)) AS client_distance
  FROM p JOIN ({CURRENT_WRITES_SQL}) c
    ON c.snapshot_date = strftime(p.day, '%Y%m%d') AND c.start_time <= p.sec AND p.sec <= c.end_time
  WHERE start_time <= end_time AND isfinite(point_lat) AND isfinite(point_lon)
    AND point_lat BETWEEN -90 AND 90 AND point_lon BETWEEN -180 AND 180
  GROUP BY ALL
)
SELECT client_id, day, CAST(row_number() OVER (PARTITION BY client_id, day ORDER BY client_distance, adv_campaign_id) AS INTEGER) AS offer_rank,
       adv_campaign_id, client_distance, seen_at
FROM near QUALIFY offer_rank <= 5
"""
