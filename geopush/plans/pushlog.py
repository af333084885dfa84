"""Batch jobs over the push topic written by earlier runs.

Delivery to the push topic is at least once, so consumers key pushes on
(client, campaign); these jobs decode the topic and collapse repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopush.functions.time import utc_day
from geopush.operators import pushes as push_ops
from geopush.sources import tables


def decode_push_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed push rows of the push topic, repeated deliveries kept."""
    return push_ops.decode_push_records(tables.push_log(spark, root))


def first_deliveries(decoded: DataFrame) -> DataFrame:
    """One row per (client, campaign): the earliest delivery and the number of deliveries."""
    first = F.min(
        F.struct("broker_timestamp", "partition", "offset", "trigger_timestamp", "client_distance", "adv_campaign_provider_id")
    ).alias("_f")
    return decoded.groupBy("client_id", "adv_campaign_id").agg(first, F.count("*").alias("deliveries"))


def push_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per (client, campaign) ever pushed, from its first delivery."""
    f = first_deliveries(decode_push_log(spark, root))
    return f.select(
        "client_id",
        "adv_campaign_id",
        F.col("_f.broker_timestamp").alias("first_sent"),
        F.col("_f.trigger_timestamp").alias("trigger_timestamp"),
        F.col("_f.client_distance").alias("client_distance"),
        "deliveries",
    )


def push_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of first delivery and advertiser: pairs, clients, campaigns and repeat deliveries."""
    f = first_deliveries(decode_push_log(spark, root)).select(
        "client_id",
        "adv_campaign_id",
        "deliveries",
        utc_day(F.col("_f.broker_timestamp")).alias("day"),
        F.col("_f.adv_campaign_provider_id").alias("provider_id"),
    )
    return f.groupBy("day", "provider_id").agg(
        F.count("*").alias("pushes"),
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct("adv_campaign_id").alias("campaigns"),
        F.sum(F.col("deliveries") - 1).alias("repeat_deliveries"),
    )


def push_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per run of the push query, identified by its frozen trigger time."""
    d = decode_push_log(spark, root)
    pairs = d.groupBy("trigger_timestamp", "client_id", "adv_campaign_id").agg(
        F.count("*").alias("_n"), F.min("broker_timestamp").alias("_lo"), F.max("broker_timestamp").alias("_hi")
    )
    return pairs.groupBy("trigger_timestamp").agg(
        F.sum("_n").alias("records"),
        F.count("*").alias("pairs"),
        F.min("_lo").alias("first_record"),
        F.max("_hi").alias("last_record"),
    )


# DuckDB statement of the typed push rows of the push topic.
DECODE_PUSH_LOG_SQL = """
WITH r AS (
  SELECT "partition", "offset", "timestamp" AS broker_timestamp,
         TRY_CAST(decode(key) AS JSON) AS kj, TRY_CAST(decode(value) AS JSON) AS vj
  FROM push_log
),
k AS (
  SELECT *, kj ->> '$.client_id' AS cid FROM r
  WHERE json_type(kj) = 'OBJECT' AND json_type(kj, '$.client_id') = 'VARCHAR'
    AND json_type(vj) = 'OBJECT' AND json_type(vj, '$.adv_campaign_id') = 'VARCHAR'
)
SELECT "partition", "offset", broker_timestamp,
       CASE WHEN starts_with(cid, '"') AND json_type(TRY_CAST(cid AS JSON)) = 'VARCHAR'
            THEN TRY_CAST(cid AS JSON) ->> '$' ELSE cid END AS client_id,
       TRY_CAST(vj ->> '$.client_distance' AS INTEGER) AS client_distance,
       vj ->> '$.adv_campaign_id' AS adv_campaign_id,
       vj ->> '$.adv_campaign_name' AS adv_campaign_name,
       vj ->> '$.adv_campaign_provider_id' AS adv_campaign_provider_id,
       vj ->> '$.adv_campaign_provider_name' AS adv_campaign_provider_name,
       vj ->> '$.adv_campaign_description' AS adv_campaign_description,
       TRY_CAST(vj ->> '$.adv_campaign_start_time' AS DOUBLE) AS adv_campaign_start_time,
       TRY_CAST(vj ->> '$.adv_campaign_end_time' AS DOUBLE) AS adv_campaign_end_time,
       TRY_CAST(vj ->> '$.trigger_timestamp' AS DOUBLE) AS trigger_timestamp
FROM k
"""

PUSH_LOG_DEDUP_SQL = f"""
WITH d AS ({DECODE_PUSH_LOG_SQL})
SELECT client_id, adv_campaign_id, broker_timestamp AS first_sent, trigger_timestamp, client_distance,
       count(*) OVER (PARTITION BY client_id, adv_campaign_id) AS deliveries
FROM d
QUALIFY row_number() OVER (PARTITION BY client_id, adv_campaign_id ORDER BY broker_timestamp, "partition", "offset") = 1
"""

PUSH_RUN_SUMMARY_SQL = f"""
WITH d AS ({DECODE_PUSH_LOG_SQL})
SELECT trigger_timestamp, count(*) AS records, count(DISTINCT (client_id, adv_campaign_id)) AS pairs,
       min(broker_timestamp) AS first_record, max(broker_timestamp) AS last_record
FROM d GROUP BY trigger_timestamp
"""

PUSH_DAILY_SUMMARY_SQL = f"""
WITH d AS ({DECODE_PUSH_LOG_SQL}),
f AS (
  SELECT client_id, adv_campaign_id, CAST(timezone('UTC', broker_timestamp) AS DATE) AS day, adv_campaign_provider_id AS provider_id,
         count(*) OVER (PARTITION BY client_id, adv_campaign_id) AS deliveries
  FROM d
  QUALIFY row_number() OVER (PARTITION BY client_id, adv_campaign_id ORDER BY broker_timestamp, "partition", "offset") = 1
)
SELECT day, provider_id, count(*) AS pushes, count(DISTINCT client_id) AS clients,
       count(DISTINCT adv_campaign_id) AS campaigns, sum(deliveries - 1) AS repeat_deliveries
FROM f GROUP BY ALL
"""


def push_delivery_lag(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per run of the push query: how long after its frozen trigger time records reached the topic.

    lag is broker time minus trigger time, in seconds, over every delivery of
    the run (repeats included): count, approximate median and 95th percentile,
    and maximum. A run whose lags grow far past the trigger period is falling behind.
    """
    d = decode_push_log(spark, root).where(F.col("trigger_timestamp").isNotNull())
    lag = F.unix_micros("broker_timestamp") / F.lit(1_000_000.0) - F.col("trigger_timestamp")
    q = F.percentile_approx(lag, [0.5, 0.95], accuracy)
    return d.groupBy("trigger_timestamp").agg(
        F.count("*").alias("records"), q.alias("_q"), F.max(lag).alias("max_lag_s")
    ).select("trigger_timestamp", "records", F.col("_q")[0].alias("p50_lag_s"), F.col("_q")[1].alias("p95_lag_s"), "max_lag_s")
