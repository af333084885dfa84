"""Jobs that persist what the batch queries compute.

Each job runs one query and writes its rows: push records to the push topic,
ping records to the ping topic, rejected rows to quarantine tables. Topics are
Kafka topics (``servers`` given) or folder topics with the Kafka record layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopush.functions.time import utc_day
from geopush.operators import pings as ping_ops
from geopush.operators import pushes as push_ops
from geopush.plans import campaigns, common, flagship, pings, routes
from geopush.plans.common import FLAGSHIP_AS_OF, FLAGSHIP_DAY, RADIUS_M
from geopush.plans.workspace import scratch_dir
from geopush.sources import tables, topics
from geopush.sources.schemas import DEDUP_PING_COLUMNS


def _publish(keyed: DataFrame, folder: str | None, servers: str | None, topic: str) -> None:
    if servers:
        topics.publish_kafka(keyed, servers, topic)
    else:
        topics.publish_keyed(keyed, folder, topic)


def publish_geo_pushes(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    servers: str | None = None,
    topic: str = "pushes",
    day: str = FLAGSHIP_DAY,
    as_of: float = FLAGSHIP_AS_OF,
    radius_m: float = RADIUS_M,
) -> None:
    """Backfill the flagship and append each push as a JSON key/value record to the push topic."""
    pushes = flagship.geo_pushes_batch(spark, root, day, as_of, radius_m)
    _publish(push_ops.encode_push_records(pushes).select("key", "value"), folder, servers, topic)


def publish_ping_history(
    spark: SparkSession, root: str, folder: str | None = None, servers: str | None = None, topic: str = "pings"
) -> None:
    """Replay deduplicated ping history into the ping topic, keyed by client."""
    _publish(pings.encode_pings(spark, root).select("key", "value"), folder, servers, topic)


def publish_ping_history_by_day(spark: SparkSession, root: str, folder: str, topic: str = "pings", partitions: int = 5) -> int:
    """Append deduplicated pings to a folder topic, one UTC day of device time after the other; returns the number of days.

    A client's pings are in one partition, in the order of their times, and
    each partition's offsets continue without gaps. The pings are encoded once,
    into a new folder with a part for each day.
    """
    staging = scratch_dir(spark, "ping-days")
    records = pings.encode_pings(spark, root).withColumn("day", utc_day(F.col("client_device_timestamp")))
    records.select("key", "value", "client_device_timestamp", "day").write.partitionBy("day").parquet(staging)
    staged = spark.read.schema("key string, value string, client_device_timestamp timestamp, day date").parquet(staging)
    days = [r["day"] for r in staged.select("day").distinct().orderBy("day").collect()]
    ends = None
    for day in days:
        ends = topics.append_in_order(staged.where(F.col("day") == F.lit(day)), "client_device_timestamp", folder, topic, partitions, ends)
    return len(days)


def replay_ping_history(spark: SparkSession, root: str) -> DataFrame:
    """The ping history as a fresh topic of five partitions returns it, with each record's place."""
    folder = scratch_dir(spark, "ping-history")
    topics.create_folder(spark, folder)
    publish_ping_history_by_day(spark, root, folder)
    decoded = ping_ops.decode_pings(topics.read_folder(spark, folder))
    return decoded.select(*DEDUP_PING_COLUMNS, "partition", "offset")


def publish_route_pings(
    spark: SparkSession, root: str, folder: str | None = None, servers: str | None = None, topic: str = "pings"
) -> dict[str, int]:
    """Publish stored routes to the ping topic; returns how many routes were skipped and why.

    The counts are one aggregate row read back to the driver.
    """
    stored = tables.routes(spark, root)
    _publish(routes.route_pings(stored).select("key", "value"), folder, servers, topic)
    return routes.skipped_route_counts(stored).first().asDict()


def write_ping_quarantine(spark: SparkSession, root: str, path: str) -> None:
    """Append rejected envelopes, with their reason, to the ping quarantine table."""
    pings.ping_quarantine(spark, root).write.mode("append").parquet(path)


def write_campaign_quarantine(spark: SparkSession, root: str, path: str) -> None:
    """Append unusable campaign rows, with their reason, to the campaign quarantine table."""
    campaigns.campaign_quarantine(spark, root).write.mode("append").parquet(path)


def write_route_quarantine(spark: SparkSession, root: str, path: str) -> None:
    """Append routes that cannot be fully published, with their reason, to the route quarantine table."""
    routes.route_quarantine(spark, root).write.mode("append").parquet(path)


def update_campaign_table(spark: SparkSession, root: str, path: str, day: str) -> DataFrame:
    """Upsert one day's snapshot into the campaign table and return the new table.

    Each day's table is kept at ``{path}/as_of={day}`` and starts from that of
    the snapshot day before it, so days run in order: a missing earlier table
    is an error. A repeated run replaces its own day only.
    """
    rows = common.day_campaigns(spark, root, day)
    earlier = tables.campaign_snapshots(spark, root).where(F.col("snapshot_date") < day)
    previous = earlier.agg(F.max("snapshot_date")).first()[0]
    schema = campaigns.campaign_latest(spark, root).schema
    if previous is None:
        table = spark.createDataFrame([], schema)
    else:
        table = spark.read.schema(schema).parquet(f"{path}/as_of={previous}")
    campaigns.upsert_snapshot(table, rows, day).write.mode("overwrite").parquet(f"{path}/as_of={day}")
    return spark.read.schema(schema).parquet(f"{path}/as_of={day}")
