"""Pushes for campaigns that come and go while the query runs.

Pings and campaign writes are read together by one query. A ping is matched
to the write in force when the broker received it: of the writes made by then
whose day has begun, the one of the latest day, and of that day the last. The
campaigns in force are the state from micro-batch to micro-batch; replaced writes and
expired campaigns leave it. Matches go to a topic of their own, from which a second query
notifies each client of a campaign once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geopush import DEFAULT_TRIGGER, DEFAULT_WATERMARK
from geopush.functions.time import day_from_key, day_start_epoch, ts_epoch
from geopush.operators.campaigns import has_valid_location, with_row_key
from geopush.operators.proximity import radius_join
from geopush.operators.pushes import decode_push_records, stream_notify_once
from geopush.plans import common
from geopush.plans.flagship import pushes_from_matches
from geopush.sources import topics
from geopush.sources.schemas import CAMPAIGN_SNAPSHOT_LOG, PUSH_COLUMNS
from geopush.streaming.queries import push_records, stream_unique_pings

WRITE = ["snapshot_date", "written_at"]
PING_COLUMNS = ["client_id", "client_point_lat", "client_point_lon", "broker_timestamp"]


def writes_in_force(writes: DataFrame) -> DataFrame:
    """Each write with the epoch seconds ``in_from`` (inclusive) and ``in_until`` (exclusive) of its being in force.

    A write is in force from when it is made and its day has begun, until that holds
    of one with a later day or, on the same day, a later time. ``in_until`` is
    null for the last write. ``writes`` has one row for each write, so one task can order them.
    """
    begun = F.greatest(ts_epoch("written_at"), day_start_epoch(day_from_key("snapshot_date")).cast("double"))
    later = Window.orderBy(F.desc("snapshot_date"), F.desc("written_at")).rowsBetween(Window.unboundedPreceding, -1)
    times = writes.select(*WRITE).distinct().withColumn("in_from", begun).withColumn("in_until", F.min("in_from").over(later))
    return times.where(F.col("in_until").isNull() | (F.col("in_from") < F.col("in_until")))


def matches_in_force(pings: DataFrame, campaigns: DataFrame, times: DataFrame, radius_m: float) -> DataFrame:
    """Push rows of pings within the radius of a campaign that was in force and active when the broker received them.

    Each client and campaign gets one, that of the first such ping, however long the client stays there.
    """
    usable = campaigns.where(has_valid_location() & ~F.isnan("end_time") & (F.col("start_time") <= F.col("end_time")))
    keyed = with_row_key(usable.join(F.broadcast(times), WRITE))

    def in_time(ping: DataFrame, circle: DataFrame):
        at = ping["trigger_timestamp"]
        in_force = (circle["in_from"] <= at) & (circle["in_until"].isNull() | (at < circle["in_until"]))
        return in_force & at.between(circle["start_time"], circle["end_time"])

    received = pings.withColumn("trigger_timestamp", ts_epoch("broker_timestamp"))
    circles = common.circles(keyed, extra=["start_time", "end_time", "in_from", "in_until"])
    matches = radius_join(received, circles, radius_m, extra_condition=in_time)
    return pushes_from_matches(matches, keyed, F.col("trigger_timestamp"), time="trigger_timestamp")


def _state(spark: SparkSession, folder: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Campaigns and writes that the previous micro-batch left; none before the first."""
    if batch_id == 0:
        nothing = spark.createDataFrame([], CAMPAIGN_SNAPSHOT_LOG)
        return nothing, nothing.select(*WRITE)
    campaigns = spark.read.schema(CAMPAIGN_SNAPSHOT_LOG).parquet(f"{folder}/campaigns/batch-{batch_id - 1}")
    return campaigns, spark.read.schema(campaigns.select(*WRITE).schema).parquet(f"{folder}/writes/batch-{batch_id - 1}")


def start_live_matches(
    records: DataFrame,
    snapshots: DataFrame,
    match_topic: str,
    state: str,
    checkpoint: str,
    radius_m: float = 2000,
    watermark: str | None = DEFAULT_WATERMARK,
    overlap_seconds: float = 600,
    query_name: str = "live_campaign_matches",
    available_now: bool = True,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start the query from ping ``records`` and campaign ``snapshots``, both streams, to the folder topic ``match_topic``.

    A campaign counts from the micro-batch on that brings it. Partitions of the ping
    topic may be read unevenly: campaigns stay ``overlap_seconds`` beyond
    their end behind the latest ping. Everything a micro-batch writes
    replaces what a failed try of it wrote.
    """
    pings = stream_unique_pings(records, watermark).select(*PING_COLUMNS)
    both = pings.unionByName(snapshots.select(*CAMPAIGN_SNAPSHOT_LOG.names), allowMissingColumns=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        listed, writes = _state(spark, state, batch_id)
        new = batch.where(F.col("written_at").isNotNull()).select(*CAMPAIGN_SNAPSHOT_LOG.names)
        campaigns, times = listed.union(new), writes_in_force(writes.union(new.select(*WRITE)))
        received = batch.where(F.col("client_id").isNotNull()).select(*PING_COLUMNS)
        matches = matches_in_force(received, campaigns, times, radius_m)
        topics.publish_micro_batch(push_records(matches), batch_id, match_topic, query_name)

        latest = received.agg(F.max(ts_epoch("broker_timestamp"))).first()[0]
        if latest is not None:
            past = latest - overlap_seconds
            times = times.where(F.col("in_until").isNull() | (F.col("in_until") > past))
            campaigns = campaigns.where(F.col("end_time") >= past)
        times.select(*WRITE).write.mode("overwrite").parquet(f"{state}/writes/batch-{batch_id}")
        campaigns.join(F.broadcast(times), WRITE, "left_semi").select(*CAMPAIGN_SNAPSHOT_LOG.names).write.mode("overwrite").parquet(
            f"{state}/campaigns/batch-{batch_id}")
        batch.unpersist()

    writer = both.writeStream.foreachBatch(process).queryName(query_name).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def first_matches(matches: DataFrame) -> DataFrame:
    """Push rows of a stream of match records, the first of each client and campaign for the life of the checkpoint."""
    return stream_notify_once(decode_push_records(matches)).select(*PUSH_COLUMNS)
