"""Runs of the continuous queries over the ping table, replayed as a topic.

Each job publishes the ping table into a fresh folder topic, one day of broker
time after the other, and after each day runs the continuous query on its
checkpoint until everything available is processed, so each micro-batch is a
contiguous span of arrival time. It returns what the query's sink holds. The folder
topic, sinks and checkpoints live in a new folder under the session's
checkpoint directory. In production the same builders read Kafka instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from geopush.functions.time import MAX_EPOCH_S, ts_epoch
from geopush.operators import pushes as push_ops
from geopush.plans import common
from geopush.plans.common import FLAGSHIP_AS_OF, FLAGSHIP_DAY, RADIUS_M
from geopush.plans.workspace import scratch_dir
from geopush.sources import tables, topics
from geopush.sources.schemas import PUSH_COLUMNS
from geopush.streaming import live
from geopush.streaming import queries as sq
from geopush.streaming.late import SIDE_COLUMNS, start_dedup_with_side_output

# The flagship resume run stops at this broker time and restarts after the rest arrives.
RESUME_SPLIT = dt.datetime(2025, 6, 8, tzinfo=dt.timezone.utc)

EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {query.exception()}")


def _ping_stream(spark: SparkSession, work: str) -> DataFrame:
    """A new ping topic in the run's folder, as a stream that takes all new records at once."""
    topics.create_folder(spark, f"{work}/ping_topic")
    return topics.read_folder_stream(spark, f"{work}/ping_topic", max_files_per_trigger=None)


def _replay(spark: SparkSession, root: str, work: str, run: Callable[[], None], before=None, from_=None, ahead=None) -> None:
    """Publish the ping table day by day; ``run`` processes each day.

    Runs in between end without the empty micro-batch that only moves state on: the next day's does that.
    """
    env = tables.ping_envelopes(spark, root)
    if before is not None:
        env = env.where(F.col("timestamp") < F.lit(before))
    if from_ is not None:
        env = env.where(F.col("timestamp") >= F.lit(from_))
    before_replay = spark.conf.get(EMPTY_BATCHES)
    spark.conf.set(EMPTY_BATCHES, "false")
    try:
        topics.replay_in_time_order(env, f"{work}/ping_topic", run, before_slice=ahead)
    finally:
        spark.conf.set(EMPTY_BATCHES, before_replay)


def pushes_in_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Push rows held by a folder push topic."""
    return push_ops.decode_push_records(topics.read_folder(spark, folder)).select(*PUSH_COLUMNS)


def _push_run(spark, work, campaigns, as_of, radius_m, expire_pairs=False, sent=None) -> Callable[[], None]:
    """A function that runs the flagship over what its ping topic holds by then."""
    pushes = sq.geo_push_stream(_ping_stream(spark, work), campaigns, as_of, radius_m, expire_pairs=expire_pairs, sent=sent)
    return lambda: _finish(
        sq.start_push_query(pushes, f"{work}/checkpoints", sink="files", path=f"{work}/push_topic", available_now=True)
    )


def geo_pushes_stream(
    spark: SparkSession, root: str, day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF, radius_m: float = RADIUS_M
) -> DataFrame:
    """The flagship continuous query over the replayed ping topic: pushes it appended."""
    campaigns = common.flagship_campaigns(spark, root, day, as_of)
    work = scratch_dir(spark, "geo-pushes-stream")
    _replay(spark, root, work, _push_run(spark, work, campaigns, as_of, radius_m))
    return pushes_in_topic(spark, f"{work}/push_topic")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def geo_pushes_from_log(
    spark: SparkSession, root: str, day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF, radius_m: float = RADIUS_M
) -> DataFrame:
    """The flagship on a new checkpoint that takes over the pairs of earlier runs from the push log; its own pushes.

    Nobody is notified again of a campaign that the log names, although the
    earlier checkpoint is gone. The log is read once, at the first start.
    """
    campaigns = common.flagship_campaigns(spark, root, day, as_of)
    sent = push_ops.decode_push_records(tables.push_log(spark, root))
    work = scratch_dir(spark, "geo-pushes-from-log")
    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        _replay(spark, root, work, _push_run(spark, work, campaigns, as_of, radius_m, sent=sent))
    finally:
        spark.conf.set(STATE_STORE, store)
    return pushes_in_topic(spark, f"{work}/push_topic")


def geo_pushes_live_campaigns(spark: SparkSession, root: str, radius_m: float = RADIUS_M) -> DataFrame:
    """The push query while campaigns come and go; each ping meets the campaigns in force when it was received.

    Campaign writes are replayed as a stream beside the pings: before each
    day's pings, the writes made up to the end of that day.
    """
    work = scratch_dir(spark, "geo-pushes-live")
    log, writes, matches = tables.campaign_snapshots(spark, root), f"{work}/campaign_topic", f"{work}/match_topic"
    log.limit(0).write.parquet(writes)
    topics.create_folder(spark, matches)
    snapshots = spark.readStream.schema(log.schema).parquet(writes)
    pings = _ping_stream(spark, work)
    pushes = live.first_matches(topics.read_folder_stream(spark, matches, max_files_per_trigger=None))
    published = 0

    def publish_writes(until: int) -> None:
        nonlocal published
        made = ts_epoch("written_at")
        log.where((made >= published) & (made < until)).write.mode("append").parquet(writes)
        published = until

    def run() -> None:
        _finish(live.start_live_matches(pings, snapshots, matches, f"{work}/in_force", f"{work}/checkpoints/matches", radius_m))
        _finish(sq.start_push_query(pushes, f"{work}/checkpoints", sink="files", path=f"{work}/push_topic", available_now=True))

    _replay(spark, root, work, run, ahead=publish_writes)
    return pushes_in_topic(spark, f"{work}/push_topic")


def geo_pushes_resume(
    spark: SparkSession, root: str, day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF, radius_m: float = RADIUS_M
) -> DataFrame:
    """Stop the flagship at a broker time, restart it on the same checkpoint later; both runs' pushes."""
    campaigns = common.flagship_campaigns(spark, root, day, as_of)
    work = scratch_dir(spark, "geo-pushes-resume")
    _replay(spark, root, work, _push_run(spark, work, campaigns, as_of, radius_m), before=RESUME_SPLIT)
    _replay(spark, root, work, _push_run(spark, work, campaigns, as_of, radius_m), from_=RESUME_SPLIT)
    return pushes_in_topic(spark, f"{work}/push_topic")


def geo_pushes_catch_up(
    spark: SparkSession, root: str, day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF, radius_m: float = RADIUS_M
) -> DataFrame:
    """Scheduled catch-up runs, one a day: each processes everything available on the checkpoint, then stops."""
    campaigns = common.flagship_campaigns(spark, root, day, as_of)
    work = scratch_dir(spark, "geo-pushes-catch-up")
    _replay(spark, root, work, _push_run(spark, work, campaigns, as_of, radius_m))
    return pushes_in_topic(spark, f"{work}/push_topic")


def stream_push_expiry(
    spark: SparkSession, root: str, day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF, radius_m: float = RADIUS_M
) -> DataFrame:
    """Flagship variant whose per-pair state expires with the watermark."""
    campaigns = common.flagship_campaigns(spark, root, day, as_of)
    work = scratch_dir(spark, "geo-pushes-expiry")
    _replay(spark, root, work, _push_run(spark, work, campaigns, as_of, radius_m, expire_pairs=True))
    return pushes_in_topic(spark, f"{work}/push_topic")


def ping_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land valid pings into a day-partitioned table and rejected envelopes into a quarantine table."""
    work = scratch_dir(spark, "ping-ingest")
    landed, rejected = sq.ingest_streams(_ping_stream(spark, work))

    def run() -> None:
        marks = f"{work}/checkpoints"
        both = [
            sq.start_file_query(landed, f"{work}/pings", f"{marks}/landed", "ping_ingest_landed", ["day"]),
            sq.start_file_query(rejected, f"{work}/quarantine", f"{marks}/quarantine", "ping_ingest_quarantine"),
        ]
        for query in both:
            _finish(query)

    _replay(spark, root, work, run)
    return spark.read.parquet(f"{work}/pings")


def _close_windows(spark: SparkSession, folder: str) -> None:
    """Publish one last ping from the far end of device time, which closes every window before it.

    Its own window stays open, so nothing of it is emitted.
    """
    value = F.to_json(F.struct(F.lit(MAX_EPOCH_S - 1).alias("timestamp"), F.lit(0).alias("lat"), F.lit(0).alias("lon")))
    ping = spark.range(1).select(F.lit("closing").alias("key"), value.alias("value"))
    topics.publish_keyed(ping, folder, "pings")


def _run_to_table(spark: SparkSession, root: str, purpose: str, build, windowed: bool = True) -> DataFrame:
    """What a continuous query appends for the whole replayed topic, the last windows of a windowed one included."""
    work = scratch_dir(spark, purpose)
    frame = build(_ping_stream(spark, work))

    def run() -> None:
        _finish(sq.start_file_query(frame, f"{work}/out", f"{work}/checkpoints/out", purpose.replace("-", "_")))

    _replay(spark, root, work, run)
    if windowed:
        _close_windows(spark, f"{work}/ping_topic")
        run()
    return spark.read.parquet(f"{work}/out")


def stream_dedup_pings(spark: SparkSession, root: str) -> DataFrame:
    """Pings deduplicated per client and second under a one-minute watermark."""
    return _run_to_table(spark, root, "stream-dedup", sq.unique_ping_stream, windowed=False)


def stream_client_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated pings per client and minute of device time, once each window closes."""
    return _run_to_table(spark, root, "client-minutes", sq.client_minute_counts)


def stream_campaign_reach_hourly(
    spark: SparkSession, root: str, day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF, radius_m: float = RADIUS_M
) -> DataFrame:
    """Distinct clients per campaign and hour of device time from the matched stream."""
    campaigns = common.flagship_campaigns(spark, root, day, as_of)
    return _run_to_table(spark, root, "reach-hourly", lambda r: sq.campaign_reach_hourly(r, campaigns, radius_m))


def stream_client_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Client sessions split by more than ten minutes of silence, each emitted once closed."""
    return _run_to_table(spark, root, "client-sessions", sq.client_session_stream)


def stream_late_ping_side_output(spark: SparkSession, root: str) -> DataFrame:
    """Valid pings too late for deduplication under a one-minute watermark, kept in a side table."""
    work = scratch_dir(spark, "late-side")
    valid = sq.stream_valid_pings(_ping_stream(spark, work))
    places = [f"{work}/{name}" for name in ("unique", "side", "recent_keys", "checkpoints/dedup")]
    _replay(spark, root, work, lambda: _finish(start_dedup_with_side_output(valid, *places)))
    side = StructType([valid.schema[c] for c in SIDE_COLUMNS])
    return spark.read.schema(side).parquet(f"{work}/side").select(*SIDE_COLUMNS)
