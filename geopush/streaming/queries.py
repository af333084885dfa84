"""Continuous queries over the ping topic.

Each builder takes a streaming DataFrame of topic records and returns a
streaming DataFrame; the ``start_*`` helpers attach a sink, a query name, a
trigger and a checkpoint. The operators are the batch ones: only the
deduplications switch to their streaming forms, under a device-time watermark
declared once, before the first deduplication, so state is evicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from geopush import DEFAULT_TRIGGER, DEFAULT_WATERMARK
from geopush.functions.time import utc_day
from geopush.operators import campaigns as camp
from geopush.operators import pings as ping_ops
from geopush.operators import pushes as push_ops
from geopush.operators.proximity import radius_join
from geopush.sources.schemas import CAMPAIGN_COLUMNS, DECODED_PING_COLUMNS, DEDUP_PING_COLUMNS, PUSH, PUSH_COLUMNS


def checkpoint_location(root: str, app: str, query_name: str) -> str:
    """Checkpoint folder of a query: ``{root}/{app}/{query}``."""
    return f"{root.rstrip('/')}/{app}/{query_name}"


def stream_valid_pings(records: DataFrame) -> DataFrame:
    """Valid decoded pings of a record stream (invalid ones are dropped before any state)."""
    return ping_ops.valid_pings(ping_ops.classify_envelopes(records))


def stream_unique_pings(records: DataFrame, watermark: str | None = DEFAULT_WATERMARK) -> DataFrame:
    """Pings deduplicated per client and device second under the watermark."""
    return ping_ops.stream_dedup(stream_valid_pings(records), watermark)


def match_side(campaigns: DataFrame) -> DataFrame:
    """Static side of the stream join: one row per (id, location), least attributes, prefixed."""
    winner = F.min(F.struct(*camp.ATTRIBUTE_ORDER)).alias("_w")
    reduced = campaigns.groupBy("id", "point_lat", "point_lon").agg(winner).select(
        "id", *[F.col("_w." + c).alias(c) for c in camp.ATTRIBUTE_ORDER], "point_lat", "point_lon"
    )
    return camp.prefixed(reduced.select(*CAMPAIGN_COLUMNS))


def stream_matches(unique_pings: DataFrame, campaigns: DataFrame, radius_m: float) -> DataFrame:
    """Deduplicated pings joined to the static campaigns within the radius.

    The campaigns are fixed for the life of the query, so the static side is
    computed once and checkpointed (to the session's checkpoint folder)
    instead of being recomputed by every micro-batch.
    """
    return radius_join(unique_pings, match_side(campaigns).checkpoint(), radius_m)


class FirstPushes(StatefulProcessor):
    """Lets the first row of each key through, for the life of the checkpoint; keys of the initial state have had theirs."""

    def init(self, handle) -> None:
        self._sent = handle.getValueState("sent", "sent boolean")

    def handleInputRows(self, key, rows, timerValues):
        if not self._sent.exists():
            self._sent.update((True,))
            yield next(iter(rows))

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self._sent.update((True,))

    def close(self) -> None:
        pass


def geo_push_stream(
    records: DataFrame,
    campaigns: DataFrame,
    as_of: float,
    radius_m: float = 2000,
    watermark: str | None = DEFAULT_WATERMARK,
    expire_pairs: bool = False,
    sent: DataFrame | None = None,
) -> DataFrame:
    """The flagship stream: one push per (client, campaign), the first seen.

    ``campaigns`` is the static frame of matchable campaigns (a day's current
    write, active at ``as_of``, valid locations). With ``expire_pairs`` the
    per-pair state expires with the watermark, so a pair may be pushed again
    after the horizon; otherwise a pair is pushed once for the life of the
    checkpoint.

    ``sent`` holds pairs ``client_id, adv_campaign_id`` that a new checkpoint
    takes over as pushed already. A restart has them in its checkpoint and
    reads ``sent`` no more, but needs it given, if only without rows. This form
    needs the RocksDB state store.
    """
    matches = stream_matches(stream_unique_pings(records, watermark), campaigns, radius_m)
    matches = matches.withColumn("trigger_timestamp", F.lit(float(as_of)))
    if expire_pairs:
        firsts = matches.dropDuplicatesWithinWatermark(["client_id", "adv_campaign_id"])
    elif sent is not None:
        # one row of a pair is enough to look it up, and most pings repeat a pair
        pairs = push_ops.stream_notify_once(matches.select(*PUSH_COLUMNS)).groupBy("client_id", "adv_campaign_id")
        known = sent.select("client_id", "adv_campaign_id").distinct().groupBy("client_id", "adv_campaign_id")
        firsts = pairs.transformWithState(FirstPushes(), PUSH, "append", "None", known)
    else:
        firsts = push_ops.stream_notify_once(matches)
    return firsts.select(*PUSH_COLUMNS)


def push_records(pushes: DataFrame) -> DataFrame:
    """Push rows as key/value JSON text records."""
    return push_ops.encode_push_records(pushes).select("key", "value")


def start_file_query(
    frame: DataFrame,
    path: str,
    checkpoint: str,
    query_name: str,
    partition_by: list[str] | None = None,
    available_now: bool = True,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append a stream to a Parquet table (exactly once through the sink's log)."""
    writer = frame.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.queryName(query_name).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def ingest_streams(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid pings with their UTC ``day``, and rejected envelopes with their reason."""
    classified = ping_ops.classify_envelopes(records)
    landed = ping_ops.valid_pings(classified).withColumn("day", utc_day(F.col("client_device_timestamp")))
    return landed.select(*DECODED_PING_COLUMNS, "day"), ping_ops.rejected_envelopes(classified)


def unique_ping_stream(records: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    return stream_unique_pings(records, watermark).select(*DEDUP_PING_COLUMNS)


def client_minute_counts(records: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Deduplicated pings per client and one-minute window of device time, emitted when the window closes."""
    u = stream_unique_pings(records, watermark)
    counts = u.groupBy(F.window("client_device_timestamp", "1 minute"), "client_id").agg(F.count("*").alias("n_pings"))
    return counts.select(
        "client_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_pings"
    )


def campaign_reach_hourly(
    records: DataFrame, campaigns: DataFrame, radius_m: float = 2000, watermark: str = DEFAULT_WATERMARK
) -> DataFrame:
    """Distinct clients per campaign and hour of device time, from the matched ping stream.

    Two chained windowed aggregations: (hour, campaign, client) first, then
    (hour, campaign), so the distinct count needs no unbounded state.
    """
    m = stream_matches(stream_unique_pings(records, watermark), campaigns, radius_m)
    per_client = m.groupBy(F.window("client_device_timestamp", "1 hour"), "adv_campaign_id", "client_id").agg(
        F.count("*").alias("_n")
    )
    per_campaign = per_client.groupBy(F.window(F.window_time("window"), "1 hour"), "adv_campaign_id").agg(
        F.count("*").alias("clients")
    )
    return per_campaign.select(
        "adv_campaign_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "clients"
    )


def client_session_stream(records: DataFrame, gap_seconds: int = 600, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Sessions of deduplicated pings per client, each emitted once it closes.

    Device times are whole seconds, so a session window gap of ``gap_seconds + 1``
    starts a new session exactly after silences longer than ``gap_seconds``.
    """
    u = stream_unique_pings(records, watermark)
    s = u.groupBy(F.session_window("client_device_timestamp", f"{gap_seconds + 1} seconds"), "client_id").agg(
        F.count("*").alias("n_pings"),
        F.min("client_device_timestamp").alias("session_start"),
        F.max("client_device_timestamp").alias("session_end"),
    )
    return s.select("client_id", "session_start", "session_end", "n_pings")
