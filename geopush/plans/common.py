"""Inputs shared by the batch jobs: decoded pings and the campaigns to match."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopush.functions.geo import point_cell
from geopush.functions.time import day_key, utc_day
from geopush.operators import campaigns as camp
from geopush.operators import pings as ping_ops
from geopush.operators.proximity import MEETING_COLS, meetings_in_place
from geopush.sources import tables
from geopush.sources.campaigns import MissingSnapshotError
from geopush.sources.schemas import DEDUP_PING_COLUMNS

# Defaults of the flagship: the snapshot day, the frozen clock and the radius.
FLAGSHIP_DAY = "20250605"
FLAGSHIP_AS_OF = 1749124800.0
RADIUS_M = 2000


def classified_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return ping_ops.classify_envelopes(tables.ping_envelopes(spark, root))


def valid_pings(spark: SparkSession, root: str) -> DataFrame:
    return ping_ops.valid_pings(classified_envelopes(spark, root))


def unique_pings(spark: SparkSession, root: str) -> DataFrame:
    return ping_ops.dedup_pings(valid_pings(spark, root))


def pings_by_client(spark: SparkSession, root: str) -> DataFrame:
    """Valid pings with their UTC ``day``, each client's pings of one day in one place.

    What is matched or summed up for a client and day needs no further exchange.
    """
    day = utc_day(F.col("client_device_timestamp")).alias("day")
    return valid_pings(spark, root).select(*DEDUP_PING_COLUMNS, day).repartition("client_id", "day")


def day_campaigns(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The current write of one snapshot day, read with its fixed schema.

    A day without a snapshot is an error, never an empty campaign list: a push
    run against it would silently send nothing. The check reads one row of the
    day-filtered log.
    """
    rows = camp.day_current_write(tables.campaign_snapshots(spark, root), day)
    if rows.isEmpty():
        raise MissingSnapshotError(f"no campaign snapshot for day {day}")
    return rows


def flagship_campaigns(spark: SparkSession, root: str, day: str, as_of: float) -> DataFrame:
    """Day ``day``'s campaigns active at ``as_of`` with usable locations."""
    return camp.matchable_campaigns(day_campaigns(spark, root, day), as_of)


def circles(keyed_campaigns: DataFrame, extra: list[str] = ()) -> DataFrame:
    """The slim side of the radius join: id, row key and location (plus ``extra``)."""
    return keyed_campaigns.select(
        F.col("id").alias("adv_campaign_id"),
        "row_key",
        F.col("point_lat").alias("adv_campaign_point_lat"),
        F.col("point_lon").alias("adv_campaign_point_lon"),
        *extra,
    )


def valid_current_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Every day's current write, restricted to rows with a usable interval and location."""
    log = tables.campaign_snapshots(spark, root)
    cur = camp.current_writes(log)
    return cur.where(
        F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("start_time") <= F.col("end_time"))
        & camp.has_valid_location()
    )


def ping_second_epoch(col: str = "client_device_timestamp"):
    return F.unix_seconds(F.col(col)).cast("double")


def ping_day_key(col: str = "client_device_timestamp"):
    return day_key(utc_day(F.col(col)))


def listed_spans(spark: SparkSession, root: str, radius_m: float) -> DataFrame:
    """The valid campaigns of all days, each once for every span of days that listed it unchanged.

    ``first_day`` and ``last_day`` are days since 1970. ``several`` tells that
    the days list other rows of the same id, and ``moved`` that its rows do not all
    lie in one cell of :func:`meetings_in_place`.
    """
    row = ["adv_campaign_id", "lat", "lon", "start_time", "end_time"]
    day = F.unix_date(F.try_to_date("snapshot_date", "yyyyMMdd")).alias("_day")
    names = F.col("id").alias("adv_campaign_id"), F.col("point_lat").alias("lat"), F.col("point_lon").alias("lon")
    listed = valid_current_campaigns(spark, root).select(*names, "start_time", "end_time", day)
    listed = listed.repartition("adv_campaign_id").dropDuplicates([*row, "_day"])
    several = F.count("*").over(Window.partitionBy("adv_campaign_id", "_day")) > 1
    listed, id_rows = listed.withColumn("several", several), Window.partitionBy("adv_campaign_id")
    cell = F.struct(*point_cell("lat", "lon", radius_m))
    listed = listed.withColumn("moved", F.min(cell).over(id_rows) != F.max(cell).over(id_rows))
    unchanged = [*row, "several", "moved"]
    before = F.row_number().over(Window.partitionBy(*unchanged).orderBy("_day"))
    spans = listed.withColumn("_span", F.col("_day") - before).groupBy(*unchanged, "_span")
    return spans.agg(F.min("_day").alias("first_day"), F.max("_day").alias("last_day")).drop("_span")


def sum_up_meetings(
    points: DataFrame, spans: DataFrame, visitor: str, radius_m: float, sum_up: Callable[[DataFrame, list[str]], DataFrame]
) -> DataFrame:
    """Points matched to the campaigns listed on their ``_day`` and active at their ``_second``, summed up where they meet.

    ``sum_up(matches, place)`` groups by the columns ``place`` and by visitor and
    campaign at least. Only campaigns that moved have meetings in more than one
    place, which are brought together.
    """

    def listed_and_active(point: DataFrame, span: DataFrame):
        on_day = point["_day"].between(span["first_day"], span["last_day"])
        return on_day & point["_second"].between(span["start_time"], span["end_time"])

    def met(campaigns: DataFrame) -> DataFrame:
        return meetings_in_place(points, campaigns, visitor, radius_m, listed_and_active)

    stayed = sum_up(met(spans.where(~F.col("moved"))), MEETING_COLS).drop(*MEETING_COLS)
    return stayed.unionByName(sum_up(met(spans.where("moved")), []))
