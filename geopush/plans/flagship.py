"""Batch forms of the geo-targeted push query and the reports built on its matches.

The flagship: decode and validate pings, keep one ping per client and device
second, match them to the campaigns of snapshot day ``day`` active at
``as_of`` within ``radius_m`` whole metres, and keep one push per client and
campaign. Ping time is not compared with the campaign interval; the event-time
form does that, against the snapshot of each ping's own day.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopush.functions.geo import chord_m, cube_side_m, distance_whole_m, point_cell, valid_position
from geopush.functions.time import utc_day
from geopush.operators import campaigns as camp
from geopush.operators import pings as ping_ops
from geopush.operators import pushes as push_ops
from geopush.operators.proximity import chord_between, radius_join, sized_broadcast
from geopush.plans import common
from geopush.plans.common import FLAGSHIP_AS_OF, FLAGSHIP_DAY, RADIUS_M
from geopush.sources import tables
from geopush.sources.schemas import CAMPAIGN_COLUMNS, PUSH_COLUMNS

# Campaign detail rows broadcast to attach attributes to the winning matches.
DETAILS_BROADCAST_MAX_ROWS = 500_000


def _attach_details(winners: DataFrame, keyed: DataFrame, keys: list[str]) -> DataFrame:
    """Join the winning matches back to the full campaign rows they point at."""
    details = keyed.select(
        *[F.col(k) for k in keys if k not in ("adv_campaign_id",)],
        *[F.col(c).alias(camp.PREFIX + c) for c in CAMPAIGN_COLUMNS],
    )
    small = sized_broadcast(details, DETAILS_BROADCAST_MAX_ROWS)
    return winners.join(small if small is not None else details, keys)


def pushes_from_matches(matches: DataFrame, keyed: DataFrame, trigger, time: str = "client_device_timestamp", detail_keys=None) -> DataFrame:
    """Notify-once over matches, then the push columns with ``trigger_timestamp``.

    The winner is the earliest match by ``time``, then the nearest, then that of the least
    campaign attributes. A client has one ping at each ``time``, so the first ping that meets a campaign
    row settles its distance, which is worked out for that ping alone. Numbers alone are compared to find it,
    which Spark does in a hash table, without sorting the matches.
    """
    detail_keys = detail_keys or ["adv_campaign_id", "row_key"]
    place = ["adv_campaign_point_lat", "adv_campaign_point_lon"]
    first_place = [F.min_by(c, time).alias("_" + c) for c in ("client_point_lat", "client_point_lon")]
    firsts = matches.groupBy("client_id", *detail_keys, *place).agg(F.min(time).alias("_first"), *first_place).select(
        "client_id", *detail_keys, F.col("_first").alias(time),
        distance_whole_m("_client_point_lat", "_client_point_lon", *place).alias("client_distance"),
    )
    winners = push_ops.notify_once(firsts, [time, "client_distance", "row_key"])
    rows = _attach_details(winners, keyed, detail_keys)
    return rows.withColumn("trigger_timestamp", trigger).select(*PUSH_COLUMNS)


def first_matches(pings: DataFrame, circles: DataFrame, radius_m: float, time: str = "client_device_timestamp") -> DataFrame:
    """Matches of the pings, among them each client's first one by ``time`` with each campaign row.

    A client sends many pings from nearly the same place. After the first one
    of a day from a small cell, a ping can be the first within a circle only
    near the circle's edge: further inside, the earlier ping is within it too.
    So matches further inside are left out.
    """
    if "day" not in pings.columns:
        pings = pings.withColumn("day", utc_day(F.col("client_device_timestamp")))
    small_m = radius_m / 40
    cell = dict(zip(["_sx", "_sy", "_sz"], point_cell("client_point_lat", "client_point_lon", small_m)))
    here = Window.partitionBy("client_id", "day", *cell)
    marked = pings.withColumns(cell).withColumn("_new_here", F.col(time) == F.min(time).over(here)).drop(*cell)
    inside_m = max(0.0, chord_m(radius_m) - math.sqrt(3) * cube_side_m(small_m) - 1)

    def may_be_first(ping: DataFrame, circle: DataFrame):
        return ping["_new_here"] | (chord_between(ping, circle) >= inside_m**2)

    return radius_join(marked, circles, radius_m, extra_condition=may_be_first)


def geo_pushes(pings: DataFrame, campaigns: DataFrame, as_of: float, radius_m: float = RADIUS_M) -> DataFrame:
    """One push per (client, campaign) from deduplicated pings and matchable campaigns.

    The winning match is the least (ping second, distance, raw epoch, lat,
    lon, campaign attributes). ``trigger_timestamp`` is the frozen ``as_of``.
    """
    keyed = camp.with_row_key(campaigns)
    matches = first_matches(pings, common.circles(keyed), radius_m)
    return pushes_from_matches(matches, keyed, F.lit(float(as_of)))


def geo_pushes_batch(
    spark: SparkSession, root: str, day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF, radius_m: float = RADIUS_M
) -> DataFrame:
    """Backfill of the flagship over the whole ping table (lateness ignored)."""
    campaigns = common.flagship_campaigns(spark, root, day, as_of)
    return geo_pushes(ping_ops.dedup_pings(common.pings_by_client(spark, root), "day"), campaigns, as_of, radius_m)


def geo_pushes_full_precision(
    spark: SparkSession, root: str, day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF, radius_m: float = RADIUS_M
) -> DataFrame:
    """The flagship with pings deduplicated on the full device timestamp."""
    keyed = camp.with_row_key(common.flagship_campaigns(spark, root, day, as_of))
    pings = ping_ops.dedup_pings_full_precision(common.pings_by_client(spark, root), "day")
    matches = first_matches(pings, common.circles(keyed), radius_m, time="client_device_epoch")
    return pushes_from_matches(matches, keyed, F.lit(float(as_of)), time="client_device_epoch")


def event_time_matches(pings: DataFrame, radius_m: float, keyed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Pings matched to campaigns of the snapshot of their own UTC day, active at the ping's second; ``extra`` names further campaign columns."""
    staged = pings.withColumns({"_pday": common.ping_day_key(), "_psec": common.ping_second_epoch()})
    circle_side = common.circles(keyed, extra=["snapshot_date", "start_time", "end_time", *extra])

    def active(left, right):
        return (right["start_time"] <= left["_psec"]) & (left["_psec"] <= right["end_time"])

    return radius_join(staged, circle_side, radius_m, extra_keys=[("_pday", "snapshot_date")], extra_condition=active)


def event_time_campaigns(spark: SparkSession, root: str, distinct: bool = False) -> DataFrame:
    cur = common.valid_current_campaigns(spark, root)
    if distinct:
        cur = cur.dropDuplicates(CAMPAIGN_COLUMNS + ["snapshot_date"])
    return camp.with_row_key(cur, partition_cols=("snapshot_date", "id"))


def geo_pushes_event_time(spark: SparkSession, root: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Long-running form: each ping meets the campaigns of its own day active at its time.

    ``trigger_timestamp`` is the winning ping's device second.
    """
    keyed = event_time_campaigns(spark, root)
    pings = ping_ops.dedup_pings(common.pings_by_client(spark, root), "day")
    matches = event_time_matches(pings, radius_m, keyed)
    return pushes_from_matches(
        matches,
        keyed,
        F.unix_seconds("client_device_timestamp").cast("double"),
        detail_keys=["adv_campaign_id", "snapshot_date", "row_key"],
    )


def radius_matches(
    spark: SparkSession, root: str, day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF, radius_m: float = RADIUS_M
) -> DataFrame:
    """Every (deduplicated ping, distinct active campaign row) pair within the radius."""
    campaigns = common.flagship_campaigns(spark, root, day, as_of).dropDuplicates(CAMPAIGN_COLUMNS)
    keyed = camp.with_row_key(campaigns)
    matches = radius_join(common.unique_pings(spark, root), common.circles(keyed), radius_m)
    return matches.select(
        "client_id",
        "client_device_timestamp",
        "client_point_lat",
        "client_point_lon",
        "adv_campaign_id",
        "adv_campaign_point_lat",
        "adv_campaign_point_lon",
        "client_distance",
    )


def radius_matches_event_time(spark: SparkSession, root: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Every (deduplicated ping, distinct campaign row of its day active at its second) pair within the radius."""
    keyed = event_time_campaigns(spark, root, distinct=True)
    matches = event_time_matches(common.unique_pings(spark, root), radius_m, keyed)
    return matches.select("client_id", "client_device_timestamp", "adv_campaign_id", "client_distance")


def active_campaigns(spark: SparkSession, root: str, day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF) -> DataFrame:
    """The static side of the flagship: day ``day``'s current write active at ``as_of``, prefixed."""
    cols = ["id", "name", "description", "provider_id", "provider_name", "start_time", "end_time", "point_lat", "point_lon"]
    return camp.prefixed(camp.active_campaigns(common.day_campaigns(spark, root, day), as_of), cols)


def nearest_campaign(
    spark: SparkSession, root: str, day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF, radius_m: float = RADIUS_M
) -> DataFrame:
    """For each deduplicated ping inside at least one circle, the nearest campaign (least id on ties)."""
    m = radius_matches(spark, root, day, as_of, radius_m)
    return (
        m.groupBy("client_id", "client_device_timestamp")
        .agg(
            F.min(F.struct("client_distance", "adv_campaign_id")).alias("_n"),
            F.count_distinct("adv_campaign_id").cast("int").alias("n_in_range"),
        )
        .select(
            "client_id",
            "client_device_timestamp",
            F.col("_n.adv_campaign_id").alias("adv_campaign_id"),
            F.col("_n.client_distance").alias("client_distance"),
            "n_in_range",
        )
    )


def pushes_not_yet_sent(
    spark: SparkSession, root: str, day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF, radius_m: float = RADIUS_M
) -> DataFrame:
    """Flagship pushes whose (client, campaign) pair the push topic does not hold yet."""
    sent = push_ops.decode_push_records(tables.push_log(spark, root)).select("client_id", "adv_campaign_id")
    sent = sent.distinct()
    pushes = geo_pushes_batch(spark, root, day, as_of, radius_m)
    return pushes.join(sent, ["client_id", "adv_campaign_id"], "left_anti").select(*pushes.columns)


def encode_pushes(
    spark: SparkSession, root: str, day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF, radius_m: float = RADIUS_M
) -> DataFrame:
    """Flagship pushes as push-topic key and value records."""
    return push_ops.encode_push_records(geo_pushes_batch(spark, root, day, as_of, radius_m))


def chosen_campaign(spark: SparkSession, root: str) -> tuple[str, float, float] | None:
    """The campaign with the least id among the merged campaigns with usable coordinates.

    One row is read back to the driver: the chosen campaign's id and location.
    """
    from geopush.plans.campaigns import campaign_latest

    latest = campaign_latest(spark, root).where(valid_position(F.col("point_lat"), F.col("point_lon")))
    row = latest.agg(F.min(F.struct("id", "point_lat", "point_lon")).alias("c")).first()
    return None if row is None or row["c"] is None else (row["c"]["id"], row["c"]["point_lat"], row["c"]["point_lon"])


def ping_campaign_distance(spark: SparkSession, root: str) -> DataFrame:
    """Whole-metre distance from every deduplicated ping to one chosen campaign."""
    chosen = chosen_campaign(spark, root)
    pings = common.unique_pings(spark, root)
    if chosen is None:
        cid, lat, lon = None, None, None
    else:
        cid, lat, lon = chosen
    return pings.select(
        "client_id",
        "client_device_timestamp",
        F.lit(cid).cast("string").alias("campaign_id"),
        distance_whole_m(
            F.col("client_point_lat"), F.col("client_point_lon"), F.lit(lat).cast("double"), F.lit(lon).cast("double")
        ).alias("distance_m"),
    )


# DuckDB statement of the flagship backfill: deduplicated pings, day D's current
# write active at as_of with usable locations, whole-metre haversine within
# 2000 m, first match per (client, campaign).
GEO_PUSHES_BATCH_SQL = """
WITH decoded AS ({decode}),
unique_pings AS (
  SELECT * FROM decoded
  QUALIFY row_number() OVER (PARTITION BY client_id, client_device_timestamp
                             ORDER BY client_device_epoch, client_point_lat, client_point_lon) = 1
),
day_rows AS (
  SELECT * FROM campaign_snapshots WHERE snapshot_date = '{day}'
),
campaigns AS (
  SELECT * FROM day_rows
  WHERE written_at = (SELECT max(written_at) FROM day_rows)
    AND start_time IS NOT NULL AND end_time IS NOT NULL
    AND start_time <= {as_of} AND {as_of} <= end_time
    AND isfinite(point_lat) AND isfinite(point_lon)
    AND point_lat BETWEEN -90 AND 90 AND point_lon BETWEEN -180 AND 180
),
pairs AS (
  SELECT p.*, c.*,
         pow(sin(radians(c.point_lat - p.client_point_lat) / 2), 2)
         + cos(radians(p.client_point_lat)) * cos(radians(c.point_lat))
           * pow(sin(radians(c.point_lon - p.client_point_lon) / 2), 2) AS a
  FROM unique_pings p CROSS JOIN campaigns c
),
matches AS (
  SELECT *, CAST(trunc(atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0))) * 12742000) AS INTEGER) AS client_distance
  FROM pairs
)
SELECT client_id, client_distance, id AS adv_campaign_id, name AS adv_campaign_name,
       provider_id AS adv_campaign_provider_id, provider_name AS adv_campaign_provider_name,
       description AS adv_campaign_description, start_time AS adv_campaign_start_time,
       end_time AS adv_campaign_end_time, CAST({as_of} AS DOUBLE) AS trigger_timestamp
FROM matches
WHERE client_distance <= {radius}
QUALIFY row_number() OVER (
  PARTITION BY client_id, id
  ORDER BY client_device_timestamp, client_distance, client_device_epoch, client_point_lat, client_point_lon,
           name NULLS FIRST, description NULLS FIRST, provider_id NULLS FIRST, provider_name NULLS FIRST,
           start_time NULLS FIRST, end_time NULLS FIRST) = 1
"""


def geo_pushes_batch_sql(day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF, radius_m: float = RADIUS_M) -> str:
    from geopush.plans.pings import DECODE_PINGS_SQL

    return GEO_PUSHES_BATCH_SQL.format(decode=DECODE_PINGS_SQL, day=day, as_of=repr(float(as_of)), radius=int(radius_m))


# DuckDB statement of the event-time flagship: each deduplicated ping against the
# valid current-write rows of its own UTC day that are active at its second.
GEO_PUSHES_EVENT_TIME_SQL = """
WITH d AS ({dedup}),
cur AS ({current}),
c AS (
  SELECT * FROM cur
  WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND start_time <= end_time
    AND isfinite(point_lat) AND isfinite(point_lon)
    AND point_lat BETWEEN -90 AND 90 AND point_lon BETWEEN -180 AND 180
),
p AS (SELECT *, epoch(client_device_timestamp) AS sec, strftime(timezone('UTC', client_device_timestamp), '%Y%m%d') AS pday FROM d),
m AS (
  SELECT *, CAST(trunc({dist}) AS INTEGER) AS client_distance
  FROM p JOIN c ON c.snapshot_date = p.pday AND c.start_time <= p.sec AND p.sec <= c.end_time
)
SELECT client_id, client_distance, id AS adv_campaign_id, name AS adv_campaign_name,
       provider_id AS adv_campaign_provider_id, provider_name AS adv_campaign_provider_name,
       description AS adv_campaign_description, start_time AS adv_campaign_start_time,
       end_time AS adv_campaign_end_time, CAST(sec AS DOUBLE) AS trigger_timestamp
FROM m WHERE client_distance <= {radius}
QUALIFY row_number() OVER (
  PARTITION BY client_id, id
  ORDER BY client_device_timestamp, client_distance, client_device_epoch, client_point_lat, client_point_lon,
           name NULLS FIRST, description NULLS FIRST, provider_id NULLS FIRST, provider_name NULLS FIRST,
           start_time NULLS FIRST, end_time NULLS FIRST) = 1
"""


def geo_pushes_event_time_sql(radius_m: float = RADIUS_M) -> str:
    from geopush.plans.campaigns import CURRENT_WRITES_SQL
    from geopush.plans.pings import DEDUP_PINGS_SQL, haversine_sql

    return GEO_PUSHES_EVENT_TIME_SQL.format(
        dedup=DEDUP_PINGS_SQL,
        current=CURRENT_WRITES_SQL,
        dist=haversine_sql("client_point_lat", "client_point_lon", "point_lat", "point_lon"),
        radius=int(radius_m),
    )


# DuckDB statements of the match tables and the reports built on them.
RADIUS_MATCHES_SQL = """
WITH d AS ({dedup}),
day_rows AS (SELECT * FROM campaign_snapshots WHERE snapshot_date = '{day}'),
c AS (
  SELECT DISTINCT id, name, description, provider_id, provider_name, start_time, end_time, point_lat, point_lon
  FROM day_rows
  WHERE written_at = (SELECT max(written_at) FROM day_rows)
    AND start_time IS NOT NULL AND end_time IS NOT NULL AND start_time <= {as_of} AND {as_of} <= end_time
    AND isfinite(point_lat) AND isfinite(point_lon)
    AND point_lat BETWEEN -90 AND 90 AND point_lon BETWEEN -180 AND 180
),
m AS (SELECT *, CAST(trunc({dist}) AS INTEGER) AS client_distance FROM d CROSS JOIN c)
SELECT client_id, client_device_timestamp, client_point_lat, client_point_lon, id AS adv_campaign_id,
       point_lat AS adv_campaign_point_lat, point_lon AS adv_campaign_point_lon, client_distance
FROM m WHERE client_distance <= {radius}
"""

RADIUS_MATCHES_EVENT_TIME_SQL = """
WITH d AS ({dedup}),
cur AS ({current}),
c AS (
  SELECT DISTINCT * EXCLUDE (written_at) FROM cur
  WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND start_time <= end_time
    AND isfinite(point_lat) AND isfinite(point_lon)
    AND point_lat BETWEEN -90 AND 90 AND point_lon BETWEEN -180 AND 180
),
p AS (SELECT *, epoch(client_device_timestamp) AS sec, strftime(timezone('UTC', client_device_timestamp), '%Y%m%d') AS pday FROM d),
m AS (
  SELECT *, CAST(trunc({dist}) AS INTEGER) AS client_distance
  FROM p JOIN c ON c.snapshot_date = p.pday AND c.start_time <= p.sec AND p.sec <= c.end_time
)
SELECT client_id, client_device_timestamp, id AS adv_campaign_id, client_distance, provider_id
FROM m WHERE client_distance <= {radius}
"""


def _match_sql(template: str, day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF, radius_m: float = RADIUS_M) -> str:
    from geopush.plans.campaigns import CURRENT_WRITES_SQL
    from geopush.plans.pings import DEDUP_PINGS_SQL, haversine_sql

    return template.format(
        dedup=DEDUP_PINGS_SQL,
        current=CURRENT_WRITES_SQL,
        day=day,
        as_of=repr(float(as_of)),
        radius=int(radius_m),
        dist=haversine_sql("client_point_lat", "client_point_lon", "point_lat", "point_lon"),
    )


def radius_matches_sql() -> str:
    return _match_sql(RADIUS_MATCHES_SQL)


def radius_matches_event_time_sql() -> str:
    return _match_sql(RADIUS_MATCHES_EVENT_TIME_SQL)


def nearest_campaign_sql() -> str:
    return f"""
WITH m AS ({radius_matches_sql()})
SELECT client_id, client_device_timestamp,
       arg_min(adv_campaign_id, (client_distance, adv_campaign_id)) AS adv_campaign_id,
       min(client_distance) AS client_distance, CAST(count(DISTINCT adv_campaign_id) AS INTEGER) AS n_in_range
FROM m GROUP BY client_id, client_device_timestamp
"""


def pushes_not_yet_sent_sql() -> str:
    from geopush.plans.pushlog import DECODE_PUSH_LOG_SQL

    return f"""
WITH p AS ({geo_pushes_batch_sql()}), s AS (SELECT DISTINCT client_id, adv_campaign_id FROM ({DECODE_PUSH_LOG_SQL}))
SELECT * FROM p ANTI JOIN s USING (client_id, adv_campaign_id)
"""


def ping_campaign_distance_sql() -> str:
    """DuckDB statement of each deduplicated ping's distance to the chosen campaign."""
    from geopush.plans.campaigns import CAMPAIGN_LATEST_SQL
    from geopush.plans.pings import DEDUP_PINGS_SQL, haversine_sql

    return f"""
WITH l AS ({CAMPAIGN_LATEST_SQL}),
c AS (
  SELECT id, point_lat, point_lon FROM l
  WHERE isfinite(point_lat) AND isfinite(point_lon) AND point_lat BETWEEN -90 AND 90 AND point_lon BETWEEN -180 AND 180
  ORDER BY id LIMIT 1
),
d AS ({DEDUP_PINGS_SQL})
SELECT client_id, client_device_timestamp, c.id AS campaign_id,
       CAST(trunc({haversine_sql('client_point_lat', 'client_point_lon', 'c.point_lat', 'c.point_lon')}) AS INTEGER) AS distance_m
FROM d CROSS JOIN c
"""


def geo_pushes_full_precision_sql(day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF, radius_m: float = RADIUS_M) -> str:
    """DuckDB statement of the flagship with pings deduplicated on the raw device time."""
    from geopush.plans.pings import DEDUP_PINGS_FULL_PRECISION_SQL, haversine_sql

    return f"""
WITH p AS ({DEDUP_PINGS_FULL_PRECISION_SQL}),
day_rows AS (SELECT * FROM campaign_snapshots WHERE snapshot_date = '{day}'),
c AS (
  SELECT * FROM day_rows
  WHERE written_at = (SELECT max(written_at) FROM day_rows)
    AND start_time IS NOT NULL AND end_time IS NOT NULL AND start_time <= {as_of!r} AND {as_of!r} <= end_time
    AND isfinite(point_lat) AND isfinite(point_lon) AND point_lat BETWEEN -90 AND 90 AND point_lon BETWEEN -180 AND 180
),
m AS (
  SELECT *, CAST(trunc({haversine_sql('client_point_lat', 'client_point_lon', 'point_lat', 'point_lon')}) AS INTEGER) AS client_distance
  FROM p CROSS JOIN c
)
SELECT client_id, client_distance, id AS adv_campaign_id, name AS adv_campaign_name,
       provider_id AS adv_campaign_provider_id, provider_name AS adv_campaign_provider_name,
       description AS adv_campaign_description, start_time AS adv_campaign_start_time,
       end_time AS adv_campaign_end_time, CAST({as_of!r} AS DOUBLE) AS trigger_timestamp
FROM m WHERE client_distance <= {int(radius_m)}
QUALIFY row_number() OVER (
  PARTITION BY client_id, id
  ORDER BY client_device_epoch, client_distance, client_point_lat, client_point_lon,
           name NULLS FIRST, description NULLS FIRST, provider_id NULLS FIRST, provider_name NULLS FIRST,
           start_time NULLS FIRST, end_time NULLS FIRST) = 1
"""
