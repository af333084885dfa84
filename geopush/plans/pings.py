"""Batch jobs over the ping topic: decoding, quality reports and client movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopush.functions import jsonio
from geopush.functions.geo import distance_whole_m, grid_cell, haversine_m
from geopush.functions.time import ts_epoch, utc_day
from geopush.operators import pings as ping_ops
from geopush.operators.graph import connected_components
from geopush.operators.sequences import consecutive_pairs, exact_median, hour_bucket, running_max_by_bucket
from geopush.plans import common
from geopush.plans.workspace import scratch_dir
from geopush.sources import tables
from geopush.sources.schemas import DECODED_PING_COLUMNS

_POS = ["client_point_lat", "client_point_lon"]


def decode_pings(spark: SparkSession, root: str) -> DataFrame:
    """Typed pings of every valid envelope, repeats kept."""
    return common.valid_pings(spark, root).select(*DECODED_PING_COLUMNS)


def ping_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected envelope, bytes unchanged, with the first check it fails."""
    return ping_ops.rejected_envelopes(common.classified_envelopes(spark, root))


def ping_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes per validation outcome ('valid' or a rejection reason)."""
    return common.classified_envelopes(spark, root).groupBy("reason").agg(F.count("*").alias("n"))


def dedup_pings(spark: SparkSession, root: str) -> DataFrame:
    """One ping per client and device second."""
    return common.unique_pings(spark, root)


def dedup_pings_full_precision(spark: SparkSession, root: str) -> DataFrame:
    """One ping per client and raw device epoch."""
    out = ping_ops.dedup_pings_full_precision(common.valid_pings(spark, root))
    return out.select("client_id", "client_device_epoch", "client_device_timestamp", *_POS)


def late_ping_report(spark: SparkSession, root: str, delay_seconds: int = 60) -> DataFrame:
    """Valid pings a device-time watermark of ``delay_seconds`` would drop, with their lag."""
    late = ping_ops.late_pings(common.valid_pings(spark, root), delay_seconds)
    return late.select("partition", "offset", "client_id", "client_device_timestamp", "broker_timestamp", "lag_seconds")


#: Size of the lateness sketches: ranks are off by less than one part in a thousand.
SKETCH_K = 4096


def lateness_sketches(pings: DataFrame) -> DataFrame:
    """``received_day, n_pings, lateness``: a small mergeable summary of each day's lateness in whole seconds.

    Lateness is how far a ping's device second lies behind the greatest one
    that arrived before it: the shortest watermark delay that keeps the ping.
    """
    behind = F.col("prior_max") - F.unix_seconds("client_device_timestamp")
    late = ping_ops.prior_max_device_second(pings).select(
        utc_day(F.col("broker_timestamp")).alias("received_day"), F.greatest(behind, F.lit(0)).cast("long").alias("seconds")
    )
    return late.groupBy("received_day").agg(F.count("*").alias("n_pings"), F.kll_sketch_agg_bigint("seconds", SKETCH_K).alias("lateness"))


def delays_from_sketches(days: DataFrame) -> DataFrame:
    """Delays that keep 90, 95 and 99 % of the pings of each day, and of all of them in a row with a null day.

    Reads the summaries alone, so a new day joins the overall row without the
    pings of earlier ones.
    """
    overall = days.agg(F.sum("n_pings").alias("n_pings"), F.kll_merge_agg_bigint("lateness", SKETCH_K).alias("lateness")).where("n_pings > 0").select(
        F.lit(None).cast("date").alias("received_day"), "n_pings", "lateness"
    )
    delay = lambda share: F.kll_sketch_get_quantile_bigint("lateness", F.lit(share))
    return days.unionByName(overall).select(
        "received_day", "n_pings", delay(0.9).alias("delay_90"), delay(0.95).alias("delay_95"), delay(0.99).alias("delay_99")
    )


def watermark_delay_choice(spark: SparkSession, root: str) -> DataFrame:
    """How long a watermark delay must be to keep 90, 95 or 99 % of pings, per day of arrival and overall (null day)."""
    folder = scratch_dir(spark, "lateness")
    lateness_sketches(common.valid_pings(spark, root)).write.parquet(folder)
    return delays_from_sketches(spark.read.parquet(folder))


def encode_ping_records(pings: DataFrame) -> DataFrame:
    """Pings as ping-topic records: key is the JSON string of the client id, value ``{timestamp, lat, lon}``."""
    value = jsonio.json_object(
        F.col("client_device_epoch").alias("timestamp"),
        F.col("client_point_lat").alias("lat"),
        F.col("client_point_lon").alias("lon"),
    )
    return pings.withColumns({"key": jsonio.json_string(F.col("client_id")), "value": value})


def encode_pings(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated pings re-encoded as ping-topic records, for replaying history."""
    return encode_ping_records(common.unique_pings(spark, root)).select(
        "client_id", "client_device_timestamp", "key", "value"
    )


def device_clock_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per client: broker time minus device time over all valid pings (count, exact median, min, max)."""
    pings = common.valid_pings(spark, root).withColumn(
        "_offset", ts_epoch(F.col("broker_timestamp")) - F.col("client_device_epoch")
    )
    stats = pings.groupBy("client_id").agg(
        F.count("*").alias("n_pings"), F.min("_offset").alias("min_offset_s"), F.max("_offset").alias("max_offset_s")
    )
    med = exact_median(pings, "client_id", "_offset").withColumnRenamed("median", "median_offset_s")
    return stats.join(med, "client_id").select("client_id", "n_pings", "median_offset_s", "min_offset_s", "max_offset_s")


def envelope_offset_gaps(spark: SparkSession, root: str, bucket_size: int = 1_000_000) -> DataFrame:
    """Missing offsets in each topic partition, between the least and greatest present offset.

    Offsets are split into fixed buckets so that a hot partition is spread over
    many tasks; gaps across bucket edges come from a per-bucket summary.
    """
    offsets = tables.ping_envelopes(spark, root).select("topic", "partition", "offset").distinct()
    pairs = consecutive_pairs(
        offsets, ["topic", "partition"], ["offset"], F.floor(F.col("offset") / bucket_size), ["offset"]
    )
    gaps = pairs.where(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("first_missing"),
        (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def client_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per client and UTC day: deduplicated pings and first and last seen."""
    d = common.unique_pings(spark, root).withColumn("day", utc_day(F.col("client_device_timestamp")))
    return d.groupBy("client_id", "day").agg(
        F.count("*").alias("n_pings"),
        F.min("client_device_timestamp").alias("first_seen"),
        F.max("client_device_timestamp").alias("last_seen"),
    )


def daily_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of arrival: envelopes, valid pings, repeats and late pings."""
    classified = common.classified_envelopes(spark, root)
    valid = ping_ops.valid_pings(classified)
    kept = ping_ops.dedup_pings_kept_offsets(valid).select("partition", "offset", F.lit(True).alias("_kept"))
    late = ping_ops.late_pings(valid).select("partition", "offset", F.lit(True).alias("_late"))
    flags = (
        valid.select("partition", "offset", "broker_timestamp")
        .join(kept, ["partition", "offset"], "left")
        .join(late, ["partition", "offset"], "left")
        .withColumn("day", utc_day(F.col("broker_timestamp")))
        .groupBy("day")
        .agg(
            F.count("*").alias("valid"),
            F.count_if(F.col("_kept").isNull()).alias("repeats"),
            F.count_if(F.col("_late").isNotNull()).alias("late"),
        )
    )
    totals = classified.withColumn("day", utc_day(F.col("broker_timestamp"))).groupBy("day").agg(
        F.count("*").alias("envelopes")
    )
    out = totals.join(flags, "day", "left")
    return out.select(
        "day",
        "envelopes",
        F.coalesce("valid", F.lit(0)).cast("long").alias("valid"),
        F.coalesce("repeats", F.lit(0)).cast("long").alias("repeats"),
        F.coalesce("late", F.lit(0)).cast("long").alias("late"),
    )


def approx_daily_clients(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients per UTC day of device time (HyperLogLog++ sketch)."""
    v = common.valid_pings(spark, root).withColumn("day", utc_day(F.col("client_device_timestamp")))
    return v.groupBy("day").agg(F.approx_count_distinct("client_id", rsd).alias("clients_approx"))


def heavy_clients(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` clients with the most deduplicated pings, with their share of all of them."""
    d = common.unique_pings(spark, root)
    counts = d.groupBy("client_id").agg(F.count("*").alias("pings"))
    total = d.agg(F.count("*")).scalar()
    top = counts.orderBy(F.col("pings").desc(), F.col("client_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("pings").desc(), F.col("client_id").asc())))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "client_id", "pings", (F.col("pings") / total).alias("share")
    )


def ping_density_grid(spark: SparkSession, root: str, cells_per_degree: int = 100) -> DataFrame:
    """Deduplicated pings and distinct clients per fixed grid cell."""
    lat, lon = grid_cell(F.col("client_point_lat"), F.col("client_point_lon"), cells_per_degree)
    d = common.unique_pings(spark, root).withColumns({"cell_lat": lat, "cell_lon": lon})
    return d.groupBy("cell_lat", "cell_lon").agg(
        F.count("*").alias("pings"), F.count_distinct("client_id").alias("clients")
    )


def client_home_cell(spark: SparkSession, root: str, cells_per_degree: int = 100) -> DataFrame:
    """Each client's most frequent grid cell (least cell on ties), with its share of the client's pings."""
    lat, lon = grid_cell(F.col("client_point_lat"), F.col("client_point_lon"), cells_per_degree)
    d = common.unique_pings(spark, root).withColumns({"cell_lat": lat, "cell_lon": lon})
    cells = d.groupBy("client_id", "cell_lat", "cell_lon").agg(F.count("*").alias("pings"))
    best = cells.groupBy("client_id").agg(
        F.max(F.struct("pings", (-F.col("cell_lat")).alias("nlat"), (-F.col("cell_lon")).alias("nlon"))).alias("_b"),
        F.sum("pings").alias("_total"),
    )
    return best.select(
        "client_id",
        (-F.col("_b.nlat")).cast("int").alias("cell_lat"),
        (-F.col("_b.nlon")).cast("int").alias("cell_lon"),
        F.col("_b.pings").alias("pings"),
        (F.col("_b.pings") / F.col("_total")).alias("share"),
    )


def _ping_pairs(d: DataFrame, keys: list[str], include_first: bool = False) -> DataFrame:
    """Consecutive deduplicated pings of each key, in device-time order."""
    return consecutive_pairs(
        d, keys, ["client_device_timestamp"], hour_bucket("client_device_timestamp"),
        ["client_device_timestamp", *_POS], include_first=include_first,
    )


def client_daily_travel(spark: SparkSession, root: str) -> DataFrame:
    """Per client and UTC day: pings and the summed great-circle distance between consecutive ones."""
    d = common.unique_pings(spark, root).withColumn("day", utc_day(F.col("client_device_timestamp")))
    pairs = _ping_pairs(d, ["client_id", "day"])
    dist = pairs.groupBy("client_id", "day").agg(
        F.sum(haversine_m("prev_client_point_lat", "prev_client_point_lon", "client_point_lat", "client_point_lon")).alias(
            "distance_m"
        )
    )
    counts = d.groupBy("client_id", "day").agg(F.count("*").alias("n_pings"))
    return counts.join(dist, ["client_id", "day"], "left").select(
        "client_id", "day", "n_pings", F.coalesce("distance_m", F.lit(0.0)).alias("distance_m")
    )


def speed_outliers(spark: SparkSession, root: str, max_speed_mps: float = 100.0) -> DataFrame:
    """Consecutive pings of a client whose distance implies more than ``max_speed_mps``."""
    pairs = _ping_pairs(common.unique_pings(spark, root), ["client_id"])
    dt = F.unix_seconds("client_device_timestamp") - F.unix_seconds("prev_client_device_timestamp")
    dist = distance_whole_m("prev_client_point_lat", "prev_client_point_lon", "client_point_lat", "client_point_lon")
    staged = pairs.withColumns({"_dt": dt, "distance_m": dist})
    return staged.where(F.col("distance_m") > F.lit(max_speed_mps) * F.col("_dt")).select(
        "client_id",
        F.col("prev_client_device_timestamp").alias("from_time"),
        F.col("client_device_timestamp").alias("to_time"),
        "distance_m",
        (F.col("distance_m") / F.col("_dt")).alias("speed_mps"),
    )


def sessionize(pings: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Split each client's pings into sessions broken by silences longer than ``gap_seconds``.

    Returns one row per session: client_id, session_start, session_end,
    n_pings, path_m. Each ping's session start is a running maximum of session
    starts, carried across hour buckets, so no client is processed in one task.
    """
    steps = _ping_pairs(pings, ["client_id"], include_first=True)
    gap = F.unix_seconds("client_device_timestamp") - F.unix_seconds("prev_client_device_timestamp")
    is_start = F.col("prev_client_device_timestamp").isNull() | (gap > gap_seconds)
    marked = steps.select(
        "client_id",
        "client_device_timestamp",
        F.when(is_start, F.col("client_device_timestamp")).alias("_start"),
        F.when(
            ~is_start,
            haversine_m("prev_client_point_lat", "prev_client_point_lon", "client_point_lat", "client_point_lon"),
        ).alias("_d"),
    )
    with_session = running_max_by_bucket(
        marked, ["client_id"], ["client_device_timestamp"], hour_bucket("client_device_timestamp"), "_start", "session_start"
    )
    return with_session.groupBy("client_id", "session_start").agg(
        F.max("client_device_timestamp").alias("session_end"),
        F.count("*").alias("n_pings"),
        F.coalesce(F.sum("_d"), F.lit(0.0)).alias("path_m"),
    )


def client_sessions(spark: SparkSession, root: str, gap_seconds: int = 600) -> DataFrame:
    """Sessions of deduplicated pings per client, split by silences longer than ten minutes."""
    return sessionize(common.unique_pings(spark, root), gap_seconds)


def ping_hotspots(
    spark: SparkSession, root: str, cells_per_degree: int = 100, min_clients: int = 5
) -> DataFrame:
    """Hotspots: clusters of adjacent grid cells that each hold pings of at least ``min_clients`` clients.

    Dense cells are linked to their eight neighbours and merged with connected
    components; each hotspot reports its cells, pings, distinct clients and
    ping-weighted centre. Hotspots rank where a new campaign would reach most clients.
    """
    lat, lon = grid_cell(F.col("client_point_lat"), F.col("client_point_lon"), cells_per_degree)
    d = common.unique_pings(spark, root).withColumns({"cell_lat": lat, "cell_lon": lon})
    cells = d.groupBy("cell_lat", "cell_lon").agg(
        F.count("*").alias("pings"),
        F.count_distinct("client_id").alias("clients"),
        F.sum("client_point_lat").alias("_slat"),
        F.sum("client_point_lon").alias("_slon"),
    ).where(F.col("clients") >= min_clients)
    cells = cells.withColumn("id", F.format_string("%d:%d", "cell_lat", "cell_lon"))
    offsets = F.explode(F.array(*[F.array(F.lit(a), F.lit(b)) for a in (-1, 0, 1) for b in (-1, 0, 1) if (a, b) != (0, 0)]))
    probes = cells.select("id", "cell_lat", "cell_lon", offsets.alias("_o")).select(
        F.col("id").alias("src"),
        (F.col("cell_lat") + F.col("_o")[0]).alias("cell_lat"),
        (F.col("cell_lon") + F.col("_o")[1]).alias("cell_lon"),
    )
    edges = probes.join(cells.select("cell_lat", "cell_lon", F.col("id").alias("dst")), ["cell_lat", "cell_lon"])
    labels = connected_components(cells.select("id"), edges.select("src", "dst"))
    member = cells.join(labels, "id")
    spots = member.groupBy("component").agg(
        F.count("*").alias("n_cells"),
        F.sum("pings").alias("pings"),
        (F.sum("_slat") / F.sum("pings")).alias("center_lat"),
        (F.sum("_slon") / F.sum("pings")).alias("center_lon"),
    )
    cell_of = member.select("cell_lat", "cell_lon", "component")
    reach = d.join(cell_of, ["cell_lat", "cell_lon"]).groupBy("component").agg(
        F.count_distinct("client_id").alias("clients")
    )
    return spots.join(reach, "component").select(
        F.col("component").alias("hotspot_id"), "n_cells", "pings", "clients", "center_lat", "center_lon"
    )


# DuckDB statement of the valid pings: quoted keys unwrapped, values that are
# JSON objects with numeric, finite, in-range timestamp, lat and lon.
DECODE_PINGS_SQL = """
WITH raw AS (
  SELECT "partition", "offset", decode(key) AS k, decode(value) AS v, "timestamp" AS broker_timestamp
  FROM ping_envelopes
), keyed AS (
  SELECT *,
    CASE WHEN k IS NULL THEN NULL
         WHEN starts_with(k, '"') THEN
           CASE WHEN json_type(TRY_CAST(k AS JSON)) = 'VARCHAR' THEN TRY_CAST(k AS JSON) ->> '$' END
         ELSE k END AS client_id
  FROM raw
), typed AS (
  SELECT *, TRY_CAST(v AS JSON) AS j, coalesce(json_type(TRY_CAST(v AS JSON)) = 'OBJECT', false) AS is_obj
  FROM keyed
), nums AS (
  SELECT *,
    CASE WHEN is_obj AND json_type(j, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (j ->> '$.timestamp')::DOUBLE END AS ts,
    CASE WHEN is_obj AND json_type(j, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (j ->> '$.lat')::DOUBLE END AS lat,
    CASE WHEN is_obj AND json_type(j, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (j ->> '$.lon')::DOUBLE END AS lon
  FROM typed
)
SELECT "partition", "offset", client_id, ts AS client_device_epoch,
       to_timestamp(floor(ts)) AS client_device_timestamp,
       lat AS client_point_lat, lon AS client_point_lon, broker_timestamp
FROM nums
WHERE client_id IS NOT NULL AND client_id <> ''
  AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  AND isfinite(ts) AND isfinite(lat) AND isfinite(lon)
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  AND ts >= 0 AND ts < 253402300800
"""

# DuckDB statement of one ping per client and device second.
DEDUP_PINGS_SQL = f"""
WITH decoded AS ({DECODE_PINGS_SQL})
SELECT client_id, client_device_timestamp, client_device_epoch, client_point_lat, client_point_lon
FROM decoded
QUALIFY row_number() OVER (PARTITION BY client_id, client_device_timestamp
                           ORDER BY client_device_epoch, client_point_lat, client_point_lon) = 1
"""

_HAVERSINE_SQL = """(atan2(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END),
  sqrt(1 - CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)) * 12742000)"""
_A_SQL = """(pow(sin(radians({lat2} - {lat1}) / 2), 2)
  + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """DuckDB text of the unrounded haversine distance in metres."""
    return _HAVERSINE_SQL.format(a=_A_SQL.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2))


# DuckDB statement of the pings a one-minute watermark replayed in broker order would refuse.
LATE_PING_REPORT_SQL = f"""
WITH decoded AS ({DECODE_PINGS_SQL}),
s AS (
  SELECT *, epoch(client_device_timestamp)::BIGINT AS sec,
         max(epoch(client_device_timestamp)::BIGINT) OVER (
           ORDER BY broker_timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prior_max
  FROM decoded
)
SELECT "partition", "offset", client_id, client_device_timestamp, broker_timestamp, prior_max - sec AS lag_seconds
FROM s WHERE prior_max - sec > 60
"""

# DuckDB statement of client sessions split by silences longer than 600 s.
CLIENT_SESSIONS_SQL = f"""
WITH d AS ({DEDUP_PINGS_SQL}),
o AS (
  SELECT *, lag(client_device_timestamp) OVER w AS pt, lag(client_point_lat) OVER w AS plat,
         lag(client_point_lon) OVER w AS plon
  FROM d WINDOW w AS (PARTITION BY client_id ORDER BY client_device_timestamp)
),
f AS (
  SELECT *, CASE WHEN pt IS NULL OR epoch(client_device_timestamp) - epoch(pt) > 600 THEN 1 ELSE 0 END AS brk FROM o
),
s AS (
  SELECT *, sum(brk) OVER (PARTITION BY client_id ORDER BY client_device_timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM f
)
SELECT client_id, min(client_device_timestamp) AS session_start, max(client_device_timestamp) AS session_end,
       count(*) AS n_pings,
       coalesce(sum(CASE WHEN brk = 0 THEN {haversine_sql('plat', 'plon', 'client_point_lat', 'client_point_lon')} END), 0.0) AS path_m
FROM s GROUP BY client_id, sid
"""

# DuckDB statement of the distance each client travels per UTC day.
CLIENT_DAILY_TRAVEL_SQL = f"""
WITH d AS (SELECT *, CAST(timezone('UTC', client_device_timestamp) AS DATE) AS day FROM ({DEDUP_PINGS_SQL})),
o AS (
  SELECT *, lag(client_point_lat) OVER w AS plat, lag(client_point_lon) OVER w AS plon
  FROM d WINDOW w AS (PARTITION BY client_id, day ORDER BY client_device_timestamp)
)
SELECT client_id, day, count(*) AS n_pings,
       coalesce(sum({haversine_sql('plat', 'plon', 'client_point_lat', 'client_point_lon')}), 0.0) AS distance_m
FROM o GROUP BY client_id, day
"""

# DuckDB statements of the per-client reports over deduplicated pings.
DEDUP_PINGS_FULL_PRECISION_SQL = f"""
WITH decoded AS ({DECODE_PINGS_SQL})
SELECT client_id, client_device_epoch, to_timestamp(floor(client_device_epoch)) AS client_device_timestamp,
       client_point_lat, client_point_lon
FROM decoded
QUALIFY row_number() OVER (PARTITION BY client_id, client_device_epoch
                           ORDER BY client_point_lat, client_point_lon) = 1
"""

CLIENT_DAILY_ACTIVITY_SQL = f"""
WITH d AS ({DEDUP_PINGS_SQL})
SELECT client_id, CAST(timezone('UTC', client_device_timestamp) AS DATE) AS day, count(*) AS n_pings,
       min(client_device_timestamp) AS first_seen, max(client_device_timestamp) AS last_seen
FROM d GROUP BY ALL
"""

PING_DENSITY_GRID_SQL = f"""
WITH d AS ({DEDUP_PINGS_SQL})
SELECT CAST(floor(client_point_lat * 100) AS INTEGER) AS cell_lat, CAST(floor(client_point_lon * 100) AS INTEGER) AS cell_lon,
       count(*) AS pings, count(DISTINCT client_id) AS clients
FROM d GROUP BY ALL
"""

CLIENT_HOME_CELL_SQL = f"""
WITH d AS ({DEDUP_PINGS_SQL}),
c AS (
  SELECT client_id, CAST(floor(client_point_lat * 100) AS INTEGER) AS cell_lat,
         CAST(floor(client_point_lon * 100) AS INTEGER) AS cell_lon, count(*) AS pings
  FROM d GROUP BY ALL
)
SELECT client_id, cell_lat, cell_lon, pings, pings / sum(pings) OVER (PARTITION BY client_id) AS share
FROM c
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY pings DESC, cell_lat, cell_lon) = 1
"""

HEAVY_CLIENTS_SQL = f"""
WITH d AS ({DEDUP_PINGS_SQL}),
c AS (SELECT client_id, count(*) AS pings FROM d GROUP BY client_id)
SELECT CAST(row_number() OVER (ORDER BY pings DESC, client_id) AS INTEGER) AS rank, client_id, pings,
       pings / (SELECT count(*) FROM d) AS share
FROM c ORDER BY pings DESC, client_id LIMIT 20
"""

SPEED_OUTLIERS_SQL = f"""
WITH d AS ({DEDUP_PINGS_SQL}),
o AS (
  SELECT *, lag(client_device_timestamp) OVER w AS pt, lag(client_point_lat) OVER w AS plat,
         lag(client_point_lon) OVER w AS plon
  FROM d WINDOW w AS (PARTITION BY client_id ORDER BY client_device_timestamp)
),
s AS (
  SELECT client_id, pt AS from_time, client_device_timestamp AS to_time,
         CAST(trunc({haversine_sql('plat', 'plon', 'client_point_lat', 'client_point_lon')}) AS INTEGER) AS distance_m,
         epoch(client_device_timestamp) - epoch(pt) AS dt
  FROM o WHERE pt IS NOT NULL
)
SELECT client_id, from_time, to_time, distance_m, distance_m / dt AS speed_mps FROM s WHERE distance_m > 100 * dt
"""

DEVICE_CLOCK_OFFSETS_SQL = f"""
WITH d AS (
  SELECT client_id, epoch_us(broker_timestamp) / 1e6 - client_device_epoch AS o FROM ({DECODE_PINGS_SQL})
)
SELECT client_id, count(*) AS n_pings, median(o) AS median_offset_s, min(o) AS min_offset_s, max(o) AS max_offset_s
FROM d GROUP BY client_id
"""

DAILY_FEED_QUALITY_SQL = f"""
WITH decoded AS ({DECODE_PINGS_SQL}),
kept AS (
  SELECT "partition", "offset" FROM decoded
  QUALIFY row_number() OVER (PARTITION BY client_id, client_device_timestamp
                             ORDER BY client_device_epoch, client_point_lat, client_point_lon, "partition", "offset") = 1
),
late AS (SELECT "partition", "offset" FROM ({LATE_PING_REPORT_SQL})),
v AS (
  SELECT CAST(timezone('UTC', d.broker_timestamp) AS DATE) AS day, count(*) AS valid,
         count(*) FILTER (WHERE k."offset" IS NULL) AS repeats, count(l."offset") AS late
  FROM decoded d
  LEFT JOIN kept k USING ("partition", "offset")
  LEFT JOIN late l USING ("partition", "offset")
  GROUP BY 1
),
e AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS envelopes FROM ping_envelopes GROUP BY 1)
SELECT e.day, envelopes, coalesce(valid, 0) AS valid, coalesce(repeats, 0) AS repeats, coalesce(late, 0) AS late
FROM e LEFT JOIN v USING (day)
"""
