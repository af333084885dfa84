"""Stored routes: union of layouts, expansion into points, and publishing as pings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopush.functions import jsonio
from geopush.functions.geo import haversine_m
from geopush.functions.time import ts_epoch, utc_day
from geopush.operators.sequences import consecutive_pairs
from geopush.plans import common
from geopush.plans.common import RADIUS_M
from geopush.sources import tables

ROUTE_UNION_COLUMNS = ["route_id", "client_id", "polyline", "started_at", "step_seconds", "source"]


def route_union(spark: SparkSession, root: str) -> DataFrame:
    """Current and archived routes as one table aligned by column name; missing columns are null."""
    current = tables.routes(spark, root)
    archive = tables.route_archive(spark, root)
    return current.unionByName(archive, allowMissingColumns=True).select(*ROUTE_UNION_COLUMNS)


def parse_polyline(polyline: Column) -> Column:
    """A polyline's vertices as arrays of variants; null when not a JSON array of arrays."""
    vertices = jsonio.parse_whole(polyline, "array<array<variant>>")
    return F.when(~F.exists(vertices, lambda v: v.isNull()), vertices)


def vertex_number(v: Column, i: int) -> Column:
    """Element ``i`` of a vertex as a double; null when missing or not a number."""
    e = F.get(v, i)
    return F.when(jsonio.is_number(e), jsonio.number_value(e))


def explode_vertices(routes: DataFrame) -> DataFrame:
    """One row per vertex: ``pos`` (0-based), ``lat`` (element 0) and ``lon`` (element 1) or null.

    Null, malformed and empty polylines give no rows and never fail.
    """
    parsed = routes.withColumn("_v", parse_polyline(F.col("polyline")))
    exploded = parsed.select("*", F.posexplode("_v").alias("pos", "_vertex"))
    return exploded.withColumns(
        {"lat": vertex_number(F.col("_vertex"), 0), "lon": vertex_number(F.col("_vertex"), 1)}
    ).drop("_v", "_vertex")


def unique_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes with repeated rows collapsed; rows sharing a route id are identical."""
    return tables.routes(spark, root).dropDuplicates(["route_id"])


def route_points(spark: SparkSession, root: str) -> DataFrame:
    """Vertices of every stored route, latitude first."""
    return explode_vertices(unique_routes(spark, root)).select(
        "route_id", F.col("pos").cast("int").alias("pos"), "lat", "lon"
    )


def route_problem(polyline: Column) -> Column:
    """First reason a polyline cannot be fully published, or null."""
    v = parse_polyline(polyline)
    short = F.exists(
        v, lambda x: ~jsonio.is_number(F.get(x, 0)) | ~jsonio.is_number(F.get(x, 1))
    )
    return (
        F.when(polyline.isNull(), "null")
        .when(v.isNull(), "malformed")
        .when(F.size(v) == 0, "empty")
        .when(short, "short_vertex")
    )


def route_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Stored routes whose polyline cannot be fully published, with the reason."""
    r = unique_routes(spark, root).withColumn("reason", route_problem(F.col("polyline")))
    return r.where(F.col("reason").isNotNull()).select("route_id", "reason")


def route_lengths(spark: SparkSession, root: str, bucket_points: int = 1024) -> DataFrame:
    """Per route: usable vertices and the great-circle length through them in order."""
    pts = route_points(spark, root).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    pairs = consecutive_pairs(
        pts, ["route_id"], ["pos"], F.floor(F.col("pos") / bucket_points), ["pos", "lat", "lon"]
    )
    lengths = pairs.groupBy("route_id").agg(F.sum(haversine_m("prev_lat", "prev_lon", "lat", "lon")).alias("length_m"))
    counts = pts.groupBy("route_id").agg(F.count("*").cast("int").alias("n_points"))
    return counts.join(lengths, "route_id", "left").select(
        "route_id", "n_points", F.coalesce("length_m", F.lit(0.0)).alias("length_m")
    )


def route_pings(routes: DataFrame) -> DataFrame:
    """Ping records of route points: one per vertex with two numbers, timed from the route start.

    Every input row is published, so a repeated row is published twice.
    """
    publishable = routes.where(F.col("client_id").isNotNull() & F.col("started_at").isNotNull())
    pts = explode_vertices(publishable).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    pts = pts.withColumn("ping_epoch", ts_epoch(F.col("started_at")) + F.col("pos") * F.col("step_seconds"))
    value = jsonio.json_object(F.col("ping_epoch").alias("timestamp"), F.col("lat"), F.col("lon"))
    return pts.select(
        "route_id",
        F.col("pos").cast("int").alias("pos"),
        "client_id",
        "ping_epoch",
        "lat",
        "lon",
        jsonio.json_string(F.col("client_id")).alias("key"),
        value.alias("value"),
    )


def routes_publish_pings(spark: SparkSession, root: str) -> DataFrame:
    """Route points as ping-topic records keyed by client."""
    return route_pings(tables.routes(spark, root))


def skipped_route_counts(routes: DataFrame) -> DataFrame:
    """Routes not published for want of a client id or a start time."""
    return routes.agg(
        F.count_if(F.col("client_id").isNull()).alias("missing_client_id"),
        F.count_if(F.col("client_id").isNotNull() & F.col("started_at").isNull()).alias("missing_started_at"),
    )


def route_campaign_passes(spark: SparkSession, root: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Active campaigns each route passes within the radius of, from the snapshot of its start day."""
    # a repeated route changes neither the least distance nor the first position
    routes = tables.routes(spark, root).where(F.col("started_at").isNotNull())
    pts = explode_vertices(routes).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    started = F.col("started_at")
    pts = pts.select("route_id", "pos", "lat", "lon", F.unix_date(utc_day(started)).alias("_day"), ts_epoch(started).alias("_second"))

    def sum_up(matches: DataFrame, place: list[str]) -> DataFrame:
        return matches.groupBy(*place, "route_id", "adv_campaign_id").agg(
            F.min("distance").alias("min_distance"), F.min("pos").cast("int").alias("first_pos")
        )

    return common.sum_up_meetings(pts, common.listed_spans(spark, root, radius_m), "route_id", radius_m, sum_up)


# DuckDB statement of current and archived routes aligned by column name.
ROUTE_UNION_SQL = """
SELECT route_id, client_id, polyline, started_at, step_seconds, CAST(NULL AS VARCHAR) AS source FROM routes
UNION ALL
SELECT NULL, NULL, polyline, NULL, NULL, source FROM route_archive
"""
