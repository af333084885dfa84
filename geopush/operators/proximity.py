"""Radius join of points against campaign circles.

Pings are matched to every campaign whose whole-metre haversine distance is
within the radius. Instead of comparing every ping with every campaign, both
sides are keyed by 3-D cells on the sphere (see
:func:`geopush.functions.geo.circle_cells`): a ping has one cell, a campaign up
to eight, and the join is an equi-join on the cell, followed by the exact
distance test. No pair is produced twice, so no distinct is needed.

The campaign side is broadcast only when a row count proves it small;
otherwise both sides are shuffled on the cell. Spark's adaptive execution
splits the cells of a dense city over several tasks; streams, which have none,
get the campaign cells replicated over salt values instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopush.functions.geo import cell_meets_surface, circle_cells, cube_side_m, distance_whole_m, point_cell, squared_chord, unit_xyz, within_whole_m

CELL_COLS = ["_cx", "_cy", "_cz"]
# Earth-centred coordinates of each side, computed once a row, not once a compared pair.
PLACE_COLS = ["_x", "_y", "_z"]
# Where a meeting takes place: the circle's own cell, and a share of the visitors.
MEETING_COLS = ["_mx", "_my", "_mz", "_share"]
# Visitors of a cell are dealt into this many shares, so that a dense city is spread over tasks.
SHARES = 16
# Largest campaign-cell side broadcast to every task (rows of a few numeric columns).
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def circle_cell_rows(circles: DataFrame, lat: str, lon: str, radius_m: float) -> DataFrame:
    cx, cy, cz = circle_cells(F.col(lat), F.col(lon), radius_m)
    return (
        circles.withColumns(dict(zip(PLACE_COLS, unit_xyz(F.col(lat), F.col(lon)))))
        .withColumn("_cx", F.explode(cx))
        .withColumn("_cy", F.explode(cy))
        .withColumn("_cz", F.explode(cz))
        .where(cell_meets_surface(*CELL_COLS, radius_m))
    )


def point_cell_rows(points: DataFrame, lat: str, lon: str, radius_m: float) -> DataFrame:
    """The points with their coordinates and cell.

    Written as a generator of one row, which is worked out once for each point.
    Plain columns would be worked out again for each circle it is compared with.
    """
    values = [*unit_xyz(F.col(lat), F.col(lon)), *point_cell(F.col(lat), F.col(lon), radius_m)]
    row = F.struct(*[v.alias(c) for c, v in zip(PLACE_COLS + CELL_COLS, values)])
    return points.select("*", F.inline(F.array(row)))


def chord_between(point: DataFrame, circle: DataFrame):
    """Squared straight line between the two sides of a ``radius_join``, for its further conditions."""
    return squared_chord([point[c] for c in PLACE_COLS], [circle[c] for c in PLACE_COLS])


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else None.

    The count runs on the small side only (a day of campaigns), so it is cheap;
    it is what proves the broadcast is bounded.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else None


def radius_join(
    points: DataFrame,
    circles: DataFrame,
    radius_m: float = 2000,
    point_lat: str = "client_point_lat",
    point_lon: str = "client_point_lon",
    circle_lat: str = "adv_campaign_point_lat",
    circle_lon: str = "adv_campaign_point_lon",
    distance_col: str = "client_distance",
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    salt_buckets: int = 16,
    extra_keys: list[tuple[str, str]] = (),
    extra_condition=None,
) -> DataFrame:
    """Every (point, circle) pair within ``radius_m`` whole metres.

    Both sides must carry valid coordinates. Adds ``distance_col`` (int).
    ``extra_keys`` are further (point column, circle column) equality keys,
    for example the day of a ping and the day of a snapshot.
    ``extra_condition(left, right)`` is an optional further join condition
    over the two sides' columns (for example, a time-interval test).
    """
    circle_cells_df = circle_cell_rows(circles, circle_lat, circle_lon, radius_m)
    point_cells = point_cell_rows(points, point_lat, point_lon, radius_m)
    small = sized_broadcast(circle_cells_df, broadcast_max_rows) if broadcast_max_rows else None
    if small is not None:
        left, right, keys = point_cells, small, list(CELL_COLS)
    elif not points.isStreaming:
        left, right, keys = point_cells, circle_cells_df, list(CELL_COLS)
    else:
        salts = F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
        right = circle_cells_df.withColumn("_salt", salts)
        left = point_cells.withColumn("_salt", F.pmod(F.xxhash64(*points.columns), F.lit(salt_buckets)))
        keys = CELL_COLS + ["_salt"]
    cond = [left[k] == right[k] for k in keys] + [left[a] == right[b] for a, b in extra_keys]
    if extra_condition is not None:
        cond.append(extra_condition(left, right))
    places = left[point_lat], left[point_lon], right[circle_lat], right[circle_lon]
    joined = left.join(right, [*cond, within_whole_m(*places, radius_m, chord_between(left, right))], "inner")
    out_cols = [left[c] for c in points.columns] + [right[c] for c in circles.columns]
    return joined.select(*out_cols, distance_whole_m(*places).alias(distance_col))


def meetings_in_place(points: DataFrame, circles: DataFrame, visitor: str, radius_m: float, condition) -> DataFrame:
    """Every (point, circle) pair within ``radius_m`` whole metres, all pairs of one visitor and one circle in one place.

    Pairs can be many times the points, and so can the visitors of all circles
    together. Here the points go to the circles: a point is sent to each cell
    that it reaches, a circle stays in its own. So pairs grouped by
    ``MEETING_COLS``, the visitor and the circle need no further exchange.

    Both sides have their position in ``lat, lon``; ``condition(point, circle)``
    is a further join condition. Adds ``distance`` (int) and ``MEETING_COLS``.
    """
    cells, side = MEETING_COLS[:3], cube_side_m(radius_m)
    place = F.inline(F.array(F.struct(*[v.alias(c) for c, v in zip(PLACE_COLS, unit_xyz("lat", "lon"))])))
    sent = points.withColumn(MEETING_COLS[3], F.pmod(F.xxhash64(visitor), F.lit(SHARES))).select("*", place)
    for cell, at in zip(cells, PLACE_COLS):
        sent = sent.withColumn(cell, F.explode(F.array(*[F.floor((F.col(at) + end) / side) for end in (-side / 2, side / 2)])))
    gaps = [F.greatest(F.col(c) * side - F.col(at), F.col(at) - (F.col(c) + 1) * side, F.lit(0.0)) for c, at in zip(cells, PLACE_COLS)]
    reached = (sum(gap * gap for gap in gaps) <= (side / 2) ** 2) & cell_meets_surface(*cells, radius_m)
    # coordinates are worked out again after the exchange, which costs less than sending them
    left = sent.where(reached).drop(*PLACE_COLS).repartition(*MEETING_COLS).select("*", place)
    right = circles.withColumns(dict(zip(PLACE_COLS + cells, [*unit_xyz("lat", "lon"), *point_cell("lat", "lon", radius_m)])))
    right = right.withColumn(MEETING_COLS[3], F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long")))).hint("shuffle_hash")
    places = left["lat"], left["lon"], right["lat"], right["lon"]
    near = within_whole_m(*places, radius_m, chord_between(left, right))
    joined = left.join(right, [*[left[c] == right[c] for c in MEETING_COLS], condition(left, right), near])
    kept = [left[c] for c in [*points.columns, *MEETING_COLS] if c not in ("lat", "lon")] + [right[c] for c in circles.columns if c not in ("lat", "lon")]
    return joined.select(*kept, distance_whole_m(*places).alias("distance"))
