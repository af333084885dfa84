"""Choose places for new campaigns that reach clients whom no campaign reaches yet.

Greedy maximum coverage: each place is the one that adds the most clients to
those reached before. The table of which place reaches which client stays
distributed and sorted by place. What a place adds can only fall as others are
chosen, so its last count is an upper bound; a turn counts again only the few
places with the greatest bounds, until none of the others can win.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopush.functions.geo import grid_cell
from geopush.operators.proximity import radius_join
from geopush.plans import common
from geopush.plans.common import FLAGSHIP_AS_OF, FLAGSHIP_DAY, RADIUS_M
from geopush.plans.workspace import scratch_dir

CELLS_PER_DEGREE = 100
#: Bounds read to the driver at a time, and places counted again at first.
BOUNDS_PAGE, FIRST_COUNTED = 10_000, 16
#: A site's number rises with (cell_lat, cell_lon).
_LON_CELLS = 40_000


def _site(cell_lat, cell_lon):
    return (cell_lat.cast("long") + 10_000) * _LON_CELLS + cell_lon + 20_000


def open_pings(spark: SparkSession, root: str, day: str, as_of: float, radius_m: float) -> DataFrame:
    """Deduplicated pings of clients that never came near an active campaign."""
    pings = common.unique_pings(spark, root)
    circles = common.circles(common.flagship_campaigns(spark, root, day, as_of).withColumn("row_key", F.lit(0)).dropDuplicates(["id", "point_lat", "point_lon"]))
    reached = radius_join(pings, circles, radius_m).select("client_id").distinct()
    return pings.join(reached, "client_id", "left_anti")


def site_clients(all_cells: DataFrame, pings: DataFrame, radius_m: float) -> DataFrame:
    """``site, client_id``: which clients each cell's centre reaches."""
    centres = all_cells.select(
        _site(F.col("cell_lat"), F.col("cell_lon")).alias("site"),
        ((F.col("cell_lat") + 0.5) / CELLS_PER_DEGREE).alias("site_lat"),
        ((F.col("cell_lon") + 0.5) / CELLS_PER_DEGREE).alias("site_lon"),
    )
    points = pings.select("client_id", "client_point_lat", "client_point_lon").distinct()
    return radius_join(points, centres, radius_m, circle_lat="site_lat", circle_lon="site_lon").select("site", "client_id").distinct()


class _Bounds:
    """Places by the most clients they can still add, greatest first, then by number; read page by page."""

    def __init__(self, counts: DataFrame):
        self.counts, self.heap, self.more, self.last = counts, [], True, None

    def _read_page(self) -> None:
        rest = self.counts
        if self.last is not None:
            n, site = self.last
            rest = rest.where((F.col("n") < n) | ((F.col("n") == n) & (F.col("site") > site)))
        page = [(r["n"], r["site"]) for r in rest.orderBy(F.col("n").desc(), "site").limit(BOUNDS_PAGE).collect()]
        self.more = len(page) == BOUNDS_PAGE
        self.last = page[-1] if page else self.last
        for n, site in page:
            heapq.heappush(self.heap, (-n, site))

    def peek(self) -> tuple[int, int] | None:
        # unread places have at most the last page's least count
        while self.more and (not self.heap or self.last is None or self.heap[0] > (-self.last[0], self.last[1])):
            self._read_page()
        return self.heap[0] if self.heap else None

    def pop(self) -> tuple[int, int]:
        return heapq.heappop(self.heap)

    def push(self, n: int, site: int) -> None:
        heapq.heappush(self.heap, (-n, site))


def greedy_sites(reach: DataFrame, sites: int) -> list[tuple[int, int]]:
    """(site, clients it adds) of up to ``sites`` places, in order of choice; ties go to the least site.

    ``reach`` holds distinct rows ``site, client_id`` and is best stored sorted
    by site, as each count reads only the places it names.
    """
    bounds = _Bounds(reach.groupBy("site").agg(F.count("*").alias("n")))
    clients = reach.agg(F.count_distinct("client_id")).first()[0]
    chosen: list[tuple[int, int]] = []
    current: set[int] = set()  # places counted since the last choice
    batch = FIRST_COUNTED
    while len(chosen) < sites and sum(n for _, n in chosen) < clients:
        n, site = bounds.peek()
        if site in current or not chosen:  # no other place can add more
            bounds.pop()
            chosen.append((site, -n))
            current, batch = set(), FIRST_COUNTED
            continue
        named = []
        while len(named) < batch and (top := bounds.peek()) is not None and top[1] not in current:
            named.append(bounds.pop()[1])
        taken = reach.where(F.col("site").isin([s for s, _ in chosen])).select("client_id")
        new = reach.where(F.col("site").isin(named)).join(taken, "client_id", "left_anti")
        counts = {r["site"]: r["n"] for r in new.groupBy("site").agg(F.count("*").alias("n")).collect()}
        for place in named:
            bounds.push(counts.get(place, 0), place)
        current.update(named)
        batch *= 2
    return chosen


def new_campaign_sites(
    spark: SparkSession, root: str, sites: int = 20, day: str = FLAGSHIP_DAY, as_of: float = FLAGSHIP_AS_OF, radius_m: float = RADIUS_M
) -> DataFrame:
    """Up to ``sites`` grid cells whose centres together reach the most clients without any push.

    Candidates are all cells that hold a ping. Choosing ends early once every
    such client is reached. ``clients_so_far`` adds up ``new_clients``.
    """
    lat, lon = grid_cell(F.col("client_point_lat"), F.col("client_point_lon"), CELLS_PER_DEGREE)
    cells = common.unique_pings(spark, root).select(lat.alias("cell_lat"), lon.alias("cell_lon")).distinct()
    folder = scratch_dir(spark, "site-reach")
    reach = site_clients(cells, open_pings(spark, root, day, as_of, radius_m), radius_m)
    reach.repartitionByRange("site").sortWithinPartitions("site").write.parquet(folder)
    rows, total = [], 0
    for rank, (site, n) in enumerate(greedy_sites(spark.read.parquet(folder), sites), 1):
        total += n
        rows.append((rank, site // _LON_CELLS - 10_000, site % _LON_CELLS - 20_000, n, total))
    return spark.createDataFrame(rows, "site_rank int, cell_lat int, cell_lon int, new_clients bigint, clients_so_far bigint")
