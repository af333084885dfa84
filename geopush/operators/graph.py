"""Connected components of an edge table, by alternating star operations.

Every edge points from a larger id to a smaller one. A large-star step links
each vertex's larger neighbours to the smallest one around it, a small-star
step its smaller neighbours; both keep the components. In about log(n) rounds
each component has become a star around its least id, even if it was a long
chain. Rounds are joins and keyed aggregations, checkpointed in the session's
checkpoint folder so that no round recomputes the ones before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopush.plans.workspace import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    around = edges.union(edges.select("dst", "src"))
    least = around.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"))
    return around.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    siblings = edges.join(least, "src").where("dst > least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return siblings.union(least)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex ``id`` with the least ``id`` of its component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (ids of
    ``vertices``). Returns ``id``, ``component``.
    """
    checkpoint_root(edges.sparkSession)
    stars = (
        edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct().checkpoint()
    )
    mark = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == mark:
            break
        mark = now
        stars = _small_star(_large_star(stars)).distinct().checkpoint()
    return vertices.select("id").distinct().join(stars, F.col("id") == F.col("src"), "left").select(
        "id", F.coalesce("dst", "id").alias("component"))
