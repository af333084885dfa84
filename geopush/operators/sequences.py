"""Ordered-sequence operators that stay distributed when one key is huge.

A window partitioned by client alone would put a hot client (a shared
placeholder id can carry a large share of all pings) into one task. These
operators split each key's sequence into buckets (for example, hours of
device time), work inside each bucket with a window, and stitch bucket edges
through a small per-bucket summary table whose size is bounded by the number
of buckets, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(
    df: DataFrame, keys: list[str], order: list[str], bucket: Column, carry: list[str], include_first: bool = False
) -> DataFrame:
    """Each row paired with its predecessor in ``order`` within ``keys``.

    ``order`` must be unique within ``keys`` and ``bucket`` must not decrease
    along it. Returns ``keys``, every ``carry`` column and ``prev_<c>`` for it,
    one row per row that has a predecessor; with ``include_first`` the first
    row of each key is returned too, with null ``prev_`` columns.
    """
    fields = list(dict.fromkeys(order + carry))
    staged = df.select(*keys, *fields, bucket.alias("_b"))

    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    inner = staged.select(
        *keys,
        *carry,
        *[F.lag(c).over(w).alias("prev_" + c) for c in carry],
        F.row_number().over(w).alias("_rn"),
    ).where(F.col("_rn") > 1).drop("_rn")

    ends = staged.groupBy(*keys, "_b").agg(
        F.min(F.struct(*fields)).alias("_first"), F.max(F.struct(*fields)).alias("_last")
    )
    w2 = Window.partitionBy(*keys).orderBy("_b")
    edges = ends.select(*keys, "_first", F.lag("_last").over(w2).alias("_prev_last"))
    if not include_first:
        edges = edges.where(F.col("_prev_last").isNotNull())
    edge_pairs = edges.select(
        *keys,
        *[F.col("_first." + c).alias(c) for c in carry],
        *[F.col("_prev_last." + c).alias("prev_" + c) for c in carry],
    )
    return inner.unionByName(edge_pairs)


def running_max_by_bucket(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: the running maximum of ``value`` (nulls ignored) up to and including each row."""
    staged = df.withColumn("_b", bucket)
    w = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_in_b", F.max(value).over(w))
    per_bucket = staged.groupBy(*keys, "_b").agg(F.max(value).alias("_bmax"))
    w2 = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*keys, "_b", F.max("_bmax").over(w2).alias("_carry"))
    return staged.join(per_bucket, [*keys, "_b"]).withColumn(out, F.greatest("_in_b", "_carry")).drop(
        "_b", "_in_b", "_carry"
    )


def exact_median(df: DataFrame, key: str, value: str, width: float = 1.0) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values for even counts).

    Values fall into buckets ``width`` wide. A running count over each key's
    buckets shows which one or two hold the middle, and only their rows are
    ranked, so a key with very many values spreads over many tasks.
    """
    placed = df.where(F.col(value).isNotNull()).select(key, value, F.floor(F.col(value) / width).alias("_b"))
    counts = placed.groupBy(key, "_b").agg(F.count("*").alias("_c"))
    up_to = Window.partitionBy(key).orderBy("_b")
    counts = counts.select(
        key, "_b", "_c", (F.sum("_c").over(up_to) - F.col("_c")).alias("_start"), F.sum("_c").over(Window.partitionBy(key)).alias("_n")
    )
    lo, hi = F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2)
    middle = counts.where((F.col("_start") < hi) & (F.col("_start") + F.col("_c") >= lo))
    rank = F.col("_start") + F.row_number().over(Window.partitionBy(key, "_b").orderBy(value))
    ranked = placed.join(middle, [key, "_b"]).withColumn("_rank", rank)
    return ranked.where((F.col("_rank") == lo) | (F.col("_rank") == hi)).groupBy(key).agg(F.avg(value).alias("median"))


def hour_bucket(ts_col: str) -> Column:
    return F.floor(F.unix_seconds(F.col(ts_col)) / 3600)
