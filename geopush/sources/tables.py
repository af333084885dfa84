"""Readers for the raw input tables, each with its fixed schema.

Every reader takes the folder that holds the tables; a table ``name`` lives at
``{root}/{name}.parquet`` (a file or a folder of Parquet files). Column pruning
and filters applied by callers reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopush.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Spread a scan over the cluster when its files give fewer splits than cores.

    Decoding is CPU-heavy per byte; a table stored as one large row group
    would otherwise be decoded by a single task. Rows are hashed on ``keys``
    (a record id), which is deterministic on retry and needs no sort. Large
    tables already split into many more partitions than cores and are
    returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def ping_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Location messages as read from the ping topic."""
    return spread(read_table(spark, root, "ping_envelopes", schemas.TOPIC_RECORD), ["partition", "offset"])


def push_log(spark: SparkSession, root: str) -> DataFrame:
    """Records of the push topic written by earlier runs."""
    return read_table(spark, root, "push_log", schemas.TOPIC_RECORD)


def traced_pushes(spark: SparkSession, root: str) -> DataFrame:
    """Push records of later runs, each with the address of the ping that triggered it."""
    return read_table(spark, root, "traced_pushes", schemas.TRACED_PUSH)


def campaign_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every campaign snapshot write, with its day and write time."""
    return read_table(spark, root, "campaign_snapshots", schemas.CAMPAIGN_SNAPSHOT_LOG)


def routes(spark: SparkSession, root: str) -> DataFrame:
    """Stored tracks that simulated pings are published from."""
    return spread(read_table(spark, root, "routes", schemas.ROUTES), ["route_id"])


def route_archive(spark: SparkSession, root: str) -> DataFrame:
    """Older route uploads with another layout (no ids or times)."""
    return read_table(spark, root, "route_archive", schemas.ROUTE_ARCHIVE)
