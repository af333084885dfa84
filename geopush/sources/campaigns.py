"""The dated campaign snapshot store: ``{root}/date=yyyyMMdd/*.parquet``.

Writes replace only the days present in the written frame (dynamic partition
overwrite), so days are independent and a rerun of a day is idempotent.
Reads take one day with the fixed campaign schema and never fall back to an
earlier day.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopush.sources.schemas import CAMPAIGN, CAMPAIGN_COLUMNS, CAMPAIGN_SNAPSHOT_STORE


class MissingSnapshotError(LookupError):
    """Raised when a day has no campaign snapshot."""


def write_snapshot(campaigns: DataFrame, store_root: str, compression: str = "gzip", tasks_per_day: int = 32) -> None:
    """Write campaign rows with a ``date`` (yyyyMMdd) column, replacing only those days.

    Rows are clustered by day and campaign id before the write, so up to
    ``tasks_per_day`` tasks share a large day; adaptive execution merges small
    ones into few files. No other day's folder is touched.
    """
    (
        campaigns.select(*CAMPAIGN_COLUMNS, F.col("date").cast("string"))
        .repartition("date", F.pmod(F.xxhash64("id"), F.lit(tasks_per_day)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy("date")
        .parquet(store_root)
    )


def read_snapshot_day(spark: SparkSession, store_root: str, day: str) -> DataFrame:
    """One day of the store with the fixed schema; a missing day raises."""
    path = f"{store_root.rstrip('/')}/date={day}"
    try:
        df = spark.read.schema(CAMPAIGN).parquet(path)
        df.schema  # resolves the path now, so a missing day fails here
    except AnalysisException as exc:
        raise MissingSnapshotError(f"no campaign snapshot for day {day} under {store_root}") from exc
    return df


def read_snapshot_store(spark: SparkSession, store_root: str) -> DataFrame:
    """Every day of the store, with ``date`` as text."""
    return (
        spark.read.schema(CAMPAIGN_SNAPSHOT_STORE)
        .option("basePath", store_root)
        .parquet(store_root)
    )
