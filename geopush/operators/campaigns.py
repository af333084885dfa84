"""Campaign snapshot operators: current writes, activity and validity filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopush.functions.geo import valid_position
from geopush.sources.schemas import CAMPAIGN_COLUMNS

PREFIX = "adv_campaign_"
# Order of the campaign attributes that breaks ties between differing rows of one id.
ATTRIBUTE_ORDER = ["name", "description", "provider_id", "provider_name", "start_time", "end_time"]


def current_writes(snapshot_log: DataFrame) -> DataFrame:
    """Rows of the latest write (greatest ``written_at``) of each snapshot day.

    The per-day maximum is a partial aggregation down to one row per day, so
    the broadcast join back is bounded by the number of days, never by rows.
    """
    latest = snapshot_log.groupBy("snapshot_date").agg(F.max("written_at").alias("written_at"))
    return snapshot_log.join(F.broadcast(latest), ["snapshot_date", "written_at"], "left_semi")


def day_current_write(snapshot_log: DataFrame, day: str) -> DataFrame:
    """The current write of one day; the day filter reaches the Parquet scan."""
    return current_writes(snapshot_log.where(F.col("snapshot_date") == F.lit(day)))


def is_active_at(at) -> Column:
    """``start_time <= at <= end_time``, both ends inclusive; null and NaN bounds are inactive."""
    at = F.lit(at) if not isinstance(at, Column) else at
    return F.coalesce(
        F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & ~F.isnan("end_time")
        & (F.col("start_time") <= at)
        & (at <= F.col("end_time")),
        F.lit(False),
    )


def has_valid_location() -> Column:
    return valid_position(F.col("point_lat"), F.col("point_lon"))


def active_campaigns(campaigns: DataFrame, as_of: float) -> DataFrame:
    return campaigns.where(is_active_at(F.lit(float(as_of))))


def matchable_campaigns(campaigns: DataFrame, as_of: float) -> DataFrame:
    """Campaigns active at ``as_of`` with a usable location."""
    return active_campaigns(campaigns, as_of).where(has_valid_location())


def prefixed(campaigns: DataFrame, columns=None) -> DataFrame:
    """Campaign columns renamed with the ``adv_campaign_`` prefix of the push rows."""
    columns = columns or CAMPAIGN_COLUMNS
    return campaigns.select(*[F.col(c).alias(PREFIX + c) for c in columns])


def with_row_key(campaigns: DataFrame, partition_cols=("id",)) -> DataFrame:
    """Number the rows of each id by attribute order: ``row_key`` is a stable tie-breaker.

    Rows of one id are few, so the window groups are small.
    """
    from pyspark.sql import Window

    order = [F.col(c).asc_nulls_first() for c in ATTRIBUTE_ORDER + ["point_lat", "point_lon"]]
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    return campaigns.withColumn("row_key", F.row_number().over(w))
