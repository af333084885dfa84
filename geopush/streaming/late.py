"""Deduplication that keeps the pings a device-time watermark refuses.

Spark's streaming operators drop late rows silently. This query splits every
micro-batch once: pings more than ``delay_seconds`` behind the greatest device
second of all earlier micro-batches go to a side table, all others enter
deduplication. The (client, second) keys of the last ``delay_seconds`` are the
whole state: no later ping with an older key can be on time, and the newest key
is the greatest second itself. All writes are keyed by micro-batch and replace
that one only, so a micro-batch repeated after a failure never doubles a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geopush.operators.pings import dedup_pings

SIDE_COLUMNS = ["partition", "offset", "client_id", "client_device_epoch", "broker_timestamp"]
KEY = ["client_id", "client_device_timestamp"]
_KEY_SCHEMA = "client_id string, client_device_timestamp timestamp"


def _recent_keys(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame:
    """Keys that the previous micro-batch left as state; none before the first."""
    if batch_id == 0:
        return spark.createDataFrame([], _KEY_SCHEMA)
    return spark.read.schema(_KEY_SCHEMA).parquet(f"{state_path}/batch={batch_id - 1}")


def _latest_second(keys: DataFrame) -> int | None:
    return keys.agg(F.max(F.unix_seconds("client_device_timestamp"))).first()[0]


def start_dedup_with_side_output(
    valid_pings: DataFrame,
    unique_path: str,
    side_path: str,
    state_path: str,
    checkpoint: str,
    delay_seconds: int = 60,
    query_name: str = "dedup_with_late_pings",
    available_now: bool = True,
    trigger: str = "30 seconds",
) -> StreamingQuery:
    """Start the query over a stream of valid decoded pings: one ping per key to ``unique_path``, late ones to ``side_path``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"batch={batch_id}"
        second = F.unix_seconds("client_device_timestamp")
        recent = _recent_keys(spark, state_path, batch_id)
        before = _latest_second(recent)
        late = F.lit(False) if before is None else second < before - delay_seconds
        staged = batch.withColumn("_late", late).persist()
        staged.where("_late").select(*SIDE_COLUMNS).write.mode("overwrite").parquet(f"{side_path}/{part}")
        unique = dedup_pings(staged.where("NOT _late")).join(recent, KEY, "left_anti")
        unique.write.mode("overwrite").parquet(f"{unique_path}/{part}")
        staged.unpersist()

        keys = recent.unionByName(spark.read.schema(_KEY_SCHEMA).parquet(f"{unique_path}/{part}"))
        latest = _latest_second(keys)
        kept = keys if latest is None else keys.where(second >= latest - delay_seconds)
        kept.write.mode("overwrite").parquet(f"{state_path}/{part}")

    writer = valid_pings.writeStream.foreachBatch(process).queryName(query_name).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
