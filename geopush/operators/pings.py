"""Ping decoding, validation and deduplication.

Works on batch and streaming DataFrames alike, except where noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopush.functions import jsonio
from geopush.functions.geo import valid_position
from geopush.functions.time import MAX_EPOCH_S, epoch_second
from geopush.sources.schemas import DECODED_PING_COLUMNS, DEDUP_PING_COLUMNS

# Validation outcomes of an envelope, in the order they are checked.
REJECT_REASONS = ["null_key", "bad_key", "bad_json", "missing_field", "bad_type", "out_of_range"]
VALID = "valid"


def classify_envelopes(envelopes: DataFrame) -> DataFrame:
    """Decode every envelope and tag it with its validation outcome.

    Adds ``client_id``, ``client_device_epoch``, ``client_device_timestamp``
    (whole second, UTC), ``client_point_lat``, ``client_point_lon``,
    ``broker_timestamp`` and ``reason`` (``'valid'`` or the first failing
    check). Values are parsed once with a typed parse into doubles; only the
    few rows it cannot classify (malformed text, fields missing or of other
    JSON types, quoted special numbers) are parsed again into variants to learn each
    field's JSON type.
    """
    value_text = F.col("value").cast("string")
    staged = envelopes.withColumns(
        {"_client_id": jsonio.decode_key(F.col("key").cast("string")), "_fast": jsonio.parse_ping_value_fast(value_text)}
    )
    staged = staged.withColumn("_slow_path", jsonio.needs_typed_parse(value_text, F.col("_fast")))
    typed = F.when(F.col("_slow_path"), jsonio.parse_ping_value(value_text))
    staged = staged.withColumn("_typed", typed)
    fields = jsonio.PING_VALUE_FIELDS

    def value(f):
        return F.when(F.col("_slow_path"), jsonio.number_value(F.col("_typed")[f])).otherwise(F.col("_fast")[f])

    staged = staged.withColumns({"_ts": value("timestamp"), "_lat": value("lat"), "_lon": value("lon")})
    ts, lat, lon = F.col("_ts"), F.col("_lat"), F.col("_lon")
    in_range = valid_position(lat, lon) & ~F.isnan(ts) & (ts >= 0) & (ts < F.lit(float(MAX_EPOCH_S)))

    slow_missing = [jsonio.is_missing(F.col("_typed")[f]) for f in fields]
    slow_number = [jsonio.is_number(F.col("_typed")[f]) for f in fields]
    value_reason = (
        F.when(~F.col("_slow_path"), None)
        .when(F.col("_typed").isNull(), "bad_json")
        .when(slow_missing[0] | slow_missing[1] | slow_missing[2], "missing_field")
        .when(~(slow_number[0] & slow_number[1] & slow_number[2]), "bad_type")
    )
    reason = (
        F.when(F.col("key").isNull(), "null_key")
        .when(F.coalesce(F.col("_client_id") == "", F.lit(True)), "bad_key")
        .when(value_reason.isNotNull(), value_reason)
        .when(~F.coalesce(in_range, F.lit(False)), "out_of_range")
        .otherwise(VALID)
    )
    staged = staged.withColumn("reason", reason)
    is_valid = F.col("reason") == VALID
    return staged.select(
        *envelopes.columns,
        F.when(is_valid, F.col("_client_id")).alias("client_id"),
        F.when(is_valid, F.col("_ts")).alias("client_device_epoch"),
        F.when(is_valid, epoch_second(F.col("_ts"))).alias("client_device_timestamp"),
        F.when(is_valid, F.col("_lat")).alias("client_point_lat"),
        F.when(is_valid, F.col("_lon")).alias("client_point_lon"),
        F.col("timestamp").alias("broker_timestamp"),
        "reason",
    )


def _rows_where(df: DataFrame, condition, columns: list[str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``.

    Written as a generator over a zero-or-one element array rather than a
    filter: a filter on a decoded column would be pushed below the decoding
    projection, so the JSON parse would run once for the filter and again
    for the projection (and, behind a repartition, in the scan task alone).
    """
    row = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(row))


def valid_pings(classified: DataFrame) -> DataFrame:
    """Typed pings of the envelopes that pass validation, repeats kept."""
    return _rows_where(classified, F.col("reason") == VALID, DECODED_PING_COLUMNS)


def rejected_envelopes(classified: DataFrame) -> DataFrame:
    """Envelopes that fail validation, bytes unchanged, with the first failing check."""
    return _rows_where(classified, F.col("reason") != VALID, ["partition", "offset", "reason", "key", "value"])


def decode_pings(envelopes: DataFrame) -> DataFrame:
    return valid_pings(classify_envelopes(envelopes))


def dedup_pings(pings: DataFrame, *kept: str) -> DataFrame:
    """One ping per (client, device second): the least (epoch, lat, lon).

    ``kept`` names further columns to keep, which client and second determine.

    A keyed aggregation with map-side partial aggregation; the key includes
    the second, so even a client holding a large share of all pings spreads
    over many tasks. Batch only; streams use :func:`stream_dedup`.
    """
    winner = F.min(F.struct("client_device_epoch", "client_point_lat", "client_point_lon")).alias("w")
    return (
        pings.groupBy("client_id", "client_device_timestamp", *kept)
        .agg(winner)
        .select("client_id", "client_device_timestamp", "w.*", *kept)
        .select(*DEDUP_PING_COLUMNS, *kept)
    )


def dedup_pings_kept_offsets(pings: DataFrame) -> DataFrame:
    """Like :func:`dedup_pings`, also naming the (partition, offset) of each kept row.

    Exact ties go to the least (partition, offset).
    """
    winner = F.min(
        F.struct("client_device_epoch", "client_point_lat", "client_point_lon", "partition", "offset")
    ).alias("w")
    return pings.groupBy("client_id", "client_device_timestamp").agg(winner).select(
        "client_id", "client_device_timestamp", "w.*"
    )


def dedup_pings_full_precision(pings: DataFrame, *kept: str) -> DataFrame:
    """One ping per (client, raw device epoch): the least (lat, lon). ``kept`` is as in :func:`dedup_pings`."""
    winner = F.min(F.struct("client_point_lat", "client_point_lon")).alias("w")
    return (
        pings.groupBy("client_id", "client_device_epoch", *kept)
        .agg(winner)
        .select(
            "client_id",
            "client_device_epoch",
            epoch_second("client_device_epoch").alias("client_device_timestamp"),
            "w.*",
            *kept,
        )
    )


def stream_dedup(pings: DataFrame, watermark: str | None = "1 minute 1 millisecond", keys=("client_id", "client_device_timestamp")) -> DataFrame:
    """Streaming deduplication under an event-time watermark declared first.

    With the watermark before the deduplication, state for seconds older than
    the watermark is evicted and late pings are dropped. ``watermark=None``
    keeps every key forever.
    """
    if watermark is not None:
        pings = pings.withWatermark("client_device_timestamp", watermark)
    return pings.dropDuplicates(list(keys))


def prior_max_device_second(pings: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Add ``prior_max``: the greatest device second among pings with a strictly earlier broker time.

    This is the watermark a stream read in broker-time order would have seen.
    It is a running maximum over the whole table, computed in three levels so
    no step holds more than one day of buckets or one bucket of pings:
    a per-bucket maximum, a prefix maximum over buckets inside each day, a
    prefix maximum over days, and finally a running maximum inside each bucket.
    The bucket and day tables are bounded by the time span, not by volume.
    """
    bucket_us = bucket_seconds * 1_000_000
    day_us = 86_400 * 1_000_000
    staged = pings.withColumns(
        {
            "_bt": F.unix_micros("broker_timestamp"),
            "_dev": F.unix_seconds("client_device_timestamp"),
        }
    ).withColumns({"_bucket": F.floor(F.col("_bt") / bucket_us), "_day": F.floor(F.col("_bt") / day_us)})

    buckets = staged.groupBy("_day", "_bucket").agg(F.max("_dev").alias("_bmax"))
    in_day = Window.partitionBy("_day").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before_in_day", F.max("_bmax").over(in_day))
    days = buckets.groupBy("_day").agg(F.max("_bmax").alias("_dmax"))
    all_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before_day", F.max("_dmax").over(all_days)).select("_day", "_before_day")
    buckets = buckets.join(days, "_day").select(
        "_bucket", F.greatest("_before_in_day", "_before_day").alias("_before_bucket")
    )

    in_bucket = Window.partitionBy("_bucket").orderBy("_bt").rangeBetween(Window.unboundedPreceding, -1)
    out = staged.withColumn("_in_bucket", F.max("_dev").over(in_bucket)).join(buckets, "_bucket")
    prior = F.greatest("_in_bucket", "_before_bucket")
    return out.withColumn("prior_max", prior).drop("_bt", "_dev", "_bucket", "_day", "_in_bucket", "_before_bucket")


def late_pings(pings: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Pings whose device second is more than ``delay_seconds`` before ``prior_max``."""
    with_prior = prior_max_device_second(pings)
    lag = F.col("prior_max") - F.unix_seconds("client_device_timestamp")
    return with_prior.where(lag > delay_seconds).withColumn("lag_seconds", lag.cast("long"))
