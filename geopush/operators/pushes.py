"""Push operators: notify-once selection, projection and topic encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopush.functions import jsonio
from geopush.sources.schemas import PUSH_COLUMNS, PUSH_VALUE_COLUMNS


def notify_once(matches: DataFrame, order: list[str], keys=("client_id", "adv_campaign_id")) -> DataFrame:
    """One match per (client, campaign): the least by ``order``.

    ``min(struct(...))`` is a hash aggregation with map-side partial
    aggregation, so a hot client is reduced before the shuffle. Columns not in
    ``order`` or ``keys`` ride along inside the struct.
    """
    rest = [c for c in matches.columns if c not in order and c not in keys]
    winner = F.min(F.struct(*order, *rest)).alias("_w")
    return matches.groupBy(*keys).agg(winner).select(*keys, "_w.*")


def stream_notify_once(matches: DataFrame, keys=("client_id", "adv_campaign_id")) -> DataFrame:
    """Streaming notify-once: the first match of each pair for the life of the checkpoint."""
    return matches.dropDuplicates(list(keys))


def push_rows(df: DataFrame) -> DataFrame:
    """Keep the ten push columns, in order."""
    return df.select(*PUSH_COLUMNS)


def encode_push_records(pushes: DataFrame) -> DataFrame:
    """Push rows as topic records.

    ``key`` is ``{"client_id": ...}``; ``value`` holds the other nine columns in
    order, null fields left out.
    """
    key = jsonio.json_object(F.col("client_id"))
    value = jsonio.json_object(*[F.col(c) for c in PUSH_VALUE_COLUMNS])
    return pushes.select("client_id", "adv_campaign_id", key.alias("key"), value.alias("value"))


_PUSH_KEY_TYPE = "struct<client_id: variant>"
_PUSH_VALUE_TYPE = (
    "struct<client_distance: int, adv_campaign_id: variant, adv_campaign_name: string, "
    "adv_campaign_provider_id: string, adv_campaign_provider_name: string, "
    "adv_campaign_description: string, adv_campaign_start_time: double, "
    "adv_campaign_end_time: double, trigger_timestamp: double>"
)


def parse_push_records(records: DataFrame) -> DataFrame:
    """Push-topic records with their typed push columns and ``readable``.

    A record is readable when its key is a JSON object with a string
    ``client_id`` and its value a JSON object with a string
    ``adv_campaign_id``. Client ids that earlier runs sent still wrapped in
    JSON quotes are unwrapped.
    """
    key = jsonio.parse_whole(F.col("key").cast("string"), _PUSH_KEY_TYPE)
    value = jsonio.parse_whole(F.col("value").cast("string"), _PUSH_VALUE_TYPE)
    staged = records.withColumns({"_k": key, "_v": value})
    cid_ok = F.schema_of_variant(F.col("_k.client_id")) == "STRING"
    aid_ok = F.schema_of_variant(F.col("_v.adv_campaign_id")) == "STRING"
    raw_cid = F.try_variant_get(F.col("_k.client_id"), "$", "string")
    return staged.select(
        *records.columns,
        F.coalesce(cid_ok & aid_ok, F.lit(False)).alias("readable"),
        jsonio.unquote_if_json_string(raw_cid).alias("client_id"),
        F.col("_v.client_distance").alias("client_distance"),
        F.try_variant_get(F.col("_v.adv_campaign_id"), "$", "string").alias("adv_campaign_id"),
        *[F.col("_v." + c).alias(c) for c in PUSH_VALUE_COLUMNS[2:]],
    )


def decode_push_records(records: DataFrame) -> DataFrame:
    """Typed push rows of push-topic records; unreadable records are dropped."""
    return parse_push_records(records).where("readable").select(
        "partition", "offset", F.col("timestamp").alias("broker_timestamp"), *PUSH_COLUMNS
    )
