"""Fixed schemas of the tables, topics and outputs.

Readers always pass these explicitly, so a stray file can never change the
types a job sees.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Records of a topic as Spark's Kafka source presents them.
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Push records of runs that name the ping behind each push.
TRACED_PUSH = StructType(
    TOPIC_RECORD.fields
    + [
        StructField("ping_topic", StringType()),
        StructField("ping_partition", IntegerType()),
        StructField("ping_offset", LongType()),
    ]
)

# The nine campaign attributes, in the order of the snapshot files.
CAMPAIGN_FIELDS = [
    StructField("id", StringType()),
    StructField("name", StringType()),
    StructField("description", StringType()),
    StructField("provider_id", StringType()),
    StructField("provider_name", StringType()),
    StructField("start_time", DoubleType()),
    StructField("end_time", DoubleType()),
    StructField("point_lat", DoubleType()),
    StructField("point_lon", DoubleType()),
]
CAMPAIGN = StructType(CAMPAIGN_FIELDS)
CAMPAIGN_COLUMNS = [f.name for f in CAMPAIGN_FIELDS]

# Log of every snapshot write: the campaign rows plus the day and write time.
CAMPAIGN_SNAPSHOT_LOG = StructType(
    CAMPAIGN_FIELDS
    + [
        StructField("snapshot_date", StringType()),
        StructField("written_at", TimestampType()),
    ]
)

# The dated snapshot store: campaign rows under date=yyyyMMdd folders.
CAMPAIGN_SNAPSHOT_STORE = StructType(CAMPAIGN_FIELDS + [StructField("date", StringType())])

ROUTES = StructType(
    [
        StructField("route_id", LongType()),
        StructField("client_id", StringType()),
        StructField("polyline", StringType()),
        StructField("started_at", TimestampType()),
        StructField("step_seconds", DoubleType()),
    ]
)

ROUTE_ARCHIVE = StructType(
    [
        StructField("polyline", StringType()),
        StructField("source", StringType()),
    ]
)

# A push row, in the order it is published.
PUSH_FIELDS = [
    StructField("client_id", StringType()),
    StructField("client_distance", IntegerType()),
    StructField("adv_campaign_id", StringType()),
    StructField("adv_campaign_name", StringType()),
    StructField("adv_campaign_provider_id", StringType()),
    StructField("adv_campaign_provider_name", StringType()),
    StructField("adv_campaign_description", StringType()),
    StructField("adv_campaign_start_time", DoubleType()),
    StructField("adv_campaign_end_time", DoubleType()),
    StructField("trigger_timestamp", DoubleType()),
]
PUSH = StructType(PUSH_FIELDS)
PUSH_COLUMNS = [f.name for f in PUSH_FIELDS]
# The value object of a push record: every push column but the client id.
PUSH_VALUE_COLUMNS = PUSH_COLUMNS[1:]

# Decoded ping, as landed by ingestion.
DECODED_PING_COLUMNS = [
    "partition",
    "offset",
    "client_id",
    "client_device_epoch",
    "client_device_timestamp",
    "client_point_lat",
    "client_point_lon",
    "broker_timestamp",
]

DEDUP_PING_COLUMNS = [
    "client_id",
    "client_device_timestamp",
    "client_device_epoch",
    "client_point_lat",
    "client_point_lon",
]
