"""Geo-targeted campaign matching on Spark.

Decode device location pings from a topic, deduplicate them, match them by
great-circle distance to the advertising campaigns active nearby and emit one
push message per client and campaign. The same DataFrame operators serve batch
backfills and Structured Streaming queries.

Layout:

- ``functions``  Column -> Column building blocks (distance, JSON, time).
- ``sources``    readers and writers for the tables and topics, with schemas.
- ``operators``  DataFrame -> DataFrame steps (decode, dedup, radius join, ...).
- ``plans``      complete batch jobs over a table folder, one per report.
- ``streaming``  continuous queries built from the same operators.
"""

DEFAULT_RADIUS_M = 2000
# Spark drops rows at the watermark; device times are whole seconds, so this keeps those exactly a minute behind.
DEFAULT_WATERMARK = "1 minute 1 millisecond"
DEFAULT_TRIGGER = "30 seconds"
