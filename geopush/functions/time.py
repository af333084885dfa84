"""Time conversions that do not depend on the session time zone.

Epoch seconds are held as doubles. Days are UTC calendar days, computed from
epoch arithmetic rather than from time-zone dependent casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# Exclusive upper bound for device times: 10000-01-01T00:00:00Z.
MAX_EPOCH_S = 253_402_300_800


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_second(epoch) -> Column:
    """Timestamp of the whole second that holds an epoch-seconds double."""
    return F.timestamp_seconds(F.floor(_col(epoch)))


def ts_epoch(ts) -> Column:
    """Epoch seconds of a timestamp as a double, microseconds kept."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))


def day_key(day) -> Column:
    """The ``yyyyMMdd`` folder key of a date."""
    return F.date_format(_col(day), "yyyyMMdd")


def day_from_key(key) -> Column:
    """Date of a ``yyyyMMdd`` key."""
    return F.to_date(_col(key), "yyyyMMdd")


def day_start_epoch(day) -> Column:
    """Epoch seconds of midnight UTC starting a date."""
    return F.unix_date(_col(day)).cast("long") * SECONDS_PER_DAY
