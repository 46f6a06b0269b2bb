"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    last_day,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a timestamp literal. ``None`` means now, and naive datetimes are treated as UTC."""
    timestamp = timestamp or datetime.now(timezone.utc)
    return lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY)) / 3_600)


def start_of_next_month(timestamp: Column | str) -> Column:
    """Return the start of the UTC month following a timestamp."""
    first_day = unix_date(last_day(utc_date(timestamp))).cast("bigint") + 1
    return timestamp_seconds(first_day * _SECONDS_PER_DAY)
