"""Date and time helpers for timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc` and `unix_timestamp` use the session time zone, which shifts wall-clock
times that fall into a daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, trunc, window


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. Call it once per statement."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def minutes_interval(minutes: int) -> Column:
    """Return an interval literal of the given number of minutes."""
    return expr(f"INTERVAL {minutes} MINUTES")


def day_of(column: str) -> Column:
    """Return the date of a timestamp."""
    return col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(day_of(column), "month")


def floor_time(column: str, width_minutes: int) -> Column:
    """Return the start of a timestamp's tumbling window. Using it drops rows with a null timestamp."""
    return window(column, f"{width_minutes} minutes").start
