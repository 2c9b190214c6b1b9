"""Column expressions for command success, failure and missing measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

OK = "ok"
STATUS_NOT_UNDERSTOOD = "not_understood"


def is_successful() -> Column:
    """Return whether a command succeeded, or null if its status is null."""
    return col("success_status") == OK


def failed() -> Column:
    """Return whether a command failed, or null if its status is null."""
    return col("success_status") != OK


def null_if_negative(column: str) -> Column:
    """Replace negative values, the sentinel for an unmeasured response time or duration, with null."""
    return when(col(column) >= 0, col(column))
