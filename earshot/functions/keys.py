"""String-encoded row keys, so that keys from different tables fit in a single report column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def row_key(*columns: str) -> Column:
    """Concatenate the column values with ':', rendering nulls as 'null'."""
    value_exprs = ", ".join(
        f"coalesce(CAST({column} AS string), 'null')" for column in columns
    )
    return expr(f"concat_ws(':', {value_exprs})")
