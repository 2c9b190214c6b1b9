"""Join helpers for skewed keys.

Adaptive query execution (AQE) splits a skewed join key across tasks only under three conditions: the
join shuffles both sides itself, no downstream operator relies on its partitioning, and the skewed side
is not the right side of an outer, semi or anti join. A plain join often meets these conditions; these
helpers always do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from earshot.operators.frames import spread

JoinKeys = str | Sequence[str]


def lookup(
    rows: DataFrame, summary: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join potentially skewed `rows` to a DataFrame with few rows per key.

    The join keys are wrapped in an identity expression, which hides the input and output
    partitioning from the planner.
    """
    keys = _as_key_list(on)
    opaque_keys = {key: greatest(key, key) for key in keys}
    return (
        rows.withColumns(opaque_keys)
        .join(summary.withColumns(opaque_keys), keys, how)
        .withColumns(opaque_keys)
    )


def matching(rows: DataFrame, reference_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Semi join: return rows whose key exists in `reference_df`. Both sides may have duplicate keys."""
    return lookup(
        rows, reference_df.select(_as_key_list(on)).distinct(), on, "left_semi"
    ).select(rows.columns)


def unmatched(rows: DataFrame, reference_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Anti join: return rows whose key is null or missing from `reference_df`."""
    return lookup(
        rows, reference_df.select(_as_key_list(on)).distinct(), on, "left_anti"
    ).select(rows.columns)


def flag_known(
    rows: DataFrame, reference_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the row's key exists in `reference_df`.

    `reference_df` may have duplicate keys. Null keys never match.
    """
    known_keys = reference_df.select(key).distinct().withColumn(flag_col, lit(True))
    return lookup(rows, known_keys, key).select(
        *rows.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 256
) -> DataFrame:
    """Run a salted many-to-many inner join that spreads a hot key's output across tasks.

    AQE detects skew by input size, so it misses keys with few input rows but a large fan-out. Here each
    key's right rows are hashed into tiles of about `tile_rows`, and its left rows are replicated per tile.
    """
    tile_counts = right.groupBy(key).agg(ceil(count("*") / tile_rows).alias("_tiles"))
    salted_right = lookup(right, tile_counts, key, "inner").withColumn(
        "_tile", pmod(xxhash64(*right.columns), col("_tiles"))
    )
    replicated_left = lookup(left, tile_counts, key, "inner").withColumn(
        "_tile", explode(sequence(lit(0), col("_tiles") - 1))
    )
    sides = [
        spread(side.drop("_tiles"), key, "_tile")
        for side in (replicated_left, salted_right)
    ]
    return sides[0].join(sides[1], [key, "_tile"]).drop("_tile")


def _as_key_list(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
