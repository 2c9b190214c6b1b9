"""Utilities for creating, combining, partitioning and aggregating DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_TASK = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def from_rows(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame from local rows, with size statistics available to the optimizer."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each DataFrame in a single job."""
    labelled = union_all(
        rows.select(lit(name).alias("name")) for name, rows in dfs.items()
    )
    return dict.fromkeys(dfs, 0) | dict(labelled.groupBy("name").count().collect())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's auto-broadcast threshold."""
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, with an explicit count so AQE does not coalesce the small partitions."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def estimate_num_tasks(rows: DataFrame | int) -> int:
    """Estimate the tasks needed at `ROWS_PER_TASK` rows each. Counts a DataFrame unless it is broadcastable."""
    if isinstance(rows, DataFrame):
        rows = 0 if is_broadcastable(rows) else rows.count()
    return max(1, math.ceil(rows / ROWS_PER_TASK))


def repartition_at_least(rows: DataFrame, min_partitions: int, *keys: str) -> DataFrame:
    """Repartition into at least `min_partitions` partitions before a step that holds rows in memory.

    AQE coalesces partitions by compressed size, which would otherwise put millions of narrow rows
    into one hash table.
    """
    return rows.repartition(
        max(min_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def salted_sum_by_key(
    rows: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Sum all non-key columns by high-cardinality `keys`, distributing them over at least `num_tasks` tasks.

    Keys are salted with the input partition id and pre-aggregated, so a hot key does not overload a task.
    """
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    if num_tasks > 1:
        salted = repartition_at_least(
            rows.withColumn("_lot", spark_partition_id()), num_tasks, *keys, "_lot"
        )
        rows = repartition_at_least(
            salted.groupBy(*keys, "_lot").agg(*sums).drop("_lot"), num_tasks, *keys
        )
    return rows.groupBy(*keys).agg(*sums)


def top_n_per_group(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the top `count` rows of each group, with a 1-based `rank`.

    Spark applies a window group limit before the shuffle, so each map task sends at most `count` rows
    per group. This applies for `count` up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return rows.withColumn("rank", rank).where(col("rank") <= count)
