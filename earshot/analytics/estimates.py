"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
)

from earshot.analytics.devices import get_commands_by_device_model
from earshot.analytics.service import PERCENTILES
from earshot.functions.times import day_of
from earshot.schema import VOICE_COMMANDS
from earshot.sources.store import Store
from earshot.sources.tables import Source, read_table

DAILY_SPEAKER_SKETCHES = "daily_speaker_sketches"

# 2^14 HyperLogLog registers give a standard error below 1 percent, in at most 16 KB per day.
_HLL_LG_CONFIG_K = 14
_PERCENTILE_ACCURACY = 2000
_MAX_TRACKED_TEXTS = 20_000
_MERGE_TASKS = 256


def approx_active_users(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active users from stored daily HyperLogLog sketches.

    New commands are merged into the stored sketches. The merge is idempotent, so input batches
    may overlap.
    """
    commands = read_table(spark, source, VOICE_COMMANDS).dropna(
        subset=["user_id", "command_ts"]
    )
    sketches = commands.groupBy(day_of("command_ts").alias("day")).agg(
        hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("speakers")
    )
    store = Store(spark, store_dir)
    if DAILY_SPEAKER_SKETCHES in store:
        all_sketches = sketches.union(store[DAILY_SPEAKER_SKETCHES])
        sketches = all_sketches.groupBy("day").agg(
            hll_union_agg("speakers").alias("speakers")
        )
    with store.change() as transaction:
        transaction.replace(DAILY_SPEAKER_SKETCHES, sketches)
    periods_expr = (
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'))"
    )
    return (
        store[DAILY_SPEAKER_SKETCHES]
        .selectExpr(f"{periods_expr} AS (grain, period_start)", "speakers")
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("speakers")).alias("approx_users"))
    )


def approx_response_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate response-time percentiles per device model, with a rank error of at most 0.05 percent."""
    quantiles = [percent / 100 for percent in PERCENTILES]
    return (
        get_commands_by_device_model(spark, source, "response_time")
        .where("response_time >= 0")
        .groupBy("device_model")
        .agg(
            count("*").alias("n_commands"),
            percentile_approx("response_time", quantiles, _PERCENTILE_ACCURACY).alias(
                "times"
            ),
        )
        .select(
            "device_model",
            "n_commands",
            *(
                col("times")[i].alias(f"p{percent}")
                for i, percent in enumerate(PERCENTILES)
            ),
        )
    )


def approx_frequent_commands(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find command texts that make up at least `min_share` of raw rows, without shuffling the long tail.

    The frequent-items sketch has a count error below 0.02 percent of all rows. The reporting
    threshold is 0.05 percentage points below `min_share` to avoid false negatives. Per-partition
    sketches are merged in two stages so that no single task receives all of them.
    """
    report_threshold = min_share - 0.0005
    if report_threshold < 0.0005:
        raise ValueError("a share below 0.001 cannot be told from the sketch's error")
    commands = read_table(spark, source, VOICE_COMMANDS).where(
        isnotnull("command_text")
    )
    sketch = (
        commands.withColumn("lane", spark_partition_id() % _MERGE_TASKS)
        .groupBy("lane")
        .agg(
            expr(
                f"approx_top_k_accumulate(command_text, {_MAX_TRACKED_TEXTS}) AS sketch"
            ),
            count("*").alias("n"),
        )
        .groupBy(lit("all lanes"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_TEXTS}) AS sketch"),
            F.sum("n").alias("total"),
        )
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / report_threshold)}))"
    )
    return (
        sketch.selectExpr(top_k_expr, "total")
        .toDF("command_text", "approx_count", "total_rows")
        .where(col("approx_count") >= col("total_rows") * report_threshold)
    )
