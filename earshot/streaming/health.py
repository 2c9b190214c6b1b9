"""Streaming service health metrics: hourly aggregates by location and per-user failure alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, try_divide

from earshot.functions.outcomes import failed, null_if_negative
from earshot.functions.times import floor_time, minutes_interval
from earshot.operators.joins import matching
from earshot.schema import USERS, VOICE_COMMANDS
from earshot.sources.store import Transaction, Store, partition_by_day
from earshot.sources.tables import read_table, stream_table
from earshot.streaming.runner import (
    TriggerConfig,
    partition_by_week,
    deduplicate_with_ledger,
    merge_partitions,
    replace_changed_rows,
    run_stream,
    read_table_or_empty,
)

HOURLY_HEALTH = "hourly_health"
FAILURE_ALERTS = "failure_alerts"

ALERT_WINDOW_MINUTES = 10
ALERT_SLIDE_MINUTES = 5
ALERT_FAILURE_THRESHOLD = 3

_HOURLY_HEALTH_SCHEMA = (
    "hour_start timestamp_ntz, location string, n_commands bigint, n_failed bigint,"
    " n_timed bigint, total_response bigint, max_response int"
)
_ALERT_SCHEMA = (
    "user_id bigint, window_start timestamp_ntz, n_commands bigint, n_failed bigint"
)


def stream_hourly_health_by_location(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally aggregate command volume, failures and response time by hour and location.

    The table stores sums rather than averages, so late commands can be added to their hour's totals.
    """
    store = Store(spark, store_dir)
    user_locations = read_table(spark, source, USERS).select("user_id", "location")

    def merge_aggregates(df: DataFrame) -> DataFrame:
        sum_columns = ("n_commands", "n_failed", "n_timed", "total_response")
        return df.groupBy("hour_start", "location").agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("max_response").alias("max_response"),
        )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_commands = deduplicate_with_ledger(
            txn,
            f"{HOURLY_HEALTH}_commands",
            batch,
            "command_id",
            partition_by_week("command_ts"),
        )
        hourly_metrics = (
            new_commands.join(user_locations, "user_id", "left")
            .groupBy(floor_time("command_ts", 60).alias("hour_start"), "location")
            .agg(
                count("*").alias("n_commands"),
                count_if(failed()).alias("n_failed"),
                count(null_if_negative("response_time")).alias("n_timed"),
                F.sum(null_if_negative("response_time")).alias("total_response"),
                F.max(null_if_negative("response_time")).alias("max_response"),
            )
        )
        merge_partitions(
            txn,
            HOURLY_HEALTH,
            hourly_metrics,
            partition_by_week("hour_start"),
            merge_aggregates,
        )

    commands = stream_table(spark, source, VOICE_COMMANDS, pace.files_per_batch)
    timestamped_commands = commands.drop("command_text", "voice_profile").dropna(
        subset="command_ts"
    )
    run_stream(store, HOURLY_HEALTH, timestamped_commands, process_batch, pace)
    return read_table_or_empty(store, HOURLY_HEALTH, _HOURLY_HEALTH_SCHEMA).select(
        "hour_start",
        "location",
        "n_commands",
        "n_failed",
        try_divide("total_response", "n_timed").alias("avg_response"),
        "max_response",
    )


def stream_failure_alerts(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Emit an alert whenever a user has at least three failures within a ten-minute sliding window.

    Only the alerts and the commands are stored. Each micro-batch recomputes only the per-user windows
    that contain one of its commands.
    """
    store = Store(spark, store_dir)
    ledger_table = f"{FAILURE_ALERTS}_commands"
    window_keys = ["user_id", "window_start"]

    def assign_windows(commands: DataFrame) -> DataFrame:
        window = F.window(
            "command_ts",
            f"{ALERT_WINDOW_MINUTES} minutes",
            f"{ALERT_SLIDE_MINUTES} minutes",
        )
        return commands.select("user_id", window.start.alias("window_start"), "failed")

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_commands = deduplicate_with_ledger(
            txn, ledger_table, batch, "command_id", partition_by_week("command_ts")
        )
        windowed = assign_windows(new_commands)
        stale_alerts = None
        if FAILURE_ALERTS in store:
            alert_partitions = store.partitions_of(FAILURE_ALERTS, windowed)
            stale_alerts = matching(
                store.read(FAILURE_ALERTS, alert_partitions), windowed, window_keys
            )
            time_bounds = [
                col("command_ts") + minutes_interval(sign * ALERT_WINDOW_MINUTES)
                for sign in (-1, 1)
            ]
            ledger_partitions = store.partitions_of(
                ledger_table,
                new_commands.select(explode(array(*time_bounds)).alias("command_ts")),
            )
            windowed = windowed.union(
                matching(
                    assign_windows(store.read(ledger_table, ledger_partitions)),
                    windowed,
                    window_keys,
                )
            )
        alerts = (
            windowed.groupBy(window_keys)
            .agg(count("*").alias("n_commands"), count_if("failed").alias("n_failed"))
            .where(col("n_failed") >= ALERT_FAILURE_THRESHOLD)
        )
        replace_changed_rows(
            txn, FAILURE_ALERTS, stale_alerts, alerts, partition_by_day("window_start")
        )

    run_stream(
        store, FAILURE_ALERTS, stream_outcomes(spark, source, pace), process_batch, pace
    )
    return read_table_or_empty(store, FAILURE_ALERTS, _ALERT_SCHEMA)


def stream_outcomes(spark: SparkSession, source: str, pace: TriggerConfig) -> DataFrame:
    """Stream the commands with a non-null user ID and timestamp, adding a `failed` flag."""
    commands = stream_table(spark, source, VOICE_COMMANDS, pace.files_per_batch)
    valid_commands = commands.dropna(subset=["user_id", "command_ts"])
    return valid_commands.select(
        "command_id", "user_id", "command_ts", failed().alias("failed")
    )
