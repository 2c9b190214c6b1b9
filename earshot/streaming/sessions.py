"""Incremental sessionization of the command stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from earshot.functions.times import floor_time, minutes_interval
from earshot.operators.joins import matching
from earshot.sources.store import Transaction, Store, partition_by_day
from earshot.streaming.health import stream_outcomes
from earshot.streaming.runner import (
    TriggerConfig,
    partition_by_week,
    deduplicate_with_ledger,
    replace_changed_rows,
    run_stream,
    read_table_or_empty,
)

SESSIONS = "command_sessions"
SESSION_GAP_MINUTES = 30

_SESSION_SCHEMA = (
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,"
    " n_commands bigint, n_failed bigint"
)


def stream_command_sessions(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Group each user's commands into sessions that end after more than 30 minutes of inactivity.

    A late command may extend a stored session or merge two. Sessions are recomputed only for users in the
    batch, and partitions whose sessions ended more than the gap before every new command are skipped.
    """
    store = Store(spark, store_dir)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_commands = deduplicate_with_ledger(
            txn,
            f"{SESSIONS}_commands",
            batch,
            "command_id",
            partition_by_week("command_ts"),
        )
        spans = _build_partial_sessions(new_commands)
        stale_sessions = None
        if SESSIONS in store:
            lookback_bounds = new_commands.select(
                (col("command_ts") - minutes_interval(SESSION_GAP_MINUTES)).alias(
                    "session_end"
                )
            )
            if partitions := store.partitions_of(SESSIONS, lookback_bounds):
                partitions = [
                    day for day in store.partitions(SESSIONS) if day >= min(partitions)
                ]
            stale_sessions = matching(
                store.read(SESSIONS, partitions), new_commands, "user_id"
            )
            spans = spans.unionByName(stale_sessions)
        replace_changed_rows(
            txn,
            SESSIONS,
            stale_sessions,
            _merge_session_spans(spans),
            partition_by_day("session_end"),
        )

    run_stream(
        store, SESSIONS, stream_outcomes(spark, source, pace), process_batch, pace
    )
    return read_table_or_empty(store, SESSIONS, _SESSION_SCHEMA)


def _build_partial_sessions(commands: DataFrame) -> DataFrame:
    """Pre-aggregate each user's commands into gap-length time buckets, which never span two sessions."""
    return (
        commands.groupBy(
            "user_id", floor_time("command_ts", SESSION_GAP_MINUTES).alias("period")
        )
        .agg(
            F.min("command_ts").alias("session_start"),
            F.max("command_ts").alias("session_end"),
            count("*").alias("n_commands"),
            count_if("failed").alias("n_failed"),
        )
        .drop("period")
    )


def _merge_session_spans(spans: DataFrame) -> DataFrame:
    """Merge each user's spans that overlap or are separated by no more than the session gap.

    Even for very active users, the window has at most one partial and one stored session per time bucket.
    """
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") - max_previous_end > minutes_interval(
        SESSION_GAP_MINUTES
    )
    return (
        spans.withColumn("opens", is_new_session)
        .withColumn("session", count_if("opens").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_commands").alias("n_commands"),
            F.sum("n_failed").alias("n_failed"),
        )
        .drop("session")
    )
