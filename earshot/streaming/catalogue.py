"""Live copies of the devices and skills tables, updated from streams of usage events.

Each micro-batch is aggregated to one delta row per key, and only those deltas are appended. Readers merge
pending deltas into the base table (merge-on-read). Both merges are associative, so the deltas are compacted
into the base table once they reach a tenth of its row count. The amortized write cost of a batch is
therefore proportional to its own size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit, struct, zeroifnull

from earshot.operators.frames import count_rows
from earshot.operators.updates import UPDATE_ORDER, is_column_assigned, validate_updates
from earshot.schema import DEVICE_UPDATES, DEVICES, INTERACTIONS, SKILLS, USERS
from earshot.session import materialize
from earshot.sources.store import Transaction, Store
from earshot.sources.tables import read_table, stream_table
from earshot.streaming.runner import (
    TriggerConfig,
    partition_by_week,
    deduplicate_with_ledger,
    run_stream,
)

LIVE_DEVICES = "live_devices"
LIVE_SKILLS = "live_skills"
COMPACTION_RATIO = 10

_TRACKED_COLUMNS = (*UPDATE_ORDER, "last_used")


def stream_device_last_used(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each device's last-used time. A late-arriving update never overwrites a newer one."""
    store = Store(spark, store_dir)
    tables = {
        table.name: read_table(spark, source, table) for table in (DEVICES, USERS)
    }
    initial_df = tables[DEVICES.name].selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS issued_at",
        "CAST(NULL AS bigint) AS update_id",
        "0L AS n_updates",
    )
    _initialize_table(store, LIVE_DEVICES, initial_df)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        valid_df = validate_updates(DEVICES, batch_df, tables).where(isnull("reason"))
        usage_df = valid_df.select("device_id", *_TRACKED_COLUMNS)
        deduplicated_df = deduplicate_with_ledger(
            txn,
            f"{LIVE_DEVICES}_updates",
            usage_df,
            "update_id",
            partition_by_week("issued_at"),
        )
        deltas_df = deduplicated_df.groupBy("device_id").agg(
            F.max(struct(*_TRACKED_COLUMNS)).alias("newest"), count("*").alias("n")
        )
        _append_or_compact(txn, LIVE_DEVICES, deltas_df)

    updates_df = stream_table(spark, source, DEVICE_UPDATES, pace.files_per_batch)
    run_stream(
        store,
        LIVE_DEVICES,
        updates_df.where(is_column_assigned("last_used")),
        process_batch,
        pace,
    )
    return read_live_table(store, LIVE_DEVICES).selectExpr(
        "device_id", "last_used", "update_id AS last_update_id", "n_updates"
    )


def stream_skill_launch_counts(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each skill's launch count, counting every interaction exactly once."""
    store = Store(spark, store_dir)
    initial_df = read_table(spark, source, SKILLS).withColumns(
        {
            "launch_count": zeroifnull("launch_count").cast("bigint"),
            "new_launches": lit(0).cast("bigint"),
            "last_launch_date": lit(None).cast("date"),
        }
    )
    _initialize_table(store, LIVE_SKILLS, initial_df)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        deduplicated_df = deduplicate_with_ledger(
            txn,
            f"{LIVE_SKILLS}_launches",
            batch_df,
            "interaction_id",
            partition_by_week("interaction_date"),
        )
        deltas_df = deduplicated_df.groupBy("skill_id").agg(
            F.max("interaction_date").alias("newest"), count("*").alias("n")
        )
        _append_or_compact(txn, LIVE_SKILLS, deltas_df)

    interactions_df = stream_table(spark, source, INTERACTIONS, pace.files_per_batch)
    launches_df = interactions_df.select(
        "interaction_id", "skill_id", "interaction_date"
    )
    run_stream(
        store, LIVE_SKILLS, launches_df.dropna(subset="skill_id"), process_batch, pace
    )
    skills_df = read_live_table(store, LIVE_SKILLS)
    return skills_df.select(
        "skill_id", "new_launches", "launch_count", "last_launch_date"
    )


def read_live_table(store: Store, table: str) -> DataFrame:
    """Read `live_devices` or `live_skills` with all committed deltas merged in."""
    return (
        _MERGE_FUNCTIONS[table](store[table], store[pending_table_name(table)])
        if pending_table_name(table) in store
        else store[table]
    )


def pending_table_name(table: str) -> str:
    """Return the name of the table that holds a live table's uncompacted deltas."""
    return f"{table}_news"


def _initialize_table(store: Store, table: str, initial_df: DataFrame) -> None:
    if table not in store:
        with store.change() as txn:
            txn.replace(table, initial_df)


def _append_or_compact(txn: Transaction, table: str, news: DataFrame) -> None:
    store, news = txn.store, materialize(news)
    pending_df = (
        news.unionByName(store[pending_table_name(table)])
        if pending_table_name(table) in store
        else news
    )
    row_counts = count_rows({"table": store[table], "pending": pending_df})
    if row_counts["pending"] * COMPACTION_RATIO < row_counts["table"]:
        txn.append(pending_table_name(table), news)
    else:
        txn.replace(table, _MERGE_FUNCTIONS[table](store[table], pending_df))
        txn.replace(pending_table_name(table), news.limit(0))


def _join_pending_events(
    base_df: DataFrame, news: DataFrame, join_key: str
) -> DataFrame:
    """Add each key's `newest` value and event count `n` from the deltas in `news`; `n` defaults to 0."""
    totals_df = news.groupBy(join_key).agg(
        F.max("newest").alias("newest"), F.sum("n").alias("n")
    )
    return base_df.join(totals_df, join_key, "left").withColumn("n", zeroifnull("n"))


def _merge_device_usage(devices: DataFrame, news: DataFrame) -> DataFrame:
    latest_update = greatest(struct(*_TRACKED_COLUMNS), "newest")
    merged_columns = {name: latest_update[name] for name in _TRACKED_COLUMNS} | {
        "n_updates": col("n_updates") + col("n")
    }
    return (
        _join_pending_events(devices, news, DEVICES.key)
        .withColumns(merged_columns)
        .select(devices.columns)
    )


def _merge_skill_launches(skills: DataFrame, news: DataFrame) -> DataFrame:
    merged_columns = {
        name: col(name) + col("n") for name in ("launch_count", "new_launches")
    }
    merged_columns["last_launch_date"] = greatest("last_launch_date", "newest")
    return (
        _join_pending_events(skills, news, SKILLS.key)
        .withColumns(merged_columns)
        .select(skills.columns)
    )


_MERGE_FUNCTIONS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    LIVE_DEVICES: _merge_device_usage,
    LIVE_SKILLS: _merge_skill_launches,
}
