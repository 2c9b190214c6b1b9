"""Jobs that remove rows from a store: delete requests, retention purges and truncation.

Each job commits all of its table changes as a single version. Rerunning it deletes no further rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from earshot.functions.keys import row_key
from earshot.functions.times import timestamp_literal
from earshot.operators.cascade import affected_tables, removals_by_step
from earshot.operators.frames import count_rows, from_rows, union_all
from earshot.plans.statements import delete_keys, delete_where
from earshot.schema import (
    BUSINESS_TABLES,
    ENTITY_TABLES,
    INTERACTIONS,
    SKILLS,
    STORED_TABLES,
    TABLES,
    VOICE_COMMANDS,
)
from earshot.sources.requests import DELETE, HOLD, read_requests
from earshot.sources.store import open_store
from earshot.sources.tables import Source

RETENTION_CUTOFF = datetime(2026, 9, 1)
REMOVED_ROWS = "removed_rows"

# The order in which the business tables are truncated before a reload.
TRUNCATE_ORDER = (
    "devices",
    "device_commands",
    "interactions",
    "skills",
    "skill_usage",
    "users",
    "user_skills",
    "voice_commands",
)


def delete_cascade(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Apply all delete requests, cascading to dependent rows, and return the deleted keys.

    The store's `removed_rows` table keeps the keys from every run, tagged with the version it committed.
    """
    store = open_store(spark, source, store_dir, STORED_TABLES)
    keys_by_table = {
        table: read_requests(spark, source, DELETE, table) for table in ENTITY_TABLES
    }
    with store.change() as change:
        cascade = delete_keys(change, keys_by_table)
        deleted_keys = union_all(
            cascade.removed(table).select(
                lit(table.name).alias("table_name"),
                row_key(*table.primary_key).alias("row_key"),
            )
            for table in cascade.tables
        )
        counts = deleted_keys.groupBy(deleted_keys.columns).agg(F.count("*").alias("n"))
        change.append(
            REMOVED_ROWS, counts.withColumn("version", lit(store.version + 1))
        )
    return store[REMOVED_ROWS].where(col("version") == store.version).drop("version")


def delete_set_null(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Delete the requested skills and return the interactions, with references to those skills set to null."""
    store = open_store(spark, source, store_dir, affected_tables([SKILLS]))
    with store.change() as change:
        delete_keys(change, {SKILLS: read_requests(spark, source, DELETE, SKILLS)})
    return store[INTERACTIONS.name]


def purge_expired_commands(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    retained_from: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Delete voice commands older than `retained_from`, unless on hold, and return row counts per table."""
    tables = affected_tables([VOICE_COMMANDS])
    store = open_store(spark, source, store_dir, tables)
    dfs_before = {f"{table.name} before": store[table.name] for table in tables}
    held_keys = read_requests(spark, source, HOLD, VOICE_COMMANDS)
    partitions = [
        day
        for day in store.partitions(VOICE_COMMANDS.name)
        if day <= retained_from.date().isoformat()
    ]
    with store.change() as change:
        delete_where(
            change,
            VOICE_COMMANDS,
            col("command_ts") < timestamp_literal(retained_from),
            held_keys,
            partitions,
        )
    counts = count_rows(
        dfs_before | {table.name: store[table.name] for table in tables}
    )
    table_counts = [
        (table.name, counts[f"{table.name} before"], counts[table.name])
        for table in tables
    ]
    return from_rows(
        spark,
        [(name, before, before - after, after) for name, before, after in table_counts],
        "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint",
    )


def delete_all_rows(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Truncate all ten stored tables, preserving the id counters, and return a per-step report.

    The report shows how many rows each step of `TRUNCATE_ORDER` removes from each table, including cascades.
    """
    store = open_store(spark, source, store_dir, STORED_TABLES)
    removal_counts = removals_by_step(
        store, [TABLES[name] for name in TRUNCATE_ORDER]
    ).collect()
    with store.change() as change:
        for table in STORED_TABLES:
            change.replace(table.name, from_rows(spark, [], table.ddl))
    report_rows = []
    for table in BUSINESS_TABLES:
        removed_by_step = {
            step: count for name, step, count in removal_counts if name == table.name
        }
        remaining = sum(removed_by_step.values())
        for step, truncated_table in enumerate(TRUNCATE_ORDER, start=1):
            remaining -= removed_by_step.get(step, 0)
            report_rows.append(
                (
                    step,
                    truncated_table,
                    table.name,
                    removed_by_step.get(step, 0),
                    remaining,
                )
            )
    ddl = "step_no int, wiped_table string, table_name string, rows_removed bigint, rows_left bigint"
    return from_rows(spark, sorted(report_rows), ddl)
