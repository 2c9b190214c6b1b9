"""Revert bad updates to a point in time using only the audit logs.

The logs record the name or last-used time before each update, so the first entry after a given timestamp
contains the value as of that timestamp. No update feed or previous table version is read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, min_by, struct, when

from earshot.functions.times import timestamp_literal, utc_now
from earshot.operators.frames import from_rows, union_all
from earshot.operators.updates import AUDIT_RULES
from earshot.plans.statements import audit_update
from earshot.schema import AUDIT_TABLES, Table
from earshot.session import run_in_parallel, materialize
from earshot.sources.store import Transaction, Store, open_store
from earshot.sources.tables import Source

REVERT_TIMESTAMP = datetime(2026, 11, 1)

_REPORT_SCHEMA = (
    "table_name string, record_id bigint, n_undone bigint, audit_id bigint, old_name string,"
    " new_name string, old_last_used timestamp_ntz, new_last_used timestamp_ntz"
)


def revert_audited_changes(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    moment: datetime = REVERT_TIMESTAMP,
    at: datetime | None = None,
) -> DataFrame:
    """Restore names and last-used times to their values as of `moment`, according to the audit logs.

    Returns each reverted row with the number of audited updates undone, and its new audit entry.
    """
    return revert_to(
        open_store(spark, source, store_dir, [*AUDIT_RULES, *AUDIT_TABLES]), moment, at
    )


def revert_to(store: Store, moment: datetime, at: datetime | None = None) -> DataFrame:
    """Revert updates audited strictly after `moment` and return the `revert_audited_changes` report.

    Values are restored exactly, even if null or invalid. Rows that already have the target value are skipped,
    so the operation is idempotent. Each revert is itself audited with the timestamp `at` (default: now). The
    logs do not record key changes, so entries are matched to the row that currently has their key.
    """
    at = at or utc_now()
    tables = [
        table
        for table, rule in AUDIT_RULES.items()
        if table.name in store and rule.log.name in store
    ]
    revert_dfs = run_in_parallel(
        store.spark,
        lambda table: materialize(_find_rows_to_revert(store, table, moment)),
        tables,
    )
    pending_reverts = [
        (table, df)
        for table, df in zip(tables, revert_dfs, strict=True)
        if not df.isEmpty()
    ]
    report_dfs = [from_rows(store.spark, [], _REPORT_SCHEMA)]
    if pending_reverts:
        with store.change() as txn:
            report_dfs += run_in_parallel(
                store.spark,
                lambda revert: _restore_rows(txn, *revert, at),
                pending_reverts,
            )
    return union_all(report_dfs)


def _find_rows_to_revert(store: Store, table: Table, moment: datetime) -> DataFrame:
    """Return the key, value to restore, `n_undone` and full current row (`_old`) for each row to revert."""
    rule = AUDIT_RULES[table]
    recent_df = store[rule.log.name].where(
        col(rule.log.columns[-1]) > timestamp_literal(moment)
    )
    earliest_df = recent_df.groupBy(table.key).agg(
        min_by(f"old_{rule.watched}", rule.log.key).alias(rule.watched),
        count("*").alias("n_undone"),
    )
    current_df = store[table.name].select(
        table.key, struct(*table.columns).alias("_old")
    )
    return current_df.join(earliest_df, table.key).where(
        f"NOT {rule.watched} <=> _old.{rule.watched}"
    )


def _restore_rows(
    txn: Transaction, table: Table, revert_df: DataFrame, at: datetime
) -> DataFrame:
    column = AUDIT_RULES[table].watched
    restored_df = revert_df.select(table.key, struct(column).alias("_restored"))
    new_value = when(isnotnull("_restored"), col(f"_restored.{column}")).otherwise(
        col(column)
    )
    updated_df = (
        txn.store[table.name]
        .join(restored_df, table.key, "left")
        .withColumn(column, new_value)
    )
    txn.replace(table.name, updated_df.select(table.columns))

    audit_df = audit_update(txn, table, revert_df, at)
    return audit_df.join(revert_df.select(table.key, "n_undone"), table.key).selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key} AS record_id",
        "n_undone",
        "audit_id",
        f"old_{column}",
        f"new_{column}",
    )
