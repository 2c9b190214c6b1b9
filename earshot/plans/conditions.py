"""Jobs that update or delete rows by condition. Conditions and values are Spark SQL expressions."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from earshot.functions.keys import row_key
from earshot.operators.cascade import affected_tables
from earshot.operators.frames import union_all
from earshot.operators.updates import AUDIT_RULES
from earshot.plans.refresh import open_validated
from earshot.plans.scripts import (
    REASSIGNED_KEYS,
    Update,
    business_table,
    run_statements,
)
from earshot.plans.statements import delete_where
from earshot.schema import Table
from earshot.sources.store import Transaction, Store, open_store
from earshot.sources.tables import Source

TOUCHED_ROWS = "touched_rows"


def update_by_condition(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    table_name: str = "users",
    condition: str = "name != trim(name) OR location != trim(location)",
    assignments: Sequence[str] = ("name = trim(name)", "location = trim(location)"),
    at: datetime | None = None,
    request_id: str | None = None,
) -> DataFrame:
    """Update the rows of a business table that match a condition; by default, trim names and locations.

    Each assignment has the form `column = expression` and is evaluated against the pre-update row. Any
    constraint violation rejects the whole statement. A table missing from the store is first loaded and
    validated.

    Every call applies and audits the update again, unless an identical call was interrupted, in which
    case it resumes that call. `request_id` is an idempotency key: the update is applied once per id.

    Returns the table. For users and devices, each row is joined to its audit entry from this statement,
    unless the table has been modified since.
    """
    table = business_table(table_name)
    column_exprs = {
        name.strip(): expr
        for name, _, expr in (assignment.partition("=") for assignment in assignments)
    }
    statement = Update(request_id, table, condition, column_exprs)
    store = open_validated(spark, source, store_dir, statement.tables)
    if request_id:
        return _join_audit_entries(
            store, statement, run_statements(store, [statement], at).first()
        )

    # Number calls by counting completion markers, so that retrying an interrupted call reuses its id.
    request_hash = _hash_request(table.name, condition, *assignments)
    completed_count = len(
        store.files.matching(f"{store.root}/receipts/{request_hash}/*.done")
    )
    statement = replace(statement, id=f"{request_hash}-{completed_count + 1}")
    updated_df = _join_audit_entries(
        store, statement, run_statements(store, [statement], at).first()
    )
    store.files.create_text(
        f"{store.root}/receipts/{request_hash}/{completed_count + 1}.done", ""
    )
    return updated_df


def delete_by_condition(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    table_names: Sequence[str] = ("skills", "voice_commands", "users"),
    conditions: Sequence[str] = (
        "user_rating < 3",
        "voice_profile = 'guest' AND success_status != 'ok'",
        "email IS NULL AND registration_date < DATE '2025-06-01'",
    ),
) -> DataFrame:
    """Delete the rows that match a condition from each named table in order, applying referential actions.

    By default, deletes low-rated skills, failed guest commands and old accounts without an email.
    Returns each affected key per statement, with its row count and action: `deleted`, `cascaded` or
    `cleared` (foreign key set to null). These counts are also stored in `touched_rows`, tagged with the
    version each statement committed. Retrying a request, with no other job in between, runs only its
    remaining statements.
    """
    statements = list(zip(map(business_table, table_names), conditions, strict=True))
    store = open_store(
        spark, source, store_dir, affected_tables({table for table, _ in statements})
    )
    request_hash = _hash_request(*table_names, *conditions)
    start_version = _run_pending_statements(
        store,
        request_hash,
        [partial(_delete_and_record_counts, *statement) for statement in statements],
    )
    affected_counts = store[TOUCHED_ROWS].withColumn(
        "statement_no", col("version") - start_version
    )
    return affected_counts.where("statement_no > 0").select(
        "statement_no", "table_name", "row_key", "action", "n"
    )


def _hash_request(*parts: str) -> str:
    """Return a hash identifying a request. Its text is not stored, as it may contain PII subject to erasure."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


def _join_audit_entries(store: Store, statement: Update, result: Row) -> DataFrame:
    table = statement.table
    rule = AUDIT_RULES.get(statement.table)
    if rule is None:
        return store[table.name]
    in_audit_range = col(rule.log.key).between(
        result.first_audit_id, result.last_audit_id
    )
    committed_contents = Store(store.spark, store.root, result.version).contents[
        result.table_name
    ]
    entries = store[rule.log.name].where(
        in_audit_range & lit(committed_contents == store.contents[table.name])
    )
    if REASSIGNED_KEYS in store:
        key_mapping = store[REASSIGNED_KEYS].where(col("statement_id") == statement.id)
        entries = entries.join(
            key_mapping.withColumnRenamed("old_id", table.key), table.key, "left"
        )
        entries = entries.withColumn(table.key, coalesce("new_id", table.key))
    entries = entries.select(
        table.key, rule.log.key, f"old_{rule.watched}", f"new_{rule.watched}"
    )
    return store[table.name].join(entries, table.key, "left")


def _run_pending_statements(
    store: Store,
    request_hash: str,
    statements: Sequence[Callable[[Transaction], object]],
) -> int:
    """Commit a request's pending statements. Return the store version before the request's first statement."""
    last_request = store.progress.get("last_request", {})
    is_retry = (
        last_request.get("text") == request_hash
        and last_request["version"] == store.version
    )
    start_version = last_request["start"] if is_retry else store.version
    for statement in statements[store.version - start_version :]:
        with store.change() as change:
            statement(change)
            change.progress["last_request"] = {
                "text": request_hash,
                "start": start_version,
                "version": store.version + 1,
            }
    return start_version


def _delete_and_record_counts(
    table: Table, condition: str, change: Transaction
) -> None:
    cascade = delete_where(change, table, F.expr(condition))
    affected_rows = [(table, "deleted", change.store[table.name].where(condition))]
    for child in cascade.tables:
        if child != table:
            affected_rows += [
                (child, "cascaded", cascade.removed(child)),
                (child, "cleared", cascade.cleared(child)),
            ]
    affected_keys = union_all(
        df.select(
            lit(affected_table.name).alias("table_name"),
            row_key(*affected_table.primary_key).alias("row_key"),
            lit(action).alias("action"),
        )
        for affected_table, action, df in affected_rows
    )
    counts = affected_keys.groupBy(affected_keys.columns).agg(count("*").alias("n"))
    change.append(
        TOUCHED_ROWS, counts.withColumn("version", lit(change.store.version + 1))
    )
