"""Extract a subset of accounts and all their data into a separate store, preserving referential integrity.

A parent-to-child pass finds the rows that depend on the selected users, like a cascading delete. A reverse
pass adds the rows they reference, such as a skill or another user's device. The foreign key graph is acyclic
and a referenced row does not pull in its other children, so two passes are enough for any depth.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from earshot.functions.keys import row_key
from earshot.operators.cascade import Cascade
from earshot.operators.frames import union_all
from earshot.operators.joins import lookup
from earshot.plans.refresh import open_validated, write_empty_logs
from earshot.schema import (
    BUSINESS_TABLES,
    DEPENDENCY_LEVELS,
    STORED_TABLES,
    USERS,
    Table,
    get_referencing_keys,
)
from earshot.session import new_scratch_folder
from earshot.sources.store import Store
from earshot.sources.tables import Source


def extract_closed_store(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    target_dir: str | None = None,
    condition: str = "location IN ('Port Averil', 'Sant Oriel')",
) -> DataFrame:
    """Copy the users matching a condition, and all their data, into a new store with no orphaned rows.

    The source may be a store; raw input is loaded and validated first. Returns the key of each copied row
    with its `reason`: `chosen` (a matching user), `dependent` (depends on one) or `cited` (only referenced).
    """
    if store_dir or not isinstance(source, Store):
        source = open_validated(spark, source, store_dir, STORED_TABLES)
    return extract_accounts(
        source, condition, target_dir or new_scratch_folder(spark, "extract")
    )


def extract_accounts(store: Store, condition: str, target_dir: str) -> DataFrame:
    """Overwrite the store at `target_dir` with the extract and return the `extract_closed_store` report.

    `condition` is a deterministic SQL expression on users; null does not match. The extract has empty audit
    logs, the source's id counters and its own views. The session's views are unchanged. It is staged one
    dependency level at a time and published atomically, so an interrupted run resumes where it stopped.
    """
    target = Store(store.spark, target_dir, views=False)
    if target.root == store.root:
        raise ValueError("an extract cannot replace its own source")
    request_hash = hashlib.sha256(
        f"{store.root} {store.version} {condition}".encode()
    ).hexdigest()[:32]
    staging = target.staging(request_hash)
    if pending_levels := [
        level for level in reversed(DEPENDENCY_LEVELS) if level[0].name not in staging
    ]:
        cascade = Cascade(
            store, {USERS: store[USERS.name].where(condition)}, stored=True
        )
        for level in pending_levels:
            with staging.change() as txn:
                for table in level:
                    txn.replace_annotated(
                        table,
                        _select_extracted_rows(store, cascade, staging, table),
                        _extracted_table_name(table),
                    )
    write_empty_logs(staging)

    counters = {
        table.name: store.next_id(table)
        for table in STORED_TABLES
        if table.has_sequence
    }
    target.publish(
        {table.name: staging.contents[table.name] for table in STORED_TABLES},
        counters,
        {},
    )
    target.share_views()
    return union_all(
        staging[_extracted_table_name(table)].select(
            lit(table.name).alias("table_name"),
            row_key(*table.primary_key).alias("row_key"),
            "reason",
        )
        for table in BUSINESS_TABLES
    )


def _extracted_table_name(table: Table) -> str:
    return f"extracted_{table.name}"


def _select_extracted_rows(
    store: Store, cascade: Cascade, staging: Store, table: Table
) -> DataFrame:
    """Return a table's rows to extract with their `reason`. All its child tables must already be staged."""
    reason = lit("chosen" if table == USERS else "dependent")
    if not get_referencing_keys(table):
        return cascade.removed(table).withColumn("reason", reason)
    reference_dfs = [
        staging[child.name].select(fk.column).dropna()
        for child, fk in get_referencing_keys(table)
    ]
    keys_df = union_all(
        [cascade.removed_keys(table).withColumn("reason", reason), *reference_dfs]
    )
    reasons_df = keys_df.groupBy(table.key).agg(
        coalesce(F.max("reason"), lit("cited")).alias("reason")
    )
    return lookup(store[table.name], reasons_df, table.key, "inner")
