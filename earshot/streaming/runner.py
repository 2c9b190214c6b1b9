"""Write a stream to a store with exactly-once semantics.

Rows may be duplicated or arrive arbitrarily late, and must still be counted once. A watermark would
drop late rows, and without one Spark's state would grow unbounded. These jobs therefore keep their
state in stored tables partitioned by event time. Each micro-batch reads and rewrites only the
affected partitions, and commits its results atomically with its batch ID.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from earshot.operators.frames import from_rows
from earshot.operators.joins import matching
from earshot.session import materialize, temporary_scratch
from earshot.sources.store import Transaction, PartitionSpec, Store


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    Without an `interval`, the query processes the available files and stops, which suits scheduled jobs.
    With one, such as '1 minute', it runs indefinitely. A `files_per_batch` of 0 means no limit.
    """

    files_per_batch: int = 0
    interval: str | None = None


def partition_by_week(column: str) -> PartitionSpec:
    """Return a weekly partition spec whose partition value is the week's Monday."""
    return PartitionSpec("week", f"trunc(CAST({column} AS date), 'week')")


def run_stream(
    store: Store,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_config: TriggerConfig,
) -> None:
    """Call `process_batch` for each micro-batch of `stream` that is not yet committed to `store`.

    Spark's checkpoint tracks the files in each batch and replays the last batch after a restart.
    The store records whether that batch was committed. It also holds the checkpoint ID, so a full
    refresh, which drops the stream's tables, restarts the stream from the beginning. A batch's scratch
    files are deleted as soon as it is committed.
    """
    checkpoint_key = f"checkpoint_of_{name}"
    last_batch_key = f"last_batch_of_{name}"
    if checkpoint_key not in store.progress:
        with store.change() as txn:
            txn.progress[checkpoint_key] = uuid.uuid4().hex
    checkpoint_path = (
        f"{store.root}/checkpoints/{name}-{store.progress[checkpoint_key]}"
    )
    if last_batch_key in store.progress and not store.files.exists(checkpoint_path):
        raise FileNotFoundError(
            f"the stream cannot go on without its checkpoint at {checkpoint_path}"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress.get(last_batch_key, -1):
            with temporary_scratch(store.spark), store.change() as txn:
                process_batch(txn, batch)
                txn.progress[last_batch_key] = batch_id

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger_options)
    writer.start(
        queryName=f"{name} into {store.root}", checkpointLocation=checkpoint_path
    ).awaitTermination()


def filter_new_rows(
    store: Store, tables: Collection[str], df: DataFrame, key: str
) -> DataFrame:
    """Return the distinct rows of `df` whose key is not in any of `tables`.

    Duplicates are identical in every column and share a partition, so no other partitions are scanned.
    The stored rows are first filtered to the batch's keys, which avoids shuffling them for a small batch.
    """
    new_rows = df.distinct()
    for table in tables:
        if table in store:
            stored_rows = matching(
                store.read(table, store.partitions_of(table, df)), df, key
            )
            new_rows = new_rows.join(stored_rows, key, "left_anti")
    return new_rows.select(df.columns)


def deduplicate_with_ledger(
    txn: Transaction,
    ledger_table: str,
    df: DataFrame,
    key: str,
    partition_spec: PartitionSpec,
) -> DataFrame:
    """Deduplicate `df` against `ledger_table`, append the new rows to that table and return them."""
    new_rows = materialize(filter_new_rows(txn.store, [ledger_table], df, key))
    txn.append(ledger_table, new_rows, partition_spec)
    return new_rows


def merge_partitions(
    txn: Transaction,
    table: str,
    df: DataFrame,
    partition_spec: PartitionSpec,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by `df` with `merge_fn` applied to their existing and new rows."""
    partitions = txn.store.partitions_of(table, df)
    if table in txn.store:
        df = df.unionByName(txn.store.read(table, partitions))
    txn.replace(table, merge_fn(df), partition_spec, partitions)


def replace_changed_rows(
    txn: Transaction,
    table: str,
    stale_rows: DataFrame | None,
    current_rows: DataFrame,
    partition_spec: PartitionSpec,
) -> None:
    """Replace the stored `stale_rows` with `current_rows`. For a new table, `stale_rows` is None.

    Unchanged rows are left in place. Only fragmented partitions and those with deleted rows are
    rewritten; inserts into other partitions are appended as a new directory.
    """
    if stale_rows is None:
        txn.replace(table, current_rows, partition_spec)
        return
    store, columns = txn.store, current_rows.columns
    signed_rows = current_rows.withColumn("_gain", lit(1)).unionByName(
        stale_rows.withColumn("_gain", lit(-1))
    )
    net_changes = materialize(
        signed_rows.groupBy(columns)
        .agg(F.sum("_gain").alias("_gain"))
        .where("_gain != 0")
    )
    deletes, inserts = (
        net_changes.where(condition).select(columns)
        for condition in ("_gain < 0", "_gain > 0")
    )
    partitions = [*store.partitions_of(table, deletes), *store.fragmented(table)]
    row_struct = struct(*columns)
    stored_rows = store.read(table, partitions)
    retained_rows = stored_rows.join(
        deletes.select(row_struct.alias("_lost")),
        row_struct == col("_lost"),
        "left_anti",
    )
    txn.replace(table, retained_rows.unionByName(inserts), partitions=partitions)


def read_table_or_empty(store: Store, table: str, ddl: str) -> DataFrame:
    """Read `table`, or return an empty DataFrame with schema `ddl` if no micro-batch has created it yet."""
    return store[table] if table in store else from_rows(store.spark, [], ddl)
