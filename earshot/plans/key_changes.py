"""Apply primary key change requests with sequential semantics: each sees the effects of earlier ones.

Foreign keys never change, so whether a key is referenced is fixed; only the set of existing keys varies.
All requests that could move a row to a new key are first assumed to succeed, then re-evaluated against
those moves until the outcomes converge. An outcome depends only on earlier requests, so this fixed point
matches sequential execution.

A chain of dependent requests would need one iteration per request. If two iterations are not enough, the
requests are split into connected components that share no key, and each component that fits in one task is
simulated in order. Only larger components can need further iterations.
"""

from __future__ import annotations

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from earshot.operators.components import connected_components
from earshot.operators.frames import union_all
from earshot.operators.joins import flag_known, lookup, matching, unmatched
from earshot.operators.ordering import (
    slice_by_counter,
    last_before,
    assign_sequential_ids,
)
from earshot.schema import (
    ADMIN_REQUESTS,
    BUSINESS_TABLES,
    ENTITY_TABLES,
    TABLES,
    USER_AUDIT_LOG,
    USERS,
    get_referencing_keys,
)
from earshot.session import materialize
from earshot.sources.requests import REKEY
from earshot.sources.store import (
    Transaction,
    Store,
    ledger_table_name,
    open_store,
    quarantine_table_name,
)
from earshot.sources.tables import Source, read_table

KEY_CHANGES = "key_changes"
REQUESTS_PER_SLICE = 1_000_000
REQUESTS_PER_GROUP = 500_000

_VACANT_MARKER = -1


def apply_key_changes(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Apply valid key change requests and report why the others were rejected.

    Returns the first applicable `outcome` for each request and table, across this and earlier runs:
    not_found, null_key, unchanged, taken, cited or changed. User key requests that are changed or unchanged
    are audited. Rejected requests are quarantined, and a ledger prevents any request from running twice.
    """
    store = open_store(spark, source, store_dir, [*BUSINESS_TABLES, USER_AUDIT_LOG])
    feed_df = (
        read_table(spark, source, ADMIN_REQUESTS).where(col("kind") == REKEY).distinct()
    )
    pending_df = store.unseen(
        feed_df, ledger_table_name(ADMIN_REQUESTS), ADMIN_REQUESTS.key
    )
    requests, end = assign_sequential_ids(
        _explode_request_keys(pending_df),
        "at",
        ["issued_at", "request_id", "table_name"],
    )
    if end > 1 or KEY_CHANGES not in store:
        resolved_df = _add_stored_ids(
            _resolve_requests(_add_key_flags(store, requests), end)
        )
        rejected_df = resolved_df.where(~col("outcome").isin("changed", "unchanged"))
        output_columns = ["request_id", "table_name", "old_id", "new_id"]
        with store.change() as txn:
            _apply_key_changes(txn, resolved_df.where("outcome = 'changed'"))
            audited_df = resolved_df.join(
                _write_audit_entries(txn, resolved_df), "at", "left"
            )
            txn.append(
                KEY_CHANGES, audited_df.select(*output_columns, "outcome", "audit_id")
            )
            txn.append(
                quarantine_table_name(ADMIN_REQUESTS),
                rejected_df.selectExpr(*output_columns, "outcome AS reason"),
            )
            txn.append(
                ledger_table_name(ADMIN_REQUESTS), pending_df.select(ADMIN_REQUESTS.key)
            )
    return store[KEY_CHANGES]


def _explode_request_keys(requests: DataFrame) -> DataFrame:
    """Unpivot requests into one row per non-null key."""
    stack_args = ", ".join(f"'{table.name}', {table.key}" for table in ENTITY_TABLES)
    stack_expr = f"stack({len(ENTITY_TABLES)}, {stack_args}) AS (table_name, old_id)"
    return requests.selectExpr("request_id", "issued_at", stack_expr, "new_id").dropna(
        subset="old_id"
    )


def _add_key_flags(store: Store, requests: DataFrame) -> DataFrame:
    """Flag whether each key exists (`old_held`, `new_held`) and whether the old key is referenced (`cited`)."""
    requested_ids = requests.selectExpr(
        "table_name", "explode(array(old_id, new_id)) AS id"
    )
    key_usage_df = union_all(
        store[source_table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS id",
            f"{source_table == table} AS holds",
        )
        for table in ENTITY_TABLES
        for source_table in (
            table,
            *(child for child, _ in get_referencing_keys(table)),
        )
    )
    matched_usage_df = materialize(
        matching(key_usage_df, requested_ids, ["table_name", "id"]).distinct()
    )

    def add_flag(
        df: DataFrame, flag_column: str, id_column: str, condition: str
    ) -> DataFrame:
        known_keys = matched_usage_df.where(condition).select(
            struct("table_name", "id").alias("key")
        )
        keyed_df = df.withColumn(
            "key", struct("table_name", col(id_column).alias("id"))
        )
        return flag_known(keyed_df, known_keys, "key", flag_column).drop("key")

    requests = add_flag(requests, "old_held", "old_id", "holds")
    requests = add_flag(requests, "new_held", "new_id", "holds")
    return materialize(add_flag(requests, "cited", "old_id", "NOT holds"))


def _resolve_requests(requests: DataFrame, end: int) -> DataFrame:
    moves = candidates_df = requests.where("NOT cited AND new_id != old_id")
    for iteration in count(1):
        previous_moves = moves
        moves = materialize(
            _judged(candidates_df, moves, end).where("outcome = 'changed'")
        )
        if (
            previous_moves.select("at")
            .union(moves.select("at"))
            .groupBy("at")
            .count()
            .where("count = 1")
            .isEmpty()
        ):
            break
        if iteration == 2:
            moves = materialize(_simulate_moves(candidates_df, moves, end))
    return materialize(_judged(requests, moves, end))


def _simulate_moves(candidates_df: DataFrame, moves: DataFrame, end: int) -> DataFrame:
    """Return the `at` of each move: exact for components that fit in a task, taken from `moves` otherwise."""

    def simulate_bucket(requests: pa.Table) -> pa.Table:
        key_exists, applied_positions = {}, []
        for request in requests.sort_by("at").to_pylist():
            old_key = (request["table_name"], request["old_id"])
            new_key = (request["table_name"], request["new_id"])
            if key_exists.get(old_key, request["old_held"]) and not key_exists.get(
                new_key, request["new_held"]
            ):
                key_exists[old_key], key_exists[new_key] = False, True
                applied_positions.append(request["at"])
        return pa.table({"at": pa.array(applied_positions, pa.int64())})

    # Hash collisions are harmless: they only put unrelated keys in the same component.
    edge_columns = [xxhash64("table_name", column) for column in ("old_id", "new_id")]
    with_vertex_df = candidates_df.withColumn("vertex", edge_columns[0])
    components_df = lookup(
        with_vertex_df,
        connected_components(candidates_df.select(edge_columns)),
        "vertex",
    )
    components_df = materialize(
        components_df.withColumn("component", coalesce("component", "vertex"))
    )
    oversized_df = (
        components_df.groupBy("component")
        .count()
        .where(col("count") > REQUESTS_PER_GROUP)
    )
    bucket_id = pmod(xxhash64("component"), lit(end // REQUESTS_PER_GROUP + 1))
    buckets = (
        unmatched(components_df, oversized_df, "component")
        .withColumn("lot", bucket_id)
        .groupBy("lot")
    )
    provisional_moves = matching(
        moves.select("at"), matching(components_df, oversized_df, "component"), "at"
    )
    return buckets.applyInArrow(simulate_bucket, "at bigint").union(provisional_moves)


def _judged(requests: DataFrame, moves: DataFrame, end: int) -> DataFrame:
    """Add each request's `outcome`, assuming only `moves` succeed, and the move that set its old key (`since`)."""
    events_df = flag_known(requests, moves, "at", "moves").selectExpr(
        "at",
        "table_name",
        f"stack(2, true, old_id, IF(moves, {_VACANT_MARKER}L, NULL),"
        " false, nullif(new_id, old_id), IF(moves, at, NULL)) AS (is_old, id, mark)",
    )
    events_df = events_df.dropna(subset="id").withColumn(
        "key", struct("table_name", "id")
    )
    sliced_events = slice_by_counter(events_df, "at", end, REQUESTS_PER_SLICE)
    key_states = sliced_events.scan("key", state=last_before(col("mark")))
    prior_state_df = key_states.rows.groupBy("at").agg(
        expr("max(IF(is_old, state, NULL)) AS since"),
        expr("max(IF(is_old, NULL, state)) AS new_since"),
    )
    outcome = (
        when(~coalesce(col("since") != _VACANT_MARKER, "old_held"), "not_found")
        .when(isnull("new_id"), "null_key")
        .when(col("new_id") == col("old_id"), "unchanged")
        .when(coalesce(col("new_since") != _VACANT_MARKER, "new_held"), "taken")
        .when(col("cited"), "cited")
        .otherwise("changed")
    )
    return (
        requests.join(prior_state_df, "at")
        .withColumn("outcome", outcome)
        .drop("new_since")
    )


def _add_stored_ids(resolved_df: DataFrame) -> DataFrame:
    """Add `stored_id`, the key each request's row had before this run, by tracing its chain of moves."""
    edges_df = resolved_df.where("since > 0").select("at", "since")
    if edges_df.isEmpty():
        return resolved_df.withColumn("stored_id", col("old_id"))
    chains_df = connected_components(edges_df).selectExpr(
        "vertex AS at", "component AS first"
    )
    first_ids = resolved_df.selectExpr("at AS first", "old_id AS first_id")
    joined_df = resolved_df.join(lookup(chains_df, first_ids, "first"), "at", "left")
    return materialize(
        joined_df.select(
            *resolved_df.columns, coalesce("first_id", "old_id").alias("stored_id")
        )
    )


def _apply_key_changes(txn: Transaction, moves: DataFrame) -> None:
    """Update each moved row, including duplicates, to its final key. Unaffected tables are not rewritten."""
    final_ids = moves.groupBy("table_name", "stored_id").agg(
        max_by("new_id", "at").alias("new_id")
    )
    for (table_name,) in moves.select("table_name").distinct().collect():
        table = TABLES[table_name]
        table_filter = col("table_name") == table_name
        new_ids = final_ids.where(table_filter).withColumnRenamed(
            "stored_id", table.key
        )
        joined_df = lookup(txn.store[table_name], new_ids, table.key)
        rekeyed_df = joined_df.withColumn(table.key, coalesce("new_id", table.key))
        txn.replace(table_name, rekeyed_df.select(table.columns))
        txn.move_sequence_past(
            table, moves.where(table_filter).select(col("new_id").alias(table.key))
        )


def _write_audit_entries(txn: Transaction, resolved_df: DataFrame) -> DataFrame:
    """Write audit entries for accepted requests on users and return their (at, audit_id) pairs."""
    accepted_df = resolved_df.where(
        (col("table_name") == USERS.name) & col("outcome").isin("changed", "unchanged")
    )
    names_df = txn.store[USERS.name].selectExpr("user_id AS stored_id", "name")
    entries_df = lookup(accepted_df, names_df, "stored_id", "inner").selectExpr(
        "at",
        "old_id AS user_id",
        "name AS old_name",
        "name AS new_name",
        "issued_at AS update_timestamp",
    )
    audit_df, txn.counters[USER_AUDIT_LOG.name] = assign_sequential_ids(
        entries_df, USER_AUDIT_LOG.key, ["at"], txn.store.next_id(USER_AUDIT_LOG)
    )
    txn.append(USER_AUDIT_LOG.name, audit_df.select(USER_AUDIT_LOG.columns))
    return audit_df.select("at", USER_AUDIT_LOG.key)
