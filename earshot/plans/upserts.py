"""Upsert insert rows into the link tables, updating existing keys instead of rejecting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
    zeroifnull,
)

from earshot.operators.constraints import first_violated_rule, flag_existing_keys
from earshot.operators.joins import lookup, matching
from earshot.plans.inserts import UPSERT, open_rows, record_taken
from earshot.schema import DEVICE_COMMANDS, TABLES, USER_SKILLS, Table
from earshot.session import materialize
from earshot.sources.insert_feed import (
    read_inserts,
    is_column_supplied,
    parse_table_rows,
)
from earshot.sources.store import Store, open_store
from earshot.sources.tables import Source


def upsert_user_skills(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Upsert enabled and re-enabled skills, returning one row per (user, skill) key with its `outcome`.

    Existing rows are deduplicated to the earliest date per key. The latest insert row that supplies
    a date overwrites it.
    """
    store, existing_df, feed_df = _load_upsert_inputs(
        spark, source, store_dir, USER_SKILLS
    )
    return _publish_upsert(
        store,
        USER_SKILLS,
        _merge_user_skills(existing_df, feed_df.where(isnull("reason"))),
        feed_df,
    )


def upsert_device_command_counts(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Add newly reported usage to each (device, command) key, counting every report exactly once.

    Existing rows are deduplicated to the maximum count per key. If a key's total would overflow the
    column, all its reports are marked `refused` and quarantined: an existing key keeps its count,
    and a new key is not inserted.
    """
    store, existing_df, feed_df = _load_upsert_inputs(
        spark, source, store_dir, DEVICE_COMMANDS
    )
    key_cols = DEVICE_COMMANDS.primary_key
    valid_df = feed_df.where(isnull("reason"))
    overflow_df = materialize(
        _merge_usage_counts(matching(existing_df, valid_df, key_cols), valid_df).where(
            "refused"
        )
    )
    feed_df = lookup(feed_df, overflow_df.select(*key_cols, "refused"), key_cols)
    feed_df = feed_df.withColumn(
        "reason", coalesce("reason", when(col("refused"), "usage_count_range"))
    )
    merged_df = (
        _merge_usage_counts(existing_df, valid_df)
        .where("known OR inserted")
        .drop("known")
    )
    return _publish_upsert(store, DEVICE_COMMANDS, merged_df, feed_df).union(
        overflow_df.where("NOT known").drop("known")
    )


def _merge_user_skills(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    key_cols = list(USER_SKILLS.primary_key)
    old_df = existing_df.groupBy(key_cols).agg(
        F.min("date_enabled").alias("old"), lit(True).alias("known")
    )
    dated_row_id = when(is_column_supplied("date_enabled"), col("row_id"))
    new_df = incoming_df.groupBy(key_cols).agg(
        max_by("date_enabled", dated_row_id).alias("new"),
        count(dated_row_id).alias("dated_rows"),
    )
    merged_date = when(col("dated_rows") > 0, col("new")).otherwise(col("old"))
    outcome = (
        when(isnull("known"), "inserted")
        .when(merged_date.eqNullSafe(col("old")), "unchanged")
        .otherwise("updated")
    )
    merged_df = old_df.join(new_df, key_cols, "full")
    return merged_df.select(
        *key_cols, merged_date.alias("date_enabled"), outcome.alias("outcome")
    )


def _merge_usage_counts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    key_cols = list(DEVICE_COMMANDS.primary_key)
    old_df = existing_df.groupBy(key_cols).agg(
        F.max("usage_count").alias("old"), lit(True).alias("known")
    )
    new_df = incoming_df.groupBy(key_cols).agg(
        F.sum("usage_count").alias("new"), count("*").alias("rows")
    )
    total = coalesce(col("old") + col("new"), "old", "new")
    is_overflow = total.isNotNull() & total.try_cast("int").isNull()
    return old_df.join(new_df, key_cols, "full").select(
        *key_cols,
        coalesce(total.try_cast("int"), "old").alias("usage_count"),
        zeroifnull("rows").alias("reports"),
        (isnull("known") & ~is_overflow).alias("inserted"),
        is_overflow.alias("refused"),
        isnotnull("known").alias("known"),
    )


def _load_upsert_inputs(
    spark: SparkSession, source: Source, store_dir: str | None, table: Table
) -> tuple[Store, DataFrame, DataFrame]:
    """Return the store, existing rows with non-null keys, and pending feed rows with any rejection `reason`."""
    parent_tables = [TABLES[fk.parent] for fk in table.foreign_keys]
    store = open_store(spark, source, store_dir, [table, *parent_tables])
    feed_df = parse_table_rows(
        open_rows(store, UPSERT, read_inserts(spark, source, table)), table
    )
    for fk in table.foreign_keys:
        feed_df = flag_existing_keys(
            feed_df, TABLES[fk.parent], store[fk.parent], fk.name
        )
    fk_violation = first_violated_rule(
        {fk.name: ~col(fk.name) for fk in table.foreign_keys}
    )
    validated_df = materialize(
        feed_df.withColumn("reason", coalesce("flaw", fk_violation))
    )
    return store, store[table.name].dropna(subset=table.primary_key), validated_df


def _publish_upsert(
    store: Store, table: Table, merged_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Write the merged rows, record the feed rows in the ledger, and quarantine those with a `reason`."""
    status_df = feed_df.withColumns(
        {"accepted": isnull("reason"), "id": lit(None).cast("bigint")}
    )
    annotated_name = f"last_merge_of_{table.name}"
    with store.change() as txn:
        txn.replace_annotated(table, merged_df, annotated_name)
        record_taken(txn, UPSERT, status_df)
    return store[annotated_name]
