"""Merge each person's duplicate accounts into a single surviving account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit

from earshot.analytics.accounts import duplicate_account_groups
from earshot.operators.frames import union_all
from earshot.operators.joins import lookup, unmatched
from earshot.schema import DEVICES, INTERACTIONS, USER_SKILLS, USERS, VOICE_COMMANDS
from earshot.session import materialize
from earshot.sources.store import Transaction, Store, open_store
from earshot.sources.tables import Source

MERGED_ACCOUNTS = "merged_accounts"

_COUNT_COLUMN_TABLES = {
    "device_rows": DEVICES,
    "command_rows": VOICE_COMMANDS,
    "interaction_rows": INTERACTIONS,
    "skill_rows": USER_SKILLS,
}


def merge_duplicate_accounts(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Merge each person's duplicate accounts into one, remapping foreign keys so that no delete cascades.

    The store's `merged_accounts` table maps each removed id to the surviving id. Returns, for each remaining
    user, the number of accounts they represent, their child row counts, and when they last enabled a skill.
    """
    store = open_store(
        spark, source, store_dir, [USERS, *_COUNT_COLUMN_TABLES.values()]
    )
    account_map_df = materialize(
        duplicate_account_groups(spark, store).drop("group_size")
    )
    if MERGED_ACCOUNTS not in store or not account_map_df.isEmpty():
        with store.change() as txn:
            _merge_account_groups(txn, account_map_df)
    return _build_summary(store)


def _merge_account_groups(txn: Transaction, account_map_df: DataFrame) -> None:
    """Merge accounts using `account_map_df`, which maps each group member, survivor included, to `keep_user_id`."""
    store = txn.store
    removed_df = account_map_df.where("user_id != keep_user_id")

    def remap_user_ids(df: DataFrame, column: str = "user_id") -> DataFrame:
        joined_df = lookup(df, account_map_df.toDF(column, "kept"), column)
        return joined_df.withColumn(column, coalesce("kept", column))

    txn.replace(USERS.name, unmatched(store[USERS.name], removed_df, "user_id"))
    for table in (DEVICES, VOICE_COMMANDS, INTERACTIONS):
        txn.replace(table.name, remap_user_ids(store[table.name]).select(table.columns))

    skills_df = remap_user_ids(store[USER_SKILLS.name])
    needs_dedup = isnotnull("kept") & isnotnull("skill_id")
    deduplicated_df = (
        skills_df.where(needs_dedup)
        .groupBy("user_id", "skill_id")
        .agg(F.min("date_enabled"))
    )
    txn.replace(
        USER_SKILLS.name,
        skills_df.where(~needs_dedup)
        .select(USER_SKILLS.columns)
        .union(deduplicated_df),
    )

    if MERGED_ACCOUNTS in store:
        removed_df = removed_df.union(
            remap_user_ids(store[MERGED_ACCOUNTS], "keep_user_id").select(
                removed_df.columns
            )
        )
    txn.replace(MERGED_ACCOUNTS, removed_df)


def _build_summary(store: Store) -> DataFrame:
    merged_df = store[MERGED_ACCOUNTS].selectExpr(
        "keep_user_id AS user_id", "'n_accounts' AS kind"
    )
    remaining_df = store[USERS.name].selectExpr("user_id", "'n_accounts' AS kind")
    child_dfs = (
        store[table.name].withColumn("kind", lit(kind))
        for kind, table in _COUNT_COLUMN_TABLES.items()
    )
    count_exprs = (
        count_if(col("kind") == kind).alias(kind)
        for kind in ("n_accounts", *_COUNT_COLUMN_TABLES)
    )
    return (
        union_all([remaining_df, merged_df, *child_dfs])
        .groupBy("user_id")
        .agg(*count_exprs, F.max("date_enabled").alias("last_enabled"))
        .where("n_accounts > 0")
    )
