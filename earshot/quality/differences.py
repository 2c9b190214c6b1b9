"""Row-level diff between two snapshots of the business tables, used to verify a batch of changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, expr, lit, struct, when

from earshot.functions.keys import row_key
from earshot.operators.frames import union_all
from earshot.operators.joins import flag_known, matching
from earshot.schema import BUSINESS_TABLES, Table
from earshot.sources.store import Store
from earshot.sources.tables import Source, read_business_tables


def diff_table_name(table: Table) -> str:
    """Return the name of the output table for rows that exist on only one side of the diff."""
    return f"differences_{table.name}"


def diff_store_versions(
    spark: SparkSession,
    source: Source,
    baseline: str | None = None,
    baseline_version: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """List every key whose rows were inserted, updated or deleted since a baseline.

    `baseline` points to another store or a delivery. If omitted, an earlier version of the source
    store is used, by default the previous one. See `compare_tables`.
    """
    if baseline:
        baseline_source = (
            Store(spark, baseline, baseline_version, views=False) or baseline
        )
    elif isinstance(source, Store):
        baseline_source = Store(
            spark, source.root, baseline_version or max(1, source.version - 1)
        )
    else:
        baseline_source = source
    return compare_tables(spark, baseline_source, source, output_dir)


def compare_tables(
    spark: SparkSession, old: Source, new: Source, output_dir: str | None = None
) -> DataFrame:
    """Return (table_name, row_key, change, changed_columns) for each primary key whose rows differ.

    The comparison is null-safe, treats NaNs as equal and ignores duplicate rows. Neither input is
    modified. Differing rows are written to `differences_<table>` in the output store, with their
    values and their `side`.
    """
    old, new = read_business_tables(spark, old), read_business_tables(spark, new)
    output_store = Store(spark, output_dir)
    with output_store.change() as txn:
        for table in BUSINESS_TABLES:
            txn.replace(
                diff_table_name(table),
                _find_differing_rows(table, old[table.name], new[table.name]),
            )
    return union_all(
        _classify_changes(
            table,
            output_store[diff_table_name(table)],
            old[table.name],
            new[table.name],
        )
        for table in BUSINESS_TABLES
    )


def _find_differing_rows(
    table: Table, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    combined_df = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    presence_df = combined_df.groupBy(table.columns).agg(
        F.min("is_new").alias("only_new"), F.max("is_new").alias("in_new")
    )
    return presence_df.where("only_new = in_new").selectExpr(
        *table.columns, "IF(in_new, 'new', 'old') AS side"
    )


def _classify_changes(
    table: Table, diff_df: DataFrame, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    key_struct = struct(*table.primary_key).alias("key")

    def get_side_value(column: str, side: str) -> Column:
        return F.min(when(col("side") == side, struct(column)))

    non_key_cols = sorted(set(table.columns) - set(table.primary_key))
    changed_cols = (
        when(~get_side_value(name, "old").eqNullSafe(get_side_value(name, "new")), name)
        for name in non_key_cols
    )
    changed_keys_df = diff_df.groupBy(key_struct).agg(
        concat_ws(",", *changed_cols).alias("changed"),
        *(bool_or(col("side") == side).alias(f"in_{side}") for side in ("old", "new")),
    )
    if not table.has_sequence:
        # A composite key can have several distinct rows, so it may still exist on a side in an unchanged row.
        for flag_col, side_df in (("in_old", old_df), ("in_new", new_df)):
            present_keys_df = matching(
                side_df.select(key_struct), diff_df.select(key_struct), "key"
            )
            changed_keys_df = flag_known(
                changed_keys_df.drop(flag_col), present_keys_df, "key", flag_col
            )
    return changed_keys_df.select(
        lit(table.name).alias("table_name"),
        row_key(*(f"key.{name}" for name in table.primary_key)).alias("row_key"),
        expr("IF(in_old, IF(in_new, 'updated', 'deleted'), 'inserted') AS change"),
        expr("IF(in_old AND in_new, changed, NULL) AS changed_columns"),
    )
