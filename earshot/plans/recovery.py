"""Repair and reprocess rows that were quarantined during a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    substring,
    when,
)

from earshot.functions.keys import row_key
from earshot.operators.constraints import key_constraint_names
from earshot.operators.erased import reject_erased_rows
from earshot.operators.frames import from_rows, union_all
from earshot.operators.joins import flag_known
from earshot.operators.screening import screen
from earshot.plans.refresh import open_validated
from earshot.plans.scripts import business_table
from earshot.schema import BUSINESS_TABLES, DEPENDENCY_LEVELS, STORED_TABLES, Table
from earshot.session import run_in_parallel, materialize
from earshot.sources.store import Store, quarantine_table_name
from earshot.sources.tables import SchemaError, Source

Repairs = Mapping[Table, Mapping[str, Column]]

_OUTCOME_SCHEMA = "table_name string, row_key string, outcome string, copies bigint"


def reload_quarantined_rows(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    repairs: Sequence[str] = (),
) -> DataFrame:
    """Repair quarantined rows and load those that are now valid; by default, truncate overlong strings.

    Each repair has the form `table.column = expression` and is evaluated against the original row. Tables
    missing from the store are loaded and validated first. Returns the result of `retry_quarantined`.
    """
    parsed_repairs: dict[Table, dict[str, Column]] = {}
    for target, _, expression in (repair.partition("=") for repair in repairs):
        table_name, _, column = target.strip().partition(".")
        parsed_repairs.setdefault(business_table(table_name), {})[column] = expr(
            expression
        )
    store = open_validated(spark, source, store_dir, STORED_TABLES)
    return retry_quarantined(store, parsed_repairs or build_truncation_repairs())


def build_truncation_repairs() -> Repairs:
    """Build repairs that truncate each string to its column's maximum length."""
    return {
        table: {
            field.name: substring(field.name, 1, field.limit)
            for field in table.fields
            if field.limit
        }
        for table in BUSINESS_TABLES
    }


def retry_quarantined(store: Store, repairs: Repairs) -> DataFrame:
    """Validate repaired rows against the store, parents first, so children can reference recovered parents.

    Valid rows are appended with their repaired values. The rest stay in quarantine with their original values
    and a new reason. Existing rows, audit logs and id counters are unchanged; a second call recovers nothing.
    Returns the row count `n` per table, original key and `outcome`. The outcome is recovered,
    missing_value, too_long, no_parent, duplicate, or erased for an account that must not be restored.
    """
    valid_dfs = {
        table.name: store[table.name]
        for table in BUSINESS_TABLES
        if table.name in store
    }
    outcome_dfs = [from_rows(store.spark, [], _OUTCOME_SCHEMA)]

    def revalidate(table: Table) -> DataFrame:
        repaired_df = _apply_repairs(store, table, repairs.get(table, {}))
        return materialize(screen(table, repaired_df, valid_dfs, appending=True))

    with store.change() as txn:
        for level in DEPENDENCY_LEVELS:
            tables = [table for table in level if quarantine_table_name(table) in store]
            for table, validated_df in zip(
                tables, run_in_parallel(store.spark, revalidate, tables), strict=True
            ):
                recovered_df = validated_df.where(isnull("reason")).select(
                    table.columns
                )
                if not recovered_df.isEmpty():
                    valid_dfs[table.name] = valid_dfs[table.name].unionByName(
                        recovered_df
                    )
                    txn.append(table.name, recovered_df)
                rejected_df = validated_df.where(isnotnull("reason")).select(
                    "delivered.*", "copies", "reason"
                )
                txn.replace(quarantine_table_name(table), rejected_df)
                outcome_dfs.append(_build_outcomes(table, validated_df))
    return (
        union_all(outcome_dfs)
        .groupBy("table_name", "row_key", "outcome")
        .agg(F.sum("copies").alias("n"))
    )


def _apply_repairs(
    store: Store, table: Table, repairs: Mapping[str, Column]
) -> DataFrame:
    """Repair a table's quarantined rows, clearing the old reason and keeping the original in `delivered`."""
    # Id counters are not advanced here, so a repaired id could collide with one generated later.
    repairable_columns = table.columns[1:] if table.has_sequence else table.columns
    if invalid_columns := set(repairs) - set(repairable_columns):
        raise SchemaError(
            f"{table.name} has no column {', '.join(sorted(invalid_columns))} that can be repaired"
        )
    repair_exprs = {
        name: expression.cast(table.field(name).type)
        for name, expression in repairs.items()
    }
    df = store[quarantine_table_name(table)].withColumns(
        repair_exprs
        | {"delivered": struct(*table.columns), "reason": lit(None).cast("string")}
    )
    df = reject_erased_rows(table, df, store)
    if not table.unique_columns:
        return df
    # Reject primary key conflicts first, so those rows cannot cause another row to fail a unique constraint.
    reason = coalesce("reason", when(col("taken"), key_constraint_names(table)[0]))
    return (
        flag_known(df, store[table.name], table.key, "taken")
        .withColumn("reason", reason)
        .drop("taken")
    )


def _build_outcomes(table: Table, validated_df: DataFrame) -> DataFrame:
    reason = col("reason")
    outcome = (
        when(reason.isNull(), "recovered")
        .when(reason.endswith("_not_null"), "missing_value")
        .when(reason.endswith("_length"), "too_long")
        .when(reason.isin([fk.name for fk in table.foreign_keys]), "no_parent")
        .when(reason.isin(key_constraint_names(table)), "duplicate")
        .otherwise(reason)
    )
    return validated_df.select("delivered.*", "reason", "copies").select(
        lit(table.name).alias("table_name"),
        row_key(*table.primary_key).alias("row_key"),
        outcome.alias("outcome"),
        "copies",
    )
