"""Migrate the data into a fresh store with newly generated sequential keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.operators.frames import union_all
from earshot.operators.joins import lookup
from earshot.operators.ordering import assign_ids_by_group
from earshot.schema import (
    AUDIT_TABLES,
    BUSINESS_TABLES,
    ENTITY_TABLES,
    INTERACTIONS,
    Table,
)
from earshot.sources.store import Store
from earshot.sources.tables import Source, read_business_tables


def key_map_table_name(table: Table) -> str:
    """Return the name of a table's (old_id, new_id) mapping table in a renumbered store."""
    return f"key_map_{table.name}"


def renumber_keys(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Renumber all ids consecutively and remap every foreign key; return the renumbered interactions.

    Id order is preserved. Orphaned foreign keys are set to null so that they cannot end up
    referencing an unrelated row. Any existing contents of the store are overwritten.
    """
    source_dfs = read_business_tables(spark, source)
    old_ids = union_all(
        source_dfs[table.name].selectExpr(
            f"'{table.name}' AS table_name", f"{table.key} AS old_id"
        )
        for table in ENTITY_TABLES
    )
    first_ids = {table.name: table.first_id for table in ENTITY_TABLES}
    mapping_df, next_ids = assign_ids_by_group(
        old_ids.distinct(), "new_id", "table_name", ["old_id"], first_ids
    )
    key_maps = {
        name: mapping_df.where(col("table_name") == name).drop("table_name")
        for name in first_ids
    }

    store = Store(spark, store_dir)
    with store.change(from_scratch=True) as txn:
        for table in BUSINESS_TABLES:
            txn.replace(table.name, remap_keys(table, source_dfs[table.name], key_maps))
        for table in ENTITY_TABLES:
            txn.replace(key_map_table_name(table), key_maps[table.name])
        for table in AUDIT_TABLES:
            txn.declare(table)
        txn.counters.update(next_ids)

    old_keys = store[key_map_table_name(INTERACTIONS)].toDF(
        "old_interaction_id", INTERACTIONS.key
    )
    interactions_df = store[INTERACTIONS.name].join(old_keys, INTERACTIONS.key)
    return interactions_df.select("old_interaction_id", *INTERACTIONS.columns)


def remap_keys(
    table: Table, df: DataFrame, key_maps: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace primary and foreign keys using each table's (old_id, new_id) mapping."""
    if table.has_sequence:
        # The primary key cannot be skewed, and deduplication has already partitioned the data by it.
        primary_key_map = key_maps[table.name].toDF(table.key, "new_id")
        df = df.dropDuplicates([table.key]).join(primary_key_map, table.key, "left")
        df = df.withColumn(table.key, col("new_id")).select(table.columns)
    for fk in table.foreign_keys:
        df = lookup(df, key_maps[fk.parent].toDF(fk.column, "new_id"), fk.column)
        df = df.withColumn(fk.column, col("new_id")).select(table.columns)
    return df
