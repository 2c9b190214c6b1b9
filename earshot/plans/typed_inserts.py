"""Parse insert statement literals into rows: cast types, apply defaults and assign keys.

These jobs do not validate constraints. `earshot.plans.inserts` combines the steps and adds validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from earshot.operators.joins import flag_known, lookup
from earshot.operators.ordering import fill_missing_ids, assign_ids_by_group
from earshot.schema import (
    DEVICES,
    INSERT_ROWS,
    INTERACTIONS,
    SKILLS,
    STORED_TABLES,
    TABLES,
    USER_AUDIT_LOG,
)
from earshot.session import materialize
from earshot.sources.insert_feed import (
    case_by_table,
    read_inserts,
    is_column_supplied,
    parse_table_rows,
    read_valid_inserts,
    is_well_formed,
)
from earshot.sources.store import Store, open_store
from earshot.sources.tables import Source


def load_literal_rows(
    spark: SparkSession, source: Source, table_name: str = SKILLS.name
) -> DataFrame:
    """Parse a table's valid insert rows into a typed DataFrame, regardless of their column order."""
    table = TABLES[table_name]
    return read_valid_inserts(spark, source, table).select("row_id", *table.columns)


def load_fill_defaults(
    spark: SparkSession, source: Source, table_name: str = USER_AUDIT_LOG.name
) -> DataFrame:
    """Default omitted audit timestamps to the statement time, preserving explicit nulls."""
    return load_literal_rows(spark, source, table_name).drop(TABLES[table_name].key)


def load_coerce_types(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    table_name: str = DEVICES.name,
) -> DataFrame:
    """Cast a table's well-formed insert rows to its schema, listing failed casts in `bad_columns`.

    Malformed rows and rows with a failed cast are quarantined in raw form in `unconverted_<table>`.
    """
    table = TABLES[table_name]
    parsed_df = parse_table_rows(read_inserts(spark, source, table), table)
    invalid_df = parsed_df.where(isnotnull("flaw"))
    with Store(spark, store_dir).change() as txn:
        txn.replace(
            f"unconverted_{table.name}",
            invalid_df.select(*INSERT_ROWS.columns, col("flaw").alias("reason")),
        )
    return parsed_df.where(is_well_formed([table])).select(
        "row_id", *table.columns, "bad_columns"
    )


def load_sequence_ids(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Assign consecutive sequence IDs, in row order, to insert rows that omit their primary key."""
    store = Store(spark, store_dir)
    tables = [table for table in STORED_TABLES if table.has_sequence]
    missing_key_df = read_inserts(spark, source, *tables).where(
        is_well_formed(tables)
        & ~case_by_table(tables, lambda table: is_column_supplied(table.key))
    )
    start_ids = {table.name: store.next_id(table) for table in tables}
    with_ids_df, next_ids = assign_ids_by_group(
        missing_key_df.select("row_id", "table_name"),
        "new_id",
        "table_name",
        ["row_id"],
        start_ids,
    )
    with store.change() as txn:
        txn.counters.update(next_ids)
    return with_ids_df


def load_explicit_ids(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    table_name: str = INTERACTIONS.name,
) -> DataFrame:
    """Assign IDs to insert rows, preserving explicit keys and continuing the sequence above them.

    An explicit key is flagged in `collides` if it already exists in the table or in an earlier row.
    Generated keys never collide.
    """
    table = TABLES[table_name]
    store = open_store(spark, source, store_dir, [table])
    inserts_df = (
        read_valid_inserts(spark, source, table)
        .select(
            "row_id",
            "table_name",
            table.key,
            is_column_supplied(table.key).alias("supplied"),
        )
        .where(isnotnull(table.key) | ~col("supplied"))
    )
    start_ids = {table.name: store.next_id(table)}
    with_ids_df = materialize(
        fill_missing_ids(inserts_df, table.key, "table_name", ["row_id"], start_ids)
    )
    with store.change() as txn:
        txn.move_sequence_past(table, with_ids_df)

    first_rows_df = with_ids_df.groupBy(table.key).agg(
        F.min("row_id").alias("first_row_id")
    )
    flagged_df = flag_known(
        lookup(with_ids_df, first_rows_df, table.key),
        store[table.name],
        table.key,
        "taken",
    )
    is_collision = col("taken") | (col("first_row_id") < col("row_id"))
    return flagged_df.select(
        "row_id", table.key, "supplied", is_collision.alias("collides")
    )
