"""Find the rows that violate each type of declared constraint.

Every report has the columns (table_name, constraint_name, row_key, n), where n is a row count.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.operators import constraints
from earshot.operators.frames import union_all
from earshot.operators.joins import matching
from earshot.schema import BUSINESS_TABLES, ENTITY_TABLES, LINK_TABLES, USERS, Table
from earshot.session import run_in_parallel
from earshot.sources.requests import REKEY, read_requests
from earshot.sources.tables import Source, read_business_tables, read_table


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate or null single-column primary keys."""
    return _find_key_violations(spark, source, ENTITY_TABLES)


def check_composite_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find composite keys in the link tables that are duplicated or contain a null."""
    return _find_key_violations(spark, source, LINK_TABLES)


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find email addresses shared by multiple accounts, using an exact, case-sensitive match."""
    return constraints.unique_violations(
        USERS, read_table(spark, source, USERS), "email"
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows with a null in a required column."""
    return _count_rule_violations(spark, source, constraints.missing_values)


def check_string_length(spark: SparkSession, source: Source) -> DataFrame:
    """Find strings that exceed their column's maximum length, ignoring trailing spaces."""
    return _count_rule_violations(spark, source, constraints.overlong_values)


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphan rows whose foreign key references a nonexistent parent."""
    tables = read_business_tables(spark, source)
    checks = [
        partial(constraints.orphans, table, tables[table.name], fk, tables[fk.parent])
        for table in BUSINESS_TABLES
        for fk in table.foreign_keys
    ]
    return constraints.aggregate_violations(
        run_in_parallel(spark, operator.call, checks)
    )


def check_key_update(spark: SparkSession, source: Source) -> DataFrame:
    """Find requested key updates that must be rejected because other rows reference the old key."""
    tables = read_business_tables(spark, source)

    def find_blocking_references(table: Table) -> DataFrame:
        requests_df = read_requests(spark, source, REKEY, table)
        key_changes_df = requests_df.where(col("new_id") != col(table.key))
        existing_df = matching(tables[table.name], key_changes_df, table.key)
        return constraints.find_referencing_rows(
            table, constraints.select_distinct_keys(table, existing_df), tables
        )

    return constraints.aggregate_violations(
        map(find_blocking_references, ENTITY_TABLES)
    )


def _find_key_violations(
    spark: SparkSession, source: Source, tables: tuple[Table, ...]
) -> DataFrame:
    return union_all(
        constraints.primary_key_violations(table, read_table(spark, source, table))
        for table in tables
    )


def _count_rule_violations(
    spark: SparkSession, source: Source, rules_of: Callable[[Table], dict[str, Column]]
) -> DataFrame:
    return constraints.aggregate_violations(
        constraints.find_rule_violations(table, read_table(spark, source, table), rules)
        for table in BUSINESS_TABLES
        if (rules := rules_of(table))
    )
