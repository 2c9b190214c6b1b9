"""Row-level expressions and table-level checks for the declared constraints.

Each check returns violations as (table_name, constraint_name, row_key, n), where n is a row count.
`aggregate_violations` combines any number of checks into one row per key with a single shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    stack,
    when,
)

from earshot.functions.keys import row_key
from earshot.functions.text import trim_excess_spaces, too_long
from earshot.operators.frames import salted_sum_by_key, estimate_num_tasks, union_all
from earshot.operators.joins import lookup
from earshot.operators.membership import KeySet
from earshot.schema import TABLES, ForeignKey, Table, get_referencing_keys
from earshot.session import materialize


class ConstraintError(ValueError):
    """Raised when rows violate a declared constraint."""


def primary_key_name(table: Table) -> str:
    """Return the primary key constraint name used in reports and quarantine records."""
    return f"{table.name}_pkey"


def unique_key_name(table: Table, column: str) -> str:
    """Return a column's unique constraint name used in reports and quarantine records."""
    return f"{table.name}_{column}_key"


def key_constraint_names(table: Table) -> list[str]:
    """Return the primary key constraint name, followed by each unique constraint name."""
    return [
        primary_key_name(table),
        *(unique_key_name(table, column) for column in table.unique_columns),
    ]


def missing_values(
    table: Table, columns: Collection[str] | None = None
) -> dict[str, Column]:
    """Map each NOT NULL constraint name to its violation condition."""
    return {
        f"{field.name}_not_null": isnull(field.name)
        for field in table.fields
        if field.required and (columns is None or field.name in columns)
    }


def overlong_values(
    table: Table, columns: Collection[str] | None = None
) -> dict[str, Column]:
    """Map each maximum-length constraint name to its violation condition."""
    return {
        f"{field.name}_length": too_long(field.name, field.limit)
        for field in table.fields
        if field.limit and (columns is None or field.name in columns)
    }


def build_row_rules(
    table: Table, columns: Collection[str] | None = None
) -> dict[str, Column]:
    """Map each row-level constraint name to its violation condition."""
    return missing_values(table, columns) | overlong_values(table, columns)


def first_violated_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first violated rule, or null if there is none."""
    violated_names = [when(is_violated, name) for name, is_violated in rules.items()]
    return coalesce(*violated_names, lit(None).cast("string"))


def trimmed_text_columns(
    table: Table, columns: Collection[str] | None = None
) -> dict[str, Column]:
    """Return `withColumns` expressions that trim excess trailing spaces from length-limited columns."""
    return {
        field.name: trim_excess_spaces(field.name, field.limit)
        for field in table.fields
        if field.limit and (columns is None or field.name in columns)
    }


def aggregate_violations(violations: Iterable[DataFrame]) -> DataFrame:
    """Aggregate violations from several checks into one row per table, constraint and key."""
    grouped = union_all(violations).groupBy("table_name", "constraint_name", "row_key")
    return grouped.agg(F.sum("n").alias("n"))


def primary_key_violations(table: Table, rows: DataFrame) -> DataFrame:
    """Return one violation per primary key that is duplicated or contains a null."""
    key = table.primary_key
    violation_sql = " OR ".join(["count > 1", *(f"{column} IS NULL" for column in key)])
    return _format_violations(
        _count_by_key(rows, key).where(violation_sql),
        table,
        primary_key_name(table),
        key,
        "count",
    )


def unique_violations(table: Table, rows: DataFrame, column: str) -> DataFrame:
    """Return one violation per duplicated non-null value in a unique column."""
    duplicates = _count_by_key(rows.where(isnotnull(column)), [column]).where(
        "count > 1"
    )
    return _format_violations(
        duplicates, table, unique_key_name(table, column), [column], "count"
    )


def find_rule_violations(
    table: Table, rows: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Find violations of all `rules` in a single scan."""
    stack_args = [
        arg for name, is_violated in rules.items() for arg in (lit(name), is_violated)
    ]
    stacked = rows.select(
        *table.primary_key, stack(lit(len(rules)), *stack_args).alias("rule", "broken")
    )
    return _format_violations(
        stacked.where("broken"), table, col("rule"), table.primary_key
    )


def orphans(
    table: Table, rows: DataFrame, key: ForeignKey, parents: DataFrame
) -> DataFrame:
    """Return violations for rows whose non-null foreign key has no match in `parents`.

    For large tables, only the key columns are compared first, and only rows with a missing key are joined.
    """
    children = rows.where(isnotnull(key.column))
    keys = children.selectExpr(key.column, "0L AS held").union(
        parents.selectExpr(key.column, "1L")
    )
    if (num_tasks := estimate_num_tasks(keys)) > 1:
        missing_keys = (
            salted_sum_by_key(keys, [key.column], num_tasks)
            .where("held = 0")
            .drop("held")
        )
        orphan_rows = KeySet(materialize(missing_keys), key.column).matching(children)
    else:
        orphan_rows = lookup(
            children,
            select_distinct_keys(TABLES[key.parent], parents),
            key.column,
            "left_anti",
        )
    return _format_violations(orphan_rows, table, key.name, table.primary_key)


def find_referencing_rows(
    table: Table, old_keys: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find child rows that block changes to the distinct `old_keys`, reported under the referenced key."""
    references = union_all(
        tables[child.name].selectExpr(
            f"'{child.name}' AS table_name",
            f"'{key.name}' AS constraint_name",
            key.column,
        )
        for child, key in get_referencing_keys(table)
    )
    return lookup(references, old_keys, table.key, "left_semi").select(
        "table_name",
        "constraint_name",
        row_key(table.key).alias("row_key"),
        expr("1L AS n"),
    )


def flag_existing_keys(
    rows: DataFrame, table: Table, stored: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's key exists in the `stored` rows of `table`."""
    keys = select_distinct_keys(table, stored).withColumn(flag_col, lit(True))
    return lookup(rows, keys, table.key).select(
        *rows.columns, isnotnull(flag_col).alias(flag_col)
    )


def select_distinct_keys(table: Table, rows: DataFrame) -> DataFrame:
    """Select a table's keys, shuffling to deduplicate only if its rows can be redelivered."""
    keys = rows.select(table.key)
    return keys.distinct() if table.redelivered else keys


def _count_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    keys = rows.selectExpr(*key, "1L AS count")
    return salted_sum_by_key(keys, key, estimate_num_tasks(keys))


def _format_violations(
    rows: DataFrame,
    table: Table,
    constraint: Column | str,
    key: Sequence[str],
    count: str = "1L",
) -> DataFrame:
    return rows.select(
        expr(f"'{table.name}' AS table_name"),
        lit(constraint).alias("constraint_name"),
        row_key(*key).alias("row_key"),
        expr(f"{count} AS n"),
    )
