"""Parse the feed of insert statements, whose values arrive as strings, into typed rows.

A column name has the same type and length limit in every table. Each literal can therefore be
validated independently, in a single pass over the feed, regardless of the target table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from earshot.functions.literals import parse_literal
from earshot.functions.text import too_long
from earshot.schema import INSERT_ROWS, Field, Table
from earshot.sources.tables import Source, read_table


def read_inserts(spark: SparkSession, source: Source, *tables: Table) -> DataFrame:
    """Read the feed rows that target the given tables."""
    feed_df = read_table(spark, source, INSERT_ROWS)
    return feed_df.where(col("table_name").isin([table.name for table in tables]))


def targets_table(table: Table) -> Column:
    """Check whether a row's `table_name` matches `table`."""
    return expr(f"table_name = '{table.name}'")


def case_by_table(
    tables: Sequence[Table], build_expr: Callable[[Table], Column]
) -> Column:
    """Select an expression by the row's target table, or null if the target is not in `tables`."""
    return coalesce(
        *(when(targets_table(table), build_expr(table)) for table in tables)
    )


def is_column_supplied(column: str) -> Column:
    """Check whether a row's column list includes `column`, regardless of its value."""
    return expr(f"array_position(column_names, '{column}') > 0")


def is_well_formed(tables: Sequence[Table]) -> Column:
    """Check whether a row lists distinct columns of one of `tables` and has one literal for each."""
    schema_columns = case_by_table(
        tables, lambda table: expr(f"split('{','.join(table.columns)}', ',')")
    )
    num_known = array_size(array_intersect("column_names", schema_columns))
    num_supplied = size("column_names")
    return coalesce(
        (num_known == num_supplied) & (array_size("literals") == num_supplied),
        lit(False),
    )


def add_validation_errors(feed_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Add `bad_columns` (columns with unparsable literals) and `flaw` (why the row is invalid)."""
    invalid_columns = _find_failing_columns(
        tables,
        trait=lambda field: field.type != "string" and field.type,
        fails=lambda literal, type_name: literal.isNotNull()
        & parse_literal(literal, type_name).isNull(),
    )
    error = when(
        is_well_formed(tables), expr("'bad_literal:' || bad_columns")
    ).otherwise("malformed")
    return (
        feed_df.withColumn("bad_columns", array_join(sort_array(invalid_columns), ","))
        .withColumn("bad_columns", expr("nullif(bad_columns, '')"))
        .withColumn("flaw", error)
    )


def find_overlong_columns(tables: Sequence[Table]) -> Column:
    """Return the names of the columns whose literal exceeds the length limit."""
    return _find_failing_columns(
        tables, trait=lambda field: field.limit, fails=too_long
    )


def add_typed_columns(feed_df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Add typed columns. Omitted columns get their default or null; unparsable literals become null."""
    raw_columns, typed_columns = {}, {}
    for field in fields:
        position = f"CAST(array_position(column_names, '{field.name}') AS int)"
        raw_columns[field.name] = expr(f"get(literals, {position} - 1)")
        value = parse_literal(col(field.name), field.type)
        if field.defaults_to_now:
            value = when(is_column_supplied(field.name), value).otherwise(
                col("issued_at")
            )
        typed_columns[field.name] = value
    return feed_df.withColumns(raw_columns).withColumns(typed_columns)


def parse_table_rows(feed_df: DataFrame, table: Table) -> DataFrame:
    """Add validation errors and typed columns to the feed rows for one table."""
    return add_typed_columns(add_validation_errors(feed_df, [table]), table.fields)


def read_valid_inserts(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read one table's typed feed rows, dropping malformed rows and those with unparsable literals."""
    return parse_table_rows(read_inserts(spark, source, table), table).where(
        isnull("flaw")
    )


def _find_failing_columns(
    tables: Sequence[Table],
    trait: Callable[[Field], Hashable],
    fails: Callable[[Column, Hashable], Column],
) -> Column:
    """Return the names of the columns whose literal violates a constraint, such as a length limit.

    `trait` returns a field's constraint (falsy if it has none), and `fails` tests for a violation.
    """
    names_by_constraint = defaultdict(set)
    for table in tables:
        for field in filter(trait, table.fields):
            names_by_constraint[trait(field)].add(field.name)

    def is_invalid(name: Column, index: Column) -> Column:
        literal = get("literals", index)
        return coalesce(
            *(
                when(name.isin(sorted(names)), fails(literal, constraint))
                for constraint, names in names_by_constraint.items()
            )
        )

    return F.filter("column_names", is_invalid)
