"""Data quality gate that validates a delivery against every declared constraint in a single report."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, create_map, lit

from earshot.operators.constraints import (
    ConstraintError,
    orphans,
    primary_key_name,
    primary_key_violations,
    build_row_rules,
    unique_key_name,
    unique_violations,
)
from earshot.operators.frames import union_all
from earshot.schema import BUSINESS_TABLES, Table
from earshot.session import run_in_parallel
from earshot.sources.store import Store
from earshot.sources.tables import Source, read_business_tables

CONSTRAINT_REPORT = "constraint_report"


def check_all_constraints(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write and return a report with one row per constraint, whether it passed or failed.

    With `strict`, a failed constraint raises `ConstraintError` after the report is written.
    """
    output_store = Store(spark, output_dir)
    with output_store.change() as txn:
        txn.replace(
            CONSTRAINT_REPORT, constraint_report(read_business_tables(spark, source))
        )
    report_df = output_store[CONSTRAINT_REPORT]
    if strict and (failures := report_df.where(~col("passed")).collect()):
        failed_names = sorted(
            f"{row.table_name}.{row.constraint_name}" for row in failures
        )
        raise ConstraintError(f"the delivery breaks {', '.join(failed_names)}")
    return report_df


def constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count checked and violating rows for each constraint independently."""
    checks = []
    for table in BUSINESS_TABLES:
        df = tables[table.name]
        checks += [partial(_count_row_violations, table, df)]
        checks += [
            partial(unique_violations, table, df, column)
            for column in table.unique_columns
        ]
        checks += [
            partial(orphans, table, df, fk, tables[fk.parent])
            for fk in table.foreign_keys
        ]
        checks += [partial(primary_key_violations, table, df)]
    result_dfs = run_in_parallel(
        tables[BUSINESS_TABLES[0].name].sparkSession, operator.call, checks
    )
    return (
        union_all(result_dfs)
        .groupBy("table_name", "constraint_name")
        .agg(F.sum("rows_checked").alias("rows_checked"), F.sum("n").alias("bad_rows"))
        .withColumn("passed", col("bad_rows") == 0)
    )


def _get_constraint_names(table: Table) -> list[str]:
    return [
        primary_key_name(table),
        *(unique_key_name(table, column) for column in table.unique_columns),
        *build_row_rules(table),
        *(fk.name for fk in table.foreign_keys),
    ]


def _count_row_violations(table: Table, rows: DataFrame) -> DataFrame:
    """Return one row per constraint with the table's row count and the number of row-level violations."""
    violation_counts = {
        name: count_if(condition) for name, condition in build_row_rules(table).items()
    }
    map_args = [
        arg
        for name in _get_constraint_names(table)
        for arg in (name, violation_counts.get(name, 0))
    ]
    totals_df = rows.agg(
        count("*").alias("rows_checked"),
        create_map(*map(lit, map_args)).alias("broken"),
    )
    return totals_df.selectExpr(
        f"'{table.name}' AS table_name",
        "rows_checked",
        "explode(broken) AS (constraint_name, n)",
    )
