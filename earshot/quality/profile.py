"""Column-level profiling of the business tables, for reviewing a delivery before it is loaded."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count

from earshot.operators.frames import from_rows
from earshot.schema import BUSINESS_TABLES, Field
from earshot.session import run_in_parallel
from earshot.sources.store import Store
from earshot.sources.tables import Source, read_business_tables

COLUMN_PROFILE = "column_profile"

_PROFILED_COLUMNS = [
    (table, field) for table in BUSINESS_TABLES for field in table.fields
]
_PROFILE_SCHEMA = (
    "table_name string, column_name string, n_rows bigint, n_null bigint, n_distinct bigint,"
    " min_value string, max_value string, top_value string, top_count bigint, max_length int, n_blank bigint"
)


def profile_delivery(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Compute exact column statistics: null and distinct counts, min/max, mode and max string length.

    Duplicate rows are counted. Ties for the mode go to the smallest value; NaN sorts above all other numbers.
    `n_blank` counts strings that are empty or all spaces. Each column is scanned once in a separate job, so
    a task holds values from only one column, and values are partially aggregated before the shuffle. The
    result is written to `column_profile` in the output directory.
    """
    tables = read_business_tables(spark, source)
    stats_dfs = [
        _aggregate_column_stats(tables[table.name], field)
        for table, field in _PROFILED_COLUMNS
    ]
    stats_rows = run_in_parallel(spark, lambda df: df.collect()[0], stats_dfs)
    profile_rows = [
        (table.name, field.name, *_format_column_stats(field, row))
        for (table, field), row in zip(_PROFILED_COLUMNS, stats_rows, strict=True)
    ]
    output_store = Store(spark, output_dir)
    with output_store.change() as txn:
        txn.replace(
            COLUMN_PROFILE, from_rows(spark, profile_rows, _PROFILE_SCHEMA).coalesce(1)
        )
    return output_store[COLUMN_PROFILE]


def _aggregate_column_stats(df: DataFrame, field: Field) -> DataFrame:
    """Return one row of column statistics, casting dates and timestamps to strings to avoid time zone conversion."""
    value_counts_df = df.groupBy(col(field.name).cast(field.type).alias("value")).agg(
        count("*").alias("n")
    )
    output_type = "double" if field.type == "double" else "string"
    agg_exprs = [
        "zeroifnull(sum(n)) AS n_rows",
        "zeroifnull(sum(IF(value IS NULL, n, 0))) AS n_null",
        "count(value) AS n_distinct",
        f"CAST(min(value) AS {output_type}) AS least",
        f"CAST(max(value) AS {output_type}) AS greatest",
        f"CAST(min(IF(value IS NULL, NULL, struct(-n, value))).value AS {output_type}) AS top",
        "zeroifnull(max(IF(value IS NULL, 0, n))) AS top_count",
    ]
    if field.type == "string":
        agg_exprs.append("max(length(value)) AS max_length")
        agg_exprs.append("zeroifnull(sum(IF(trim(value) = '', n, 0))) AS n_blank")
    return value_counts_df.selectExpr(*agg_exprs)


def _format_column_stats(field: Field, stats: Row) -> tuple:
    summary_values = (stats.least, stats.greatest, stats.top)
    return (
        stats.n_rows,
        stats.n_null,
        stats.n_distinct,
        *(
            None if value is None else _format_value(field, value)
            for value in summary_values
        ),
        stats.top_count,
        *(
            (stats.max_length, stats.n_blank)
            if field.type == "string"
            else (None, None)
        ),
    )


def _format_value(field: Field, value: str | float) -> str:
    """Format timestamps with microsecond precision and doubles as the shortest plain decimal that round-trips."""
    if field.type == "timestamp_ntz":
        seconds, _, fraction = value.partition(".")
        return f"{seconds}.{fraction:0<6}"
    if field.type != "double":
        return value
    if math.isfinite(value):
        return np.format_float_positional(value + 0.0, trim="0")
    return "NaN" if math.isnan(value) else "Infinity" if value > 0 else "-Infinity"
