"""Readers for the declared tables and feeds.

Every job takes a `source`: an input folder that contains `<table>.parquet` for each table, or any
mapping from table names to DataFrames, such as a `Store`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earshot.schema import BUSINESS_TABLES, Table
from earshot.sources.filesystem import FileSystem

Source = str | Mapping[str, DataFrame]


class SchemaError(ValueError):
    """Raised when a DataFrame does not match its table's declared schema."""


def table_path(folder: str, table: Table) -> str:
    """Return the path of a table's file or folder within an input folder."""
    return f"{folder}/{table.name}.parquet"


def has_table(spark: SparkSession, source: Source, table: Table) -> bool:
    """Check whether `source` contains a table."""
    if isinstance(source, Mapping):
        return table.name in source
    return FileSystem(spark, str(source)).exists(table_path(source, table))


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table with its declared schema, without deduplicating redelivered rows."""
    if isinstance(source, Mapping):
        return source[table.name]
    return spark.read.schema(table.ddl).parquet(table_path(source, table))


def read_business_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Read all eight business tables, keyed by name."""
    return {table.name: read_table(spark, source, table) for table in BUSINESS_TABLES}


def read_deduplicated(
    spark: SparkSession, source: Source, table: Table, *columns: str
) -> DataFrame:
    """Read a table's key and the given columns, deduplicating redelivered rows.

    Rows that share a key are exact duplicates, so `distinct` works on any projection that includes
    the key. It runs as a hash aggregate, which drops duplicates before the shuffle.
    """
    return read_table(spark, source, table).select(table.key, *columns).distinct()


def read_verified(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table and validate its actual schema against the declared one.

    Reading with an explicit schema fills missing columns with nulls, which a load must not persist.
    """
    if isinstance(source, Mapping):
        df = source[table.name]
    else:
        df = spark.read.parquet(table_path(source, table))
    verify_schema(table, df.schema)
    return df.select(table.columns)


def verify_schema(table: Table, schema: StructType) -> None:
    """Raise `SchemaError` unless `schema` has exactly the table's columns and types."""
    actual_types = {field.name: field.dataType.simpleString() for field in schema}
    if len(schema) != len(table.fields) or actual_types != {
        field.name: field.type for field in table.fields
    }:
        raise SchemaError(
            f"{table.name} must have ({table.ddl}), not {schema.simpleString()}"
        )


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 0
) -> DataFrame:
    """Stream a table's files from an input folder with its declared schema."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a folder or a glob. Use a glob so the table can also be a single file.
    return reader.parquet(f"{folder}/{{{table.name}.parquet}}")
