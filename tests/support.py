"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from earshot.schema import BUSINESS_TABLES, FEEDS, Table
from earshot.sources.store import Store

Rows = Sequence[Mapping[str, Any]]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
# The DuckDB types that stand for each Spark type. DuckDB widens sums, and counts only in 64 bits.
SQL_TYPES = {
    "bigint": {"BIGINT", "HUGEINT"},
    "int": {"INTEGER", "BIGINT"},
    "double": {"DOUBLE"},
    "boolean": {"BOOLEAN"},
    "string": {"VARCHAR"},
    "date": {"DATE"},
    "timestamp_ntz": {"TIMESTAMP"},
    "array<bigint>": {"BIGINT[]"},
}


class SimulatedStop(Exception):
    """Stands for a job that is killed."""


def write_rows(path: Path, table: Table, rows: Rows) -> None:
    """Write one Parquet file. A column that a row leaves out is null."""
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in table.fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_delivery(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all tables and feeds; those that `tables` leaves out are empty."""
    for table in BUSINESS_TABLES + FEEDS:
        write_rows(folder / f"{table.name}.parquet", table, tables.get(table.name, []))
    return str(folder)


def collect_dicts(frame: DataFrame) -> list[dict[str, Any]]:
    return frame.toArrow().to_pylist()


def collect_tuples(frame: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(frame)]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Rows as a multiset, with floating-point numbers rounded to ten digits."""

    def comparable(value: Any) -> Any:
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    rows = collect_tuples(rows) if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(comparable, row)) for row in rows)


def snapshot(store: Store, names: Iterable[str]) -> dict[str, Counter]:
    return {name: to_multiset(store[name]) for name in names}


def run_sql(delivery: str, sql: str) -> tuple[dict[str, str], list[tuple]]:
    """The columns, with their types, and the rows that DuckDB finds over a delivery."""
    with duckdb.connect() as database:
        for table in BUSINESS_TABLES + FEEDS:
            database.sql(
                f"CREATE VIEW {table.name} AS FROM '{delivery}/{table.name}.parquet'"
            )
        result = database.sql(sql)
        return (
            dict(zip(result.columns, map(str, result.types), strict=True)),
            result.fetchall(),
        )


def assert_matches_sql(frame: DataFrame, delivery: str, sql: str) -> None:
    columns, rows = run_sql(delivery, sql)
    assert frame.columns == list(columns)
    assert [
        name
        for name, type_name in frame.dtypes
        if columns[name] not in SQL_TYPES[type_name]
    ] == []
    assert to_multiset(frame) == to_multiset(rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at_publish(
    root: str, number: int, published: bool = False
) -> Iterator[None]:
    """Expect the block to die at its `number`-th publish to a store, just before it or after."""
    original, calls = Store.publish, []

    def publish(store: Store, *state: Any) -> None:
        watched = store.root.endswith(root)
        calls.extend([store] if watched else [])
        stops = watched and len(calls) >= number
        if published or not stops:
            original(store, *state)
        if stops:
            raise SimulatedStop

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as stop:
        patch.setattr(Store, "publish", publish)
        yield
    assert stop.type is SimulatedStop or SimulatedStop.__name__ in str(stop.value)
