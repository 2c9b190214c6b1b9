"""Skew-resistant row numbering and running aggregates over ordered data.

A window partitioned by a key sends all rows of that key to one task, and an unpartitioned window
sends it the whole table. Here the rows are first range-partitioned into evenly sized slices. Windows
run within each slice, and one summary row per slice and key carries results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    concat,
    count,
    create_map,
    desc,
    expr,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    try_add,
    when,
    zeroifnull,
)

from earshot.operators.frames import from_rows
from earshot.session import materialize

SLICE_COL = "_slice"
POSITION_COL = "_position"
MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class ScanAggregate:
    """A running aggregate over the preceding rows, or over the following rows if `backwards` is set.

    `running` aggregates over an ordered window and `total` over a whole slice. `combine` merges the
    result from the row's own slice with the result from all preceding (or following) slices.
    """

    value: Column
    running: Callable[[Column], Column]
    total: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def window(self, partition_cols: Sequence[str], order_col: str) -> WindowSpec:
        spec = Window.partitionBy(*partition_cols).orderBy(
            desc(order_col) if self.backwards else order_col
        )
        return spec.rowsBetween(Window.unboundedPreceding, -1)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _position_if_not_null(value: Column) -> Column:
    return when(value.isNotNull(), F.col(POSITION_COL))


def last_before(value: Column) -> ScanAggregate:
    """Take the last non-null value in the preceding rows. To propagate a null, wrap it in a struct."""
    return ScanAggregate(
        value,
        _last_non_null,
        lambda col: max_by(col, _position_if_not_null(col)),
        coalesce,
    )


def first_after(value: Column) -> ScanAggregate:
    """Take the first non-null value in the following rows."""
    return ScanAggregate(
        value,
        _last_non_null,
        lambda col: min_by(col, _position_if_not_null(col)),
        coalesce,
        True,
    )


def max_before(value: Column) -> ScanAggregate:
    """Take the maximum value in the preceding rows."""
    return ScanAggregate(value, F.max, F.max, greatest)


def count_before(condition: Column) -> ScanAggregate:
    """Count the preceding rows that match a condition."""
    return ScanAggregate(
        condition.cast("bigint"),
        F.sum,
        F.sum,
        lambda in_slice, cross_slice: zeroifnull(in_slice) + zeroifnull(cross_slice),
    )


@dataclass(frozen=True)
class SlicedRows:
    """Rows with slice and position columns, both of which increase in sort order.

    `at_cuts` maps the leading sort column to its values that may span a slice boundary.
    """

    rows: DataFrame
    slices: int
    at_cuts: Mapping[str, list]

    def where(self, condition: Column) -> SlicedRows:
        """Filter the rows by a condition, preserving their order."""
        return replace(self, rows=self.rows.where(condition))

    def scan(self, key: str, **folds: ScanAggregate) -> SlicedRows:
        """Add a column per aggregate in `folds`, computed over the other rows with the same non-null `key`."""
        df = self.rows.withColumns(
            {
                name: agg.running(agg.value).over(
                    agg.window([SLICE_COL, key], POSITION_COL)
                )
                for name, agg in folds.items()
            }
        )
        if self.slices > 1:
            df = df.join(self._from_other_slices(key, folds), [SLICE_COL, key], "left")
        else:
            df = df.withColumns({f"_far_{name}": lit(None) for name in folds})
        combined_cols = {
            name: agg.combine(F.col(name), F.col(f"_far_{name}"))
            for name, agg in folds.items()
        }
        return replace(
            self, rows=df.withColumns(combined_cols).select(*self.rows.columns, *folds)
        )

    def _from_other_slices(
        self, key: str, folds: Mapping[str, ScanAggregate]
    ) -> DataFrame:
        df = self.rows
        if key in self.at_cuts:
            df = df.where(F.col(key).isin(self.at_cuts[key]))
        slice_totals = df.groupBy(SLICE_COL, key).agg(
            *(agg.total(agg.value).alias(name) for name, agg in folds.items())
        )
        return slice_totals.select(
            SLICE_COL,
            key,
            *(
                agg.running(F.col(name))
                .over(agg.window([key], SLICE_COL))
                .alias(f"_far_{name}")
                for name, agg in folds.items()
            ),
        )


def _assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and add slice and position columns.

    The result is materialized because Spark resamples the range bounds on every evaluation. Ties are
    broken by source partition, so even duplicates of a single row can be spread over many slices.
    """
    order_by = [*order_by, "_source"]
    partitioned = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        *order_by
    )
    slice_cols = {
        SLICE_COL: spark_partition_id(),
        POSITION_COL: monotonically_increasing_id(),
    }
    return materialize(
        partitioned.sortWithinPartitions(*order_by)
        .withColumns(slice_cols)
        .drop("_source")
    )


def slice_by_order(
    df: DataFrame, leading_col: str, *order_by: Column | str
) -> SlicedRows:
    """Slice rows by a sort order in which only duplicates may tie. Scans by `leading_col` are cheapest."""
    sliced = _assign_range_slices(df, [leading_col, *order_by])
    lower_bounds = sliced.groupBy(SLICE_COL).agg(F.min(leading_col)).collect()
    return SlicedRows(
        sliced,
        len(lower_bounds),
        {leading_col: [value for _, value in sorted(lower_bounds)[1:]]},
    )


def slice_by_counter(
    df: DataFrame, counter_col: str, max_counter: int, slice_width: int
) -> SlicedRows:
    """Slice rows by a counter ranging from 0 to `max_counter`, which avoids sampling.

    Each key must have at most one row per counter value.
    """
    slice_cols = {
        SLICE_COL: expr(f"{counter_col} div {slice_width}"),
        POSITION_COL: F.col(counter_col),
    }
    return SlicedRows(df.withColumns(slice_cols), max_counter // slice_width + 1, {})


def assign_ids_by_group(
    df: DataFrame,
    id_col: str,
    group_col: str,
    order_by: Sequence[Column | str],
    start_ids: Mapping[str, int],
) -> tuple[DataFrame, dict[str, int]]:
    """Assign consecutive ids within each group from its start id. Return the rows and each group's next id.

    `group_col` must contain a key of `start_ids`, or null for rows that should not get an id.
    """
    sliced = _assign_range_slices(df, [group_col, *order_by])
    grouped = sliced.where(F.col(group_col).isNotNull()).groupBy(SLICE_COL, group_col)
    next_ids, offsets = dict(start_ids), []
    for slice_id, group, first_position, row_count in sorted(
        grouped.agg(F.min(POSITION_COL), count("*")).collect()
    ):
        offsets.append((slice_id, group, next_ids[group] - first_position))
        next_ids[group] += row_count
        if next_ids[group] - 1 > MAX_ID:
            raise OverflowError(f"the ids of {group} no longer fit in 64 bits")
    # Safe to broadcast: there is one offset per shuffle partition and group, regardless of row count.
    ddl = f"{SLICE_COL} int, {group_col} string, _shift bigint"
    with_offsets = sliced.join(
        broadcast(from_rows(df.sparkSession, offsets, ddl)),
        [SLICE_COL, group_col],
        "left",
    )
    return (
        with_offsets.select(
            *df.columns, (F.col(POSITION_COL) + F.col("_shift")).alias(id_col)
        ),
        next_ids,
    )


def assign_sequential_ids(
    df: DataFrame, id_col: str, order_by: Sequence[Column | str], start: int = 1
) -> tuple[DataFrame, int]:
    """Assign consecutive ids from `start`. Return the rows and the next available id."""
    single_group = df.withColumn("_sequence", lit(id_col))
    with_ids, next_ids = assign_ids_by_group(
        single_group, id_col, "_sequence", order_by, {id_col: start}
    )
    return with_ids.drop("_sequence"), next_ids[id_col]


def fill_missing_ids(
    df: DataFrame,
    id_col: str,
    group_col: str,
    order_by: Sequence[str],
    start_ids: Mapping[str, int],
) -> DataFrame:
    """Auto-increment null ids in `id_col`: each is one more than the highest preceding id in its group.

    The rule is sequential but has a closed form. If d is the number of ids generated so far, the d-th
    generated id is d plus the maximum of `start_id - 1` and each earlier explicit id minus its own d.
    """
    explicit_id = F.col(id_col)
    generated_count = F.col("_drawn")
    floor_entries = [
        lit(entry)
        for group, start_id in start_ids.items()
        for entry in (group, start_id - 1)
    ]
    id_floor = create_map(*floor_entries)[F.col(group_col)].cast("bigint")
    scanned = (
        slice_by_order(df, group_col, *order_by)
        .scan(group_col, _drawn=count_before(explicit_id.isNull()))
        .scan(
            group_col,
            _base=max_before(
                when(explicit_id > id_floor, explicit_id - generated_count)
            ),
        )
    )
    generated_id = try_add(greatest(id_floor, "_base"), generated_count + 1)
    overflow_error = raise_error(
        concat(F.col(group_col), lit(": ids no longer fit in 64 bits"))
    )
    filled = scanned.rows.withColumn(
        id_col, coalesce(explicit_id, generated_id, overflow_error)
    )
    return filled.select(df.columns)
