"""Test that sliced ID assignment and scans match a single pass over the sorted rows."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from earshot.operators import ordering
from earshot.operators.frames import from_rows
from tests.support import to_multiset, collect_tuples

SCHEMA_DDL = "key string, step bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    """Return rows skewed toward one hot key, with long runs of null values."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["a", "z", *["hot"] * 10]),
            step,
            rng.choice([None] * 60 + [step % 7]),
        )
        for step in range(400)
    ]


def reference_scan(rows):
    for key, step, value in rows:
        preceding = [v for k, s, v in rows if k == key and s < step and v is not None]
        following = [v for k, s, v in rows if k == key and s > step and v is not None]
        nearest = [
            preceding[-1] if preceding else None,
            following[0] if following else None,
        ]
        yield key, step, value, *nearest, max(preceding, default=None), len(preceding)


@pytest.mark.parametrize(
    "slicing",
    [
        lambda df: ordering.slice_by_order(df, "key", "step"),
        lambda df: ordering.slice_by_order(df, "step"),
        lambda df: ordering.slice_by_counter(df, "step", 399, 30),
    ],
    ids=["by key", "by time", "by counter"],
)
def test_scan_propagates_state_across_slices(scattered, rows, slicing):
    value = col("value")
    scanned = slicing(from_rows(scattered, rows, SCHEMA_DDL)).scan(
        "key",
        last=ordering.last_before(value),
        next=ordering.first_after(value),
        highest=ordering.max_before(value),
        seen=ordering.count_before(value.isNotNull()),
    )
    assert to_multiset(
        scanned.rows.drop(ordering.SLICE_COL, ordering.POSITION_COL)
    ) == to_multiset(reference_scan(rows))


def test_hot_key_is_distributed_across_slices(scattered, rows):
    sliced_df = ordering.slice_by_order(
        from_rows(scattered, rows, SCHEMA_DDL), "key", "step"
    ).rows
    assert (
        max(
            size
            for _, size in collect_tuples(sliced_df.groupBy(ordering.SLICE_COL).count())
        )
        < len(rows) / 3
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_sequential_ids_are_independent_of_partitioning(scattered, rows, partitions):
    df = from_rows(scattered, rows, SCHEMA_DDL).repartition(partitions)
    numbered_df, next_id = ordering.assign_sequential_ids(
        df, "id", ["key", "step"], start=2**40
    )
    assert [row[:3] for row in collect_tuples(numbered_df.orderBy("id"))] == sorted(
        rows
    )
    assert sorted(row[3] for row in collect_tuples(numbered_df)) == list(
        range(2**40, next_id)
    )


def test_sequential_ids_overflow_only_past_max_id(spark):
    numbered_df, _ = ordering.assign_sequential_ids(
        spark.range(1), "new_id", ["id"], ordering.MAX_ID
    )
    assert collect_tuples(numbered_df) == [(0, ordering.MAX_ID)]
    with pytest.raises(OverflowError):
        ordering.assign_sequential_ids(
            spark.range(2), "new_id", ["id"], ordering.MAX_ID
        )


def test_fill_missing_ids_overflows_only_past_max_id(spark):
    def fill_ids(*ids):
        df = from_rows(
            spark, [("t", step, value) for step, value in enumerate(ids)], SCHEMA_DDL
        )
        filled_df = ordering.fill_missing_ids(df, "value", "key", ["step"], {"t": 5})
        return [value for _, _, value in sorted(collect_tuples(filled_df))]

    max_id = ordering.MAX_ID
    assert fill_ids(None, -max_id - 1, None, max_id - 1, None) == [
        5,
        -max_id - 1,
        6,
        max_id - 1,
        max_id,
    ]
    with pytest.raises(PySparkException, match="64 bits"):
        fill_ids(max_id, None)
