"""NumPy helpers for ragged arrays, stored as contiguous groups in one flat array.

`bounds` holds the group offsets plus the end offset: group i is `values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal keys."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `sizes[i]` consecutive integers starting at each `starts[i]`."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group using a 64-bit accumulator. Empty groups sum to zero."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def frequent_bits(
    values: np.ndarray, bounds: np.ndarray, over: np.ndarray | int
) -> np.ndarray:
    """For each group of 64-bit values, return a mask of the bits set in more than `over` of them."""
    result = np.zeros((len(bounds) - 1, 8), np.uint8)
    for byte_index, column in enumerate(
        np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    ):
        for bit in range(8):
            result[group_sums((column >> bit) & 1, bounds) > over, byte_index] |= (
                1 << bit
            )
    return result.view(np.int64).ravel()


def lookup_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted, distinct `keys`, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def lookup_strings(keys: pa.Array, queries: pa.Array) -> np.ndarray:
    """Return the index of each query in `keys`, or -1 if missing. Neither array may contain duplicates.

    Building a hash table costs more than probing one, so the smaller array is the build side.
    """
    if len(keys) <= len(queries):
        return pc.index_in(queries, keys).fill_null(-1).to_numpy().copy()
    query_indices = pc.index_in(keys, queries).fill_null(-1).to_numpy()
    matched_key_indices = np.flatnonzero(query_indices >= 0)
    indices = np.full(len(queries), -1, query_indices.dtype)
    indices[query_indices[matched_key_indices]] = matched_key_indices
    return indices


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes total at most `limit`. An oversized item gets its own slice."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield NumPy columns, rebatched so no key spans two batches. Input must be sorted by its first column."""
    buffered: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if buffered:
            columns = [
                np.concatenate(chunks) for chunks in zip(buffered, columns, strict=True)
            ]
        last_key_start = np.searchsorted(columns[0], columns[0][-1])
        if last_key_start:
            yield [column[:last_key_start] for column in columns]
        buffered = [column[last_key_start:] for column in columns]
    if buffered:
        yield buffered
