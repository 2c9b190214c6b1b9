"""Hamming-distance similarity join on 64-bit fingerprints, using anchor points (Afrati et al., 2012).

The anchors are the codewords of the Hamming code of length 31, a perfect covering code of radius 1.
A word is *indexed* under its *home* anchor, the only one within that radius, and *probes* every anchor
within the radius plus the threshold. By the triangle inequality it probes the home anchor of each of its
neighbours, so comparing probes with indexed words per anchor finds every matching pair.

A code over all 64 bits would need about 120,000 probes for a distance of 4. Instead, each half of the
fingerprint is covered separately and the threshold is split between them: fingerprints that differ in at
most 4 bits differ in at most 2 in the low half or at most 1 in the high half. That takes 172 probes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from earshot.llm.arrays import (
    sizes_to_bounds,
    group_sums,
    bounds_to_group_ids,
    slice_by_size,
    concat_ranges,
    run_bounds,
    rebatch_by_key,
)
from earshot.operators.frames import from_rows, spread
from earshot.operators.joins import lookup
from earshot.session import materialize

CODE_LENGTH = 31
COVERING_RADIUS = 1
MAX_DISTANCE = 7
TILE_ROWS = 8192
_SAMPLES_PER_TILE = 32
_PAIRS_PER_BATCH = 1 << 20


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (a, b) with the same connected components as the graph of pairs within `max_distance`.

    `fingerprints` has one column of distinct values. Each task reduces its matches to a spanning forest,
    so the edge count of a dense cluster is linear in its size rather than quadratic. A skewed anchor is
    split into tiles of about `tile_rows` indexed and probe rows.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    fingerprints = fingerprints.toDF("fingerprint")
    assignments = lookup(
        assign_anchors(spread(fingerprints, "fingerprint"), max_distance),
        _plan_skewed_anchor_grids(fingerprints, max_distance, tile_rows),
        "anchor",
    ).fillna(1, ["tile_rows", "tile_columns"])

    # Replicate each indexed ("resident") fingerprint across one grid row, and each probe down one column.
    roles = when(col("home"), array(lit(True), lit(False))).otherwise(array(lit(False)))
    is_indexed = col("resident")
    replica_index = col("step")
    num_replicas = when(is_indexed, col("tile_columns")).otherwise(col("tile_rows"))
    grid_row = when(is_indexed, _fingerprint_bucket("tile_rows")).otherwise(
        replica_index
    )
    grid_column = when(is_indexed, replica_index).otherwise(
        _fingerprint_bucket("tile_columns")
    )
    tile_id = col("anchor") + shiftleft(
        grid_row * col("tile_columns") + grid_column, 32
    )
    return (
        assignments.withColumn("resident", explode(roles))
        .withColumn("step", explode(sequence(lit(0), num_replicas - 1)))
        .select(tile_id.alias("tile"), "resident", "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_compare_tiles, max_distance), "a bigint, b bigint")
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (anchor, fingerprint, home) for every anchor that a fingerprint probes."""
    halves = fingerprints.select(
        "fingerprint", explode(array(lit(0), lit(1))).alias("half")
    )
    word = expr(f"shiftright(fingerprint, 32 * half) & {(1 << CODE_LENGTH) - 1}")
    # The number of flip masks depends only on the distance: about 5,500 at 4, and 73,000 at most.
    flip_masks = from_rows(
        fingerprints.sparkSession,
        _enumerate_bit_flips(max_distance),
        "coset int, flip bigint, home boolean",
    )
    anchor = col("word").bitwiseXOR(col("flip")) * 2 + col("half")
    return (
        halves.withColumn("word", word)
        .withColumn("coset", _syndrome(col("word")) * 2 + col("half"))
        .join(broadcast(flip_masks), "coset")
        .select(anchor.alias("anchor"), "fingerprint", "home")
    )


def _syndrome(word: Column) -> Column:
    """Return the XOR of the 1-based positions of a word's set bits, which is zero for codewords."""
    parity_masks = (
        sum(1 << (pos - 1) for pos in range(1, CODE_LENGTH + 1) if pos >> bit & 1)
        for bit in range(CODE_LENGTH.bit_length())
    )
    return sum(
        bit_count(word.bitwiseAND(mask)) % 2 * 2**bit
        for bit, mask in enumerate(parity_masks)
    )


def _enumerate_bit_flips(max_distance: int) -> Iterator[tuple[int, int, bool]]:
    """Yield (coset, flip, home) for each mask within the probe radius. `coset` packs syndrome and half."""
    for half, threshold in enumerate([max_distance // 2, (max_distance - 1) // 2]):
        for weight in range(COVERING_RADIUS + threshold + 1 if threshold >= 0 else 0):
            for positions in combinations(range(1, CODE_LENGTH + 1), weight):
                flip_mask = sum(1 << (pos - 1) for pos in positions)
                yield reduce(
                    xor, positions, 0
                ) * 2 + half, flip_mask, weight <= COVERING_RADIUS


def _plan_skewed_anchor_grids(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Estimate tile grid sizes for skewed anchors. Sampling is safe because any grid finds all pairs."""
    sampling_factor = max(1, tile_rows // _SAMPLES_PER_TILE)
    sample = fingerprints.where(pmod(F.hash("fingerprint"), lit(sampling_factor)) == 0)
    grids = (
        assign_anchors(sample, max_distance)
        .groupBy("anchor")
        .agg(
            greatest(
                ceil(count_if("home") * sampling_factor / tile_rows), lit(1)
            ).alias("tile_rows"),
            ceil(count("*") * sampling_factor / tile_rows).alias("tile_columns"),
        )
    )
    return materialize(grids.where(col("tile_columns") > 1))


def _fingerprint_bucket(num_buckets_col: str) -> Column:
    return pmod(xxhash64("fingerprint"), col(num_buckets_col))


def _compare_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile_ids, is_indexed, fingerprints in rebatch_by_key(batches):
        bounds = run_bounds(tile_ids)
        indexed = fingerprints[is_indexed]
        probes = fingerprints[~is_indexed]
        probe_groups = bounds_to_group_ids(bounds)[~is_indexed]
        indexed_counts = group_sums(is_indexed, bounds)
        starts = sizes_to_bounds(indexed_counts)[probe_groups]
        sizes = indexed_counts[probe_groups]
        forest = np.zeros((2, 0), np.int64)
        for chunk in slice_by_size(sizes, _PAIRS_PER_BATCH):
            a = np.repeat(probes[chunk], sizes[chunk])
            b = indexed[concat_ranges(starts[chunk], sizes[chunk])]
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a != b
            )
            if is_match.any():
                forest = _build_spanning_forest(
                    np.hstack([forest, [a[is_match], b[is_match]]])
                )
        yield pa.record_batch({"a": forest[0], "b": forest[1]})


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root vertex to the smallest vertex in its connected component."""
    vertices, endpoints = np.unique(edges, return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(vertices))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return np.stack([vertices, vertices[root]])[:, vertices != vertices[root]]
