"""Connected components by iterative graph contraction.

In each iteration, every task computes the components of its local edges. Each vertex is then merged
into the candidate leader with the lowest random priority across all tasks. Every edge of a vertex is
considered, so an iteration contracts at least as much as merging each vertex with its lowest-priority
neighbour. That shrinks any graph, including chains, by a constant factor in expectation (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from earshot.operators.joins import lookup
from earshot.session import materialize

EDGES_AT_ONCE = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` (lowest vertex id) and component `size` for each non-isolated vertex.

    `edges` must have two non-null bigint columns. Direction, duplicates and self-loops are ignored.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        contracted = edges.join(leaders.toDF("a", "of_a"), "a").join(
            leaders.toDF("b", "of_b"), "b"
        )
        edges = _normalize_edges(contracted.select("of_a", "of_b").toDF("a", "b"))

    roots = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        with_roots = leaders.join(roots.toDF("leader", "root"), "leader", "left")
        roots = with_roots.select("vertex", coalesce("root", "leader").alias("leader"))
    if leader_mappings:
        roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        F.min("vertex").alias("component"), count("*").alias("size")
    )
    return lookup(roots, components, "leader", "inner").select(
        "vertex", "component", "size"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return (vertex, leader) for one iteration, rebalancing to handle skew from high-degree vertices."""
    flush_threshold = EDGES_AT_ONCE

    def find_partition_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer = [*buffer, batch]
            num_edges = num_edges + batch.num_rows
            if num_edges >= flush_threshold:
                yield find_chunk_leaders(buffer)
                buffer, num_edges = [], 0
        if buffer:
            yield find_chunk_leaders(buffer)

    def find_chunk_leaders(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, priority_a, priority_b = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        vertices, first_idx, endpoint_idx = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        priority_order = np.argsort(
            np.r_[priority_a, priority_b][first_idx], kind="stable"
        )
        left, right = np.split(np.argsort(priority_order)[endpoint_idx], 2)
        root = np.arange(len(vertices))
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
            unmerged = root[left] != root[right]
            left = root[left[unmerged]]
            right = root[right[unmerged]]
        vertices = vertices[priority_order]
        return pa.record_batch({"vertex": vertices, "leader": vertices[root]})

    candidates = (
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .hint("rebalance", "a")
        .selectExpr("a", "b", f"xxhash64({seed}, a)", f"xxhash64({seed}, b)")
        .mapInArrow(find_partition_leaders, "vertex bigint, leader bigint")
    )
    best_leader = expr(f"min_by(leader, xxhash64({seed}, leader))")
    return candidates.groupBy("vertex").agg(best_leader.alias("leader"))
