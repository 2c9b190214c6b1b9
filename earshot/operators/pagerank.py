"""Weighted PageRank by power iteration, with one join and one aggregation per iteration.

Teleport and dangling-vertex mass goes to a virtual hub vertex, which redistributes it uniformly. The
scores of the real vertices are proportional to their PageRank. No global sum is needed between
iterations, so several iterations can run as one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from earshot.operators.frames import from_rows
from earshot.operators.joins import lookup
from earshot.session import materialize

STEPS_PER_JOB = 8

# The hub is represented by a null vertex id. Its self-loop prevents the scores from oscillating.
_HUB_SELF_LOOP_WEIGHT = 0.5


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-7,
) -> DataFrame:
    """Return (vertex, score) for distinct bigint `vertices` and (source, target, weight) `edges`.

    Stops when no score's relative change over `STEPS_PER_JOB` iterations exceeds `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    vertices = vertices.toDF("vertex")
    transitions = materialize(
        _build_transition_edges(
            vertices, edges.toDF("vertex", "target", "weight"), damping
        )
    )
    scores = vertices.withColumn("score", lit(1.0))
    while True:
        previous_scores = scores.toDF("vertex", "before")
        for _ in range(STEPS_PER_JOB):
            scores = propagate_scores(scores, transitions)
        scores = materialize(scores)
        comparison = scores.join(previous_scores, "vertex")
        total_score, max_change = comparison.selectExpr(
            "sum(score)", "max(abs(1 - before / score))"
        ).collect()[0]
        if total_score is None or max_change <= tolerance:
            return scores.dropna(subset="vertex").withColumn(
                "score", col("score") / total_score
            )


def propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """One step of (vertex, score) along (source, target, share).

    The hub has a link to every vertex, so the join must be one that can be split. A struct around the
    key lets its null match.
    """
    source_scores = scores.select(
        struct(col("vertex").alias("source")).alias("key"), "score"
    )
    contributions = lookup(
        transitions.withColumn("key", struct("source")), source_scores, "key", "inner"
    )
    return contributions.groupBy(expr("target AS vertex")).agg(
        expr("sum(score * share) AS score")
    )


def _build_transition_edges(
    vertices: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """(source, target, share), where the shares of each source add up to 1."""
    out_weights = edges.groupBy("vertex").agg(F.sum("weight").alias("outflow"))
    normalized_edges = lookup(edges, out_weights, "vertex", "inner").selectExpr(
        "vertex", "target", f"{damping}D * weight / outflow"
    )
    to_hub_share = f"IF(outflow IS NULL, 1, 1 - {damping}D)"
    from_hub_share = (1 - _HUB_SELF_LOOP_WEIGHT) / max(vertices.count(), 1)
    hub_edges = vertices.join(out_weights, "vertex", "left").selectExpr(
        f"stack(2, vertex, NULL, {to_hub_share}, NULL, vertex, {from_hub_share}D)"
    )
    ddl = "source bigint, target bigint, share double"
    hub_self_loop = from_rows(
        vertices.sparkSession, [(None, None, _HUB_SELF_LOOP_WEIGHT)], ddl
    )
    return hub_self_loop.union(normalized_edges).union(hub_edges).hint("rebalance")
