"""Skill analytics: ratings, usage and co-occurrence."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    size,
    struct,
    try_divide,
)

from earshot.functions.outcomes import null_if_negative
from earshot.operators.frames import top_n_per_group, union_all
from earshot.operators.itemsets import find_frequent_itemsets
from earshot.operators.ordering import slice_by_order, last_before
from earshot.operators.overlap import find_top_overlaps
from earshot.operators.pagerank import pagerank
from earshot.schema import INTERACTIONS, SKILL_USAGE, SKILLS, USER_SKILLS
from earshot.session import materialize
from earshot.sources.tables import Source, read_deduplicated, read_table


def top_skills_per_category(
    spark: SparkSession, source: Source, top: int = 5
) -> DataFrame:
    """Return the top-rated skills per category, breaking ties by most launches, then lowest id."""
    rated_skills = read_table(spark, source, SKILLS).dropna(
        subset=["skill_category", "user_rating"]
    )
    sort_order = [desc("user_rating"), desc_nulls_last("launch_count"), "skill_id"]
    return top_n_per_group(rated_skills, ["skill_category"], sort_order, top).select(
        "skill_category",
        "rank",
        "skill_id",
        "skill_name",
        "user_rating",
        "launch_count",
    )


def skill_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Report enabled users, active users and usage metrics for each skill.

    An interaction counts toward a skill if it references the skill directly or through `skill_usage`.
    """
    direct_usage = read_table(spark, source, INTERACTIONS).select(
        "skill_id", "interaction_id"
    )
    usage = (
        union_all([direct_usage, read_table(spark, source, SKILL_USAGE)])
        .groupBy("skill_id", "interaction_id")
        .agg(F.max("usage_frequency").alias("frequency"))
        .join(
            read_deduplicated(spark, source, INTERACTIONS, "user_id", "duration"),
            "interaction_id",
        )
    )
    enabled_skills = read_table(spark, source, USER_SKILLS).withColumn(
        "enabled", lit(True)
    )
    user_stats = (
        union_all([usage, enabled_skills])
        .groupBy("skill_id", "user_id")
        .agg(
            F.max("enabled").alias("enabled"),
            count("interaction_id").alias("uses"),
            count(null_if_negative("duration")).alias("timed"),
            F.sum(null_if_negative("duration")).alias("duration"),
            F.sum("frequency").alias("frequency"),
        )
    )
    has_user_id = isnotnull("user_id")
    has_enabled = col("enabled")
    has_used = col("uses") > 0
    metrics = {
        "enabled_users": count_if(has_user_id & has_enabled),
        "active_users": count_if(has_user_id & has_used),
        "enabled_unused": count_if(has_user_id & has_enabled & ~has_used),
        "n_interactions": F.sum("uses"),
        "avg_duration": try_divide(F.sum("duration"), F.sum("timed")),
        "total_frequency": F.sum("frequency"),
    }
    skill_stats = user_stats.groupBy("skill_id").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    skills = read_table(spark, source, SKILLS).select(
        "skill_id", "skill_name", "developer"
    )
    count_columns = [name for name in metrics if name != "avg_duration"]
    return skills.join(skill_stats, "skill_id", "left").fillna(0, count_columns)


def related_skills(
    spark: SparkSession, source: Source, top: int = 5, min_shared: int = 2
) -> DataFrame:
    """For each skill, find the skills with the highest user overlap."""
    enabled_skills = _read_enabled_skills(spark, source).join(
        read_table(spark, source, SKILLS), "skill_id", "left_semi"
    )
    top_overlaps = find_top_overlaps(
        enabled_skills.select("user_id", "skill_id"), top, min_shared
    )
    return top_overlaps.toDF(
        "skill_id", "rank", "related_skill_id", "shared_users", "similarity"
    )


def frequent_skill_sets(
    spark: SparkSession,
    source: Source,
    min_support: Fraction = Fraction(1, 1000),
    min_users: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of skills that users enable together."""
    enabled_skills = materialize(_read_enabled_skills(spark, source))
    user_count = enabled_skills.select("user_id").distinct().count()
    itemsets = find_frequent_itemsets(
        enabled_skills, max(min_users, math.ceil(user_count * min_support)), max_size
    )
    return itemsets.select(
        array_join(col("items").cast("array<string>"), ",").alias("skill_ids"),
        size("items").alias("set_size"),
        col("owners").alias("n_users"),
        (col("owners") / user_count).alias("support"),
    )


def skill_handoff_rank(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Rank skills by PageRank over users' same-day transitions from one skill to the next."""
    skills = read_table(spark, source, SKILLS).select("skill_id")
    # No deduplication needed: duplicates are adjacent and share a skill, so they add no transitions.
    interactions = (
        read_table(spark, source, INTERACTIONS)
        .select("user_id", "interaction_date", "interaction_id", "skill_id")
        .dropna()
        .join(skills, "skill_id", "left_semi")
    )
    ordered = slice_by_order(
        interactions, "user_id", "interaction_date", "interaction_id"
    )
    pairs = ordered.scan(
        "user_id", before=last_before(struct("interaction_date", "skill_id"))
    ).rows
    edges = materialize(
        pairs.where(
            "before.interaction_date = interaction_date AND before.skill_id != skill_id"
        )
        .groupBy(
            col("before.skill_id").alias("source"), col("skill_id").alias("target")
        )
        .count()
    )
    endpoints_expr = "stack(2, target, count, 0L, source, 0L, count) AS (skill_id, weight_in, weight_out)"
    weighted_degrees = (
        edges.selectExpr(endpoints_expr)
        .groupBy("skill_id")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
        )
    )
    scores = pagerank(skills, edges, damping).toDF("skill_id", "score")
    return scores.join(weighted_degrees, "skill_id", "left").fillna(
        0, ["weight_in", "weight_out"]
    )


def _read_enabled_skills(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_table(spark, source, USER_SKILLS)
        .select("user_id", "skill_id")
        .dropna()
        .distinct()
    )
