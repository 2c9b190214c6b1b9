"""Skill recommendations based on user category affinity and skill popularity.

    score(user, skill) = P(category | user) * P(skill | category)

Each user's category distribution is blended with the global distribution, using a weight selected by
leave-one-out cross-validation. Within a category the score is proportional to popularity, so
candidates come from the top of a few popularity rankings, avoiding a user-by-skill cross join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    zeroifnull,
)

from earshot.operators.frames import (
    repartition_at_least,
    estimate_num_tasks,
    top_n_per_group,
    union_all,
)
from earshot.operators.joins import lookup
from earshot.operators.ordering import count_before, slice_by_order
from earshot.schema import SKILLS, USER_SKILLS, USERS
from earshot.session import materialize
from earshot.sources.tables import Source, read_table

HOLDOUT_START_DATE = date(2026, 10, 1)
BLEND_WEIGHTS = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0)

_OVERALL_RANKING = "all"
_PLACES_PER_PAGE = 32


def recommend_skills(
    spark: SparkSession,
    source: Source,
    held_out_from: date = HOLDOUT_START_DATE,
    top: int = 10,
) -> DataFrame:
    """Recommend `top` new skills per user, training on skills enabled before `held_out_from`."""
    enabled = materialize(_read_training_pairs(spark, source, held_out_from))
    num_enabled = enabled.count()
    category_shares = enabled.groupBy("category").agg(
        (count("*") / num_enabled).alias("category_share")
    )
    popularity = enabled.groupBy("category", "skill_id").agg(
        (count("*") / num_enabled).alias("share")
    )
    skills = lookup(popularity, category_shares, "category", "inner")
    user_categories = enabled.groupBy("user_id", "category").agg(
        count("*").alias("in_category")
    )
    user_totals = user_categories.groupBy("user_id").agg(
        F.sum("in_category").alias("owned")
    )
    user_categories = materialize(
        lookup(user_categories, user_totals, "user_id", "inner")
    )
    blend_weight = _select_blend_weight(
        lookup(user_categories, category_shares, "category", "inner")
    )

    affinity = (zeroifnull("in_category") + blend_weight * col("category_share")) / (
        col("owned") + blend_weight
    )
    depths = _compute_candidate_depths(user_categories, top)
    max_candidates, max_depth = depths.selectExpr(
        "zeroifnull(sum(depth))", "zeroifnull(max(depth))"
    ).collect()[0]
    candidates = _generate_candidates(
        depths, _rank_skills(skills).where(col("place") < max_depth)
    ).select(
        "user_id",
        "skill_id",
        (affinity * col("share") / col("category_share")).alias("score"),
    )
    # A single shuffle by user covers deduplicating candidates, excluding enabled skills and ranking.
    combined = union_all(
        [candidates, enabled.selectExpr("user_id", "skill_id", "true AS enabled")]
    )
    scored = (
        repartition_at_least(
            combined, estimate_num_tasks(max_candidates + num_enabled), "user_id"
        )
        .groupBy("user_id", "skill_id")
        .agg(F.max("score").alias("score"), F.max("enabled").alias("enabled"))
        .where(isnull("enabled"))
    )
    recommendations = top_n_per_group(
        scored, ["user_id"], [desc("score"), "skill_id"], top
    )
    return recommendations.select("user_id", "rank", "skill_id", "score")


def _read_training_pairs(
    spark: SparkSession, source: Source, held_out_from: date
) -> DataFrame:
    """Read (user_id, skill_id, category) for known users and skills, treating null as its own category."""
    skills = read_table(spark, source, SKILLS).selectExpr(
        "skill_id", "concat_ws('=', 'category', skill_category) AS category"
    )
    return (
        read_table(spark, source, USER_SKILLS)
        .groupBy("user_id", "skill_id")
        .agg(F.min("date_enabled").alias("since"))
        .where(f"since IS NULL OR since < DATE '{held_out_from.isoformat()}'")
        .join(read_table(spark, source, USERS), "user_id", "left_semi")
        .join(skills, "skill_id")
        .drop("since")
    )


def _select_blend_weight(user_categories: DataFrame) -> float:
    """Return the blend weight that maximizes the leave-one-out log-likelihood of skill categories."""
    log_likelihoods = user_categories.selectExpr(
        *(
            f"sum(in_category * ln((in_category - 1 + {b} * category_share) / (owned - 1 + {b})))"
            for b in BLEND_WEIGHTS
        )
    ).collect()[0]
    return max(
        zip(BLEND_WEIGHTS, log_likelihoods, strict=True), key=lambda pair: pair[1] or 0
    )[0]


def _rank_skills(skills: DataFrame) -> DataFrame:
    """Rank skills by popularity per category and overall, adding a ranking key `chart` and 0-based `place`."""
    entries = skills.withColumn(
        "chart", explode(array("category", lit(_OVERALL_RANKING)))
    )
    ordered = slice_by_order(entries, "chart", desc("share"), "skill_id")
    return ordered.scan("chart", place=count_before(lit(True))).rows


def _compute_candidate_depths(user_categories: DataFrame, top_n: int) -> DataFrame:
    """Compute the search `depth` per user and ranking that is guaranteed to cover the `top_n` new skills.

    Candidates from the overall ranking are scored as if the user had no skills in their category. If
    the user does and the skill can make the top N, the category ranking supplies the true, higher score.
    """
    per_category = user_categories.selectExpr(
        "user_id", "owned", "in_category", "category AS chart"
    )
    overall = user_categories.selectExpr(
        "user_id", "owned", "CAST(NULL AS bigint)", f"'{_OVERALL_RANKING}'"
    )
    return per_category.union(overall.distinct()).withColumn(
        "depth", coalesce("in_category", "owned") + top_n
    )


def _generate_candidates(depths: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return one row per ranked skill within each depth, joining by page before exploding to skills."""
    pages = rankings.groupBy(
        "chart", expr(f"place - place % {_PLACES_PER_PAGE} AS first")
    ).agg(
        expr(
            "sort_array(collect_list(struct(place, skill_id, share, category_share))) AS entries"
        )
    )
    required_pages = depths.selectExpr(
        "*", f"explode(sequence(0, depth - 1, {_PLACES_PER_PAGE})) AS first"
    )
    return lookup(
        required_pages, materialize(pages), ["chart", "first"], "inner"
    ).selectExpr(
        *depths.columns,
        f"inline(slice(entries, 1, int(least(depth - first, {_PLACES_PER_PAGE}))))",
    )
