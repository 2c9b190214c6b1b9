"""User-level models for churn prediction and segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    lit,
    log1p,
    sort_array,
    struct,
    try_divide,
    when,
)

from earshot.functions.times import day_of
from earshot.models.features import sparse_vector, with_probability
from earshot.operators.joins import lookup
from earshot.operators.ordering import assign_sequential_ids
from earshot.schema import SKILLS, USER_SKILLS, USERS, VOICE_COMMANDS
from earshot.session import run_in_parallel, materialize
from earshot.sources.tables import Source, read_table

CHURN_CUTOFF = date(2026, 11, 1)
LOOKBACK_DAYS = (7, 30, 90)

KMEANS_RESTARTS = 3


def predict_user_churn(
    spark: SparkSession,
    source: Source,
    cutoff: date = CHURN_CUTOFF,
    silent_days: int = 30,
) -> DataFrame:
    """Predict which users will be inactive for `silent_days` from the cutoff, for retention campaigns.

    The model trains on the previous period, whose labels are known by the cutoff. The `churned` output
    column is the actual outcome and is not used in the prediction.
    """
    day_offset = datediff(day_of("command_ts"), lit(cutoff.isoformat())).alias("day")
    activity = (
        read_table(spark, source, VOICE_COMMANDS)
        .select("user_id", day_offset)
        .where(col("day") < silent_days)
        .distinct()
        .join(read_table(spark, source, USERS), "user_id", "left_semi")
    )
    train_activity = activity.where("day < 0").withColumn(
        "day", col("day") + silent_days
    )
    examples = materialize(
        _build_churn_features(train_activity).select(
            "features", col("churned").cast("double").alias("label")
        )
    )
    scored = with_probability(
        examples.withColumn("weight", lit(1)),
        _build_churn_features(activity),
        "churn_probability",
    )
    return scored.select("user_id", "churned", "churn_probability")


def _build_churn_features(activity: DataFrame) -> DataFrame:
    """Build `features` from activity before day 0, labeling those users `churned` if they have none since."""
    days_ago = when(col("day") < 0, -col("day"))
    active_day_counts = [count_if(days_ago <= days) for days in LOOKBACK_DAYS]
    avg_gap = try_divide(F.max(days_ago), count(days_ago))
    feature_cols = [
        F.min(days_ago),
        avg_gap,
        try_divide(F.min(days_ago), avg_gap),
        *active_day_counts,
    ]
    return (
        activity.groupBy("user_id")
        .agg(
            array(*map(log1p, feature_cols)).alias("habits"),
            F.min("day").alias("first_day"),
            (F.max("day") < 0).alias("churned"),
        )
        .where("first_day < 0")
        .select("user_id", "churned", array_to_vector("habits").alias("features"))
    )


def segment_users(
    spark: SparkSession, source: Source, segments: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster users into marketing segments by the categories of their enabled skills.

    A user's profile is a sparse vector of the share of their skills in each category. Profiles are
    clustered with k-means, and `distance` is the Euclidean distance to the segment centroid.
    """
    categories = (
        read_table(spark, source, SKILLS).select("skill_id", "skill_category").dropna()
    )
    category_counts = materialize(
        read_table(spark, source, USER_SKILLS)
        .select("user_id", "skill_id")
        .distinct()
        .join(categories, "skill_id")
        .groupBy("user_id", "skill_category")
        .agg(count("*").alias("weight"))
        .join(read_table(spark, source, USERS), "user_id", "left_semi")
    )
    category_index, num_features = assign_sequential_ids(
        category_counts.select("skill_category").distinct(),
        "place",
        ["skill_category"],
        0,
    )
    entries = sort_array(collect_list(struct("place", "weight")))
    profiles = materialize(
        lookup(category_counts, category_index, "skill_category", "inner")
        .groupBy("user_id")
        .agg(F.sum("weight").alias("n_skills"), entries.alias("entries"))
        .selectExpr(
            "user_id",
            "n_skills",
            "entries.place AS places",
            "transform(entries.weight, weight -> weight / n_skills) AS shares",
        )
    )
    assignments = materialize(
        _assign_segments(profiles, num_features, segments, seed).select(
            "user_id", "n_skills", "segment"
        )
    )
    return _with_distances(assignments, category_counts)


def _assign_segments(
    profiles: DataFrame, num_features: int, segments: int, seed: int
) -> DataFrame:
    """Add each profile's `segment`, using the lowest-cost model from several k-means restarts."""
    features = sparse_vector(num_features, col("places"), col("shares"))
    distinct_profiles = materialize(
        profiles.groupBy("places", "shares")
        .count()
        .select(features.alias("features"), "count")
    )
    segments = distinct_profiles.limit(segments).count()
    if segments < 2:
        return profiles.withColumn("segment", lit(0))
    kmeans = KMeans(
        k=segments, weightCol="count", predictionCol="segment", tol=0.003, solver="row"
    )
    models = run_in_parallel(
        profiles.sparkSession,
        lambda restart: kmeans.copy({kmeans.seed: seed + restart}).fit(
            distinct_profiles
        ),
        range(KMEANS_RESTARTS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles.withColumn("features", features))


def _with_distances(assignments: DataFrame, category_counts: DataFrame) -> DataFrame:
    """Add the Euclidean `distance` from each user's profile p to their segment centroid m.

    Uses |p - m|^2 = |m|^2 + sum(p * (p - 2m)), summing only over the user's own categories.
    """
    shares = category_counts.join(assignments, "user_id").withColumn(
        "share", expr("weight / n_skills")
    )
    centroids = (
        shares.groupBy("segment", "skill_category")
        .agg(F.sum("share").alias("total"))
        .join(assignments.groupBy("segment").count(), "segment")
        .selectExpr("segment", "skill_category", "total / count AS mean")
    )
    squared_norms = centroids.groupBy("segment").agg(expr("sum(mean * mean) AS norm"))
    return (
        lookup(shares, centroids, ["segment", "skill_category"], "inner")
        .groupBy(assignments.columns)
        .agg(expr("sum(share * (share - 2 * mean)) AS own"))
        .join(squared_norms, "segment")
        .selectExpr(*assignments.columns, "sqrt(greatest(norm + own, 0)) AS distance")
    )
