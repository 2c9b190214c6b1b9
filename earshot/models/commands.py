"""Command-level models for skill category, failure probability and response time.

Each job trains on commands before a cutoff and scores those on or after it. Predictions are returned
with the actual values, so the output also serves as a holdout evaluation. Identical training examples
are aggregated into one weighted row before fitting.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expm1,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    min_by,
    struct,
)

from earshot.functions.outcomes import failed, is_successful
from earshot.functions.text import extract_terms
from earshot.functions.times import timestamp_literal
from earshot.models.features import (
    MAX_SOLVER_ITERATIONS,
    with_hashed_features,
    with_probability,
)
from earshot.operators.joins import lookup, matching
from earshot.schema import INTERACTIONS, SKILLS, USERS, VOICE_COMMANDS
from earshot.session import materialize
from earshot.sources.tables import Source, read_deduplicated, read_table

TRAINING_CUTOFF = datetime(2026, 11, 1)

WORD_BUCKETS = 2**16
CONTEXT_BUCKETS = 2**12
SMOOTHING_ALPHA = 0.05


def classify_command_category(
    spark: SparkSession, source: Source, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each command's skill category from its text using naive Bayes.

    The label is the skill category of the command's first interaction with a categorized skill.
    """
    categories = (
        read_table(spark, source, SKILLS).select("skill_id", "skill_category").dropna()
    )
    labels = (
        read_table(spark, source, INTERACTIONS)
        .join(categories, "skill_id")
        .groupBy("command_id")
        .agg(min_by("skill_category", "interaction_id").alias("actual_category"))
    )
    texts = read_deduplicated(
        spark, source, VOICE_COMMANDS, "command_text", "command_ts"
    ).dropna()
    train_df, test_df = _split(texts.join(labels, "command_id", "left"), cutoff)
    examples = materialize(
        train_df.dropna()
        .groupBy("command_text", "actual_category")
        .agg(count("*").alias("weight"))
    )
    test_df = materialize(test_df)
    predictions = _predict_text_categories(
        examples, test_df.select("command_text").distinct()
    )
    classified = lookup(test_df, predictions, "command_text")
    return classified.select("command_id", "actual_category", "predicted_category")


def predict_command_failure(
    spark: SparkSession,
    source: Source,
    cutoff: datetime = TRAINING_CUTOFF,
    word_slots: int = WORD_BUCKETS,
) -> DataFrame:
    """Predict each command's failure probability using only features available at request time.

    Words are hashed into `word_slots` buckets. Context features are hashed into a separate range.
    """
    train_df, test_df = _split(
        _read_commands_with_context(spark, source).withColumn("failed", failed()),
        cutoff,
    )
    examples = materialize(
        train_df.where(isnotnull("failed"))
        .groupBy("words", "context", col("failed").cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    featurize = partial(with_hashed_features, words=word_slots, context=CONTEXT_BUCKETS)
    scored = with_probability(
        featurize(examples), featurize(test_df), "failure_probability"
    )
    return scored.select("command_id", "failed", "failure_probability")


def predict_response_time(
    spark: SparkSession,
    source: Source,
    cutoff: datetime = TRAINING_CUTOFF,
    word_slots: int = WORD_BUCKETS,
) -> DataFrame:
    """Predict the response time of successful commands, as a baseline for detecting slow responses.

    The target is log-transformed, so the model predicts a typical time that is robust to outliers.
    Uses the same features as `predict_command_failure`.
    """
    commands = _read_commands_with_context(spark, source).where(
        is_successful() & (col("response_time") >= 0)
    )
    train_df, test_df = _split(commands, cutoff)
    examples = materialize(
        train_df.groupBy("words", "context").agg(
            avg(log1p("response_time")).alias("label"), count("*").alias("weight")
        )
    )
    min_label, max_label, total_weight = (
        examples.agg(F.min("label"), F.max("label"), F.sum("weight")).fillna(0).first()
    )
    if max_label - min_label < 1e-6:
        test_df = test_df.withColumn("prediction", lit(min_label))
    else:
        featurize = partial(
            with_hashed_features, words=word_slots, context=CONTEXT_BUCKETS
        )
        regression = LinearRegression(
            weightCol="weight",
            regParam=2 / total_weight,
            standardization=False,
            solver="l-bfgs",
            maxIter=MAX_SOLVER_ITERATIONS,
        )
        test_df = regression.fit(featurize(examples)).transform(featurize(test_df))
    clipped = least(greatest("prediction", lit(min_label)), lit(max_label))
    return test_df.select(
        "command_id", "response_time", expm1(clipped).alias("predicted_response")
    )


def _predict_text_categories(examples: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the `predicted_category` for each distinct `command_text`.

    The model is a DataFrame of counts by word and category, so neither has a cardinality limit. Each
    text is scored only against categories it shares a word with, falling back to the majority class.
    """
    word = explode(array_distinct(extract_terms("command_text"))).alias("word")
    word_counts = materialize(
        examples.select("actual_category", "weight", word)
        .groupBy("word", "actual_category")
        .agg(F.sum("weight").alias("uses"))
    )
    class_counts = materialize(
        examples.groupBy("actual_category").agg(F.sum("weight").alias("commands"))
    )
    majority_class = class_counts.orderBy(desc("commands"), "actual_category").first()
    smoothing_mass = SMOOTHING_ALPHA * word_counts.select("word").distinct().count()
    log_unseen = log(SMOOTHING_ALPHA / (F.sum("uses") + smoothing_mass)).alias(
        "log_unseen"
    )
    class_stats = (
        word_counts.groupBy("actual_category")
        .agg(log_unseen)
        .join(class_counts, "actual_category")
    )

    known_words = materialize(
        matching(texts.select("command_text", word), word_counts, "word")
    )
    candidates = (
        lookup(known_words, word_counts, "word", "inner")
        .groupBy("command_text", "actual_category")
        .agg(F.sum(log1p(col("uses") / SMOOTHING_ALPHA)).alias("lift"))
        .join(known_words.groupBy("command_text").count(), "command_text")
    )
    score = log("commands") + col("count") * col("log_unseen") + col("lift")
    best_categories = (
        lookup(candidates, class_stats, "actual_category", "inner")
        .groupBy("command_text")
        .agg(
            min_by(
                "actual_category", struct(-F.round(score, 9), "actual_category")
            ).alias("best")
        )
    )
    prediction = coalesce(
        "best", lit(majority_class and majority_class.actual_category)
    ).alias("predicted_category")
    return texts.join(best_categories, "command_text", "left").select(
        "command_text", prediction
    )


def _split(commands: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split commands into train (before the cutoff) and test sets, dropping null timestamps."""
    is_before_cutoff = col("command_ts") < timestamp_literal(cutoff)
    return commands.where(is_before_cutoff), commands.where(~is_before_cutoff)


def _read_commands_with_context(spark: SparkSession, source: Source) -> DataFrame:
    """Read deduplicated commands and add `words` and `context` (hour, voice profile, device type)."""
    user_devices = read_table(spark, source, USERS).select("user_id", "device_type")
    context = expr(
        "array(concat_ws('=', 'hour', hour(command_ts)), concat_ws('=', 'voice=', voice_profile),"
        " concat_ws('=', 'device=', device_type))"
    )
    return (
        read_table(spark, source, VOICE_COMMANDS)
        .distinct()
        .join(user_devices, "user_id", "left")
        .withColumns({"words": extract_terms("command_text"), "context": context})
    )
