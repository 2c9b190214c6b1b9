"""Voice command analytics: transitions, retries and text similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    split,
    struct,
    when,
)

from earshot.functions.outcomes import failed, is_successful
from earshot.functions.text import words
from earshot.functions.times import floor_time, minutes_interval
from earshot.operators.joins import lookup, matching
from earshot.operators.ordering import slice_by_order, last_before
from earshot.operators.similarity import find_similar_sets
from earshot.schema import VOICE_COMMANDS
from earshot.session import materialize
from earshot.sources.tables import Source, read_table

RETRY_MINUTES = 1


def command_transitions(
    spark: SparkSession, source: Source, gap_minutes: int = 30
) -> DataFrame:
    """Compute transition probabilities between consecutive commands at most `gap_minutes` apart.

    Intended for next-command suggestions. Sorting makes duplicate rows adjacent, so deduplication
    needs no extra shuffle.
    """
    commands = read_table(spark, source, VOICE_COMMANDS)
    valid_commands = commands.select(
        "user_id", "command_ts", "command_id", "command_text"
    ).dropna()
    previous = last_before(struct("command_ts", "command_id", "command_text"))
    pairs = (
        slice_by_order(valid_commands, "user_id", "command_ts", "command_id")
        .scan("user_id", before=previous)
        .rows
    )
    counts = (
        pairs.where("command_id != before.command_id")
        .where(
            col("command_ts") - col("before.command_ts")
            <= minutes_interval(gap_minutes)
        )
        .selectExpr("before.command_text AS from_text", "command_text AS to_text")
        .groupBy("from_text", "to_text")
        .agg(count("*").alias("n"))
    )
    totals = counts.groupBy("from_text").agg(F.sum("n").alias("total"))
    return lookup(counts, totals, "from_text", "inner").selectExpr(
        *counts.columns, "n / total AS probability"
    )


def failed_command_retries(spark: SparkSession, source: Source) -> DataFrame:
    """Count failures, retries within one minute, and recoveries for each command text.

    A retry falls in the same one-minute bucket as the failure or in the next one. Each (user, text,
    minute) bucket is pre-aggregated to its first and last command, so a failure joins to at most
    two buckets regardless of how many commands a burst contains.
    """
    bucket_keys = ["user_id", "command_text", "minute"]
    commands = (
        read_table(spark, source, VOICE_COMMANDS)
        .withColumn("minute", floor_time("command_ts", RETRY_MINUTES))
        .dropna(subset=bucket_keys)
    )
    sort_key = struct("command_ts", "command_id")
    retry_window = minutes_interval(RETRY_MINUTES)
    candidate_minutes = explode(array("minute", col("minute") + retry_window))
    failures = (
        commands.where(failed())
        .select(*bucket_keys, "command_ts", "command_id")
        .distinct()
    )
    failure_buckets = failures.withColumn("minute", candidate_minutes)

    def aggregate_bounds(name: str, condition: Column) -> list[Column]:
        return [
            F.min(when(condition, col("command_ts"))).alias(f"first_{name}"),
            F.max(when(condition, sort_key)).alias(f"last_{name}"),
        ]

    def has_follow_up(name: str) -> Column:
        within_window = col(f"first_{name}") - col("command_ts") <= retry_window
        return bool_or(within_window & (col(f"last_{name}") > sort_key)).alias(name)

    bucket_bounds = (
        matching(commands, failure_buckets, bucket_keys)
        .groupBy(bucket_keys)
        .agg(
            *aggregate_bounds("retry", lit(True)),
            *aggregate_bounds("success", is_successful()),
        )
    )
    return (
        lookup(failure_buckets, bucket_bounds, bucket_keys, "inner")
        .groupBy("command_text", "command_id")
        .agg(has_follow_up("retry"), has_follow_up("success"))
        .groupBy("command_text")
        .agg(
            count("*").alias("n_failed"),
            count_if("retry").alias("n_retried"),
            count_if("success").alias("n_recovered"),
        )
    )


def similar_command_texts(
    spark: SparkSession, source: Source, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find near-duplicate command texts by the similarity of their word sets.

    Case and spacing are ignored. The result is exact: every pair at or above the threshold is returned.
    """
    # Materialize first, or Spark would lowercase every command row instead of only the distinct texts.
    texts = materialize(
        read_table(spark, source, VOICE_COMMANDS).select("command_text").distinct()
    )
    phrases = texts.select(
        array_join(words("command_text"), " ").alias("phrase")
    ).distinct()
    word_sets = phrases.where("phrase != ''").select(
        "phrase", array_distinct(split("phrase", " "))
    )
    return find_similar_sets(word_sets, threshold).toDF(
        "phrase_a", "phrase_b", "similarity"
    )
