"""Topic discovery for unmet requests.

Utterances are too short for distance-based clustering: most share no words, so they are all
equidistant. They are clustered by frequent term sets instead (Beil, Ester and Xu, "Frequent term-based
text clustering", 2002), which also determines the number of topics and labels each one.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    size,
    when,
)

from earshot.functions.outcomes import STATUS_NOT_UNDERSTOOD
from earshot.functions.text import extract_terms
from earshot.operators.frames import top_n_per_group, union_all
from earshot.operators.joins import flag_known, lookup, matching
from earshot.schema import INTERACTIONS, SKILL_USAGE, VOICE_COMMANDS
from earshot.session import materialize
from earshot.sources.tables import Source, read_deduplicated, read_table

FALLBACK_TOPIC = "(other)"
TERMS_PER_TOPIC = 2
MAX_DISPLAYED_TERMS = 6

# Politeness and hesitation words are treated as stop words because they carry no topic information.
FILLER_WORDS = ("please", "um", "uh", "er", "hey")


def discover_unmet_request_topics(
    spark: SparkSession, source: Source, min_share: float = 0.004
) -> DataFrame:
    """Cluster commands that were not understood or not handled by any skill, to find coverage gaps.

    Each topic covers at least `min_share` of the unmet commands; the rest are grouped under '(other)'.
    The output has each topic's top terms, most frequent command text and unmet counts by cause.
    `unmet_share` is the fraction of the topic's commands that were unmet. A value near 1 indicates a
    missing skill.
    """
    stop_words = [*StopWordsRemover.loadDefaultStopWords("english"), *FILLER_WORDS]
    content_terms = array_distinct(
        F.filter(extract_terms("command_text"), lambda term: ~term.isin(stop_words))
    )
    text_stats = materialize(
        _aggregate_command_texts(spark, source).withColumn("terms", content_terms)
    )
    total_unmet = text_stats.agg(F.sum("n_unmet")).collect()[0][0] or 0
    assigned = _with_topics(text_stats, min_unmet=total_unmet * min_share)

    topic_terms = assigned.where("n_unmet > 0").select(
        "topic", explode("terms").alias("term"), "n_unmet"
    )
    term_weights = topic_terms.groupBy("topic", "term").agg(
        F.sum("n_unmet").alias("weight")
    )
    top_terms = (
        top_n_per_group(
            term_weights, ["topic"], [desc("weight"), "term"], MAX_DISPLAYED_TERMS
        )
        .groupBy("topic")
        .agg(expr("sort_array(collect_list(struct(rank, weight, term))) AS ranked"))
        .selectExpr(
            "topic",
            "filter(ranked, one -> one.weight * 50 >= ranked[0].weight).term AS terms",
        )
    )
    totals = assigned.groupBy("topic").agg(
        expr(
            "min(struct(command_text IS NULL, -n_unmet, command_text)).command_text AS example_text"
        ),
        *(
            F.sum(name).alias(name)
            for name in ("n_unmet", "n_not_understood", "n_unhandled")
        ),
        (F.sum("n_unmet") / F.sum("n_spoken")).alias("unmet_share"),
    )
    topic_label = when(size("topic") > 0, concat_ws(" ", "topic")).otherwise(
        FALLBACK_TOPIC
    )
    return (
        totals.where("n_unmet > 0")
        .join(top_terms, "topic", "left")
        .select(
            topic_label.alias("topic"),
            concat_ws(" ", "terms").alias("top_terms"),
            *totals.columns[1:],
        )
        .orderBy(desc("n_unmet"), "topic")
    )


def _aggregate_command_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return total and unmet command counts for each distinct command text."""
    interactions = read_table(spark, source, INTERACTIONS)
    skill_usage = read_table(spark, source, SKILL_USAGE).dropna(subset="skill_id")
    handled = union_all(
        [
            interactions.where(isnotnull("skill_id")),
            matching(
                interactions.where(isnull("skill_id")), skill_usage, "interaction_id"
            ),
        ]
    )
    commands = read_deduplicated(
        spark, source, VOICE_COMMANDS, "command_text", "success_status"
    )
    is_not_understood = col("success_status") == STATUS_NOT_UNDERSTOOD
    is_unhandled = ~col("handled")
    return (
        flag_known(commands, handled, "command_id", "handled")
        .groupBy("command_text")
        .agg(
            count("*").alias("n_spoken"),
            count_if(is_not_understood | is_unhandled).alias("n_unmet"),
            count_if(is_not_understood).alias("n_not_understood"),
            count_if(is_unhandled).alias("n_unhandled"),
        )
    )


def _with_topics(text_stats: DataFrame, min_unmet: float) -> DataFrame:
    """Add `topic` from each text's top terms by unmet count, using fewer terms for topics below `min_unmet`."""
    text_terms = text_stats.select(
        "command_text", "n_unmet", explode("terms").alias("term")
    )
    term_weights = text_terms.groupBy("term").agg(F.sum("n_unmet").alias("weight"))
    top_terms_sql = f"slice(sort_array(collect_list(struct(-weight, term))).term, 1, {TERMS_PER_TOPIC})"
    topics = (
        lookup(text_terms, term_weights, "term")
        .groupBy("command_text")
        .agg(expr(f"{top_terms_sql} AS topic"))
    )
    assigned = materialize(
        text_stats.join(topics, "command_text", "left").withColumn(
            "topic", coalesce("topic", array())
        )
    )
    for prefix_length in reversed(range(TERMS_PER_TOPIC)):
        topic_sizes = assigned.groupBy("topic").agg(F.sum("n_unmet").alias("size"))
        topic = when(isnull("size"), F.slice("topic", 1, prefix_length)).otherwise(
            col("topic")
        )
        with_sizes = lookup(
            assigned, topic_sizes.where(col("size") >= min_unmet), "topic"
        )
        assigned = materialize(with_sizes.withColumn("topic", topic).drop("size"))
    return assigned
