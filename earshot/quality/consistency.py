"""Cross-table consistency checks that the declared constraints do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from earshot.operators.joins import lookup
from earshot.schema import (
    DEVICE_COMMANDS,
    DEVICES,
    INTERACTIONS,
    SKILL_USAGE,
    VOICE_COMMANDS,
)
from earshot.sources.tables import Source, read_deduplicated, read_table


def check_owner_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Find interactions and device links whose user differs from the user who issued the command."""

    def select_links(link_kind: str, df: DataFrame, id_col: str) -> DataFrame:
        return df.select(
            lit(link_kind).alias("link_kind"),
            col(id_col).alias("linked_id"),
            "command_id",
            col("user_id").alias("linked_user_id"),
        )

    device_commands_df = read_table(spark, source, DEVICE_COMMANDS).join(
        read_table(spark, source, DEVICES), "device_id"
    )
    links_df = select_links(
        "interaction", read_table(spark, source, INTERACTIONS), "interaction_id"
    )
    links_df = links_df.union(select_links("device", device_commands_df, "device_id"))
    speakers_df = read_deduplicated(spark, source, VOICE_COMMANDS, "user_id")
    return (
        lookup(
            links_df,
            speakers_df.withColumnRenamed("user_id", "speaker_id"),
            "command_id",
            "inner",
        )
        .where(col("linked_user_id") != col("speaker_id"))
        .select(*links_df.columns, "speaker_id")
        .distinct()
    )


def reconcile_skill_links(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile, per day, the two independent sources for which skill handled an interaction.

    An interaction references one skill directly, while `skill_usage` can list any number for it. The
    sources are unioned and aggregated to avoid collecting a set of skills into a single row.
    """
    interactions_df = read_table(spark, source, INTERACTIONS).select(
        "interaction_id", "skill_id", "interaction_date", lit(True).alias("own")
    )
    usage_df = (
        read_table(spark, source, SKILL_USAGE)
        .select("interaction_id", "skill_id")
        .dropna()
    )
    skill_links_df = (
        interactions_df.unionByName(
            usage_df.withColumn("listed", lit(True)), allowMissingColumns=True
        )
        .groupBy("interaction_id", "skill_id")
        .agg(
            *(F.max(name).alias(name) for name in ("own", "listed", "interaction_date"))
        )
    )
    per_interaction_df = skill_links_df.groupBy("interaction_id").agg(
        F.max("own").alias("exists"),
        F.max("interaction_date").alias("interaction_date"),
        F.max(when(col("own"), col("skill_id"))).alias("own_skill"),
        count("listed").alias("n_listed"),
        F.max(col("own") & col("listed")).alias("confirmed"),
    )
    has_no_skill = isnull("own_skill")
    has_no_usage = col("n_listed") == 0
    match_status = (
        when(has_no_skill & has_no_usage, "neither")
        .when(has_no_skill, "usage_only")
        .when(has_no_usage, "interaction_only")
        .when(col("confirmed"), "agree")
        .otherwise("conflict")
    )
    return (
        per_interaction_df.where(col("exists"))
        .groupBy("interaction_date", match_status.alias("verdict"))
        .agg(
            count("*").alias("n_interactions"),
            count_if(col("n_listed") >= 2).alias("n_multi_skill"),
        )
    )
