"""Device analytics: model popularity, engagement and dormancy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    greatest,
    isnotnull,
    lit,
    zeroifnull,
)

from earshot.functions.outcomes import null_if_negative
from earshot.functions.times import day_of
from earshot.operators.frames import top_n_per_group
from earshot.operators.joins import flag_known, lookup
from earshot.schema import DEVICE_COMMANDS, DEVICES, INTERACTIONS, USERS, VOICE_COMMANDS
from earshot.sources.tables import Source, read_deduplicated, read_table
from earshot.sources.views import read_devices_with_owners

REPORT_DAY = date(2026, 12, 2)


def top_model_per_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most popular device model in each location and its share, including ties."""
    model_counts = (
        read_devices_with_owners(spark, source)
        .dropna(subset=["location", "device_model"])
        .groupBy("location", "device_model")
        .agg(count("*").alias("device_count"))
    )
    location_stats = model_counts.groupBy("location").agg(
        F.max("device_count").alias("highest"),
        F.sum("device_count").alias("location_devices"),
    )
    return (
        lookup(model_counts, location_stats, "location", "inner")
        .where("device_count = highest")
        .drop("highest")
        .withColumn("share", col("device_count") / col("location_devices"))
    )


def top_commands_by_device_model(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Rank the most frequent commands per device model, based on the devices each was used on."""
    command_counts = (
        get_commands_by_device_model(spark, source, "command_text")
        .where("device_model IS NOT NULL AND command_text IS NOT NULL")
        .groupBy("device_model", "command_text")
        .agg(count("*").alias("n_commands"))
    )
    top_commands = top_n_per_group(
        command_counts, ["device_model"], [desc("n_commands"), "command_text"], top
    )
    return top_commands.select("device_model", "rank", "command_text", "n_commands")


def user_device_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Report usage counts, total duration and the most frequent command per user and device."""
    device_commands = (
        read_table(spark, source, DEVICE_COMMANDS)
        .groupBy("device_id", "command_id")
        .agg(F.max("usage_count").alias("total_usage"))
    )
    interaction_stats = (
        read_deduplicated(spark, source, INTERACTIONS, "command_id", "duration")
        .groupBy("command_id")
        .agg(
            count("*").alias("n_interactions"),
            F.sum(null_if_negative("duration")).alias("total_duration"),
        )
    )
    commands = read_deduplicated(
        spark, source, VOICE_COMMANDS, "user_id", "command_text"
    )
    metric_columns = ["n_commands", "total_usage", "n_interactions", "total_duration"]
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in metric_columns]
    command_sort_key = (
        "IF(command_text IS NULL, NULL, struct(-n_commands, command_text))"
    )
    engagement = (
        lookup(
            device_commands,
            commands.join(interaction_stats, "command_id", "left"),
            "command_id",
            "inner",
        )
        .withColumn("n_commands", lit(1))
        .groupBy("user_id", "device_id", "command_text")
        .agg(*sum_exprs)
        .groupBy("user_id", "device_id")
        .agg(
            *sum_exprs,
            expr(f"min({command_sort_key}).command_text").alias("top_command"),
        )
    )
    owners = read_table(spark, source, DEVICES).selectExpr(
        "device_id", "user_id AS owner_id"
    )
    return (
        engagement.join(read_table(spark, source, USERS), "user_id", "left_semi")
        .join(owners, "device_id")
        .selectExpr(
            "user_id",
            "device_id",
            "owner_id <=> user_id AS is_owner",
            *metric_columns,
            "top_command",
        )
    )


def dormant_devices(
    spark: SparkSession,
    source: Source,
    report_day: date = REPORT_DAY,
    idle_days: int = 90,
) -> DataFrame:
    """Find devices unused for at least `idle_days`, and flag whether the owner has an active device."""
    devices = (
        read_table(spark, source, DEVICES)
        .join(latest_use(spark, source), "device_id", "left")
        .select(
            "device_id",
            "user_id",
            greatest("last_used", "latest_use").alias("last_seen"),
        )
        .withColumn(
            "idle_days", datediff(lit(report_day.isoformat()), day_of("last_seen"))
        )
    )
    is_active = coalesce(col("idle_days") < idle_days, lit(False))
    return flag_known(
        devices.where(~is_active),
        devices.where(is_active),
        "user_id",
        "owner_has_active_device",
    )


def latest_use(spark: SparkSession, source: Source) -> DataFrame:
    """Return the timestamp of each device's latest command as (device_id, latest_use)."""
    commands = read_deduplicated(spark, source, VOICE_COMMANDS, "command_ts")
    return (
        read_table(spark, source, DEVICE_COMMANDS)
        .join(commands.where(isnotnull("command_ts")), "command_id")
        .groupBy("device_id")
        .agg(F.max("command_ts").alias("latest_use"))
    )


def get_commands_by_device_model(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    """Return one row per command and `device_model` it was used on, with the given command columns."""
    command_models = (
        read_table(spark, source, DEVICE_COMMANDS)
        .join(read_table(spark, source, DEVICES), "device_id")
        .select("command_id", "device_model")
        .distinct()
    )
    return command_models.join(
        read_deduplicated(spark, source, VOICE_COMMANDS, *columns), "command_id"
    )
