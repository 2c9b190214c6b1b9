"""Read-only business reports.

Reports query the tables as is: string comparisons are exact and duplicate rows are counted. Sorted
reports treat null as the highest value. Every table grows with the business, so no join has a
broadcast hint; Spark broadcasts a side that it measures as small and splits partitions skewed by
high-volume accounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    length,
    struct,
)

from earshot.operators.joins import lookup, matching
from earshot.schema import DEVICES, INTERACTIONS, SKILLS, USERS, VOICE_COMMANDS
from earshot.sources.tables import Source, read_table
from earshot.sources.views import read_devices_with_owners

CAMPAIGN_LOCATIONS = ("Port Averil", "Sant Oriel")
DISCONTINUED_DEVICE = "Orvane Puck 2"
TARGET_COMMAND = "Check my inbox"
SAMPLE_ROWS = 3


def all_users(spark: SparkSession, source: Source) -> DataFrame:
    """List every account with all columns, for an audit of registration data."""
    return read_table(spark, source, USERS)


def marketing_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """List every account's contact details, for a campaign."""
    users_df = read_table(spark, source, USERS)
    return users_df.select(
        "name", "email", "device_type", "location", "registration_date"
    )


def users_with_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Join all user details to each device the user owns."""
    devices_df = read_table(spark, source, DEVICES).withColumnRenamed(
        "user_id", "device_user_id"
    )
    return read_table(spark, source, USERS).join(
        devices_df, col("user_id") == col("device_user_id")
    )


def skills_by_rating(spark: SparkSession, source: Source) -> DataFrame:
    """List all skills by rating in descending order, with unrated skills first."""
    skills_df = read_table(spark, source, SKILLS)
    return skills_df.orderBy(desc_nulls_first("user_rating"), "skill_id")


def interaction_sample(
    spark: SparkSession, source: Source, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return sample rows, each with a user, one of their devices and an interaction duration."""
    interactions_df = read_table(spark, source, INTERACTIONS)
    return (
        lookup(
            interactions_df, read_devices_with_owners(spark, source), "user_id", "inner"
        )
        .select(
            "user_id",
            col("name").alias("user_name"),
            "device_name",
            "last_used",
            "duration",
        )
        .limit(rows)
    )


def distinct_user_device_commands(
    spark: SparkSession, source: Source, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return up to `rows` distinct combinations of user name, device name and command text.

    Any `rows` distinct (name, device) pairs for users with commands yield at least `rows` distinct
    combinations. Limiting the pairs first bounds the join fan-out to at most `rows` copies of each
    user's commands.
    """
    commands_df = read_table(spark, source, VOICE_COMMANDS).select(
        "user_id", "command_text"
    )
    pair_struct = struct(col("name").alias("user_name"), "device_name").alias("pair")
    owners_df = read_devices_with_owners(spark, source).select("user_id", pair_struct)
    pairs_df = matching(owners_df, commands_df, "user_id").select("pair").distinct()
    selected_owners_df = owners_df.join(
        pairs_df.orderBy("pair").limit(rows), "pair", "left_semi"
    ).distinct()
    return (
        lookup(commands_df, selected_owners_df, "user_id", "inner")
        .select("pair.*", "command_text")
        .distinct()
        .orderBy("user_name", "device_name", "command_text")
        .limit(rows)
    )


def device_command_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """List each device with every command its owner issued, sorted by device name and command text.

    The sort key is salted with a hash of the IDs so that a skewed pair can span several range partitions.
    """
    sort_cols = [asc_nulls_last("device_name"), asc_nulls_last("command_text")]
    return (
        read_table(spark, source, VOICE_COMMANDS)
        .join(read_table(spark, source, DEVICES), "user_id")
        .select(
            "device_name",
            "command_text",
            F.hash("device_id", "command_id").alias("spread"),
        )
        .orderBy(*sort_cols, "spread")
        .drop("spread")
    )


def devices_in_locations(
    spark: SparkSession, source: Source, locations: Sequence[str] = CAMPAIGN_LOCATIONS
) -> DataFrame:
    """List the devices of users in the given cities, for local campaigns."""
    devices_df = read_devices_with_owners(spark, source).where(
        col("location").isin(list(locations))
    )
    return devices_df.select("device_name", "device_model", "name", "location")


def model_name_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the character length of each device's model name, to review naming conventions."""
    devices_df = read_table(spark, source, DEVICES)
    return devices_df.select(
        "device_name", length("device_model").alias("device_model_length")
    )


def device_lookup(
    spark: SparkSession, source: Source, device_name: str = DISCONTINUED_DEVICE
) -> DataFrame:
    """Find all devices whose name exactly matches `device_name`."""
    return read_table(spark, source, DEVICES).where(col("device_name") == device_name)


def model_counts_by_location(spark: SparkSession, source: Source) -> DataFrame:
    """Count devices by owner's city and model, for marketing and inventory planning."""
    grouped_devices = read_devices_with_owners(spark, source).groupBy(
        "location", "device_model"
    )
    return sort_by_location_and_count(
        grouped_devices.agg(count("*").alias("device_count"))
    )


def sort_by_location_and_count(counts_df: DataFrame) -> DataFrame:
    """Sort model counts by city, with each city's most common model first."""
    return counts_df.orderBy(
        asc_nulls_last("location"), desc("device_count"), asc_nulls_last("device_model")
    )


def users_by_command(
    spark: SparkSession, source: Source, command_text: str = TARGET_COMMAND
) -> DataFrame:
    """List the distinct names and emails of users who issued the given command."""
    commands_df = read_table(spark, source, VOICE_COMMANDS).where(
        col("command_text") == command_text
    )
    user_ids_df = commands_df.select("user_id").distinct()
    users_df = read_table(spark, source, USERS).join(
        user_ids_df, "user_id", "left_semi"
    )
    return users_df.select("name", "email").distinct()
