"""Account-level analytics: activity profiles, households, duplicate detection and JSON export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    sort_array,
    struct,
    trim,
)

from earshot.functions.outcomes import failed, null_if_negative
from earshot.functions.text import lower_ascii
from earshot.functions.times import day_of
from earshot.operators.components import connected_components
from earshot.operators.frames import top_n_per_group, union_all
from earshot.operators.joins import lookup
from earshot.schema import (
    DEVICE_COMMANDS,
    DEVICES,
    INTERACTIONS,
    USER_SKILLS,
    USERS,
    VOICE_COMMANDS,
)
from earshot.session import materialize
from earshot.sources.store import Store
from earshot.sources.tables import Source, read_deduplicated, read_table

USER_DOCUMENTS = "user_documents"


def user_activity_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each account's devices, commands, interactions and enabled skills in one row."""
    device_stats = (
        read_table(spark, source, DEVICES)
        .groupBy("user_id")
        .agg(count("*").alias("n_devices"))
    )
    command_stats = (
        read_deduplicated(
            spark, source, VOICE_COMMANDS, "user_id", "command_ts", "success_status"
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("n_commands"),
            count_if(failed()).alias("n_failed"),
            F.min("command_ts").alias("first_command_ts"),
            F.max("command_ts").alias("last_command_ts"),
            count_distinct(day_of("command_ts")).alias("active_days"),
        )
    )
    interaction_stats = (
        read_deduplicated(spark, source, INTERACTIONS, "user_id", "duration")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_interactions"),
            F.sum(null_if_negative("duration")).alias("total_duration"),
        )
    )
    skill_stats = (
        read_table(spark, source, USER_SKILLS)
        .groupBy("user_id")
        .agg(count_distinct("skill_id").alias("n_skills"))
    )
    profile = read_table(spark, source, USERS).select("user_id")
    for stats in (device_stats, command_stats, interaction_stats, skill_stats):
        profile = profile.join(stats, "user_id", "left")
    return profile.fillna(0)


def export_user_documents(
    spark: SparkSession, source: Source, output_dir: str | None = None, recent: int = 20
) -> DataFrame:
    """Export one JSON record per account, with its devices, skills and latest commands.

    Any previous export in `output_dir` is replaced only after the new one is complete.
    """

    def collect_per_user(
        df: DataFrame, value: Column | str, alias: str, asc: bool = True
    ) -> DataFrame:
        return df.groupBy("user_id").agg(
            sort_array(collect_list(value), asc).alias(alias)
        )

    enabled_skills = (
        read_table(spark, source, USER_SKILLS).select("user_id", "skill_id").distinct()
    )
    commands = read_deduplicated(
        spark, source, VOICE_COMMANDS, "user_id", "command_ts"
    ).dropna()
    latest_commands = top_n_per_group(
        commands, ["user_id"], [desc("command_ts"), desc("command_id")], recent
    )
    documents = read_table(spark, source, USERS)
    for user_arrays in (
        collect_per_user(read_table(spark, source, DEVICES), "device_id", "devices"),
        collect_per_user(enabled_skills, "skill_id", "skills"),
        collect_per_user(
            latest_commands, struct("command_ts", "command_id"), "latest", asc=False
        ),
    ):
        documents = documents.join(user_arrays, "user_id", "left")
    documents = documents.selectExpr(
        "user_id",
        "name",
        "location",
        "coalesce(devices, array()) AS device_ids",
        "coalesce(skills, array()) AS skill_ids",
        "coalesce(latest.command_id, array()) AS recent_command_ids",
    )
    output_store = Store(spark, output_dir)
    with output_store.change() as transaction:
        transaction.export(USER_DOCUMENTS, documents)
    return output_store[USER_DOCUMENTS]


def household_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts into households: the connected components of the device-sharing graph."""
    users = read_table(spark, source, USERS).select("user_id")
    owners = read_table(spark, source, DEVICES).selectExpr(
        "device_id", "user_id AS owner_id"
    )
    edges = (
        read_table(spark, source, DEVICE_COMMANDS)
        .join(owners, "device_id")
        .join(read_deduplicated(spark, source, VOICE_COMMANDS, "user_id"), "command_id")
        .where("user_id != owner_id")
        .select("user_id", "owner_id")
        .distinct()
        .join(users, "user_id", "left_semi")
        .join(users.toDF("owner_id"), "owner_id", "left_semi")
    )
    components = connected_components(edges).withColumnRenamed("vertex", "user_id")
    return users.join(components, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(component, user_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def duplicate_account_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster duplicate accounts and select the account to keep in each cluster.

    Accounts match transitively on email, or on name, location and registration date. Case and
    leading or trailing spaces are ignored. Each account is linked only to the lowest id with the
    same match key, which yields the same connected components as linking every pair.
    """
    normalized_columns = {
        name: lower_ascii(trim(name)) for name in ("email", "name", "location")
    }
    users = materialize(
        read_table(spark, source, USERS).withColumns(normalized_columns)
    ).replace("", None)

    def build_edges(*match_keys: str) -> DataFrame:
        candidates = users.select("user_id", *match_keys).dropna()
        key_stats = candidates.groupBy(*match_keys).agg(
            F.min("user_id").alias("first"), count("*").alias("n")
        )
        return lookup(candidates, key_stats.where("n > 1"), match_keys, "inner").select(
            "user_id", "first"
        )

    edges = union_all(
        [build_edges("email"), build_edges("name", "location", "registration_date")]
    )
    return connected_components(edges).toDF("user_id", "keep_user_id", "group_size")
