"""Point-in-time history of accounts and devices, reconstructed from their change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from earshot.functions.times import month_of
from earshot.operators.frames import union_all
from earshot.operators.ordering import (
    count_before,
    first_after,
    slice_by_order,
    last_before,
)
from earshot.operators.updates import UPDATE_ORDER, is_column_assigned, validate_updates
from earshot.schema import DEVICE_UPDATES, DEVICES, USER_UPDATES, USERS, VOICE_COMMANDS
from earshot.sources.tables import Source, read_table


def user_name_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build the SCD Type 2 history of user names from account updates."""
    users = read_table(spark, source, USERS)
    updates = (
        read_table(spark, source, USER_UPDATES)
        .distinct()
        .join(users, "user_id", "left_semi")
    )
    return build_value_history(users, updates, "user_id", "name")


def device_ownership_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build the SCD Type 2 history of device ownership from device transfers.

    Only updates that pass validation are included, so the latest owner matches what a store would hold.
    """
    tables = {
        table.name: read_table(spark, source, table) for table in (DEVICES, USERS)
    }
    transfers = (
        read_table(spark, source, DEVICE_UPDATES)
        .where(is_column_assigned("user_id"))
        .distinct()
    )
    valid_transfers = validate_updates(DEVICES, transfers, tables).where(
        isnull("reason")
    )
    return build_value_history(
        tables[DEVICES.name], valid_transfers, "device_id", "user_id"
    )


def build_value_history(
    rows: DataFrame, updates: DataFrame, key: str, column: str
) -> DataFrame:
    """Build the SCD Type 2 history of one column of `rows` from deduplicated `updates` to those rows.

    An update creates a new version only if it changes the value. `valid_from` is null for the first
    version and `valid_to` is null for the last.
    """
    changes = updates.where(is_column_assigned(column)).select(
        key, column, *UPDATE_ORDER
    )
    # Base rows have a null timestamp, so they sort before their updates.
    versions = (
        slice_by_order(
            union_all([rows.select(key, column), changes]), key, *UPDATE_ORDER
        )
        .scan(key, before=last_before(struct(column)))
        .where(expr(f"before IS NULL OR NOT before.{column} <=> {column}"))
        .scan(
            key, earlier=count_before(lit(True)), valid_to=first_after(col("issued_at"))
        )
    )
    return versions.rows.selectExpr(
        key, "earlier + 1 AS version_no", column, "issued_at AS valid_from", "valid_to"
    )


def commands_by_location_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Count commands by month and by the user's location at the time of each command.

    The as-of join unions location updates and commands into one timeline and forward-fills the
    latest location. A range join would instead multiply each user's commands by their location
    updates. Duplicate commands are adjacent in the timeline, and only the first is counted.
    """
    location_updates = (
        read_table(spark, source, USER_UPDATES)
        .where(is_column_assigned("location") & isnotnull("user_id"))
        .selectExpr(
            "user_id", "issued_at AS at", "update_id AS id", "struct(location) AS move"
        )
    )
    commands = read_table(spark, source, VOICE_COMMANDS).selectExpr(
        "user_id", "command_ts AS at", "command_id AS id"
    )
    timeline = slice_by_order(
        union_all([location_updates, commands.dropna()]),
        "user_id",
        "at",
        isnull("move"),
        "id",
    )
    command_id = when(isnull("move"), col("id"))
    command_counts = (
        timeline.scan(
            "user_id",
            last_move=last_before(col("move")),
            last_id=last_before(command_id),
        )
        .rows.where("move IS NULL AND NOT id <=> last_id")
        .groupBy("user_id", "last_move", month_of("at").alias("month_start"))
        .count()
    )
    initial_locations = read_table(spark, source, USERS).selectExpr(
        "user_id", "location AS home"
    )
    return (
        command_counts.join(initial_locations, "user_id")
        .withColumn("location", expr("IF(last_move IS NULL, home, last_move.location)"))
        .groupBy("location", "month_start")
        .agg(
            F.sum("count").alias("n_commands"),
            count_distinct("user_id").alias("n_users"),
            expr("sum(IF(location <=> home, 0, count))").alias("n_moved"),
        )
    )
