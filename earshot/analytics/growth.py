"""Growth metrics: active users, cohort retention, onboarding funnel and usage cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    grouping,
    isnotnull,
    lag,
    lead,
    least,
    lit,
)

from earshot.functions.outcomes import failed, is_successful
from earshot.functions.times import day_of, month_of
from earshot.operators.joins import lookup
from earshot.schema import INTERACTIONS, USER_SKILLS, USERS, VOICE_COMMANDS
from earshot.sources.tables import Source, read_deduplicated, read_table

ROLLING_WINDOW_DAYS = (1, 7, 30)


def rolling_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily new users and exact rolling 1-, 7- and 30-day active user counts.

    Each active day starts an interval that ends at the user's next active day, so a user is counted
    only through their latest activity. This makes the counts additive, so they can be aggregated
    before the intervals are exploded into days. Each user's window partition holds at most one row
    per calendar day.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS)
    commands = read_table(spark, source, VOICE_COMMANDS)
    active_days = (
        commands.select("user_id", day_of("command_ts").alias("day"))
        .dropna()
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    intervals = active_days.select(
        "day",
        least(
            datediff(lead("day").over(user_window), "day"), lit(max_window_days)
        ).alias("lasts"),
        lag("day").over(user_window).isNull().alias("is_first"),
    )
    interval_counts = intervals.groupBy("day", "lasts").agg(
        count("*").alias("users"), count_if("is_first").alias("new")
    )
    return (
        interval_counts.selectExpr("*", "explode(sequence(0, lasts - 1)) AS age")
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            *(
                expr(f"sum(IF(age < {n}, users, 0)) AS users_{n}d")
                for n in ROLLING_WINDOW_DAYS
            ),
            expr("sum(IF(age = 0, new, 0)) AS new_users"),
        )
        .where("users_1d > 0")
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each monthly registration cohort that is active in that and later months."""
    user_cohorts = _read_user_cohorts(spark, source)
    commands = read_table(spark, source, VOICE_COMMANDS)
    active_months = commands.select(
        "user_id", month_of("command_ts").alias("month")
    ).distinct()
    months_since_expr = (
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_users")
    )
    return (
        active_months.join(user_cohorts, "user_id")
        .where("month >= cohort_month")
        .groupBy("cohort_month", expr(months_since_expr).alias("months_since"))
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def onboarding_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count users per cohort who issue a successful command, then enable a skill, then use that skill."""
    user_cohorts = _read_user_cohorts(spark, source)
    successful_commands = read_table(spark, source, VOICE_COMMANDS).where(
        is_successful()
    )
    first_success = (
        successful_commands.select("user_id", day_of("command_ts").alias("day"))
        .distinct()
        .join(user_cohorts, "user_id")
        .where("day >= registration_date")
        .groupBy("user_id")
        .agg(F.min("day").alias("first_day"))
    )
    last_skill_use = (
        read_table(spark, source, INTERACTIONS)
        .groupBy("user_id", "skill_id")
        .agg(F.max("interaction_date").alias("last_use"))
    )
    skill_adoption = (
        lookup(
            read_table(spark, source, USER_SKILLS).dropna(),
            last_skill_use,
            ["user_id", "skill_id"],
        )
        .groupBy("user_id")
        .agg(
            F.max("date_enabled").alias("last_enabled"),
            expr(
                "max(IF(last_use >= date_enabled, date_enabled, NULL)) AS last_enabled_and_used"
            ),
        )
    )
    return (
        user_cohorts.join(first_success, "user_id", "left")
        .join(skill_adoption, "user_id", "left")
        .groupBy("cohort_month")
        .agg(
            count("*").alias("n_registered"),
            count("first_day").alias("n_spoke"),
            count_if(col("last_enabled") >= col("first_day")).alias("n_enabled"),
            count_if(col("last_enabled_and_used") >= col("first_day")).alias("n_used"),
        )
    )


def usage_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate commands, failures and users by location, device type and month, with all subtotals.

    `total_level` is a bitmask of the rolled-up dimensions: 4 for location, 2 for device type and 1
    for month. Each user has one location and device type, so after pre-aggregating to one row per
    user and month, plus one per user across all months, a row count gives the distinct user count.
    """
    commands = read_deduplicated(
        spark, source, VOICE_COMMANDS, "user_id", "command_ts", "success_status"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_commands", "n_failed")]
    user_stats = (
        commands.groupBy("user_id", month_of("command_ts").alias("month_start"))
        .agg(count("*").alias("n_commands"), count_if(failed()).alias("n_failed"))
        .groupingSets(
            [["user_id", "month_start"], ["user_id"]], "user_id", "month_start"
        )
        .agg(*sum_exprs, grouping("month_start").alias("all_months"))
    )
    month_keys = ["month_start", "all_months"]
    dimension_sets = (["location", "device_type"], ["location"], ["device_type"], [])
    grouping_id = (
        grouping("location") * 4 + grouping("device_type") * 2 + col("all_months")
    )
    return (
        user_stats.join(read_table(spark, source, USERS), "user_id")
        .groupingSets(
            [dims + month_keys for dims in dimension_sets],
            "location",
            "device_type",
            *month_keys,
        )
        .agg(
            grouping_id.cast("int").alias("total_level"),
            *sum_exprs,
            count("*").alias("n_users"),
        )
        .select(
            "total_level",
            "location",
            "device_type",
            "month_start",
            "n_commands",
            "n_failed",
            "n_users",
        )
    )


def _read_user_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    users = read_table(spark, source, USERS).where(isnotnull("registration_date"))
    return users.select(
        "user_id",
        "registration_date",
        month_of("registration_date").alias("cohort_month"),
    )
