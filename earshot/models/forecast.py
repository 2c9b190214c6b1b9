"""Command volume forecasting for capacity planning."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    floor,
    hour,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from earshot.functions.times import day_of
from earshot.schema import USERS, VOICE_COMMANDS
from earshot.session import materialize
from earshot.sources.tables import Source, read_deduplicated, read_table

FORECAST_START_DATE = date(2026, 11, 24)
HOURS_PER_WEEK = 168
LEVEL_WEEKS = 4

# Command count at which a device type's own seasonality and the global seasonality have equal weight.
SEASONALITY_PRIOR_COUNT = 50_000


def forecast_command_volume(
    spark: SparkSession, source: Source, first_day: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast one week of hourly command counts per device type, alongside the actual counts.

    The hourly rate is the device type's recent weekly volume times its hour-of-week share. Shares for
    low-volume device types are shrunk towards the global seasonality. The forecast is the Poisson
    median at that rate, which minimizes absolute error.
    """
    start_date_sql = f"DATE '{first_day.isoformat()}'"
    user_devices = read_table(spark, source, USERS).select("user_id", "device_type")
    hour_offset = datediff(day_of("command_ts"), expr(start_date_sql)) * 24 + hour(
        "command_ts"
    )
    # Wrap the device type in a struct to make the join key null-safe.
    hourly_counts = materialize(
        read_deduplicated(spark, source, VOICE_COMMANDS, "user_id", "command_ts")
        .where(hour_offset < HOURS_PER_WEEK)
        .join(user_devices, "user_id", "left")
        .groupBy(struct("device_type").alias("type"), hour_offset.alias("hour"))
        .count()
    )
    history = hourly_counts.where("hour < 0").withColumn(
        "week_hour", pmod("hour", lit(HOURS_PER_WEEK))
    )
    global_shares, level_weeks = _estimate_global_seasonality(history)
    device_totals = history.groupBy("type").agg(
        F.sum("count").alias("total"),
        expr(f"sum(IF(hour >= {-LEVEL_WEEKS * HOURS_PER_WEEK}, count, 0))").alias(
            "recent"
        ),
    )
    device_hour_counts = history.groupBy("type", col("week_hour").alias("hour")).agg(
        F.sum("count").alias("own")
    )
    smoothed_share = (zeroifnull("own") + SEASONALITY_PRIOR_COUNT * col("common")) / (
        col("total") + SEASONALITY_PRIOR_COUNT
    )
    global_shares_sql = ", ".join(f"{value!r}D" for value in global_shares)
    return (
        device_totals.selectExpr(
            "*", f"posexplode(array({global_shares_sql})) AS (hour, common)"
        )
        .join(device_hour_counts, ["type", "hour"], "left")
        .join(hourly_counts.where("hour >= 0"), ["type", "hour"], "left")
        .select(
            "type.device_type",
            expr(
                f"CAST({start_date_sql} AS timestamp_ntz) + make_dt_interval(0, hour) AS hour_start"
            ),
            zeroifnull("count").alias("actual_commands"),
            _poisson_median(col("recent") / level_weeks * smoothed_share).alias(
                "forecast_commands"
            ),
        )
    )


def _poisson_median(rate: Column) -> Column:
    """Approximate the Poisson median in closed form. The median is 0 for rates up to ln 2."""
    return when(rate > math.log(2), floor(rate + 1 / 3 - 0.02 / rate)).otherwise(0.0)


def _estimate_global_seasonality(history: DataFrame) -> tuple[list[float], float]:
    """Return the global hour-of-week shares and the number of weeks used to estimate the level."""
    hour_stats = (
        history.groupBy("week_hour").agg(F.sum("count"), F.min("hour")).collect()
    )
    counts = {week_hour: count for week_hour, count, _ in hour_stats}
    total = sum(counts.values()) or 1
    history_weeks = (
        -min((earliest for _, _, earliest in hour_stats), default=0) / HOURS_PER_WEEK
    )
    shares = [counts.get(week_hour, 0) / total for week_hour in range(HOURS_PER_WEEK)]
    return shares, min(max(history_weeks, 1), LEVEL_WEEKS)
