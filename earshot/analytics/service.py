"""Service health metrics (volume, failure rate, latency) and sampling for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
    xxhash64,
)

from earshot.functions.outcomes import failed, null_if_negative
from earshot.functions.times import day_of
from earshot.operators.frames import top_n_per_group
from earshot.schema import VOICE_COMMANDS
from earshot.sources.tables import Source, read_deduplicated

PERCENTILES = (50, 95, 99)


def daily_service_health(spark: SparkSession, source: Source) -> DataFrame:
    """Report each day's command volume, failure rate and exact response-time percentiles.

    Percentiles are computed from a histogram with one row per distinct millisecond value, which
    avoids sorting or collecting a full day of commands.
    """
    commands = read_deduplicated(
        spark, source, VOICE_COMMANDS, "command_ts", "success_status", "response_time"
    )
    histogram = (
        commands.where(isnotnull("command_ts"))
        .groupBy(
            day_of("command_ts").alias("day"),
            null_if_negative("response_time").alias("response"),
        )
        .agg(
            count("*").alias("n"),
            count_if(failed()).alias("failures"),
            count("success_status").alias("judged"),
        )
        .withColumn("timed", when(isnotnull("response"), col("n")).otherwise(0))
    )
    day_window = Window.partitionBy("day")
    cumulative = histogram.withColumns(
        {
            "at_most": F.sum("timed").over(day_window.orderBy("response")),
            "all_timed": F.sum("timed").over(day_window),
        }
    )
    total_response = F.sum(col("response").cast("double") * col("n"))
    return cumulative.groupBy("day").agg(
        F.sum("n").alias("n_commands"),
        F.sum("failures").alias("n_failed"),
        try_divide(F.sum("failures"), F.sum("judged")).alias("failure_rate"),
        F.sum("timed").alias("n_timed"),
        try_divide(total_response, F.sum("timed")).alias("avg_response"),
        *(
            expr(
                f"min(IF(at_most * 100 >= all_timed * {percent}, response, NULL)) AS p{percent}"
            )
            for percent in PERCENTILES
        ),
    )


def sample_commands_for_review(
    spark: SparkSession, source: Source, per_status: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a stratified random sample of up to `per_status` commands per status for manual review.

    Commands are ranked by a hash of the seed and their id, so the sample is deterministic.
    """
    commands = read_deduplicated(
        spark, source, VOICE_COMMANDS, "success_status", "command_text"
    ).where(isnotnull("command_text"))
    hashed_commands = commands.withColumn("lot", xxhash64(lit(seed), "command_id"))
    sample = top_n_per_group(
        hashed_commands, ["success_status"], ["lot", "command_id"], per_status
    )
    stratum_sizes = commands.groupBy(col("success_status").alias("stratum")).count()
    return sample.join(stratum_sizes, expr("success_status <=> stratum")).select(
        *commands.columns, col("count").alias("stratum_size")
    )
