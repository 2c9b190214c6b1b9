"""Test that key checks on large tables are spread across partitions without changing the results."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from earshot.operators import constraints, frames
from earshot.quality.gate import check_all_constraints
from earshot.reference_sql import load_reference_sql
from earshot.schema import VOICE_COMMANDS
from tests.support import assert_matches_sql, settings, collect_tuples


def test_narrow_keys_are_not_coalesced_into_one_partition(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 200)
    df = spark.range(4000).selectExpr("id % 2000 AS command_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        violations_by_partition = collect_tuples(
            constraints.primary_key_violations(VOICE_COMMANDS, df)
            .groupBy(spark_partition_id())
            .agg(F.sum("n"))
        )
    counts = [count for _, count in violations_by_partition]
    assert sum(counts) == 4000 and max(counts) < 300


def test_constraint_report_matches_sql_with_many_partitions(
    scattered, awkward, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 40)
    report_df = check_all_constraints(scattered, awkward)
    assert_matches_sql(
        report_df, awkward, load_reference_sql("quality", "constraint_report")
    )
