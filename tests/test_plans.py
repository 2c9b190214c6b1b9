"""Check physical plans for scalability properties such as predicate pushdown, column pruning and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from earshot.analytics import (
    accounts,
    conversation,
    devices,
    growth,
    history,
    service,
    skills,
)
from earshot.jobs import JOBS
from earshot.operators.joins import flag_known, lookup, matching, unmatched
from earshot.operators.pagerank import propagate_scores
from earshot.quality import consistency, violations
from earshot.reports import standard
from earshot.schema import BUSINESS_TABLES
from earshot.sources.tables import read_table
from tests.support import settings

AGGRESSIVE_SKEW_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
}
READ_ONLY_JOBS = [
    job
    for job in JOBS
    if job.__module__
    in {
        m.__name__
        for m in (standard, violations, consistency, devices, growth, history, service)
    }
]


@pytest.fixture(scope="module")
def lopsided(spark, data_dir, tmp_path_factory):
    """Write a skewed delivery and return its path.

    A third of the commands share the same user, text, status and timestamp, and a third of the
    interactions and device commands reference a single command.
    """
    delivery_dir = tmp_path_factory.mktemp("lopsided")
    hot_values = {
        "voice_commands": {
            "user_id": "100",
            "command_text": "'Snooze'",
            "success_status": "'timeout'",
            "command_ts": "TIMESTAMP_NTZ '2026-06-01'",
        },
        "interactions": {"command_id": "200"},
        "device_commands": {"command_id": "200"},
    }
    for table in BUSINESS_TABLES:
        df = read_table(spark, str(data_dir / "sf0.01"), table).repartition(4)
        predicate = f"pmod(hash({', '.join(table.primary_key)}), 3) = 0"
        skewed_cols = {
            c: expr(f"IF({predicate}, {v}, {c})")
            for c, v in hot_values.get(table.name, {}).items()
        }
        df.withColumns(skewed_cols).write.parquet(
            str(delivery_dir / f"{table.name}.parquet")
        )
    return str(delivery_dir)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda job: job.__name__)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, sample, job):
    plan = get_executed_plan(job(spark, sample))
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


@pytest.mark.parametrize(
    ("report", "pushed"),
    [
        (standard.device_lookup, "EqualTo(device_name,Orvane Puck 2)"),
        (standard.devices_in_locations, "In(location, [Port Averil,Sant Oriel])"),
        (standard.users_by_command, "EqualTo(command_text,Check my inbox)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample, report, pushed):
    assert pushed in get_executed_plan(report(spark, sample))


@pytest.mark.parametrize(
    "job",
    [accounts.user_activity_profile, growth.usage_cube, violations.check_foreign_keys],
)
def test_unused_command_text_column_is_pruned(spark, sample, job):
    assert "command_text" not in get_executed_plan(job(spark, sample))


@pytest.mark.parametrize(
    "job",
    [
        skills.top_skills_per_category,
        skills.related_skills,
        devices.top_commands_by_device_model,
        service.sample_commands_for_review,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample, job):
    assert re.search("WindowGroupLimit.*Partial", get_executed_plan(job(spark, sample)))


@pytest.mark.parametrize(
    "join",
    [
        lambda left, right: lookup(left, right.groupBy("key").count(), "key"),
        lambda left, right: flag_known(left, right, "key", "known"),
        lambda left, right: matching(left, right, "key"),
        lambda left, right: unmatched(left, right, "key"),
    ],
    ids=["lookup", "flag_known", "matching", "unmatched"],
)
def test_skew_join_applies_between_two_aggregations(scattered, join):
    key = expr("IF(id % 3 = 0, 0, id) AS key")
    left, right = (
        scattered.range(0, size, numPartitions=8).select(key, "id")
        for size in (30_000, 900)
    )
    joined_df = join(left, right.drop("id"))
    with settings(scattered, AGGRESSIVE_SKEW_SETTINGS):
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
        )


@pytest.mark.parametrize(
    "job",
    [
        standard.device_command_pairs,
        standard.distinct_user_device_commands,
        violations.check_foreign_keys,
        consistency.check_owner_consistency,
        devices.user_device_engagement,
        conversation.failed_command_retries,
    ],
)
def test_jobs_use_skew_join_for_hot_key(scattered, lopsided, job):
    with settings(scattered, AGGRESSIVE_SKEW_SETTINGS):
        assert "skew=true" in get_final_plan(job(scattered, lopsided))


def test_pagerank_uses_skew_join_for_hub_edges(scattered):
    vertices = scattered.range(0, 20_000, numPartitions=8)
    edges = vertices.selectExpr(
        "stack(2, id, NULL, 1D, NULL, id, 1D / 20000) AS (source, target, share)"
    )
    scores = propagate_scores(
        propagate_scores(vertices.selectExpr("id AS vertex", "1D AS score"), edges),
        edges,
    )
    with settings(scattered, AGGRESSIVE_SKEW_SETTINGS):
        assert "skew=true" in get_final_plan(scores)
    assert [row.score for row in scores.collect()] == pytest.approx([1] * 20_000)
