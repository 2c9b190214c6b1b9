"""Test that estimates stay within their error bounds and that samples are balanced and deterministic."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr

from earshot.analytics import estimates
from earshot.analytics.service import sample_commands_for_review
from earshot.schema import VOICE_COMMANDS
from earshot.sources.tables import read_table
from tests.support import to_multiset, run_sql, collect_tuples


@pytest.fixture(params=["awkward", "large"])
def delivery(request, awkward, data_dir):
    return awkward if request.param == "awkward" else str(data_dir / "sf0.1")


def test_approx_active_users_within_error_bound(spark, delivery):
    _, exact = run_sql(
        delivery,
        "SELECT grain, date_trunc(grain, command_ts)::DATE, count(DISTINCT user_id)"
        " FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM voice_commands)"
        " WHERE user_id IS NOT NULL AND command_ts IS NOT NULL GROUP BY ALL",
    )
    estimated = {
        row[:2]: row[2]
        for row in collect_tuples(estimates.approx_active_users(spark, delivery))
    }
    assert estimated == pytest.approx({row[:2]: row[2] for row in exact}, rel=0.03)


def test_daily_sketches_merge_overlapping_batches(spark, awkward, store_dir):
    commands_df = read_table(spark, awkward, VOICE_COMMANDS)
    for batch_filter in ("command_id < 500", "command_id > 400"):
        merged_df = estimates.approx_active_users(
            spark, {"voice_commands": commands_df.where(batch_filter)}, store_dir
        )
    assert to_multiset(merged_df) == to_multiset(
        estimates.approx_active_users(spark, awkward)
    )


def test_approx_response_percentiles_within_rank_error(scattered, delivery):
    _, exact = run_sql(
        delivery,
        "SELECT device_model, list(response_time) FROM ("
        " SELECT DISTINCT device_model, command_id, response_time FROM device_commands"
        " JOIN devices USING (device_id) JOIN voice_commands USING (command_id)"
        ") WHERE response_time >= 0 GROUP BY ALL",
    )
    times_by_model = dict(exact)
    estimated = collect_tuples(
        estimates.approx_response_percentiles(scattered, delivery)
    )
    assert {row[0]: row[1] for row in estimated} == {
        model: len(t) for model, t in times_by_model.items()
    }
    for model, count, *percentiles in estimated:
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            assert value in times_by_model[model]
            assert (
                sum(time < value for time in times_by_model[model])
                <= (quantile + 0.001) * count + 1
            )
            assert (
                sum(time <= value for time in times_by_model[model])
                >= (quantile - 0.001) * count - 1
            )


def assert_finds_heavy_hitters(heavy_hitters, exact_counts):
    total = exact_counts.total()
    assert {text for text, count in exact_counts.items() if count >= 0.005 * total} <= {
        r[0] for r in heavy_hitters
    }
    for text, count, reported_total in heavy_hitters:
        assert reported_total == total and exact_counts[text] >= 0.004 * total
        assert abs(count - exact_counts[text]) <= 0.0002 * total


def test_approx_frequent_commands_finds_heavy_hitters(spark, delivery):
    _, rows = run_sql(delivery, "SELECT command_text FROM voice_commands")
    exact_counts = Counter(text for (text,) in rows if text is not None)
    assert_finds_heavy_hitters(
        collect_tuples(estimates.approx_frequent_commands(spark, delivery)),
        exact_counts,
    )


def test_approx_frequent_commands_when_long_tail_exceeds_sketch_capacity(spark):
    text_expr = "CASE WHEN id % 200 = 0 THEN 'at' WHEN id % 251 = 0 THEN 'below' ELSE string(id) END"
    commands_df = spark.range(0, 400_000, numPartitions=5).select(
        expr(text_expr).alias("command_text")
    )
    heavy_hitters = collect_tuples(
        estimates.approx_frequent_commands(spark, {"voice_commands": commands_df})
    )
    assert_finds_heavy_hitters(
        heavy_hitters, Counter(text for (text,) in collect_tuples(commands_df))
    )


def test_review_sample_is_stratified_and_deterministic_per_seed(scattered, awkward):
    commands_df = read_table(scattered, awkward, VOICE_COMMANDS)
    eligible = commands_df.select("command_id", "success_status", "command_text")
    eligible = set(collect_tuples(eligible.dropna(subset="command_text")))
    stratum_sizes = Counter(status for _, status, _ in eligible)
    sampled = collect_tuples(
        sample_commands_for_review(scattered, awkward, per_status=20)
    )

    assert len(set(sampled)) == len(sampled)
    assert all(
        row[:3] in eligible and row[3] == stratum_sizes[row[1]] for row in sampled
    )
    assert Counter(row[1] for row in sampled) == {
        status: min(n, 20) for status, n in stratum_sizes.items()
    }
    duplicated_input = {"voice_commands": commands_df.union(commands_df).repartition(5)}
    assert to_multiset(
        sample_commands_for_review(scattered, duplicated_input, per_status=20)
    ) == to_multiset(sampled)
    assert to_multiset(
        sample_commands_for_review(scattered, awkward, per_status=20, seed=1)
    ) != to_multiset(sampled)
