"""Test that models beat simple baselines on held-out data, handle edge cases and avoid data leakage."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from earshot.models.commands import (
    TRAINING_CUTOFF,
    classify_command_category,
    predict_command_failure,
    predict_response_time,
)
from earshot.models.forecast import forecast_command_volume
from earshot.models.recommend import recommend_skills
from earshot.models.topics import discover_unmet_request_topics
from earshot.models.users import predict_user_churn, segment_users
from earshot.operators import frames
from tests.awkward import generate_edge_case_tables
from tests.support import collect_dicts, run_sql, collect_tuples, write_delivery

DISTINCT_COMMANDS_SQL = "(SELECT DISTINCT * FROM voice_commands)"
ENABLED_SKILLS_SQL = (
    "user_skills JOIN users USING (user_id) JOIN skills USING (skill_id)"
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def delivery(request, data_dir):
    return str(data_dir / request.param)


def to_pandas(df):
    return pd.DataFrame(collect_dicts(df))


def area_under_curve(labels, scores):
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def evaluate_recommendations(spark, delivery):
    """Validate the recommendations and return held-out hit counts for the model and a popularity baseline."""
    _, pairs = run_sql(
        delivery,
        f"SELECT user_id, skill_id, min(date_enabled) >= '2026-10-01' FROM {ENABLED_SKILLS_SQL} GROUP BY ALL",
    )
    owned = defaultdict(set)
    recommended = defaultdict(list)
    for user, skill, held_out in pairs:
        if not held_out:
            owned[user].add(skill)
    popularity = Counter(skill for skills in owned.values() for skill in skills)
    ranked_skills = sorted(popularity, key=lambda skill: (-popularity[skill], skill))
    for user, *recommendation in sorted(
        collect_tuples(recommend_skills(spark, delivery))
    ):
        recommended[user].append(recommendation)

    baseline = {
        user: [s for s in ranked_skills[:200] if s not in enabled][:10]
        for user, enabled in owned.items()
    }
    assert set(recommended) == {user for user in owned if baseline[user]}
    for user, recommendations in recommended.items():
        ranks, skills, scores = zip(*recommendations, strict=True)
        assert ranks == tuple(range(1, len(baseline[user]) + 1))
        assert len(set(skills) & (set(ranked_skills) - owned[user])) == len(skills)
        assert list(scores) == sorted(scores, reverse=True)
    held_out_pairs = [
        (user, skill) for user, skill, held_out in pairs if held_out and user in owned
    ]
    hits = sum(
        skill in [row[1] for row in recommended[user]] for user, skill in held_out_pairs
    )
    return hits, sum(skill in baseline[user] for user, skill in held_out_pairs)


def test_recommendations_beat_popularity_baseline(spark, delivery):
    hits, baseline_hits = evaluate_recommendations(spark, delivery)
    assert hits > baseline_hits


def test_recommends_remaining_skills_to_users_with_most_skills_enabled(
    scattered, awkward
):
    evaluate_recommendations(scattered, awkward)


def test_recommendation_ranking_parallelism_scales_with_candidates(
    spark, sample, monkeypatch
):
    expected = sorted(collect_tuples(recommend_skills(spark, sample)))
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100)
    monkeypatch.setattr("earshot.models.recommend._PLACES_PER_PAGE", 3)
    actual = collect_tuples(
        recommend_skills(spark, sample).withColumn("task", spark_partition_id())
    )
    assert sorted(row[:-1] for row in actual) == expected
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 4


def get_verified_predictions(label_col, df, delivery, sql):
    """Check the labels against the SQL ground truth and return the predictions with a non-null label."""
    ground_truth = dict(run_sql(delivery, sql)[1])
    predictions = collect_tuples(df)
    assert [row[1] for row in predictions] == [
        ground_truth.get(row[0]) for row in predictions
    ]
    return pd.DataFrame(predictions, columns=df.columns).dropna(subset=label_col)


def test_category_classifier_accuracy(spark, delivery):
    predictions = get_verified_predictions(
        "actual_category",
        classify_command_category(spark, delivery),
        delivery,
        "SELECT command_id, arg_min(skill_category, interaction_id) FROM interactions"
        " JOIN skills USING (skill_id) WHERE skill_category IS NOT NULL GROUP BY ALL",
    )
    assert (predictions.actual_category == predictions.predicted_category).mean() >= 0.8


def test_failure_model_auc_and_calibration(spark, delivery):
    labels_sql = "SELECT command_id, success_status != 'ok' FROM voice_commands"
    predictions = get_verified_predictions(
        "failed", predict_command_failure(spark, delivery), delivery, labels_sql
    )
    assert area_under_curve(predictions.failed, predictions.failure_probability) >= 0.62
    assert predictions.failure_probability.mean() == pytest.approx(
        predictions.failed.mean(), abs=0.03
    )


def test_response_time_model_beats_median_baseline(spark, delivery):
    _, [(median,)] = run_sql(
        delivery,
        f"SELECT median(response_time) FROM {DISTINCT_COMMANDS_SQL}"
        " WHERE success_status = 'ok' AND response_time >= 0 AND command_ts < '2026-11-01'",
    )
    predictions = to_pandas(predict_response_time(spark, delivery))
    mae = (predictions.response_time - predictions.predicted_response).abs().mean()
    assert mae <= 0.8 * (predictions.response_time - median).abs().mean()


def test_churn_model_auc(spark, delivery):
    labels_sql = (
        "SELECT user_id, count(*) FILTER (command_ts >= '2026-11-01' AND command_ts < '2026-12-01') = 0"
        " FROM voice_commands GROUP BY ALL"
    )
    predictions = get_verified_predictions(
        "churned", predict_user_churn(spark, delivery), delivery, labels_sql
    )
    assert area_under_curve(predictions.churned, predictions.churn_probability) >= 0.7


def evaluate_segments(spark, delivery):
    """Validate the segments and return the ratio of within-segment to total sum of squares."""
    columns, pairs = run_sql(
        delivery,
        f"SELECT DISTINCT user_id, skill_id, skill_category FROM {ENABLED_SKILLS_SQL}",
    )
    pairs = pd.DataFrame(pairs, columns=list(columns)).dropna()
    counts = pd.crosstab(pairs.user_id, pairs.skill_category)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    users = to_pandas(segment_users(spark, delivery)).set_index("user_id").sort_index()

    assert users.n_skills.to_dict() == counts.sum(axis=1).to_dict()
    assert users.segment.between(0, 7).all()
    assert len(profiles.join(users.segment).drop_duplicates()) == len(
        profiles.drop_duplicates()
    )
    residuals = profiles - profiles.groupby(users.segment).transform("mean")
    assert users.distance.to_numpy() == pytest.approx(
        np.linalg.norm(residuals, axis=1), abs=1e-7
    )
    return (users.distance**2).sum() / (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_segmentation_reduces_variance(spark, delivery):
    assert evaluate_segments(spark, delivery) <= 0.62


def test_segmentation_handles_edge_case_categories(scattered, awkward):
    assert evaluate_segments(scattered, awkward) < 1


def word(number):
    return "".join("abcdefghij"[int(digit)] for digit in f"{number:04d}")


def segment_baskets(spark, delivery_dir, baskets):
    """Return the segment assigned to each basket of skills, with one category per skill."""
    tables = {
        "users": [{"user_id": user} for user in range(len(baskets))],
        "skills": [
            {"skill_id": skill, "skill_category": word(skill)} for skill in range(300)
        ],
        "user_skills": [
            {"user_id": user, "skill_id": skill}
            for user, basket in enumerate(baskets)
            for skill in basket
        ],
    }
    return [
        row[2]
        for row in sorted(
            collect_tuples(segment_users(spark, write_delivery(delivery_dir, tables)))
        )
    ]


def test_segmentation_separates_groups_differing_only_in_rare_categories(
    spark, tmp_path
):
    segments = segment_baskets(
        spark, tmp_path, [range(100)] * 6 + [[200, 201]] * 3 + [[202, 203]] * 3
    )
    assert sorted(Counter(segments).values()) == [3, 3, 6]


def test_segmentation_handles_fewer_dense_profiles_than_segments(spark, tmp_path):
    segments = segment_baskets(
        spark, tmp_path, [set(range(12)) - {user % 3} for user in range(30)]
    )
    assert segments == segments[:3] * 10 and len(set(segments)) == 3


def test_classifier_predicts_every_category_at_high_cardinality(spark, tmp_path):
    rows = [
        {
            "command_id": n,
            "interaction_id": n,
            "skill_id": n % 300,
            "skill_category": word(n % 300),
        }
        | {
            "command_text": f"Open {word(n % 300)}",
            "command_ts": datetime(2026, 10 + n // 300, 5),
        }
        for n in range(600)
    ]
    delivery = write_delivery(
        tmp_path, {"voice_commands": rows, "interactions": rows, "skills": rows[:300]}
    )
    assert sorted(
        row[2] for row in collect_tuples(classify_command_category(spark, delivery))
    ) == list(map(word, range(300)))


@pytest.mark.parametrize("model", [predict_command_failure, predict_response_time])
def test_rare_word_in_large_vocabulary_affects_prediction(spark, tmp_path, model):
    texts = [word(i) for i in range(700)] * 21 + ["jinx"] * 20 + ["jinx", word(1)]
    rows = [
        {
            "command_id": n,
            "command_text": text,
            "command_ts": datetime(2026, 10 + (n >= len(texts) - 2), 5),
        }
        | {"response_time": 5000 if text == "jinx" else 100}
        | {
            "success_status": (
                "timeout"
                if text == "jinx" and model is predict_command_failure
                else "ok"
            )
        }
        for n, text in enumerate(texts)
    ]
    rare_row, common_row = sorted(
        collect_tuples(model(spark, write_delivery(tmp_path, {"voice_commands": rows})))
    )
    assert rare_row[2] > 10 * common_row[2]


def test_forecast_beats_hourly_mean_baseline(spark, delivery):
    _, hourly_means = run_sql(
        delivery,
        "SELECT device_type, count(*) FILTER (command_ts >= '2026-10-27') / (28 * 24)"
        f" FROM {DISTINCT_COMMANDS_SQL} LEFT JOIN users USING (user_id)"
        " WHERE command_ts < '2026-11-24' GROUP BY ALL",
    )
    _, actual = run_sql(
        delivery,
        "SELECT (device_type, date_trunc('hour', command_ts)), count(*)"
        f" FROM {DISTINCT_COMMANDS_SQL} LEFT JOIN users USING (user_id) GROUP BY ALL",
    )
    baseline, actual, forecasts = (
        dict(hourly_means),
        dict(actual),
        collect_tuples(forecast_command_volume(spark, delivery)),
    )
    assert len({row[:2] for row in forecasts}) == len(forecasts) == 168 * len(baseline)
    assert all(row[2] == actual.get(row[:2], 0) for row in forecasts)
    error = sum(abs(count - forecast) for *_, count, forecast in forecasts)
    assert error <= 0.9 * sum(
        abs(count - baseline[device_type]) for device_type, _, count, _ in forecasts
    )


def test_topic_discovery_recovers_known_topics(spark, tmp_path):
    # Synthetic utterances. Every other one is handled by a skill.
    texts = [f"Water the garden {plant}" for plant in ("roses", "beans", "ferns")] * 4
    texts += [
        f"Book a taxi to {place} please" for place in ("town", "work", "school")
    ] * 2
    texts += [f"Ring {name}" for name in ("Ana", "Bo", "Cy", "Di", "Ed", "Flo")]
    texts += ["the", "the", "Snooze", "Snooze", None, None]
    tables = {
        "voice_commands": [
            {"command_id": n, "command_text": t} for n, t in enumerate(texts)
        ],
        "interactions": [
            {"interaction_id": n, "command_id": n} for n in range(len(texts))
        ],
        "skill_usage": [
            {"interaction_id": n, "skill_id": 1} for n in range(0, len(texts), 2)
        ],
    }
    topics_df = discover_unmet_request_topics(
        spark, write_delivery(tmp_path, tables), min_share=0.15
    )
    assert collect_tuples(topics_df.select("topic", "n_unmet", "unmet_share")) == [
        ("garden water", 6, 0.5),
        ("(other)", 3, 0.5),
        ("book taxi", 3, 0.5),
        ("ring", 3, 0.5),
    ]


@pytest.mark.parametrize(
    ("model", "rows"),
    [
        (classify_command_category, "command_text IS NOT NULL"),
        (predict_command_failure, "true"),
        (predict_response_time, "success_status = 'ok' AND response_time >= 0"),
        (predict_user_churn, None),
    ],
)
def test_predicts_all_edge_case_rows_without_data_leakage(
    spark, awkward, tmp_path, model, rows
):
    predictions = {row[0]: row[2] for row in collect_tuples(model(spark, awkward))}
    _, expected_keys = run_sql(
        awkward,
        (
            f"SELECT command_id FROM voice_commands WHERE command_ts >= '{TRAINING_CUTOFF}' AND {rows}"
            if rows
            else f"SELECT user_id FROM voice_commands JOIN users USING (user_id) WHERE command_ts < '{TRAINING_CUTOFF}'"
        ),
    )
    assert set(predictions) == {key for (key,) in expected_keys}
    assert None not in predictions.values()

    tables = generate_edge_case_tables(seed=1)
    for row in tables["voice_commands"]:
        if (row["command_ts"] or datetime.min) >= TRAINING_CUTOFF:
            row.update(
                {"success_status": "ok", "response_time": 9}
                if rows
                else {"user_id": 100}
            )
    new_predictions = {
        row[0]: row[2]
        for row in collect_tuples(model(spark, write_delivery(tmp_path, tables)))
    }
    assert {key: new_predictions[key] for key in predictions} == pytest.approx(
        predictions
    )
