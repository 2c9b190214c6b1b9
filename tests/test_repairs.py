"""Test the stored results of quarantine recovery, update reverts, account extracts and profiling."""

from datetime import datetime

import pytest
from earshot.plans.extracts import extract_closed_store
from earshot.plans.recovery import reload_quarantined_rows
from earshot.plans.reverts import revert_audited_changes
from earshot.quality.gate import check_all_constraints
from earshot.quality.profile import profile_delivery
from earshot.schema import BUSINESS_TABLES
from earshot.sources.store import Store
from tests.support import collect_tuples, write_delivery

TABLE_NAMES = [table.name for table in BUSINESS_TABLES]
EARLY, MOMENT, LATE, NOW = (datetime(2026, month, 1) for month in (9, 10, 11, 12))


@pytest.mark.parametrize(
    ("ratings", "figures"),
    [
        (
            [-0.0, 0.0, 1e-7, 2e23, None],
            (3, "0.0", "200000000000000000000000.0", "0.0", 2),
        ),
        (
            [float("nan"), float("-inf"), float("inf"), 1e-7] * 2,
            (4, "-Infinity", "NaN", "-Infinity", 2),
        ),
    ],
)
def test_profile_formats_edge_case_floats_in_plain_notation(
    spark, tmp_path, store_dir, ratings, figures
):
    skills = [{"skill_id": 1, "user_rating": rating} for rating in ratings]
    profile_delivery(spark, write_delivery(tmp_path, {"skills": skills}), store_dir)
    (row,) = collect_tuples(
        Store(spark, store_dir)["column_profile"].where("column_name = 'user_rating'")
    )
    assert row[4:9] == figures
