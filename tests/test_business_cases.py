"""Test the business cases: ordering, output, and resuming an interrupted run."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from earshot.reference_sql import load_reference_sql
from earshot.reports import standard
from earshot.schema import BUSINESS_TABLES
from tests.support import (
    to_multiset,
    run_sql,
    collect_tuples,
    write_delivery,
)

RATINGS = [4.5, 4.7, 4.6, 4.4, 4.8, 4.9, 4.6, 4.7, 4.9, 4.5]


@pytest.fixture(scope="module")
def ten_of_each(tmp_path_factory):
    """Write a dataset of ten synthetic users, each with one device, command, skill and interaction."""
    rows = [
        {
            "user_id": 121 + n,
            "device_id": 345 + n,
            "command_id": 230 + n,
            "skill_id": 410 + n,
            "interaction_id": 1 + n,
            "name": f"User {n}",
            "location": f"City {n}",
            "device_name": f"Device {n}",
            "device_model": "Slate",
            "last_used": datetime(2023, 12, 1),
            "command_text": f"Command {n}",
            "user_rating": rating,
        }
        for n, rating in enumerate(RATINGS)
    ]
    return write_delivery(
        tmp_path_factory.mktemp("ten"), {t.name: rows for t in BUSINESS_TABLES}
    )


def read_in_file_order(report_store, report_name):
    (report_dir,) = report_store.folders(report_name)
    part_files = sorted(Path(report_dir.removeprefix("file:")).glob("*.parquet"))
    return [
        tuple(row.values())
        for path in part_files
        for row in pq.read_table(path).to_pylist()
    ]


@pytest.mark.parametrize(
    "report",
    [
        standard.skills_by_rating,
        standard.device_command_pairs,
        standard.model_counts_by_location,
    ],
)
def test_sorted_reports_match_reference_order(scattered, awkward, report):
    _, expected = run_sql(awkward, load_reference_sql("reports", report.__name__))
    assert repr(collect_tuples(report(scattered, awkward))) == repr(expected)


@pytest.mark.parametrize(
    ("report", "everything"),
    [
        (
            standard.interaction_sample,
            "SELECT user_id, name, device_name, last_used, duration"
            " FROM users JOIN devices USING (user_id) JOIN interactions USING (user_id)",
        ),
        (
            standard.distinct_user_device_commands,
            "SELECT DISTINCT name, device_name, command_text"
            " FROM users JOIN devices USING (user_id) JOIN voice_commands USING (user_id)",
        ),
    ],
)
def test_sample_rows_are_subset_of_full_result(scattered, awkward, report, everything):
    all_rows = to_multiset(run_sql(awkward, everything)[1])
    sample_rows = to_multiset(report(scattered, awkward))
    assert sample_rows.total() == 3 and sample_rows <= all_rows
    assert (
        to_multiset(report(scattered, awkward, rows=all_rows.total() + 1)) == all_rows
    )
