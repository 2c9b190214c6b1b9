"""Test model jobs on minimal input and running jobs from the CLI."""

from datetime import datetime

import pytest

from earshot.cli import main
from earshot.jobs import JOBS
from earshot.schema import BUSINESS_TABLES
from earshot.sources.store import Store
from tests.support import collect_tuples, write_delivery

MODEL_JOBS = [job for job in JOBS if job.__module__.startswith("earshot.models")]


@pytest.mark.parametrize("model", MODEL_JOBS, ids=lambda job: job.__name__)
def test_model_handles_single_training_example(spark, tmp_path, model):
    row = {
        "user_id": 1,
        "skill_id": 1,
        "command_id": 1,
        "interaction_id": 1,
        "device_id": 1,
    }
    row |= {"skill_category": "Games", "success_status": "ok", "response_time": 0}
    row |= {"command_text": "Roll", "command_ts": datetime(2026, 7, 1)}
    tables = {table.name: [row] for table in BUSINESS_TABLES}
    holdout_row = row | {
        "user_id": 2,
        "skill_id": 2,
        "command_id": 2,
        "command_ts": datetime(2026, 11, 25),
    }
    for name in ("users", "skills", "user_skills", "voice_commands"):
        tables[name] = [row, holdout_row]
    predictions = [
        row[-1]
        for row in collect_tuples(model(spark, write_delivery(tmp_path, tables)))
    ]
    assert predictions and all(value == "Games" or value >= 0 for value in predictions)


def test_cli_passes_options_and_reads_from_store(spark, awkward, tmp_path, store_dir):
    touch_args = [
        "--device-name",
        "Orvane Puck 2",
        "--last-used",
        "2027-01-01 08:00:00",
    ]
    assert main(["touch_device", awkward, "--store-dir", store_dir, *touch_args]) == 0
    assert main(["device_lookup", store_dir, "--save", str(tmp_path / "found")]) == 0
    result_df = spark.read.parquet(str(tmp_path / "found"))
    assert set(collect_tuples(result_df.select("last_used"))) == {
        (datetime(2027, 1, 1, 8),)
    }


def test_strict_constraint_check_fails_after_writing_report(
    spark, awkward, store_dir, capsys
):
    assert (
        main(["check_all_constraints", awkward, "--output-dir", store_dir, "--strict"])
        == 1
    )
    assert "users.users_email_key" in capsys.readouterr().err
    assert Store(spark, store_dir)["constraint_report"].count() == 42


def test_missing_table_prints_single_line_error(spark, tmp_path, capsys):
    assert main(["all_users", str(tmp_path)]) == 1
    (message,) = capsys.readouterr().err.splitlines()
    assert "users.parquet" in message


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
