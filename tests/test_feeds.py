"""Test the state of the store after merging feeds, and that no feed row is applied twice."""

import random

import pytest

from earshot.plans import typed_inserts, upserts
from earshot.quality.gate import check_all_constraints
from earshot.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import (
    collect_dicts,
    snapshot,
    stopping_at_publish,
    collect_tuples,
)


@pytest.mark.parametrize(
    "job",
    [
        upserts.upsert_user_skills,
        upserts.upsert_device_command_counts,
    ],
)
def test_upsert_is_idempotent_after_crash(spark, awkward, store_dir, job):
    with stopping_at_publish(store_dir, 2, published=True):
        job(spark, awkward, store_dir)
    after_crash = Store(spark, store_dir)
    job(spark, awkward, store_dir)
    after_rerun = Store(spark, store_dir)
    persistent_tables = [
        name for name in after_crash if not name.startswith("last_merge")
    ]
    assert snapshot(after_rerun, persistent_tables) == snapshot(
        after_crash, persistent_tables
    )
    assert after_rerun.counters == after_crash.counters


def test_rows_failing_type_coercion_are_quarantined_unchanged(
    spark, awkward, store_dir
):
    coerced_df = typed_inserts.load_coerce_types(spark, awkward, store_dir)
    valid_row_ids = {
        row["row_id"] for row in collect_dicts(coerced_df) if not row["bad_columns"]
    }
    feed_rows = generate_edge_case_tables(seed=1)["insert_rows"]
    expected = [
        r
        for r in feed_rows
        if r["table_name"] == "devices" and r["row_id"] not in valid_row_ids
    ]
    quarantined_df = Store(spark, store_dir)["unconverted_devices"]
    assert collect_dicts(quarantined_df.drop("reason").orderBy("row_id")) == expected


def test_id_sequence_resumes_from_saved_counter(spark, awkward, store_dir):
    first_run_ids, second_run_ids = (
        set(
            collect_tuples(
                typed_inserts.load_sequence_ids(spark, awkward, store_dir).drop(
                    "row_id"
                )
            )
        )
        for _ in range(2)
    )
    assert (
        len(first_run_ids) == len(second_run_ids) and not first_run_ids & second_run_ids
    )
    max_user_id = max(new_id for table, new_id in second_run_ids if table == "users")
    assert Store(spark, store_dir).counters["users"] == max_user_id + 1
