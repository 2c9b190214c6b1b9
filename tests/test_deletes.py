"""Test the state of the store after each delete job."""

from collections import Counter

import pytest

from earshot.plans import deletes
from earshot.quality.violations import check_foreign_keys
from earshot.reference_sql import load_reference_sql
from earshot.schema import BUSINESS_TABLES, STORED_TABLES, VOICE_COMMANDS
from earshot.sources.store import Store, open_store
from tests.support import (
    assert_matches_sql,
    to_multiset,
    snapshot,
    stopping_at_publish,
    collect_tuples,
)

TABLE_NAMES = [table.name for table in STORED_TABLES]


@pytest.mark.parametrize(
    "job",
    [deletes.delete_cascade, deletes.delete_set_null, deletes.purge_expired_commands],
)
def test_delete_is_idempotent_and_creates_no_orphans(spark, awkward, store_dir, job):
    before = open_store(spark, awkward, store_dir, STORED_TABLES)
    job(spark, awkward, store_dir)
    after_first_run = Store(spark, store_dir)
    job(spark, awkward, store_dir)
    after_rerun = Store(spark, store_dir)

    assert (
        snapshot(after_rerun, TABLE_NAMES)
        == snapshot(after_first_run, TABLE_NAMES)
        != snapshot(before, TABLE_NAMES)
    )
    assert to_multiset(check_foreign_keys(spark, after_first_run)) <= to_multiset(
        check_foreign_keys(spark, before)
    )
    assert after_first_run.counters == before.counters
    assert (
        after_first_run["user_audit_log"].isEmpty()
        and after_first_run["device_usage_audit"].isEmpty()
    )


def test_restarted_cascade_reports_exact_deleted_row_counts(spark, awkward, store_dir):
    with stopping_at_publish(store_dir, 2):
        deletes.delete_cascade(spark, awkward, store_dir)
    before = Store(spark, store_dir)
    reported_counts = Counter()
    for table_name, _, row_count in collect_tuples(
        deletes.delete_cascade(spark, awkward, store_dir)
    ):
        reported_counts[table_name] += row_count
    after = Store(spark, store_dir)
    assert reported_counts == {
        t.name: before[t.name].count() - after[t.name].count() for t in BUSINESS_TABLES
    }


def test_delete_all_rows_preserves_schemas_and_counters(spark, awkward, store_dir):
    deletes.delete_all_rows(spark, awkward, store_dir)
    store = Store(spark, store_dir)
    for table in STORED_TABLES:
        df = spark.read.parquet(*store.folders(table.name))
        assert df.columns == table.columns and df.isEmpty()
    assert store.counters["users"] == 2**40 + 1


def test_purge_does_not_rewrite_unexpired_partitions(spark, awkward, store_dir):
    before = open_store(spark, awkward, store_dir, [VOICE_COMMANDS])
    summary_df = deletes.purge_expired_commands(spark, awkward, store_dir)
    assert_matches_sql(
        summary_df, awkward, load_reference_sql("plans", "purge_account")
    )
    retained_partitions = [
        day for day in before.partitions("voice_commands") if day >= "2026-09-01"
    ]
    after = Store(spark, store_dir)
    assert (
        after.folders("voice_commands", retained_partitions)
        == before.folders("voice_commands", retained_partitions)
        != []
    )
