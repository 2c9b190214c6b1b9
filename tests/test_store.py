"""Tests that the store preserves rows exactly and publishes each version atomically."""

import json
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from earshot.analytics.accounts import USER_DOCUMENTS, export_user_documents
from earshot.operators.frames import from_rows
from earshot.schema import DEVICES
from earshot.session import materialize, get_shared_folder, temporary_scratch
from earshot.sources import store as store_module
from earshot.sources.store import PartitionSpec, StaleStoreError, Store, open_store
from tests.support import to_multiset, collect_tuples, write_delivery

EDGE_CASE_DEVICES = [
    (
        2**62,
        "",
        " é\U0001f3b5 " * 40,
        None,
        datetime(2026, 10, 4, 2, 15, 0, 1),
        date(1, 1, 1),
    ),
    (-1, None, None, 2**40, None, date(1582, 10, 10)),
]
PARITY_PARTITION_SPEC = PartitionSpec("parity", "id % 2")


def test_failed_write_rolls_back_entire_change(spark, store_dir):
    store = Store(spark, store_dir)
    with store.change() as change:
        change.replace("first", spark.range(1))
    with pytest.raises(PySparkException), store.change() as change:
        change.replace("first", spark.range(5))
        change.replace("second", spark.range(1).select((1 / col("id")).alias("id")))
        change.counters["first"] = 5
    reopened = Store(spark, store_dir)
    assert (list(reopened), reopened.counters, collect_tuples(reopened["first"])) == (
        ["first"],
        {},
        [(0,)],
    )


def test_old_versions_are_readable_and_reject_writes(spark, store_dir):
    store = Store(spark, store_dir)
    for version in range(1, 12):
        with store.change() as change:
            change.counters["steps"] = version
        assert Store(spark, store_dir).version == version
    stale_store = Store(spark, store_dir, version=4)
    assert stale_store.counters == {"steps": 4}
    with pytest.raises(StaleStoreError), stale_store.change() as change:
        change.counters["steps"] = 0


def test_partition_overwrite_preserves_other_partitions(spark, store_dir):
    store = Store(spark, store_dir)
    with store.change() as change:
        change.replace(
            "numbers",
            from_rows(spark, [(1,), (2,), (None,)], "id bigint"),
            PARITY_PARTITION_SPEC,
        )
    untouched_folders = store.folders("numbers", ["0", "none"])
    with store.change() as change:
        change.replace("numbers", spark.range(7, 8), partitions=["1"])
    assert store.folders("numbers", ["0", "none"]) == untouched_folders
    assert to_multiset(store["numbers"]) == to_multiset([(7,), (2,), (None,)])


def test_obsolete_folders_lists_only_unreferenced_folders(spark, store_dir):
    store = Store(spark, store_dir)
    with store.change() as change:
        change.replace("kept", spark.range(2), PARITY_PARTITION_SPEC)
        change.replace("rewritten", spark.range(2))
    superseded_folders = store.folders("rewritten")
    with store.change() as change:
        change.replace("rewritten", spark.range(1))
    assert store.obsolete_folders() == superseded_folders


def test_append_compacts_fragmented_partition(spark, store_dir, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PARTITION", 2)
    store = Store(spark, store_dir)
    for number in range(7):
        with store.change() as change:
            change.append(
                "numbers", spark.range(number, number + 1), PARITY_PARTITION_SPEC
            )
    assert sorted(collect_tuples(store["numbers"])) == [
        (number,) for number in range(7)
    ]
    assert len(store.folders("numbers")) <= 4


def test_export_overwrites_previous_export(spark, awkward, tmp_path, store_dir):
    export_user_documents(spark, awkward, store_dir)
    export_user_documents(
        spark, write_delivery(tmp_path, {"users": [{"user_id": 1}]}), store_dir
    )
    (folder,) = Store(spark, store_dir).folders(USER_DOCUMENTS)
    lines = "".join(
        part_file.read_text()
        for part_file in Path(folder.removeprefix("file:")).glob("*.json")
    )
    assert json.loads(lines) == {
        "user_id": 1,
        "name": None,
        "location": None,
        "device_ids": [],
        "skill_ids": [],
        "recent_command_ids": [],
    }


def test_materialize_writes_to_shared_folder(spark):
    folder = os.path.normpath(get_shared_folder(spark).removeprefix("file:"))
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_temporary_scratch_removes_only_its_own_files(spark):
    def input_file_exists(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    outside_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        inside_df = materialize(spark.range(3))
    assert input_file_exists(outside_df) and not input_file_exists(inside_df)


def test_temporary_scratch_preserves_files_from_other_threads(spark):
    with temporary_scratch(spark), ThreadPoolExecutor(1) as pool:
        other_thread_df = pool.submit(materialize, spark.range(3)).result()
    assert other_thread_df.count() == 3


def test_persistent_store_is_isolated_from_source_changes(spark, tmp_path, store_dir):
    open_store(
        spark,
        write_delivery(tmp_path, {"devices": [{"device_id": 1}]}),
        store_dir,
        [DEVICES],
    )
    write_delivery(tmp_path, {"devices": [{"device_id": 2}]})
    assert collect_tuples(Store(spark, store_dir)["devices"].select("device_id")) == [
        (1,)
    ]


def test_append_compacts_unpartitioned_table_without_rewriting_largest_folder(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PARTITION", 4)
    store = Store(spark, store_dir)
    for num_rows in (5000, 1, 1, 1, 1, 1, 1):
        with store.change() as change:
            change.append("numbers", spark.range(num_rows))
    assert store["numbers"].count() == 5006 and len(store.folders("numbers")) <= 4
    assert Store(spark, store_dir, version=1).folders("numbers")[0] in store.folders(
        "numbers"
    )
