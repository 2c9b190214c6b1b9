"""Tests that a store's views stay up to date in every session that shares its catalog."""

import pytest
from earshot.schema import DEVICES, USERS
from earshot.session import temporary_scratch
from earshot.sources.store import Store, open_store
from tests.support import write_delivery


@pytest.fixture(scope="module")
def owners(tmp_path_factory):
    rows = [
        {"user_id": index, "device_id": index, "name": name}
        for index, name in enumerate("ABC")
    ]
    return write_delivery(
        tmp_path_factory.mktemp("owners"), {"users": rows, "devices": rows}
    )


def get_names_from_views(spark, prefix=""):
    """Return the sorted, concatenated user names from `user_devices`, asserting that `user_device_info` matches."""
    narrow_view_names, wide_view_names = (
        "".join(
            sorted(
                name
                for (name,) in spark.sql(
                    f"SELECT {column} FROM {prefix}{view}"
                ).collect()
            )
        )
        for column, view in (
            ("name", "user_devices"),
            ("user_name", "user_device_info"),
        )
    )
    assert narrow_view_names == wide_view_names
    return narrow_view_names


def test_reopening_store_refreshes_views_with_deleted_files(spark, owners, store_dir):
    store = open_store(spark, owners, store_dir, [USERS, DEVICES])
    with temporary_scratch(spark):
        temp_store = open_store(spark, store, None, [USERS, DEVICES])
        store.views.show({name: temp_store.folders(name) for name in temp_store})
    Store(spark, store_dir)
    assert get_names_from_views(spark) == "ABC"
