"""Test that statements are idempotent by ID and that updates without an ID apply on every call."""

import json
from datetime import datetime, timedelta

import pytest
from earshot.operators.constraints import ConstraintError
from earshot.plans.conditions import update_by_condition
from earshot.plans.scripts import (
    Delete,
    ScriptError,
    Update,
    read_script,
    run_statements,
)
from earshot.schema import DEVICES, STORED_TABLES, USERS, VOICE_COMMANDS
from earshot.sources.store import Store, open_store
from tests.support import stopping_at_publish, collect_tuples, write_delivery

NOON = datetime(2026, 12, 1, 12)
DAY = timedelta(days=1)
INCREMENT_LAST_USED = (
    DEVICES,
    "user_id = 1",
    {"last_used": "last_used + INTERVAL 1 DAY"},
)


@pytest.fixture(scope="module")
def couple(tmp_path_factory):
    """Write a delivery with two synthetic users, each with one device and one command issued on it."""
    rows = [
        dict.fromkeys(["user_id", "device_id", "command_id"], i)
        | {"name": name, "last_used": NOON, "command_ts": NOON + i * DAY}
        for i, name in enumerate(["Ann", "Bob"], start=1)
    ]
    tables = dict.fromkeys(
        ["users", "devices", "voice_commands", "device_commands"], rows
    )
    return write_delivery(tmp_path_factory.mktemp("couple"), tables)


@pytest.fixture
def store(spark, couple, store_dir):
    return open_store(spark, couple, store_dir, STORED_TABLES)


def get_audit_entries(store):
    audit_df = Store(store.spark, store.root)["device_usage_audit"]
    return sorted(collect_tuples(audit_df.select("audit_id", "new_last_used")))


@pytest.mark.parametrize("published", [False, True])
def test_update_is_reapplied_with_new_id_and_skipped_with_same_id(
    spark, store, published
):
    script = [
        Update("a", *INCREMENT_LAST_USED),
        Update("b", *INCREMENT_LAST_USED),
        Update("a", *INCREMENT_LAST_USED),
        Delete("c", USERS, "name > 'B'"),
    ]
    with stopping_at_publish(store.root, 2, published):
        run_statements(store, script)
    reopened_store = Store(spark.newSession(), store.root)
    assert collect_tuples(run_statements(reopened_store, script)) == [
        (1, "resent", "a", "update", "devices", 2, 1, 1, 1),
        (2, "resent" if published else "applied", "b", "update", "devices", 3, 1, 2, 2),
        (3, "resent", "a", "update", "devices", 2, 1, 1, 1),
        (4, "applied", "c", "delete", "users", 4, 1, None, None),
    ]
    assert get_audit_entries(store) == [(1, NOON + DAY), (2, NOON + 2 * DAY)]
    assert collect_tuples(reopened_store["device_commands"]) == [(1, 1, None)]
    assert collect_tuples(
        spark.sql("SELECT user_name, last_used FROM user_device_info")
    ) == [("Ann", NOON + 2 * DAY)]


def test_rejected_statement_aborts_script_and_leaves_id_reusable(store):
    invalid_update = Update(
        "b", DEVICES, "true", {"user_id": "user_id + 1", "last_used": "NULL"}
    )
    with pytest.raises(ConstraintError, match="b: .*fk_user_device"):
        run_statements(
            store,
            [
                Update("a", *INCREMENT_LAST_USED),
                invalid_update,
                Update("c", *INCREMENT_LAST_USED),
            ],
        )
    assert store.version == 2 and get_audit_entries(store) == [(1, NOON + DAY)]
    report_df = run_statements(
        store,
        [
            Update("a", *INCREMENT_LAST_USED),
            Update("b", DEVICES, "NULL = 1", INCREMENT_LAST_USED[2]),
        ],
    )
    assert collect_tuples(report_df)[1] == (
        2,
        "applied",
        "b",
        "update",
        "devices",
        3,
        0,
        None,
        None,
    )


def test_update_rewrites_only_matching_date_partitions(store):
    untouched_dirs = store.folders("voice_commands", ["2026-12-03"])
    assignments = {"command_ts": "command_ts + INTERVAL 1 DAY"}
    run_statements(store, [Update("a", VOICE_COMMANDS, "user_id = 1", assignments)])
    assert set(untouched_dirs) < set(store.folders("voice_commands"))
    assert (
        store.read("voice_commands", ["2026-12-03"]).count()
        == store["voice_commands"].count()
        == 2
    )


@pytest.mark.parametrize(
    "line",
    [
        "DELETE FROM users",
        '{"id": "a", "delete": "users"}',
        '{"id": "a", "delete": "users", "where": "true", "set": {"name": "1"}}',
        '{"id": "a", "update": "users", "where": "true", "set": {}}',
    ],
)
def test_invalid_statement_error_includes_line_number(spark, tmp_path, line):
    (tmp_path / "script").write_text(f"\n{line}")
    with pytest.raises(ScriptError, match="script:2"):
        read_script(spark, str(tmp_path / "script"))


def test_update_applies_on_every_call_unless_request_id_is_duplicate(
    spark, couple, store
):
    def run_update(request_id=None):
        statement = ("users", "user_id = 1", ["name = name || '!'"])
        result_df = update_by_condition(
            spark, couple, store.root, *statement, request_id=request_id
        )
        return collect_tuples(
            result_df.where("user_id = 1").select("name", "audit_id")
        )[0]

    results = [
        run_update(),
        run_update(),
        run_update("x"),
        run_update("x"),
        run_update("y"),
        run_update("x"),
    ]
    assert results == [("Ann" + "!" * n, n) for n in (1, 2, 3, 3, 4)] + [
        ("Ann!!!!", None)
    ]


def test_primary_key_update_matches_audit_entries_to_correct_rows(spark, tmp_path):
    users = [
        {"user_id": user_id, "name": name}
        for user_id, name in enumerate(["Cy", "Ann", "Bob"])
    ]
    statement = {"condition": "user_id > 0", "assignments": ["user_id = user_id + 1"]}
    result_df = update_by_condition(
        spark, write_delivery(tmp_path, {"users": users}), **statement
    )
    actual = sorted(
        collect_tuples(result_df.select("user_id", "name", "audit_id", "old_name"))
    )
    assert actual == [(0, "Cy", None, None), (2, "Ann", 1, "Ann"), (3, "Bob", 2, "Bob")]
