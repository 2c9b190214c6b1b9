"""Tests for key changes, conditional updates and deletes, merges, erasure, diffs and the resulting store state."""

import random
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from earshot.cli import main
from earshot.operators.constraints import ConstraintError
from earshot.plans import key_changes
from earshot.plans.conditions import delete_by_condition, update_by_condition
from earshot.plans.erasure import erase_deleted_users, list_obsolete_folders
from earshot.plans.merges import merge_duplicate_accounts
from earshot.plans.recovery import reload_quarantined_rows
from earshot.quality.differences import diff_store_versions
from earshot.quality.violations import check_foreign_keys
from earshot.reference_sql import load_reference_sql
from earshot.schema import (
    BUSINESS_TABLES,
    ENTITY_TABLES,
    USERS,
    get_referencing_keys,
)
from earshot.sources.store import Store
from earshot.sources.tables import read_business_tables, read_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    stopping_at_publish,
    collect_tuples,
    write_delivery,
)

NOON = datetime(2026, 12, 1, 12)

# Names and addresses are fictional. All personal data for users 1 and 3 contains the marker "Secret".
USER_FIXTURES = {
    "users": [
        {"user_id": 1, "name": "Secret One"},
        {"user_id": 2, "name": "Bo", "email": "bo@mail.example"},
        {"user_id": 3, "name": "Secret" * 20, "email": "Secret@mail.example"},
    ],
    "devices": [{"device_id": 7, "user_id": 2, "device_name": "Hall"}],
    "user_updates": [
        {
            "update_id": user_id,
            "user_id": user_id,
            "issued_at": NOON,
            "set_columns": ["name"],
            "name": name,
        }
        for user_id, name in enumerate(["Secret Two", "Bob", "Secret Three"], start=1)
    ],
    "admin_requests": [
        {"request_id": user_id, "issued_at": NOON, "kind": "delete", "user_id": user_id}
        for user_id in (1, 3)
    ],
    "insert_rows": [
        {"row_id": 1, "batch_id": 1, "issued_at": NOON, "table_name": "users"}
        | {
            "column_names": ["name", "user_id", "location"],
            "literals": ["Secret Four", " 1", "Esk"],
        }
    ],
}


def apply_key_changes_sequentially(tables):
    """Apply key changes one at a time and return the outcomes and audit rows. Mutates `tables` in place."""
    outcomes, audit_rows = [], []
    requests = {
        (row["issued_at"], row["request_id"]): row for row in tables["admin_requests"]
    }
    for (issued_at, request_id), request in sorted(requests.items()):
        for table in ENTITY_TABLES:
            old_id, new_id = request.get(table.key), request["new_id"]
            if request["kind"] != "rekey" or old_id is None:
                continue
            rows = [row for row in tables[table.name] if row[table.key] == old_id]
            outcome_conditions = {
                "not_found": not rows,
                "null_key": new_id is None,
                "unchanged": new_id == old_id,
                "taken": any(row[table.key] == new_id for row in tables[table.name]),
                "cited": any(
                    row[key.column] == old_id
                    for child, key in get_referencing_keys(table)
                    for row in tables[child.name]
                ),
                "changed": True,
            }
            outcome = next(
                name for name, applies in outcome_conditions.items() if applies
            )
            if is_audited := table == USERS and outcome in ("changed", "unchanged"):
                audit_rows.append(
                    (
                        len(audit_rows) + 1,
                        old_id,
                        rows[0]["name"],
                        rows[0]["name"],
                        issued_at,
                    )
                )
            for row in rows if outcome == "changed" else ():
                row[table.key] = new_id
            outcomes.append(
                (
                    request_id,
                    table.name,
                    old_id,
                    new_id,
                    outcome,
                    len(audit_rows) if is_audited else None,
                )
            )
    return outcomes, audit_rows


def brute_force_differences(old_tables, new_tables):
    for table in BUSINESS_TABLES:
        key_length, rows_by_key = len(table.primary_key), defaultdict(
            lambda: (set(), set())
        )
        for side, tables in enumerate((old_tables, new_tables)):
            for row in to_multiset(tables[table.name]):
                rows_by_key[
                    ":".join(
                        str(part).replace("None", "null") for part in row[:key_length]
                    )
                ][side].add(row)
        for key, (before, after) in rows_by_key.items():
            if not (before and after):
                yield table.name, key, "deleted" if before else "inserted", None
            elif before != after:
                columns = zip(
                    table.columns,
                    zip(*before, strict=True),
                    zip(*after, strict=True),
                    strict=True,
                )
                yield table.name, key, "updated", ",".join(
                    sorted(
                        name
                        for name, old_values, new_values in columns
                        if set(old_values) != set(new_values)
                    )
                )


def test_key_changes_match_sequential_execution(
    scattered, tmp_path, store_dir, monkeypatch
):
    monkeypatch.setattr(key_changes, "REQUESTS_PER_SLICE", 30)
    tables = generate_edge_case_tables(seed=1)
    rng = random.Random(2)
    tables["users"] += [
        {"user_id": user_id, "name": f"Loner {user_id}"} for user_id in range(900, 906)
    ]
    tables["voice_commands"] += [
        {"command_id": command_id, "user_id": None} for command_id in (900, 900, 901)
    ]
    id_changes = [
        (900, 950),
        (950, 951),
        (951, 951),
        (901, 900),
        (951, 901),
        (902, 901),
        (950, 960),
    ]
    id_changes += [rng.choices(range(902, 910), k=2) for _ in range(6)]
    tables["admin_requests"] += [
        {
            "request_id": request_id,
            "issued_at": NOON,
            "kind": "rekey",
            "user_id": old_id,
            "command_id": old_id,
            "new_id": new_id,
        }
        for request_id, (old_id, new_id) in enumerate(id_changes, start=1000)
    ]
    delivery = write_delivery(tmp_path, tables)
    outcomes, audit_rows = apply_key_changes_sequentially(tables)
    assert len({row[4] for row in outcomes}) == 6

    for _ in range(2):
        assert to_multiset(
            key_changes.apply_key_changes(scattered, delivery, store_dir)
        ) == to_multiset(outcomes)
    store = Store(scattered, store_dir)
    assert (
        to_multiset(store["user_audit_log"]) == to_multiset(audit_rows)
        and store.counters["user_audit_log"] == len(audit_rows) + 1
    )
    for table in ENTITY_TABLES:
        assert to_multiset(store[table.name]) == to_multiset(
            map(row.get, table.columns) for row in tables[table.name]
        )
    assert store["quarantine_admin_requests"].count() == sum(
        "changed" not in row[4] for row in outcomes
    )


def test_long_chain_of_rejected_key_changes_converges_in_few_passes(
    spark, tmp_path, monkeypatch
):
    """Each request targets the key the previous one would free. Two chains are blocked at their first request."""
    id_changes = [
        (device_id + 1, device_id)
        for device_id in (*range(200), *range(300, 305), *range(400, 405))
    ]
    tables = {table.name: [] for table in BUSINESS_TABLES}
    tables["devices"] = [
        {"device_id": device_id} for device_id in range(406) if device_id != 400
    ]
    tables["admin_requests"] = [
        {
            "request_id": old_id,
            "issued_at": NOON,
            "kind": "rekey",
            "device_id": old_id,
            "new_id": new_id,
        }
        for old_id, new_id in id_changes
    ]
    calls, original_fn = [], key_changes._judged
    monkeypatch.setattr(
        key_changes, "_judged", lambda *args: calls.append(1) or original_fn(*args)
    )
    outcomes_df = key_changes.apply_key_changes(spark, write_delivery(tmp_path, tables))
    assert (
        to_multiset(outcomes_df)
        == to_multiset(apply_key_changes_sequentially(tables)[0])
        and len(calls) == 4
    )


def test_interrupted_update_applies_once_and_invalid_update_is_rejected(
    spark, tmp_path, store_dir
):
    def run_update(*assignments):
        return update_by_condition(
            spark, delivery, store_dir, "devices", "user_id = 2", assignments
        )

    delivery = write_delivery(tmp_path, USER_FIXTURES)
    set_clauses = [
        "device_name = device_name || '='",
        "last_used = '2026-12-01 12:00:00'",
    ]
    with stopping_at_publish(store_dir, 4, published=True):
        run_update(*set_clauses)
    assert collect_tuples(run_update(*set_clauses)) == [
        (7, "Hall=", None, 2, NOON, None, 1, None, NOON)
    ]
    with pytest.raises(ConstraintError, match="fk_user_device"):
        run_update("user_id = 3")
    cli_args = [
        "--table-name",
        "devices",
        "--condition",
        "true",
        "--assignments",
        "user_id = 1",
    ]
    assert (
        main(["update_by_condition", delivery, "--store-dir", store_dir, *cli_args])
        == 0
    )
    store = Store(spark, store_dir)
    assert (
        store.version,
        store["device_usage_audit"].count(),
        store["devices"].first().user_id,
    ) == (5, 1, 1)


def test_interrupted_deletes_resume_and_report_all_deleted_rows(
    spark, awkward, store_dir
):
    with stopping_at_publish(store_dir, 3, published=True):
        delete_by_condition(spark, awkward, store_dir)
    report_df = delete_by_condition(spark, awkward, store_dir)
    assert_matches_sql(
        report_df, awkward, load_reference_sql("plans", "conditional_removals")
    )
    last_deletes = to_multiset(
        (*row[1:3], "deleted", None) for row in collect_tuples(report_df) if row[0] == 3
    )
    assert (
        to_multiset(diff_store_versions(spark, Store(spark, store_dir))) == last_deletes
    )


def test_merge_creates_no_orphans_and_is_idempotent(spark, awkward, store_dir):
    def count_orphans(tables):
        return dict(
            collect_tuples(
                check_foreign_keys(spark, tables).groupBy("constraint_name").sum("n")
            )
        )

    summary = to_multiset(merge_duplicate_accounts(spark, awkward, store_dir))
    store = Store(spark, store_dir)
    source_tables = read_business_tables(spark, awkward)
    counts_before = count_orphans(source_tables)
    assert all(
        count <= counts_before[name]
        for name, count in count_orphans(source_tables | dict(store)).items()
    )
    assert to_multiset(merge_duplicate_accounts(spark, awkward, store_dir)) == summary
    assert Store(spark, store_dir).version == store.version


def find_folders_with_secrets(store_dir):
    files = Path(store_dir).rglob("*.parquet")
    return {
        f"file:{file.parent}"
        for file in files
        if "Secret" in str(pq.ParquetFile(file).read().to_pylist())
    }


def test_diff_of_unrelated_deliveries_matches_brute_force(scattered, awkward, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    other_tables = generate_edge_case_tables(seed=2)
    for table in BUSINESS_TABLES:
        key_column = table.primary_key[0]
        unchanged_rows = [
            row
            for row in tables[table.name][3:]
            if not table.has_sequence or row[key_column] % 3
        ]
        tables[table.name] = unchanged_rows + [
            row for row in other_tables[table.name] if not (row[key_column] or 0) % 3
        ]
    modified_delivery = write_delivery(tmp_path, tables)
    expected = to_multiset(
        brute_force_differences(
            *(
                read_business_tables(scattered, path)
                for path in (awkward, modified_delivery)
            )
        )
    )
    assert (
        to_multiset(diff_store_versions(scattered, modified_delivery, baseline=awkward))
        == expected
    )
    assert {row[2] for row in expected} == {"inserted", "updated", "deleted"}
