"""Erase the PII (names and emails) of deleted accounts from audit logs, quarantine tables and reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.cascade import affected_tables
from earshot.operators.erased import (
    ERASED_FLAG,
    ERASED_USERS,
    redact_erased_users,
    has_pii_columns,
)
from earshot.operators.frames import from_rows, union_all
from earshot.operators.joins import flag_known, unmatched
from earshot.plans.business_cases import CaseParameters
from earshot.plans.refresh import REPORT_FOLDERS, open_validated
from earshot.plans.statements import delete_keys
from earshot.schema import USER_AUDIT_LOG, USER_UPDATES, USERS
from earshot.session import run_in_parallel, materialize
from earshot.sources.requests import DELETE, read_requests
from earshot.sources.store import Transaction, Store, quarantine_table_name
from earshot.sources.tables import Source, has_table

# Maps each table to its source label and select expressions in the report.
_REPORT_SOURCES = {
    USER_AUDIT_LOG.name: (
        "audit_log",
        "audit_id AS record_id",
        "old_name",
        "new_name AS name",
    ),
    quarantine_table_name(USERS): (
        "rejected_user",
        "user_id AS record_id",
        "name",
        "email",
    ),
    quarantine_table_name(USER_UPDATES): (
        "skipped_update",
        "update_id AS record_id",
        "name",
    ),
}
_REPORT_SCHEMA = "source string, record_id bigint, user_id bigint, old_name string, name string, email string"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureResult:
    """A report of the records retained after an erasure, and the folders the caller must still remove."""

    report: DataFrame
    folders_to_remove: list[str]


def erase_deleted_users(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Delete the accounts listed in delete requests and redact their remaining PII in the store.

    Returns the stored audit rows, rejected users and skipped updates, each with an `erased` flag.
    The erasure is complete only after the folders returned by `list_obsolete_folders` have been removed.
    """
    result = erase_requested_accounts(spark, source, store_dir)
    if folders := result.folders_to_remove:
        _log.warning(
            "%d obsolete folders may still hold erased data; see list_obsolete_folders",
            len(folders),
        )
    return result.report


def list_obsolete_folders(spark: SparkSession, source: Source) -> DataFrame:
    """List the folders that a store and its reports no longer use, so that the owner can remove them.

    These folders contain previous table versions, including any deleted or erased data.
    """
    store = source if isinstance(source, Store) else Store(spark, source, views=False)
    return from_rows(
        spark, [(folder,) for folder in _list_obsolete_folders(store)], "folder string"
    )


def erase_requested_accounts(
    spark: SparkSession, source: Source, store_dir: str | None
) -> ErasureResult:
    """Erase the accounts listed in the source's delete requests.

    Any source table that depends on users and is missing from the store is loaded first. Otherwise, a later
    job would load it from the source and reintroduce the erased accounts' rows.
    """
    dependent_tables = [
        table for table in affected_tables([USERS]) if has_table(spark, source, table)
    ]
    store = open_validated(
        spark, source, store_dir, [USERS, USER_AUDIT_LOG, *dependent_tables]
    )
    return erase_accounts(store, read_requests(spark, source, DELETE, USERS))


def erase_accounts(store: Store, accounts_df: DataFrame) -> ErasureResult:
    """Erase the given `user_id` values and reapply all previous erasures.

    Deletes and redactions are committed atomically. Redaction drops no records and writes no audit entries.
    The erased ids are persisted so that later loads reject these accounts. Reports are then rewritten without
    them, and unredacted files written through this `store` instance are removed. Files from earlier runs
    are never removed; their folders are returned to the caller instead.
    """
    previous_id_dfs = [store[ERASED_USERS]] if ERASED_USERS in store else []
    erased_ids = materialize(
        union_all([accounts_df.select(USERS.key), *previous_id_dfs]).dropna().distinct()
    )
    pii_tables = [
        name for name in store if name != USERS.name and has_pii_columns(store[name])
    ]
    with store.change() as txn:
        delete_keys(txn, {USERS: erased_ids})
        run_in_parallel(
            store.spark, lambda name: _redact_table(txn, name, erased_ids), pii_tables
        )
        txn.replace(ERASED_USERS, erased_ids)

    for folder, parameters in _get_report_folders(store).items():
        _rewrite_reports(
            store, Store(store.spark, folder, views=False), CaseParameters(**parameters)
        )
    store.remove_own_obsolete_folders()
    return ErasureResult(_build_report(store), _list_obsolete_folders(store))


def _redact_table(txn: Transaction, table_name: str, erased_ids: DataFrame) -> None:
    df = txn.store[table_name]
    if USERS.key in df.columns or "literals" in df.columns:
        df = redact_erased_users(df, erased_ids)
        if not df.where(ERASED_FLAG).isEmpty():
            txn.replace(table_name, df.drop(ERASED_FLAG))


def _get_report_folders(store: Store) -> dict[str, dict]:
    return {f"{store.root}/reports": {}} | store.progress.get(REPORT_FOLDERS, {})


def _rewrite_reports(
    store: Store, report_store: Store, parameters: CaseParameters
) -> None:
    """Filter erased users out of reports that have user ids, and rebuild reports that have PII but no ids."""
    builders = {
        name: build
        for group in parameters.reports()
        for name, build in group.items()
        if name in report_store
    }
    if not builders or report_store.progress.get(ERASED_USERS) == (
        erased_count := store[ERASED_USERS].count()
    ):
        return
    with report_store.change() as txn:
        for name, build in builders.items():
            if USERS.key in report_store[name].columns:
                txn.replace(
                    name, unmatched(report_store[name], store[ERASED_USERS], USERS.key)
                )
            elif has_pii_columns(report_store[name]):
                txn.replace(name, build(store.spark, store))
        txn.progress[ERASED_USERS] = erased_count


def _list_obsolete_folders(store: Store) -> list[str]:
    report_stores = (
        Store(store.spark, folder, views=False) for folder in _get_report_folders(store)
    )
    return [
        folder
        for owner in (store, *report_stores)
        for folder in owner.obsolete_folders()
    ]


def _build_report(store: Store) -> DataFrame:
    source_dfs = (
        store[name].selectExpr(f"'{source}' AS source", USERS.key, *columns)
        for name, (source, *columns) in _REPORT_SOURCES.items()
        if name in store
    )
    records_df = union_all([from_rows(store.spark, [], _REPORT_SCHEMA), *source_dfs])
    return flag_known(records_df, store[ERASED_USERS], USERS.key, ERASED_FLAG)
