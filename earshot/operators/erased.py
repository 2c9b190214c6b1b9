"""Redaction and rejection of incoming rows that belong to previously erased users."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, transform, when

from earshot.operators.joins import flag_known
from earshot.schema import USERS, Table
from earshot.sources.insert_feed import add_typed_columns

ERASED_USERS = "erased_users"
ERASED_FLAG = "erased"
PII_COLUMNS = ("name", "user_name", "email", "old_name", "new_name")


def has_pii_columns(rows: DataFrame) -> bool:
    """Return whether the rows can contain PII, either in dedicated columns or in INSERT literals."""
    return any(column in rows.columns for column in (*PII_COLUMNS, "literals"))


def redact_erased_users(rows: DataFrame, erased_users: DataFrame) -> DataFrame:
    """Flag rows that belong to `erased_users` and null out their names and emails."""
    redactions = {column: lit(None) for column in PII_COLUMNS if column in rows.columns}
    keyed_rows = rows
    if "literals" in rows.columns:
        keyed_rows = add_typed_columns(rows, [USERS.field(USERS.key)])
        redactions["literals"] = transform("literals", _redact_pii_literal)
    updates = {
        name: when(col(ERASED_FLAG), redacted).otherwise(col(name))
        for name, redacted in redactions.items()
    }
    return (
        flag_known(keyed_rows, erased_users, USERS.key, ERASED_FLAG)
        .withColumns(updates)
        .select(*rows.columns, ERASED_FLAG)
    )


def redact_for_quarantine(rows: DataFrame, store: Mapping[str, DataFrame]) -> DataFrame:
    """Redact the names and emails of the store's erased users from rejected feed rows."""
    if ERASED_USERS not in store or not has_pii_columns(rows):
        return rows
    return redact_erased_users(rows, store[ERASED_USERS]).drop(ERASED_FLAG)


def reject_erased_rows(
    table: Table, rows: DataFrame, store: Mapping[str, DataFrame]
) -> DataFrame:
    """Redact erased users' rows in the users table and set their rejection `reason` before validation."""
    if table != USERS or ERASED_USERS not in store:
        return rows
    return (
        redact_erased_users(rows, store[ERASED_USERS])
        .withColumn("reason", when(col(ERASED_FLAG), ERASED_FLAG))
        .drop(ERASED_FLAG)
    )


def reject_erased_inserts(rows: DataFrame, store: Mapping[str, DataFrame]) -> DataFrame:
    """Set a rejection `reason` on typed feed rows that reference an erased user, unless already set."""
    if ERASED_USERS not in store:
        return rows
    reason = coalesce("reason", when(col(ERASED_FLAG), ERASED_FLAG))
    return (
        flag_known(rows, store[ERASED_USERS], USERS.key, ERASED_FLAG)
        .withColumn("reason", reason)
        .drop(ERASED_FLAG)
    )


def _redact_pii_literal(literal: Column, place: Column) -> Column:
    """Null out a literal if its column is PII, or if it has no column name and so could contain PII."""
    return when(~get("column_names", place).isin(*PII_COLUMNS), literal)
