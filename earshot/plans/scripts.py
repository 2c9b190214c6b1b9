"""Run a script of updates and deletes on a live store, applying each statement exactly once.

Statements are deduplicated by id, not by content. The same update under a new id is applied and audited
again, as in a database. Resubmitting an already applied id is a no-op, so an interrupted script is always
safe to rerun. Conditions and values are deterministic Spark SQL expressions.

Scripts use the JSON Lines format, with one statement per line:

    {"id": "a", "update": "devices", "set": {"device_model": "'Slate 1'"}, "where": "device_model = 'Slate'"}
    {"id": "b", "delete": "users", "where": "email IS NULL"}
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from earshot.operators.cascade import affected_tables
from earshot.operators.constraints import ConstraintError
from earshot.operators.frames import from_rows
from earshot.operators.updates import AUDIT_RULES
from earshot.plans.refresh import open_validated
from earshot.plans.statements import delete_where, update_where
from earshot.schema import BUSINESS_TABLES, TABLES, Table, get_referencing_keys
from earshot.sources.filesystem import FileSystem
from earshot.sources.store import Transaction, Store
from earshot.sources.tables import SchemaError, Source

APPLIED_STATEMENTS = "applied_statements"
REASSIGNED_KEYS = "reassigned_keys"

_LEDGER_SCHEMA = (
    "statement_id string, kind string, table_name string, version bigint, rows_matched bigint,"
    " first_audit_id bigint, last_audit_id bigint"
)


class ScriptError(ValueError):
    """Raised when a script line is not a valid statement."""


@dataclass(frozen=True)
class Update:
    """Apply `assignments` to rows matching `condition`. Both are evaluated against the pre-update row."""

    id: str
    table: Table
    condition: str
    assignments: Mapping[str, str]

    @property
    def tables(self) -> list[Table]:
        """The tables the statement writes, plus child tables whose foreign keys could block it."""
        audit_logs = [AUDIT_RULES[self.table].log] if self.table in AUDIT_RULES else []
        child_tables = [
            child
            for child, fk in get_referencing_keys(self.table)
            if fk.column in self.assignments
        ]
        return [self.table, *audit_logs, *child_tables]

    def apply(self, txn: Transaction, at: datetime | None) -> None:
        """Apply the update, recording key changes in `reassigned_keys` because audit rows use the old key."""
        table = self.table
        assignments = {name: expr(value) for name, value in self.assignments.items()}
        updated_df = update_where(txn, table, expr(self.condition), assignments, at=at)
        if table in AUDIT_RULES and table.key in assignments:
            key_map_df = updated_df.selectExpr(
                f"_old.{table.key} AS old_id", f"{table.key} AS new_id"
            )
            txn.append(
                REASSIGNED_KEYS, key_map_df.withColumn("statement_id", lit(self.id))
            )


@dataclass(frozen=True)
class Delete:
    """Delete the rows matching `condition` and apply all referential actions."""

    id: str
    table: Table
    condition: str

    @property
    def tables(self) -> list[Table]:
        """The tables the statement can modify."""
        return affected_tables([self.table])

    def apply(self, txn: Transaction, at: datetime | None) -> None:
        """Apply the delete. Deletes are not audited."""
        delete_where(txn, self.table, expr(self.condition))


Statement = Update | Delete


def run_change_script(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    script: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Run a file of updates and deletes in order, applying each statement id only once across all runs.

    Tables missing from the store are loaded and validated first. Returns each statement's outcome (`applied`
    in this run or `resent`), the version it created, its matched row count and its range of audit ids.
    """
    statements = read_script(spark, script) if script else []
    required_tables = {table for statement in statements for table in statement.tables}
    return run_statements(
        open_validated(spark, source, store_dir, required_tables), statements, at
    )


def run_statements(
    store: Store, statements: Sequence[Statement], at: datetime | None = None
) -> DataFrame:
    """Commit each new statement as one version, including its cascades, audit rows and ledger entry.

    A constraint violation raises `ConstraintError` and aborts the script. The failed statement changes
    nothing and its id is not recorded, so the corrected script can be resubmitted in full. Audit rows use the
    timestamp `at`, defaulting to the statement's execution time. Returns the `run_change_script` report.
    """
    ledger_entries = _get_ledger_entries(
        store, [statement.id for statement in statements]
    )
    report_rows = []
    for statement_no, statement in enumerate(statements, start=1):
        already_applied = statement.id in ledger_entries
        if not already_applied:
            ledger_entries[statement.id] = _publish_statement(store, statement, at)
        report_rows.append(
            (
                statement_no,
                "resent" if already_applied else "applied",
                *ledger_entries[statement.id],
            )
        )
    return from_rows(
        store.spark, report_rows, f"statement_no int, outcome string, {_LEDGER_SCHEMA}"
    )


def read_script(spark: SparkSession, path: str) -> list[Statement]:
    """Parse a script file into statements. Any invalid line fails the whole script."""
    lines = FileSystem(spark, path).read_text(path).split("\n")
    return [
        _parse_statement(f"{path}:{line_no}", line)
        for line_no, line in enumerate(lines, 1)
        if line.strip()
    ]


def business_table(name: str) -> Table:
    """Return the named table, or raise `SchemaError` if it is not a business table that statements may modify."""
    if TABLES.get(name) not in BUSINESS_TABLES:
        raise SchemaError(
            f"{name} is not one of {', '.join(table.name for table in BUSINESS_TABLES)}"
        )
    return TABLES[name]


def _parse_statement(location: str, line: str) -> Statement:
    try:
        fields = json.loads(line)
    except json.JSONDecodeError as error:
        raise ScriptError(f"{location}: {error.msg}") from error
    match fields:
        case {
            "id": str(statement_id),
            "delete": str(table),
            "where": str(condition),
        } if (
            len(fields) == 3
        ):
            return Delete(statement_id, business_table(table), condition)
        case {
            "id": str(statement_id),
            "update": str(table),
            "where": str(condition),
            "set": dict(assignments),
        }:
            if len(fields) == 4 and set(map(type, assignments.values())) == {str}:
                return Update(
                    statement_id, business_table(table), condition, assignments
                )
    raise ScriptError(
        f"{location}: a statement has an id, a where, and either delete or update and set"
    )


def _get_ledger_entries(store: Store, statement_ids: list[str]) -> dict[str, tuple]:
    """Collect the ledger entries for the given ids. The ledger may be large, but a script has few ids."""
    if APPLIED_STATEMENTS not in store:
        return {}
    entries_df = store[APPLIED_STATEMENTS].where(
        col("statement_id").isin(statement_ids)
    )
    return {row.statement_id: tuple(row) for row in entries_df.collect()}


def _publish_statement(
    store: Store, statement: Statement, at: datetime | None
) -> tuple:
    """Commit a statement. Its ledger entry omits conditions and values, which may hold PII subject to erasure."""
    table = business_table(statement.table.name)
    matched_count = store[table.name].where(statement.condition).count()
    with store.change() as txn:
        try:
            statement.apply(txn, at)
        except ConstraintError as error:
            raise ConstraintError(f"{statement.id}: {error}") from error
        audit_id_range = None, None
        if (
            matched_count
            and table in AUDIT_RULES
            and (audit_log := AUDIT_RULES[table].log).name in txn.counters
        ):
            audit_id_range = store.next_id(audit_log), txn.counters[audit_log.name] - 1
        kind = type(statement).__name__.lower()
        ledger_entry = (
            statement.id,
            kind,
            table.name,
            store.version + 1,
            matched_count,
            *audit_id_range,
        )
        txn.append(
            APPLIED_STATEMENTS, from_rows(store.spark, [ledger_entry], _LEDGER_SCHEMA)
        )
    return ledger_entry
