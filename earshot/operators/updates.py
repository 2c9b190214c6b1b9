"""Apply a change log of partial row updates and derive its audit trail.

Each update assigns the columns listed in its `set_columns`. Updates take effect in
(issued_at, update_id) order, but are processed in bulk rather than replayed one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from earshot.operators.constraints import (
    first_violated_rule,
    flag_existing_keys,
    build_row_rules,
)
from earshot.operators.joins import lookup, matching
from earshot.operators.ordering import (
    slice_by_order,
    last_before,
    assign_sequential_ids,
)
from earshot.schema import (
    DEVICE_UPDATES,
    DEVICE_USAGE_AUDIT,
    DEVICES,
    TABLES,
    USER_AUDIT_LOG,
    USER_UPDATES,
    USERS,
    Table,
)

UPDATE_ORDER = ("issued_at", "update_id")


@dataclass(frozen=True)
class AuditRule:
    """A table's audit settings. Each entry logs the old key, old `context`, and old and new `watched` value.

    Updates are logged even if no value changes. If `only_if_assigned` is set, only updates that
    assign the watched column are logged.
    """

    log: Table
    watched: str
    context: tuple[str, ...]
    only_if_assigned: bool

    def columns(
        self,
        key: Column,
        get_old_value: Callable[[str], Column],
        new_value: Column,
        changed_at: Column,
    ) -> list[Column]:
        """Return the columns of an audit row, excluding its id."""
        values = [
            key,
            *map(get_old_value, self.context),
            get_old_value(self.watched),
            new_value,
            changed_at,
        ]
        return [
            value.alias(name)
            for value, name in zip(values, self.log.columns[1:], strict=True)
        ]


AUDIT_RULES = {
    USERS: AuditRule(USER_AUDIT_LOG, "name", context=(), only_if_assigned=False),
    DEVICES: AuditRule(
        DEVICE_USAGE_AUDIT, "last_used", context=("user_id",), only_if_assigned=True
    ),
}
UPDATE_FEEDS = {USERS: USER_UPDATES, DEVICES: DEVICE_UPDATES}


def get_updatable_columns(table: Table) -> list[str]:
    """Return the columns of a table that its update feed can set."""
    return [name for name in UPDATE_FEEDS[table].columns if name in table.columns[1:]]


def is_column_assigned(column: str) -> Column:
    """Return whether an update sets `column`. Null elements in `set_columns` do not make the result null."""
    return expr(f"array_position(set_columns, '{column}') > 0")


def get_assignment_violation_conditions(table: Table) -> dict[str, Column]:
    """Map each constraint name to the condition under which an assigned value violates it."""
    return {
        name: is_column_assigned(column) & is_violated
        for column in get_updatable_columns(table)
        for name, is_violated in build_row_rules(table, [column]).items()
    }


def validate_updates(
    table: Table, updates: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `reason` column explaining why an update must be skipped, or null if it is valid."""
    flagged = flag_existing_keys(updates, table, tables[table.name], "_has_target")
    rules = {"unknown_row": ~col("_has_target")} | get_assignment_violation_conditions(
        table
    )
    for fk in table.foreign_keys:
        flagged = flag_existing_keys(
            flagged, TABLES[fk.parent], tables[fk.parent], f"_{fk.name}"
        )
        rules[fk.name] = is_column_assigned(fk.column) & ~col(f"_{fk.name}")
    return flagged.select(*updates.columns, first_violated_rule(rules).alias("reason"))


def resolve_late_updates(
    applied_updates: DataFrame, table: Table, target_df: DataFrame, updates: DataFrame
) -> DataFrame:
    """Rewrite late-arriving updates so they cannot overwrite newer ones in `applied_updates`.

    If a newer update has already set a column, the late update assigns the row's current value instead.
    It is still counted and audited, as a no-op.
    """
    columns = get_updatable_columns(table)
    order_key = struct(*UPDATE_ORDER)
    latest_applied = (
        matching(applied_updates, updates, table.key)
        .groupBy(table.key)
        .agg(
            *(
                F.max(when(is_column_assigned(name), order_key)).alias(f"_set_{name}")
                for name in columns
            )
        )
        .join(target_df.select(table.key, struct(*columns).alias("_stored")), table.key)
    )
    resolved_values = {
        name: when(order_key < col(f"_set_{name}"), col(f"_stored.{name}")).otherwise(
            col(name)
        )
        for name in columns
    }
    return (
        lookup(updates, latest_applied, table.key)
        .withColumns(resolved_values)
        .select(updates.columns)
    )


def apply_updates(
    table: Table, target_df: DataFrame, updates: DataFrame, join_key: str
) -> DataFrame:
    """Apply updates to `target_df` by `join_key`, setting each column to its last assigned value.

    The last value is computed as an aggregate, so a hot key's updates are combined before the shuffle.
    """
    columns = get_updatable_columns(table)
    latest_assignments = updates.groupBy(join_key).agg(
        *(
            F.max(when(is_column_assigned(name), struct(*UPDATE_ORDER, name))).alias(
                f"_last_{name}"
            )
            for name in columns
        )
    )
    new_values = {
        name: _assigned_value_or_default(f"_last_{name}", name, col(name))
        for name in columns
    }
    return (
        target_df.join(latest_assignments, join_key, "left")
        .withColumns(new_values)
        .select(target_df.columns)
    )


def build_audit_trail(
    table: Table, target_df: DataFrame, updates: DataFrame, join_key: str, first_id: int
) -> tuple[DataFrame, int]:
    """Return the audit rows produced by applying `updates` to `target_df`, and the next audit id."""
    rule = AUDIT_RULES[table]
    audited_cols = [*rule.context, rule.watched]
    initial_values = target_df.select(join_key, struct(*audited_cols).alias("_initial"))
    ordered_updates = slice_by_order(
        updates.join(initial_values, join_key), join_key, *UPDATE_ORDER
    )
    history = ordered_updates.scan(
        join_key,
        **{
            f"_last_{name}": last_before(when(is_column_assigned(name), struct(name)))
            for name in audited_cols
        },
    ).rows
    if rule.only_if_assigned:
        history = history.where(is_column_assigned(rule.watched))

    def get_old_value(name: str) -> Column:
        return _assigned_value_or_default(
            f"_last_{name}", name, col(f"_initial.{name}")
        )

    new_value = when(is_column_assigned(rule.watched), col(rule.watched)).otherwise(
        get_old_value(rule.watched)
    )
    audit_entries = history.select(
        *UPDATE_ORDER,
        *rule.columns(col(table.key), get_old_value, new_value, col("issued_at")),
    )
    with_ids, next_id = assign_sequential_ids(
        audit_entries, rule.log.key, UPDATE_ORDER, first_id
    )
    return with_ids.select(rule.log.columns), next_id


def _assigned_value_or_default(
    assignment_col: str, column: str, default: Column
) -> Column:
    """Return the value in an assignment struct, even if null, or `default` if there is no assignment."""
    return when(isnotnull(assignment_col), col(f"{assignment_col}.{column}")).otherwise(
        default
    )
