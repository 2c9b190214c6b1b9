"""Schemas for the ten stored tables, including their constraints, and the four statement feeds.

Parquet does not enforce constraints, so every loader, check and cascade reads them from this module.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. `limit` is the maximum length in characters."""

    name: str
    type: str
    limit: int | None = None
    required: bool = False
    unique: bool = False
    defaults_to_now: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the parent table's primary key of the same name.

    `cascades` selects ON DELETE CASCADE when true and ON DELETE SET NULL when false.
    """

    name: str
    column: str
    parent: str
    cascades: bool = True


@dataclass(frozen=True)
class Table:
    """The schema and constraints of a table or feed.

    `first_id` is the start value of the key sequence; link tables and feeds have none. A
    `redelivered` table has at-least-once delivery, and its redelivered rows are always exact duplicates.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    first_id: int | None = None
    redelivered: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def key(self) -> str:
        """The primary key column. Only valid for tables with a single-column primary key."""
        (column,) = self.primary_key
        return column

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def key_columns(self) -> list[str]:
        """The columns that are part of a primary, foreign or unique key."""
        key_cols = {
            *self.primary_key,
            *self.unique_columns,
            *(fk.column for fk in self.foreign_keys),
        }
        return [name for name in self.columns if name in key_cols]

    @property
    def has_sequence(self) -> bool:
        return self.first_id is not None

    def field(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise KeyError(f"{self.name} has no column {name!r}")


USERS = Table(
    "users",
    (
        Field("user_id", "bigint"),
        Field("name", "string", limit=100),
        Field("email", "string", limit=100, unique=True),
        Field("registration_date", "date"),
        Field("device_type", "string", limit=50),
        Field("location", "string", limit=100),
    ),
    primary_key=("user_id",),
    first_id=100,
)

SKILLS = Table(
    "skills",
    (
        Field("skill_id", "bigint"),
        Field("skill_name", "string", limit=100),
        Field("skill_category", "string", limit=50),
        Field("launch_count", "int"),
        Field("user_rating", "double"),
        Field("developer", "string", limit=100),
    ),
    primary_key=("skill_id",),
    first_id=400,
)

DEVICES = Table(
    "devices",
    (
        Field("device_id", "bigint"),
        Field("device_name", "string", limit=100),
        Field("device_model", "string", limit=50),
        Field("user_id", "bigint", required=True),
        Field("last_used", "timestamp_ntz"),
        Field("purchase_date", "date"),
    ),
    primary_key=("device_id",),
    foreign_keys=(ForeignKey("fk_user_device", "user_id", "users"),),
    first_id=300,
)

VOICE_COMMANDS = Table(
    "voice_commands",
    (
        Field("command_id", "bigint"),
        Field("command_text", "string", limit=255),
        Field("command_ts", "timestamp_ntz"),
        Field("response_time", "int"),
        Field("success_status", "string", limit=50),
        Field("voice_profile", "string", limit=50),
        Field("user_id", "bigint", required=True),
    ),
    primary_key=("command_id",),
    foreign_keys=(ForeignKey("fk_user", "user_id", "users"),),
    first_id=200,
    redelivered=True,
)

INTERACTIONS = Table(
    "interactions",
    (
        Field("interaction_id", "bigint"),
        Field("user_id", "bigint", required=True),
        Field("command_id", "bigint", required=True),
        Field("skill_id", "bigint"),
        Field("duration", "int"),
        Field("interaction_date", "date"),
    ),
    primary_key=("interaction_id",),
    foreign_keys=(
        ForeignKey("fk_user_interaction", "user_id", "users"),
        ForeignKey("fk_command", "command_id", "voice_commands"),
        ForeignKey("fk_skill", "skill_id", "skills", cascades=False),
    ),
    first_id=1,
    redelivered=True,
)

USER_SKILLS = Table(
    "user_skills",
    (
        Field("user_id", "bigint", required=True),
        Field("skill_id", "bigint", required=True),
        Field("date_enabled", "date"),
    ),
    primary_key=("user_id", "skill_id"),
    foreign_keys=(
        ForeignKey("fk_user_skill", "user_id", "users"),
        ForeignKey("fk_skill_user", "skill_id", "skills"),
    ),
)

DEVICE_COMMANDS = Table(
    "device_commands",
    (
        Field("device_id", "bigint", required=True),
        Field("command_id", "bigint", required=True),
        Field("usage_count", "int"),
    ),
    primary_key=("device_id", "command_id"),
    foreign_keys=(
        ForeignKey("fk_device", "device_id", "devices"),
        ForeignKey("fk_command_device", "command_id", "voice_commands"),
    ),
)

SKILL_USAGE = Table(
    "skill_usage",
    (
        Field("skill_id", "bigint", required=True),
        Field("interaction_id", "bigint", required=True),
        Field("usage_frequency", "int"),
    ),
    primary_key=("skill_id", "interaction_id"),
    foreign_keys=(
        ForeignKey("fk_skill_usage", "skill_id", "skills"),
        ForeignKey("fk_interaction_skill", "interaction_id", "interactions"),
    ),
)

USER_AUDIT_LOG = Table(
    "user_audit_log",
    (
        Field("audit_id", "bigint"),
        Field("user_id", "bigint", required=True),
        Field("old_name", "string", limit=100),
        Field("new_name", "string", limit=100),
        Field("update_timestamp", "timestamp_ntz", defaults_to_now=True),
    ),
    primary_key=("audit_id",),
    first_id=1,
)

DEVICE_USAGE_AUDIT = Table(
    "device_usage_audit",
    (
        Field("audit_id", "bigint"),
        Field("device_id", "bigint", required=True),
        Field("user_id", "bigint"),
        Field("old_last_used", "timestamp_ntz"),
        Field("new_last_used", "timestamp_ntz"),
        Field("change_timestamp", "timestamp_ntz", defaults_to_now=True),
    ),
    primary_key=("audit_id",),
    first_id=1,
)

USER_UPDATES = Table(
    "user_updates",
    (
        Field("update_id", "bigint"),
        Field("user_id", "bigint"),
        Field("issued_at", "timestamp_ntz"),
        Field("set_columns", "array<string>"),
        Field("name", "string"),
        Field("device_type", "string"),
        Field("location", "string"),
    ),
    primary_key=("update_id",),
    redelivered=True,
)

DEVICE_UPDATES = Table(
    "device_updates",
    (
        Field("update_id", "bigint"),
        Field("device_id", "bigint"),
        Field("issued_at", "timestamp_ntz"),
        Field("set_columns", "array<string>"),
        Field("device_name", "string"),
        Field("user_id", "bigint"),
        Field("last_used", "timestamp_ntz"),
    ),
    primary_key=("update_id",),
    redelivered=True,
)

ADMIN_REQUESTS = Table(
    "admin_requests",
    (
        Field("request_id", "bigint"),
        Field("issued_at", "timestamp_ntz"),
        Field("kind", "string"),
        Field("user_id", "bigint"),
        Field("device_id", "bigint"),
        Field("command_id", "bigint"),
        Field("skill_id", "bigint"),
        Field("interaction_id", "bigint"),
        Field("new_id", "bigint"),
    ),
    primary_key=("request_id",),
    redelivered=True,
)

INSERT_ROWS = Table(
    "insert_rows",
    (
        Field("row_id", "bigint"),
        Field("batch_id", "bigint"),
        Field("issued_at", "timestamp_ntz"),
        Field("table_name", "string"),
        Field("column_names", "array<string>"),
        Field("literals", "array<string>"),
    ),
    primary_key=("row_id",),
)

# Foreign keys only reference earlier levels, so tables in the same level can be processed in parallel.
DEPENDENCY_LEVELS = (
    (USERS, SKILLS),
    (DEVICES, VOICE_COMMANDS, USER_SKILLS),
    (INTERACTIONS, DEVICE_COMMANDS),
    (SKILL_USAGE,),
)
BUSINESS_TABLES = tuple(table for level in DEPENDENCY_LEVELS for table in level)
ENTITY_TABLES = tuple(table for table in BUSINESS_TABLES if table.has_sequence)
LINK_TABLES = tuple(table for table in BUSINESS_TABLES if not table.has_sequence)
AUDIT_TABLES = (USER_AUDIT_LOG, DEVICE_USAGE_AUDIT)
STORED_TABLES = BUSINESS_TABLES + AUDIT_TABLES
FEEDS = (USER_UPDATES, DEVICE_UPDATES, ADMIN_REQUESTS, INSERT_ROWS)
TABLES = {table.name: table for table in STORED_TABLES + FEEDS}


def get_referencing_keys(parent: Table) -> list[tuple[Table, ForeignKey]]:
    """Return (child table, foreign key) for every foreign key that references `parent`."""
    return [
        (child, fk)
        for child in BUSINESS_TABLES
        for fk in child.foreign_keys
        if fk.parent == parent.name
    ]
