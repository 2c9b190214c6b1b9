"""Ingest commands into the store's `voice_commands` table, which is partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from earshot.operators.constraints import (
    trimmed_text_columns,
    first_violated_rule,
    overlong_values,
)
from earshot.operators.erased import ERASED_USERS
from earshot.schema import USERS, VOICE_COMMANDS
from earshot.session import materialize
from earshot.sources.command_files import CORRUPT_RECORD_COL, stream_command_files
from earshot.sources.store import Transaction, Store, partition_by_day
from earshot.sources.tables import read_table, stream_table
from earshot.streaming.runner import (
    TriggerConfig,
    partition_by_week,
    filter_new_rows,
    run_stream,
    read_table_or_empty,
)

COMMANDS_TABLE = VOICE_COMMANDS.name
REJECTED_COMMANDS = "refused_commands"
UNREADABLE_RECORDS = "unreadable_command_records"


def stream_ingest_commands(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest the command stream: deduplicate, append the valid rows and quarantine the rest.

    Returns one row per command with its `verdict`: loaded, no_user, unknown_user or too_long.
    """
    store = Store(spark, store_dir)
    users = read_table(spark, source, USERS).select("user_id", lit(True).alias("known"))
    users = store.unseen(users, ERASED_USERS, USERS.key)
    rejection_reason = first_violated_rule(
        {
            "no_user": isnull("user_id"),
            "unknown_user": isnull("known"),
            "too_long": first_violated_rule(
                overlong_values(VOICE_COMMANDS)
            ).isNotNull(),
        }
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_commands = filter_new_rows(
            store, [COMMANDS_TABLE, REJECTED_COMMANDS], batch, "command_id"
        )
        checked_commands = materialize(
            new_commands.join(users, "user_id", "left").select(
                *batch.columns, rejection_reason.alias("verdict")
            )
        )
        valid_commands = checked_commands.where(isnull("verdict")).drop("verdict")
        txn.append(
            COMMANDS_TABLE,
            valid_commands.withColumns(trimmed_text_columns(VOICE_COMMANDS)),
            partition_by_day("command_ts"),
        )
        txn.append(
            REJECTED_COMMANDS,
            checked_commands.dropna(subset="verdict"),
            partition_by_week("command_ts"),
        )
        txn.move_sequence_past(VOICE_COMMANDS, checked_commands)

    stream = stream_table(spark, source, VOICE_COMMANDS, pace.files_per_batch)
    run_stream(store, "ingest_commands", stream, process_batch, pace)
    loaded = read_table_or_empty(store, COMMANDS_TABLE, VOICE_COMMANDS.ddl)
    rejected = read_table_or_empty(
        store, REJECTED_COMMANDS, f"{VOICE_COMMANDS.ddl}, verdict string"
    )
    return loaded.withColumn("verdict", lit("loaded")).unionByName(rejected)


def load_command_files(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Load and deduplicate commands from new text files in the `source` directory, and return the table.

    Late rows are appended to their day's partition. Only column types are validated; records that fail
    to parse or have no ID are quarantined in `unreadable_command_records`.
    """
    store = Store(spark, store_dir)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        records = materialize(batch)
        is_readable = isnull(CORRUPT_RECORD_COL) & isnotnull("command_id")
        commands = records.where(is_readable).select(VOICE_COMMANDS.columns)
        txn.append(
            COMMANDS_TABLE,
            filter_new_rows(store, [COMMANDS_TABLE], commands, "command_id"),
            partition_by_day("command_ts"),
        )
        txn.append(
            UNREADABLE_RECORDS,
            records.where(~is_readable),
            partition_by_week("command_ts"),
        )
        txn.move_sequence_past(VOICE_COMMANDS, commands)

    stream = stream_command_files(spark, str(source), pace.files_per_batch)
    run_stream(store, "command_files", stream, process_batch, pace)
    return read_table_or_empty(store, COMMANDS_TABLE, VOICE_COMMANDS.ddl)
