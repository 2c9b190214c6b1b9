"""Join the command stream with the stream of interactions that handled those commands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, datediff, explode

from earshot.functions.times import day_of
from earshot.operators.frames import union_all
from earshot.operators.joins import matching, unmatched
from earshot.schema import INTERACTIONS, VOICE_COMMANDS
from earshot.session import materialize
from earshot.sources.store import Transaction, Store, partition_by_day
from earshot.sources.tables import stream_table
from earshot.streaming.runner import (
    TriggerConfig,
    partition_by_week,
    deduplicate_with_ledger,
    replace_changed_rows,
    run_stream,
    read_table_or_empty,
)

COMMAND_HANDLING = "command_handling"
MAX_DELAY_DAYS = 2

_COMMANDS_TABLE = f"{COMMAND_HANDLING}_commands"
_INTERACTIONS_TABLE = f"{COMMAND_HANDLING}_interactions"
_COMMAND_COLUMNS = ("command_id", "user_id", "command_ts")
_INTERACTION_COLUMNS = ("interaction_id", "skill_id", "duration")
_HANDLING_SCHEMA = (
    "command_id bigint, user_id bigint, command_ts timestamp_ntz,"
    " interaction_id bigint, skill_id bigint, duration int"
)


def stream_command_interaction_join(
    spark: SparkSession,
    source: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally left-join each command to its interactions from the same day or the next two days.

    A command with no match in that range gets one row with null interaction columns. Unlike in Spark's
    stream-stream outer join, that row is emitted immediately and retracted if a late match arrives.
    """
    store = Store(spark, store_dir)
    commands = stream_table(spark, source, VOICE_COMMANDS, pace.files_per_batch).select(
        *_COMMAND_COLUMNS
    )
    interactions = stream_table(spark, source, INTERACTIONS, pace.files_per_batch).drop(
        "user_id"
    )
    run_stream(
        store,
        COMMAND_HANDLING,
        union_all([commands, interactions]),
        _rematch_commands,
        pace,
    )
    return read_table_or_empty(store, COMMAND_HANDLING, _HANDLING_SCHEMA)


def _rematch_commands(change: Transaction, batch: DataFrame) -> None:
    """Recompute the join for new commands and for stored commands that a new interaction could match."""
    store = change.store
    batch_commands = batch.select(*_COMMAND_COLUMNS).dropna(subset="command_ts")
    batch_interactions = batch.drop("user_id", "command_ts").dropna(
        subset="interaction_date"
    )
    commands = deduplicate_with_ledger(
        change,
        _COMMANDS_TABLE,
        batch_commands,
        "command_id",
        partition_by_week("command_ts"),
    )
    interactions = deduplicate_with_ledger(
        change,
        _INTERACTIONS_TABLE,
        batch_interactions,
        "interaction_id",
        partition_by_week("interaction_date"),
    )

    stale_rows = None
    if COMMAND_HANDLING in store:
        command_dates = _explode_delay_days(
            interactions, col("interaction_date") - MAX_DELAY_DAYS, "command_ts"
        )
        stored_rows = store.read(
            _COMMANDS_TABLE, store.partitions_of(_COMMANDS_TABLE, command_dates)
        )
        commands = materialize(
            commands.unionByName(matching(stored_rows, interactions, "command_id"))
        )
        interaction_dates = _explode_delay_days(
            commands, day_of("command_ts"), "interaction_date"
        )
        stored_rows = store.read(
            _INTERACTIONS_TABLE,
            store.partitions_of(_INTERACTIONS_TABLE, interaction_dates),
        )
        interactions = interactions.unionByName(
            matching(stored_rows, commands, "command_id")
        )
        stored_results = store.read(
            COMMAND_HANDLING, store.partitions_of(COMMAND_HANDLING, commands)
        )
        stale_rows = matching(stored_results, commands, "command_id")

    delay_days = datediff("interaction_date", day_of("command_ts"))
    # Use an inner join so Spark can split a skewed command with many interactions; an outer join prevents that.
    matches = commands.join(interactions, "command_id").where(
        delay_days.between(0, MAX_DELAY_DAYS)
    )
    results = union_all([matches, unmatched(commands, matches, "command_id")])
    replace_changed_rows(
        change,
        COMMAND_HANDLING,
        stale_rows,
        results.select(*_COMMAND_COLUMNS, *_INTERACTION_COLUMNS),
        partition_by_day("command_ts"),
    )


def _explode_delay_days(
    df: DataFrame, start_date: Column, output_col: str
) -> DataFrame:
    """Explode each row into the dates from `start_date` through `start_date + MAX_DELAY_DAYS`."""
    dates = array(*(start_date + offset for offset in range(MAX_DELAY_DAYS + 1)))
    return df.select(explode(dates).alias(output_col))
