"""Test that orphan rows in large tables are detected by key, so valid rows skip the lookup join."""

from earshot.operators import constraints, frames, joins
from earshot.quality.violations import check_foreign_keys
from earshot.reference_sql import load_reference_sql
from earshot.schema import VOICE_COMMANDS
from tests.support import assert_matches_sql, to_multiset


def test_rows_with_existing_parent_skip_lookup_join(scattered, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 500)
    join_inputs, original_lookup = [], joins.lookup
    for module in (joins, constraints):
        monkeypatch.setattr(
            module,
            "lookup",
            lambda df, *args: join_inputs.append(df) or original_lookup(df, *args),
        )
    user_id_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS user_id"
    commands_df = scattered.range(3000).selectExpr("id AS command_id", user_id_expr)
    users_df = scattered.range(5990).selectExpr("id div 2 AS user_id")
    orphans_df = constraints.orphans(
        VOICE_COMMANDS, commands_df, VOICE_COMMANDS.foreign_keys[0], users_df
    )
    assert to_multiset(orphans_df.select("row_key", "n")) == to_multiset(
        [("2995", 1), ("2998", 1)]
    )
    assert max(df.count() for df in join_inputs) < 30


def test_foreign_key_violations_match_sql_with_many_partitions(
    scattered, awkward, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 40)
    violations_df = check_foreign_keys(scattered, awkward)
    assert_matches_sql(
        violations_df, awkward, load_reference_sql("quality", "foreign_key_violations")
    )
