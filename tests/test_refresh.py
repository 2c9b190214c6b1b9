"""Test the store contents after a full refresh with key renumbering."""

import pytest

from earshot.plans.deletes import purge_expired_commands
from earshot.plans.renumber import key_map_table_name, renumber_keys
from earshot.quality.gate import check_all_constraints
from earshot.schema import BUSINESS_TABLES, ENTITY_TABLES
from earshot.sources.store import Store
from earshot.sources.tables import read_table
from tests.support import to_multiset, collect_dicts, collect_tuples


def test_renumbering_is_reversible_with_key_maps(spark, awkward, store_dir):
    renumber_keys(spark, awkward, store_dir)
    store = Store(spark, store_dir)
    old_ids = {
        t.key: {new: old for old, new in collect_tuples(store[key_map_table_name(t)])}
        for t in ENTITY_TABLES
    }
    for table in ENTITY_TABLES:
        assert sorted(old_ids[table.key]) == list(
            range(table.first_id, store.counters[table.name])
        )
    for table in BUSINESS_TABLES:
        restored = to_multiset(
            [
                old_ids[name].get(value) if name in old_ids else value
                for name, value in row.items()
            ]
            for row in collect_dicts(store[table.name])
        )
        source_df = read_table(spark, awkward, table)
        expected = to_multiset(
            [
                None if c in old_ids and v not in old_ids[c].values() else v
                for c, v in row.items()
            ]
            for row in collect_dicts(
                source_df.distinct() if table.has_sequence else source_df
            )
        )
        assert restored == expected, table.name
