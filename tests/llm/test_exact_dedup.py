"""Tests for exact deduplication and the Bloom filters that let unique rows skip the shuffle."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from earshot.llm import queries
from earshot.llm.bloom import BloomFilter
from earshot.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    assert_matches_reference_sql,
    make_corpus_df,
    ascii_lower,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import to_multiset

ROWS = [
    *make_edge_case_documents(),
    *((number, generate_prose(number, 10)) for number in range(100, 300)),
    *(
        (number, "Same Text" if number % 2 else "same tEXT")
        for number in range(300, 400)
    ),
    (400, "É"),
    (401, "é"),
]


def group_ids_by_text():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[ascii_lower(text)].append(doc_id)
    return {
        text: sorted(ids, key=lambda x: (x is not None, x))
        for text, ids in groups.items()
    }


@pytest.mark.parametrize("filter_words", [1, 16, 1 << 20])
def test_groups_are_exact_regardless_of_bloom_filter_size(scattered, filter_words):
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in group_ids_by_text().items()
        for doc_id in ids
    ]
    assert to_multiset(
        find_exact_duplicates(make_corpus_df(scattered, ROWS), filter_words)
    ) == to_multiset(expected)


def test_keeps_one_full_row_per_text(spark):
    docs_df = make_corpus_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = [(ascii_lower(row.text), row.doc_id) for row in deduped_df.collect()]
    assert to_multiset(actual) == to_multiset(
        (text, ids[-1]) for text, ids in group_ids_by_text().items()
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(scattered):
    keys_df = scattered.range(20_000, numPartitions=4).select(
        (col("id") % 19_000).alias("key")
    )
    _, candidates_df = BloomFilter.of_repeated_keys(keys_df, "key", 20_000).split(
        keys_df, "key"
    )
    candidate_keys = [row.key for row in candidates_df.collect()]
    assert sum(key < 1000 for key in candidate_keys) == 2000
    assert len(candidate_keys) < 2100


def test_empty_table_returns_no_rows(spark):
    docs_df = make_corpus_df(spark, [])
    assert (
        find_exact_duplicates(docs_df).collect()
        == drop_exact_duplicates(docs_df).collect()
        == []
    )


def test_report_matches_reference_sql(spark, sample):
    assert_matches_reference_sql(
        queries.exact_duplicate_groups(spark, sample), sample, "exact_duplicate_groups"
    )
