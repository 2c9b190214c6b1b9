"""Tests for Wu-Manber decontamination, checked against a brute-force search."""

import random
import re

import numpy as np
import pytest

from earshot.llm import decontamination, queries
from earshot.llm.decontamination import (
    SearchMemoryLimits,
    WuManberMatcher,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    assert_matches_reference_sql,
    make_corpus_df,
    ascii_lower,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import to_multiset

BENCHMARK_WORDS = [f"q{number}" for number in range(30)]
BENCHMARK_ITEMS = [
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[5:25])),
    (9, "just three words"),
    (2, "中文"),
    (3, None),
    (4, "?!"),
    (None, "nameless item"),
    *((number, generate_prose(number, 20)) for number in range(20, 26)),
]
ROWS = [
    *make_edge_case_documents(),
    (1, "Before, " + "; ".join(BENCHMARK_WORDS).upper() + " after"),
    (2, " ".join(BENCHMARK_WORDS[:12])),
    (3, " ".join(BENCHMARK_WORDS[12:24])),
    (4, " ".join(BENCHMARK_WORDS[:13] + ["filler"] * 247)),
    (5, " ".join(BENCHMARK_WORDS[:13] + ["filler"] * 248)),
    (
        6,
        "Just three words, just three words. A nameless item. "
        + generate_prose(21, 20),
    ),
]


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split_words(item_text)
        width = min(13, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + width])
            for pos in range(len(item_words) - width + 1)
        } - {()}
        for pos in range(len(words) - width + 1):
            if tuple(words[pos : pos + width]) in ngrams:
                hit_positions.update(range(pos, pos + width))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        sorted(hit_positions),
        len(hit_positions),
        item_ids,
        0 < len(hit_positions) and len(words) <= 20 * len(hit_positions),
    )


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_corpus_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize(
    "memory",
    [
        SearchMemoryLimits(100),
        SearchMemoryLimits(500, filter_bytes=8),
        SearchMemoryLimits(),
    ],
)
def test_matches_brute_force_regardless_of_benchmark_sharding(spark, memory):
    actual = [
        (
            row.doc_id,
            row.n_words,
            [pos for span in row.spans for pos in range(span.start, span.stop)],
            row.n_hit,
            row.item_ids,
            row.contaminated,
        )
        for row in find_contamination(
            make_corpus_df(spark, ROWS), make_benchmark_df(spark), memory=memory
        ).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in ROWS
    )


def test_corpus_is_scanned_once_and_shards_search_only_candidates(spark, monkeypatch):
    rows_scanned = spark.sparkContext.accumulator(0)
    searched_counts = []
    original_search = decontamination._search

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    def counting_search(texts_df, *args):
        searched_counts.append(texts_df.count())
        return original_search(texts_df, *args)

    monkeypatch.setattr(decontamination, "_search", counting_search)
    docs_df = make_corpus_df(spark, ROWS)
    docs_df = docs_df.mapInArrow(count_scanned_rows, docs_df.schema)
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark), memory=SearchMemoryLimits(300)
    )
    assert len(searched_counts) > 2 and set(searched_counts) == {
        result_df.where("n_hit > 0").count()
    }
    assert rows_scanned.value == len(ROWS)


def test_only_contaminated_rows_are_dropped(scattered):
    docs_df = make_corpus_df(scattered, ROWS)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(scattered))
    expected = [row for row in ROWS if not brute_force_contamination(row[1])[-1]]
    assert clean_df.dtypes == docs_df.dtypes
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(expected)
    assert {2, 3, 5} == {doc_id for doc_id, _ in expected} & set(range(1, 7))


@pytest.mark.parametrize("length", [1, 2, 3, 5, 13])
def test_matcher_finds_every_occurrence(length):
    rng = random.Random(length)
    words = np.array(rng.choices(range(3), k=5000))
    patterns = np.unique(
        [words[pos : pos + length] for pos in rng.sample(range(4900), 40)], axis=0
    )
    pattern_ids = {tuple(pattern): index for index, pattern in enumerate(patterns)}
    windows = ((pos, tuple(words[pos : pos + length])) for pos in range(len(words)))
    matches = [
        pair
        for batch in WuManberMatcher(patterns).search(words)
        for pair in zip(*batch, strict=True)
    ]
    assert sorted(matches) == [
        (pos, pattern_ids[window]) for pos, window in windows if window in pattern_ids
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_corpus_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert drop_contaminated(
        make_corpus_df(spark, ROWS), make_benchmark_df(spark, [])
    ).count() == len(ROWS)


def test_report_matches_reference_sql(spark, sample):
    assert_matches_reference_sql(
        queries.benchmark_contamination(spark, sample),
        sample,
        "benchmark_contamination",
    )
