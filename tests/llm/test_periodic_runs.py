"""Tests for periodic run detection, checked against a brute-force comparison at every lag."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from earshot.llm import periodic_runs, queries
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_documents,
    generate_prose,
    read_sample_documents,
)
from tests.support import to_multiset, collect_dicts


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(words, min_words=12):
    word_ids = {word: index for index, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words], np.int32)
    periods = {}
    for lag in range(1, len(words) // 2 + 1):
        matches = symbols[lag:] == symbols[:-lag]
        if np.count_nonzero(matches) >= lag:
            starts, ends = (
                np.flatnonzero(np.diff(matches, prepend=False, append=False))
                .reshape(-1, 2)
                .T
            )
            long_enough = ends - starts + lag >= max(min_words, 2 * lag)
            for start, end in zip(
                starts[long_enough].tolist(), ends[long_enough].tolist(), strict=True
            ):
                periods.setdefault((start, end + lag - start), lag)
    return sorted(
        ((*span, lag) for span, lag in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_summary(doc_id, words):
    runs = brute_force_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (serialized_runs, collapsed_text)
        ),
    )


def find_run_tuples(symbols, min_words=12):
    return list(
        map(
            tuple,
            periodic_runs.find_runs(np.array(symbols, np.int64), min_words).tolist(),
        )
    )


def generate_nested_loops(rng, depth):
    """Generate a random symbol sequence with nested repetitions that may end partway through a period."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    unit = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in generate_nested_loops(rng, depth - 1)
    ]
    return unit * rng.randint(1, 4) + unit[: rng.randrange(len(unit))]


@pytest.mark.parametrize("min_words", [2, 3, 6])
def test_all_short_binary_sequences_match_brute_force(min_words):
    for symbols in itertools.product(range(2), repeat=10):
        assert find_run_tuples(symbols, min_words) == brute_force_runs(
            symbols, min_words
        )


@pytest.mark.parametrize("min_words", [2, 7, 12, 40])
def test_nested_and_overlapping_runs_match_brute_force(min_words):
    rng = random.Random(min_words)
    previous, fibonacci = [1], [0]
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    adjacent = ([0, 1] * 70 + [0]) * 3
    nested = [generate_nested_loops(rng, rng.randint(1, 4)) for _ in range(150)]
    for symbols in [fibonacci, adjacent, *nested]:
        assert find_run_tuples(symbols, min_words) == brute_force_runs(
            symbols, min_words
        )


@pytest.mark.parametrize("period", [1, 7, 50, 30_000])
def test_scan_steps_are_linear_in_run_length(monkeypatch, period):
    step_counts = []
    original_scan = periodic_runs._scan

    def counting_scan(words, width):
        words = list(words)
        step_counts.extend(len(occurrences) for _, occurrences in words)
        return original_scan(words, width)

    monkeypatch.setattr(periodic_runs, "_scan", counting_scan)
    assert find_run_tuples(np.arange(100_000) % period) == [(0, 100_000, period)]
    assert sum(step_counts) < 12 * 100_000


def test_collapse_keeps_first_period_and_whitespace(spark):
    text = "\tTitle\n\n" + "la li\n" * 7 + "la  End. "
    assert collect_dicts(
        periodic_runs.collapse_runs(make_corpus_df(spark, [(1, text)]))
    ) == [
        {
            "doc_id": 1,
            "n_words": 17,
            "runs": [{"start": 1, "length": 15, "period": 2}],
            "text": "\tTitle\n\nla li  End. ",
        }
    ]


def test_summary_handles_edge_cases_ties_and_document_boundaries(spark):
    tied_runs_text = "a " * 12 + "b c " * 6 + "d " * 12
    docs = make_edge_case_documents() + list(
        enumerate(
            [
                tied_runs_text,
                "x " * 11,
                "X x " * 6,
                (generate_prose(6, 300) + "\r\n") * 3,
            ]
        )
    )
    docs += [(7, "one two three four five six")] * 9
    expected = [brute_force_summary(doc_id, split_words(text)) for doc_id, text in docs]
    assert to_multiset(
        queries.summarize_runs(make_corpus_df(spark, docs))
    ) == to_multiset(expected)
    assert queries.summarize_runs(make_corpus_df(spark, [])).isEmpty()
    assert to_multiset(
        queries.summarize_runs(make_corpus_df(spark, [(1, None)]))
    ) == to_multiset([brute_force_summary(1, [])])


def test_sample_corpus_matches_brute_force(spark, sample):
    expected = [
        brute_force_summary(doc_id, split_words(text))
        for doc_id, text in read_sample_documents(sample)
    ]
    assert to_multiset(queries.repeating_passages(spark, sample)) == to_multiset(
        expected
    )
