"""Detect periodic runs (tandem repeats) in text using online sparse dynamic programming over diagonals.

Words are split on ASCII whitespace and compared exactly. A *run* is a maximal span of words that has a
smallest period q and is at least 2q long. In the matrix comparing each word with every earlier word, a run
is a contiguous segment of the diagonal at lag q. The scan reads words in order and tracks only the active
diagonals: each earlier occurrence of a word increments the match length for its lag, and a diagonal is
emitted as soon as it ends with enough matches.

A diagonal needs at least as many matches as its lag, which keeps the matrix sparse. Lags are scanned in
bands from w to 2w, and within a band an earlier occurrence counts only if it starts the same w-gram.
Ordinary prose therefore produces almost no candidates, and a run of any length costs a few steps per word.
The worst case is two long adjacent runs of the same phrase, which cost the product of their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earshot.llm import corpus
from earshot.llm.arrays import (
    sizes_to_bounds,
    lookup_sorted,
    group_sums,
    bounds_to_group_ids,
)
from earshot.llm.words import Words, bytes_to_strings

MIN_RUN_WORDS = 12
_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,"
    " text string"
)


def collapse_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Return `doc_id`, `n_words`, the `runs` of at least `min_words` and the collapsed `text` for each row.

    A run is (`start`, `length`, `period`), measured in words with a 0-based start. Runs may overlap or nest,
    and are sorted by start and then period. Collapsing removes every word after the first period of any
    run, along with its preceding whitespace; the rest of the text is unchanged.

    Null text is treated as empty and has no words or runs. Each row is scanned independently and in full, so
    duplicate rows and null IDs each produce an output row and there is no shuffle. Task memory scales with
    the longest text. Other columns are dropped, and empty input returns no rows.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    return corpus.map_batches(
        corpus.select_texts(docs), partial(_collapse_batch, min_words), _RESULT_SCHEMA
    )


def find_runs(symbols: np.ndarray, min_words: int) -> np.ndarray:
    """Return (start, length, period) rows sorted by start and period. Concatenated texts must not share symbols."""
    contexts = _RepeatedContexts.repeated(np.arange(len(symbols)), symbols, 1)
    width = -(-min_words // 2)
    while contexts.width < width:
        contexts = contexts.widened(min(contexts.width, width - contexts.width))

    periods: dict[tuple[int, int], int] = {}
    min_lag = 1
    while len(contexts.places):
        for start, length, lag in _scan(
            contexts.earlier_occurrences(min_lag, periods), contexts.width
        ):
            if length >= min_words:
                periods[start, length] = min(lag, periods.get((start, length), lag))
        contexts = contexts.widened(contexts.width)
        min_lag = contexts.width
    runs = np.array(
        [(*span, period) for span, period in periods.items()], np.int64
    ).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _scan(
    words: Iterator[tuple[int, list[int]]], width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, lag) for each diagonal that ends with at least as many matches as its lag.

    `words` yields ascending positions with their earlier occurrences, and ends with a sentinel that has none.
    Each occurrence guarantees `width` matching words, so a diagonal's match length starts at `width`.
    """
    active: dict[int, int] = {}
    prev_position = -2
    for position, occurrences in words:
        extendable = active if position == prev_position + 1 else {}
        next_active = {}
        for earlier_position in occurrences:
            lag = position - earlier_position
            next_active[lag] = extendable.pop(lag, width - 1) + 1
        for lag, match_length in active.items():
            if match_length >= lag:
                yield prev_position + width - match_length - lag, match_length + lag, lag
        active, prev_position = next_active, position


@dataclass(frozen=True)
class _RepeatedContexts:
    """Repeated n-grams of `width` words: ascending start positions (`places`) and n-gram IDs (`names`)."""

    places: np.ndarray
    names: np.ndarray
    width: int

    @classmethod
    def repeated(
        cls, positions: np.ndarray, keys: np.ndarray, width: int
    ) -> _RepeatedContexts:
        _, ngram_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[ngram_ids] > 1
        return cls(positions[is_repeated], ngram_ids[is_repeated], width)

    def widened(self, step: int) -> _RepeatedContexts:
        """Extend n-grams by `step` words by pairing adjacent or overlapping ones (Karp, Miller and Rosenberg, 1972)."""
        next_idx = lookup_sorted(self.places, self.places + step)
        has_next = next_idx >= 0
        keys = self.names[has_next] << 32 | self.names[next_idx[has_next]]
        return self.repeated(self.places[has_next], keys, self.width + step)

    def earlier_occurrences(
        self, min_lag: int, known_runs: dict[tuple[int, int], int]
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield (position, earlier occurrences) pairs for `_scan`, for lags in [`min_lag`, 2 * `width`).

        Two occurrences within one of the `known_runs` are a multiple of its period apart. Their diagonal
        would only find the same run again, so they are skipped.
        """
        max_positions = self.places - min_lag
        for start, length in known_runs:
            if length >= 2 * self.width:
                lo, hi = np.searchsorted(
                    self.places, [start, start + length - self.width + 1]
                )
                max_positions[lo:hi] = max_positions[lo:hi].clip(max=start - 1)

        key_offsets = self.names * (self.places[-1] + 2 * self.width)
        order = np.argsort(self.names, kind="stable")
        keys = (key_offsets + self.places)[order]
        occurrences = self.places[order].tolist()
        lower_bounds = np.searchsorted(
            keys, key_offsets + self.places - 2 * self.width, "right"
        )
        upper_bounds = np.searchsorted(keys, key_offsets + max_positions, "right")
        columns = (
            column[lower_bounds < upper_bounds].tolist()
            for column in (self.places, lower_bounds, upper_bounds)
        )
        for position, lo, hi in zip(*columns, strict=True):
            yield position, occurrences[lo:hi]
        yield -1, []


def _collapse_batch(min_words: int, batch: pa.RecordBatch) -> corpus.Columns:
    words = Words.of(batch["text"])
    codes = words.strings().dictionary_encode().indices.to_numpy()
    starts, lengths, periods = find_runs(
        bounds_to_group_ids(words.bounds) << 32 | codes, min_words
    ).T

    coverage_deltas = np.zeros(len(words.data) + 1, np.int32)
    np.add.at(coverage_deltas, words.ends[starts + periods - 1], 1)
    np.add.at(coverage_deltas, words.ends[starts + lengths - 1], -1)
    keep_mask = np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0

    run_bounds = np.searchsorted(starts, words.bounds)
    runs = pa.StructArray.from_arrays(
        [starts - words.bounds[bounds_to_group_ids(run_bounds)], lengths, periods],
        _RUN_FIELDS,
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "runs": pa.ListArray.from_arrays(run_bounds, runs),
        "text": bytes_to_strings(
            words.data[keep_mask],
            sizes_to_bounds(group_sums(keep_mask, words.byte_bounds)),
        ),
    }
