"""Benchmark decontamination using Wu-Manber multi-pattern search (Wu and Manber, 1994) over words.

Texts are ASCII-lowercased, and a word is a run of ASCII letters, digits and non-ASCII characters.
The patterns are the word n-grams (windows) of each benchmark item: every run of `window` words, or the
whole item if it is shorter. Each task holds the search tables, so the corpus is scanned without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from earshot.llm import corpus
from earshot.llm.arrays import (
    sizes_to_bounds,
    bounds_to_group_ids,
    concat_ranges,
    run_bounds,
)
from earshot.llm.words import Words, byte_classes, hash_strings
from earshot.operators.frames import union_all
from earshot.session import materialize

_WORD_BYTES = byte_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_LANE_WORDS = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_MATCHES_SCHEMA = f"doc_id bigint, text_hash bigint, n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>"


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if at least 1 / `one_in` of its words fall in a matched benchmark n-gram."""

    window: int = 13
    one_in: int = 20


@dataclass(frozen=True)
class SearchMemoryLimits:
    """Per-process memory limits: tables for `shard_bytes` of benchmark text, or a Bloom filter of `filter_bytes`.

    Neither limit affects the results. Four bytes per benchmark word keep the filter's false positive rate low.
    """

    shard_bytes: int = 4 << 20
    filter_bytes: int = 128 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    memory: SearchMemoryLimits = SearchMemoryLimits(),
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_words`, `spans`, `item_ids`, `n_hit` and `contaminated` for every row.

    `benchmark` must have `item_id` and `text` columns. `spans` holds the maximal [start, stop) word ranges
    covered by matches, and `item_ids` the distinct ids of the matched items, as sorted strings. Null and
    empty texts have no words in either input. An item with a null id still matches but is not listed in
    `item_ids`. An empty benchmark flags no documents, and an empty corpus returns no rows. Every row is
    searched in full, including long and duplicate rows. Other input columns are dropped.

    The corpus is scanned once. If the benchmark needs more than one shard, that scan selects candidate
    documents with a Bloom filter of all benchmark n-grams, and each shard searches only the candidates.
    """
    items = benchmark.select(col("item_id").cast("string"), corpus.text()).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    n_shards = -(-total_bytes // memory.shard_bytes)
    texts = corpus.select_texts(docs, corpus.text_hash())
    if n_shards == 1:
        matches = _search(texts, items, rule)
    else:
        items = materialize(
            items.withColumn("shard", pmod(xxhash64("item_id", "text"), lit(n_shards)))
        )
        bloom_filter = WindowBloomFilter(
            items, rule.window, min(memory.filter_bytes, 4 * total_bytes)
        )
        prefiltered = materialize(
            corpus.map_batches(
                texts,
                partial(_prefilter_batch, bloom_filter),
                f"{_MATCHES_SCHEMA}, text string",
            )
        )
        candidates = prefiltered.where(isnotnull("text"))
        shard_results = (
            _search(candidates, items.where(col("shard") == shard), rule)
            for shard in range(n_shards)
        )
        shard_matches = union_all(
            materialize(df.where(F.size("spans") > 0)) for df in shard_results
        )
        matches = _merge_shard_matches(prefiltered.drop("text"), shard_matches)
    n_hit = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
    )
    is_contaminated = (col("n_hit") > 0) & (
        col("n_hit") * rule.one_in >= col("n_words")
    )
    return matches.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    memory: SearchMemoryLimits = SearchMemoryLimits(),
) -> DataFrame:
    """Return the uncontaminated rows, preserving all input columns regardless of their names.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and empty input returns no rows.
    """
    return corpus.exclude_documents(
        docs, find_contamination(docs, benchmark, rule, memory).where("contaminated")
    )


class WindowBloomFilter:
    """A Bloom filter of all benchmark n-grams. Each n-gram sets four bits in each of two 64-bit words."""

    def __init__(self, items: DataFrame, window: int, size_bytes: int) -> None:
        size = max(1, size_bytes // 8)

        def compute_bit_masks(batch: pa.RecordBatch) -> corpus.Columns:
            words = Words.of(pc.ascii_lower(batch["text"]), _WORD_BYTES)
            lengths = np.minimum(words.counts, window)
            hashes_by_length = [
                hashes[
                    concat_ranges(
                        words.bounds[:-1],
                        (lengths == length) * (words.counts - length + 1),
                    )
                ]
                for length, hashes in enumerate(_window_hashes(words, window), start=1)
            ]
            indices, masks = _filter_bits(np.concatenate(hashes_by_length), size)
            ngram_lengths = np.tile(
                1
                + bounds_to_group_ids(
                    sizes_to_bounds([len(group) for group in hashes_by_length])
                ),
                2,
            )
            return {
                "place": indices.ravel(),
                "mask": masks.ravel(),
                "length": ngram_lengths,
            }

        bit_masks = materialize(
            corpus.map_batches(
                items, compute_bit_masks, "place bigint, mask bigint, length bigint"
            )
        )
        indices, masks = (
            bit_masks.groupBy("place").agg(bit_or("mask")).toArrow().columns
        )
        self.lengths = {
            length for (length,) in bit_masks.select("length").distinct().collect()
        }
        self.bits = np.zeros(size, np.int64)
        self.bits[indices.to_numpy()] = masks.to_numpy()

    def might_occur(self, words: Words) -> np.ndarray:
        """Return a boolean per text, where False means it definitely contains no benchmark n-gram."""
        is_candidate = np.zeros(len(words.counts), bool)
        text_ids = bounds_to_group_ids(words.bounds)
        for length, hashes in enumerate(
            _window_hashes(words, max(self.lengths, default=0)), start=1
        ):
            if length in self.lengths:
                indices, masks = _filter_bits(hashes, len(self.bits))
                is_candidate[
                    text_ids[
                        np.flatnonzero(
                            (self.bits[indices] & masks == masks).all(axis=0)
                        )
                    ]
                ] = True
        return is_candidate


class WuManberMatcher:
    """Wu-Manber search tables for distinct, equal-length patterns, given as rows of word ids."""

    def __init__(self, patterns: np.ndarray) -> None:
        n_patterns, self.length = patterns.shape
        self.patterns = patterns
        self.block = min(3, (self.length + 1) // 2)
        self.slot_bits = min(24, (16 * n_patterns * self.length).bit_length())

        # Shift table: how far the search can safely advance, indexed by the hash of the window's last block.
        max_shift = self.length - self.block + 1
        self.shift = np.full(
            1 << self.slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        words = patterns.ravel()
        starts = np.arange(n_patterns) * self.length
        for offset in range(max_shift):
            self.shift[self._slots(words, starts + offset)] = max_shift - 1 - offset

        keys = self._bucket_keys(words, starts)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def search(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in batches of (start positions, pattern ids)."""
        starts = self._candidates(words)
        keys = self._bucket_keys(words, starts)
        bucket_pos = np.searchsorted(self.keys, keys)
        bucket_end = np.searchsorted(self.keys, keys, "right")
        while (is_pending := bucket_pos < bucket_end).any():
            starts = starts[is_pending]
            bucket_pos = bucket_pos[is_pending]
            bucket_end = bucket_end[is_pending]
            pattern_ids = self.by_key[bucket_pos]
            is_match = (
                words[starts[:, None] + np.arange(self.length)]
                == self.patterns[pattern_ids]
            ).all(1)
            yield starts[is_match], pattern_ids[is_match]
            bucket_pos = np.where(is_match, bucket_end, bucket_pos + 1)

    def _candidates(self, words: np.ndarray) -> np.ndarray:
        """Return the start positions with zero shift. The scan is vectorized, with one cursor per input chunk."""
        n_windows = len(words) - self.length + 1
        cursors = np.arange(0, n_windows, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shift[self._slots(words, cursors + self.length - self.block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a key per window: the suffix block's hash picks the bucket, and the prefix hash sorts within it."""
        suffix_hashes = self._slots(words, starts + self.length - self.block)
        return suffix_hashes << self.slot_bits | self._slots(words, starts)

    def _slots(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.block):
            hashes = (
                hashes + words[starts + offset].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return (hashes >> (64 - self.slot_bits)).astype(np.int64)


class BenchmarkIndex:
    """An index of benchmark n-grams: one matcher per n-gram length, and an inverted index from n-gram to items."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words.of(pc.ascii_lower(items["text"].combine_chunks()), _WORD_BYTES)
        encoded = words.strings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.item_ids = items["item_id"].to_pylist()
        self.matchers: list[tuple[int, WuManberMatcher]] = []

        lengths = np.minimum(words.counts, window)
        postings = [np.zeros((0, 2), np.int64)]
        id_offset = 0
        for length in np.unique(lengths[lengths > 0]):
            ngram_counts = np.where(lengths == length, words.counts - length + 1, 0)
            view = np.lib.stride_tricks.sliding_window_view(
                encoded.indices.to_numpy(), length
            )
            ngrams = view[concat_ranges(words.bounds[:-1], ngram_counts)]
            patterns, local_ids = np.unique(ngrams, axis=0, return_inverse=True)
            self.matchers.append((id_offset, WuManberMatcher(patterns)))
            postings.append(
                np.column_stack(
                    [
                        id_offset + local_ids.ravel(),
                        bounds_to_group_ids(sizes_to_bounds(ngram_counts)),
                    ]
                )
            )
            id_offset += len(patterns)
        pattern_ids, self.users = np.unique(np.concatenate(postings), axis=0).T
        self.user_bounds = run_bounds(pattern_ids)

    def occurrences(self, words: Words) -> np.ndarray:
        """Return (text index, start, stop, pattern id) rows sorted by position. Word offsets are per text."""
        unknown_id = len(self.vocabulary)
        word_ids = (
            pc.index_in(words.strings(), self.vocabulary)
            .fill_null(unknown_id)
            .to_numpy()
        )
        matches = [np.zeros((0, 4), np.int64)]
        for id_offset, matcher in self.matchers:
            for positions, local_ids in matcher.search(word_ids):
                text_ids = np.searchsorted(words.bounds, positions, "right") - 1
                starts = positions - words.bounds[text_ids]
                rows = np.column_stack(
                    [text_ids, starts, starts + matcher.length, id_offset + local_ids]
                )
                matches.append(
                    rows[positions + matcher.length <= words.bounds[text_ids + 1]]
                )
        rows = np.concatenate(matches)
        return rows[np.lexsort((rows[:, 1], rows[:, 0]))]

    def items_with(self, pattern_ids: np.ndarray) -> list[str]:
        pattern_ids = np.unique(pattern_ids)
        starts = self.user_bounds[pattern_ids]
        item_indices = np.unique(
            self.users[
                concat_ranges(starts, self.user_bounds[pattern_ids + 1] - starts)
            ]
        )
        return sorted({self.item_ids[i] for i in item_indices} - {None})


def _window_hashes(words: Words, max_length: int) -> Iterator[np.ndarray]:
    """For each n from 1 to `max_length`, yield the hashes of the n-grams starting at each word."""
    encoded = words.strings().dictionary_encode()
    hashes = word_hashes = hash_strings(encoded.dictionary).view(np.uint64)[
        encoded.indices.to_numpy()
    ]
    for length in range(1, max_length + 1):
        yield hashes
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length:]


def _filter_bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word indices and bit masks for `hashes`, each with shape (2, len(hashes))."""
    mixed = np.stack([hashes, (hashes ^ hashes >> 29) * _HASH_MULTIPLIER])
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (mixed >> shift & 63) for shift in range(0, 24, 6)]
    )
    return ((mixed >> 24) % size).astype(np.int64), masks.view(np.int64)


def _prefilter_batch(
    windows: WindowBloomFilter, batch: pa.RecordBatch
) -> corpus.Columns:
    """Return an empty match result per document, with `text` set to null unless the document might match."""
    words = Words.of(pc.ascii_lower(batch["text"]), _WORD_BYTES)
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "n_words": words.counts,
        "spans": [[]] * batch.num_rows,
        "item_ids": [[]] * batch.num_rows,
        "text": pc.if_else(windows.might_occur(words), batch["text"], None),
    }


def _search(texts: DataFrame, items: DataFrame, rule: ContaminationRule) -> DataFrame:
    index = BenchmarkIndex(items.toArrow(), rule.window)
    return corpus.map_batches(texts, partial(_match_batch, index), _MATCHES_SCHEMA)


def _match_batch(index: BenchmarkIndex, batch: pa.RecordBatch) -> corpus.Columns:
    words = Words.of(pc.ascii_lower(batch["text"]), _WORD_BYTES)
    occurrences = index.occurrences(words)
    spans = [[]] * batch.num_rows
    item_ids = [[]] * batch.num_rows
    for rows in np.split(occurrences, run_bounds(occurrences[:, 0]))[1:-1]:
        text_ids, starts, stops, pattern_ids = rows.T
        max_stops = np.maximum.accumulate(stops)
        is_span_start = np.concatenate([[True], starts[1:] > max_stops[:-1]])
        spans[text_ids[0]] = list(
            zip(
                starts[is_span_start],
                max_stops[np.roll(is_span_start, -1)],
                strict=True,
            )
        )
        item_ids[text_ids[0]] = index.items_with(pattern_ids)
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "n_words": words.counts,
        "spans": spans,
        "item_ids": item_ids,
    }


def _merge_shard_matches(matches: DataFrame, more: DataFrame) -> DataFrame:
    """Merge the per-shard matches in `more` into each document's spans and item ids."""
    join_key = struct("doc_id", "text_hash").alias("key")
    shard_matches = more.groupBy(join_key).agg(
        flatten(collect_set("spans")).alias("more_spans"),
        flatten(collect_set("item_ids")).alias("more_item_ids"),
    )

    def sorted_union(col_name: str) -> Column:
        return sort_array(array_union(col_name, coalesce(f"more_{col_name}", col_name)))

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = last_span.withField(
            "stop", greatest(last_span["stop"], span["stop"])
        )
        merged = array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return when(span["start"] <= last_span["stop"], merged).otherwise(
            array_append(acc, span)
        )

    spans = aggregate(sorted_union("spans"), array().cast(_SPANS_TYPE), merge_span)
    joined = matches.select("*", join_key).join(shard_matches, "key", "left")
    return joined.withColumns(
        {"spans": spans, "item_ids": sorted_union("item_ids")}
    ).select(matches.columns)
