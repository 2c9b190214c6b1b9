"""Substring deduplication over sliding spans of sentences, following Raffel et al. (2020).

A sentence ends at a line break, or at a word ending in `.`, `!` or `?` and an optional closing quote
or bracket. Spans are compared by their words, ignoring the whitespace between them.

A long passage may start or end mid-sentence, so every fixed-size window of words is also a span. To avoid
shuffling one row per word, windows are first compared in segments (see `winnowing`), and individually
only where distinct segments share an anchor. This optimization does not miss any duplicates.

Boilerplate does not skew partitions: `witnesses` flags nearly all of its occurrences before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, collect_set, rank, struct

from earshot.llm import corpus, winnowing
from earshot.llm.arrays import (
    group_sums,
    bounds_to_group_ids,
    concat_ranges,
    run_bounds,
)
from earshot.llm.witnesses import Witnesses
from earshot.llm.words import Words, byte_classes
from earshot.operators.joins import lookup
from earshot.session import materialize

WITNESS_SAMPLE_FRACTION = 0.001

_STOP, _CLOSER = 1, 2
_MAX_DOC_ID = 2**63 - 1
_PUNCTUATION_BYTES = byte_classes(rb"[.!?]", rb"[\"')\]]")
_SPANS_SCHEMA = "high bigint, low bigint, doc_id bigint, text_hash bigint, first int, stop int, seen boolean"
_SEGMENTS_SCHEMA = f"{_SPANS_SCHEMA}, anchor bigint"
_CLEANED_SCHEMA = (
    "doc_id bigint, text string, n_sentences bigint, n_removed_sentences bigint, "
    "n_removed_words bigint, removed_bytes array<struct<start: bigint, stop: bigint>>"
)


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that define which runs of text count as spans.

    Consecutive sentences form a span if they have at least `sentences` sentences and `min_words` words.
    The word minimum prevents short sentences from matching by chance. Fewer sentences also qualify if
    they total at least `long_words` words. In addition, any `passage_words` consecutive words form a
    span, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30
    passage_words: int = 51


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    witness_share: float = WITNESS_SAMPLE_FRACTION,
) -> DataFrame:
    """Return each row's `doc_id` and `text`, keeping only the first occurrence of each span.

    Occurrences are ordered by document id (nulls last), then by position in the document. Exact duplicate
    rows are treated as one document and get the same result. A text with no duplicate spans is unchanged,
    while a fully removed or null text becomes an empty string. Empty input returns no rows.

    Also returns `n_sentences`, `n_removed_sentences` (fully or partially removed), `n_removed_words` and
    `removed_bytes`, the byte ranges [start, stop) removed from the original UTF-8 text.

    `witness_share` is the fraction of rows sampled to detect frequent spans. Sampling reduces skew and
    does not affect the result.
    """
    texts = corpus.select_texts(docs)
    known = _find_witnesses(texts, rule, witness_share)
    hashed_texts = texts.select("*", corpus.text_hash())
    spans = corpus.map_batches(
        hashed_texts, partial(_hash_sentences, rule, known), _SPANS_SCHEMA
    )
    duplicate_windows = _find_repeated_windows(texts, max(1, rule.passage_words), known)
    duplicate_spans = _with_seen(spans).where("seen").unionByName(duplicate_windows)
    return corpus.map_batches(
        _with_spans(texts, duplicate_spans), _remove_spans_batch, _CLEANED_SCHEMA
    )


def _find_witnesses(
    texts: DataFrame, rule: SpanRule, sample_fraction: float
) -> Witnesses:
    """Build a lookup table of frequent spans from a sample of the texts.

    All span types share one table, since different types can only match at passage length or longer.
    """
    sample = texts.sample(fraction=float(sample_fraction), seed=0)
    hashes = corpus.map_batches(
        sample, partial(_hash_all_spans, rule), "high bigint, low bigint, doc_id bigint"
    )
    return Witnesses.among(hashes)


def _find_repeated_windows(
    texts: DataFrame, window: int, known: Witnesses
) -> DataFrame:
    """Return spans covering exactly the runs of `window` words that duplicate an earlier run."""
    hashed_texts = texts.select("*", corpus.text_hash())
    segments = corpus.map_batches(
        hashed_texts, partial(_hash_segments, window, known), _SEGMENTS_SCHEMA
    )
    segments = materialize(_with_seen(segments))

    # A duplicate segment is removed entirely and cannot contain the first occurrence of any window.
    distinct_segments = segments.where(~col("seen"))
    shared_anchors = distinct_segments.groupBy("anchor").count().where(col("count") > 1)
    candidates = _with_spans(
        texts, lookup(distinct_segments, shared_anchors, "anchor", "left_semi")
    )
    candidates = candidates.where(col("spans").isNotNull()).select(
        "*", corpus.text_hash()
    )
    windows = _with_seen(
        corpus.map_batches(
            candidates, partial(_hash_windows, window, known), _SPANS_SCHEMA
        )
    )
    return segments.drop("anchor").unionByName(windows).where("seen")


def _with_seen(spans: DataFrame) -> DataFrame:
    """Set `seen` on all but the first occurrence of each span, and drop the span hash columns."""
    occurrence_rank = rank().over(
        Window.partitionBy("high", "low").orderBy(
            asc_nulls_last("doc_id"), "text_hash", "first"
        )
    )
    return spans.withColumn("seen", col("seen") | (occurrence_rank > 1)).drop(
        "high", "low"
    )


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each text to its array of `spans`, which is null if it has none."""
    doc_spans = spans.groupBy("doc_id", "text_hash").agg(
        collect_set(struct("first", "stop")).alias("spans")
    )
    return corpus.join_annotations(texts, doc_spans).select("row.*", "spans")


def _sentence_bounds(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last = _PUNCTUATION_BYTES[words.data[words.ends - 1]]
    second_last = _PUNCTUATION_BYTES[words.data[words.ends - 2]]
    ends_with_closer = (
        (last == _CLOSER) & (second_last == _STOP) & (words.ends - words.starts > 1)
    )
    is_sentence_start = np.concatenate([[True], (last == _STOP) | ends_with_closer])
    is_sentence_start[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    is_sentence_start[words.bounds] = True
    return np.flatnonzero(is_sentence_start)


def _find_shortest_spans(
    sentence_bounds: np.ndarray, text_bounds: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return the shortest spans starting and ending at each sentence, as array rows `first` and `stop`.

    These cover every longer span, so no others need to be hashed.
    """
    first = np.arange(len(sentence_bounds) - 1)
    stop = first + 1
    text_idx = bounds_to_group_ids(text_bounds)

    def find_stops(words: int) -> np.ndarray:
        return np.searchsorted(sentence_bounds, sentence_bounds[first] + max(1, words))

    def find_starts(words: int) -> np.ndarray:
        return (
            np.searchsorted(
                sentence_bounds, sentence_bounds[stop] - max(1, words), "right"
            )
            - 1
        )

    stops = np.minimum(
        np.maximum(first + rule.sentences, find_stops(rule.min_words)),
        find_stops(rule.long_words),
    )
    starts = np.maximum(
        np.minimum(stop - rule.sentences, find_starts(rule.min_words)),
        find_starts(rule.long_words),
    )
    forward = (first * len(sentence_bounds) + stops)[stops <= text_bounds[text_idx + 1]]
    backward = (starts * len(sentence_bounds) + stop)[starts >= text_bounds[text_idx]]
    packed = np.sort(np.concatenate([forward, backward]))
    return np.stack(np.divmod(packed[run_bounds(packed)[:-1]], len(sentence_bounds)))


def _sentence_spans(words: Words, rule: SpanRule) -> np.ndarray:
    sentence_bounds = _sentence_bounds(words)
    return sentence_bounds[
        _find_shortest_spans(
            sentence_bounds, np.searchsorted(sentence_bounds, words.bounds), rule
        )
    ]


def _windows_within(
    first: np.ndarray, stop: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.sort(concat_ranges(first, stop - first - window + 1))
    return starts, starts + window


def _span_digests(words: Words, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Return each span's 128-bit hash as array rows `high` and `low`."""
    digests = b"".join(map(xxhash.xxh3_128_digest, words.runs(first, stop)))
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _hash_all_spans(rule: SpanRule, batch: pa.RecordBatch) -> corpus.Columns:
    words = Words.of(batch["text"])
    window = max(1, rule.passage_words)
    segments = winnowing.winnow_segments(words, window)[:2]
    first, stop = np.hstack(
        [_sentence_spans(words, rule), segments, _windows_within(*segments, window)]
    )
    high, low = _span_digests(words, first, stop)
    text_idx = np.searchsorted(words.bounds, first, "right") - 1
    return {"high": high, "low": low, "doc_id": batch["doc_id"].take(text_idx)}


def _hash_sentences(
    rule: SpanRule, known: Witnesses, batch: pa.RecordBatch
) -> corpus.Columns:
    batch, words = _get_sorted_documents(batch)
    return _hash_spans(batch, words, known, *_sentence_spans(words, rule))


def _hash_segments(
    window: int, known: Witnesses, batch: pa.RecordBatch
) -> corpus.Columns:
    batch, words = _get_sorted_documents(batch)
    first, stop, anchors = winnowing.winnow_segments(words, window)
    return _hash_spans(batch, words, known, first, stop, anchor=anchors)


def _hash_windows(
    window: int, known: Witnesses, batch: pa.RecordBatch
) -> corpus.Columns:
    batch, words = _get_sorted_documents(batch)
    return _hash_spans(
        batch, words, known, *_windows_within(*_flatten_spans(batch, words), window)
    )


def _get_sorted_documents(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, Words]:
    """Sort and deduplicate the batch by (`doc_id`, `text_hash`), and return it with its words."""
    batch = batch.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    keys = zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist(), strict=True)
    batch = batch.take(list({key: row for row, key in enumerate(keys)}.values()))
    return batch, Words.of(batch["text"])


def _flatten_spans(batch: pa.RecordBatch, words: Words) -> list[np.ndarray]:
    """Flatten the `spans` column into `first` and `stop` arrays of batch-relative word indices."""
    text_offsets = np.repeat(
        words.bounds[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    return [
        text_offsets + endpoints.to_numpy()
        for endpoints in batch["spans"].flatten().flatten()
    ]


def _hash_spans(
    batch: pa.RecordBatch,
    words: Words,
    known: Witnesses,
    first: np.ndarray,
    stop: np.ndarray,
    **more: np.ndarray,
) -> corpus.Columns:
    """Convert word ranges [first, stop), which must be sorted by `first`, to spans keyed by 128-bit hash.

    Spans that repeat within the batch, or occur after a `known` witness, are marked `seen` before the
    shuffle. Their hash is replaced with a per-occurrence key to spread them across partitions.
    """
    high, low = _span_digests(words, first, stop)
    text_idx = np.searchsorted(words.bounds, first, "right") - 1
    seen = known.precede(
        high, low, batch["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[text_idx]
    )
    order = np.lexsort((low, high))
    seen[order[1:]] |= (np.diff(high[order]) == 0) & (np.diff(low[order]) == 0)

    # Merge overlapping duplicate spans. Otherwise a long run of one word would emit a row per repetition.
    seen_idx, emit, stop = np.flatnonzero(seen), ~seen, stop.copy()
    group_starts = np.flatnonzero(
        first[seen_idx] >= np.maximum.accumulate(np.append(0, stop[seen_idx]))[:-1]
    )
    stop[seen_idx[group_starts]] = np.maximum.reduceat(stop[seen_idx], group_starts)
    emit[seen_idx[group_starts]] = True
    first, stop, high, low, seen, text_idx = (
        column[emit] for column in (first, stop, high, low, seen, text_idx)
    )

    doc_keys = batch["text_hash"].to_numpy() + batch["doc_id"].fill_null(0).to_numpy()
    return {
        "high": np.where(seen, doc_keys[text_idx] + first, high),
        "low": np.where(seen, 0, low),
        "doc_id": batch["doc_id"].take(text_idx),
        "text_hash": batch["text_hash"].take(text_idx),
        "first": first - words.bounds[text_idx],
        "stop": stop - words.bounds[text_idx],
        "seen": seen,
        **{name: column[emit] for name, column in more.items()},
    }


def _remove_spans_batch(batch: pa.RecordBatch) -> corpus.Columns:
    words = Words.of(batch["text"])
    sentence_bounds = _sentence_bounds(words)
    text_bounds = np.searchsorted(sentence_bounds, words.bounds)
    start_counts, stop_counts = (
        np.bincount(endpoints, minlength=len(words.starts) + 1)
        for endpoints in _flatten_spans(batch, words)
    )
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0
    n_removed_words = group_sums(is_removed, words.bounds)

    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    removed_ranges = [[]] * batch.num_rows
    for row in np.flatnonzero(n_removed_words):
        word_start, word_stop = words.bounds[row : row + 2]
        edges = word_start + np.flatnonzero(
            np.diff(is_removed[word_start:word_stop], prepend=False, append=False)
        )
        starts = words.starts[edges[::2]] - words.byte_bounds[row]
        stops = words.ends[edges[1::2] - 1] - words.byte_bounds[row]
        removed_ranges[row] = list(zip(starts.tolist(), stops.tolist(), strict=True))
        texts[row] = _remove_ranges(texts[row], removed_ranges[row])
    return {
        "doc_id": batch["doc_id"],
        "text": texts,
        "n_sentences": np.diff(text_bounds),
        "n_removed_sentences": group_sums(
            group_sums(is_removed, sentence_bounds) > 0, text_bounds
        ),
        "n_removed_words": n_removed_words,
        "removed_bytes": removed_ranges,
    }


def _remove_ranges(text: bytes, byte_ranges: list[tuple[int, int]]) -> bytes:
    """Remove byte ranges, joining each gap with a newline if its whitespace had one, or else a space."""
    parts, chunk = [], text[: byte_ranges[0][0]]
    for (_, stop), (start, _) in zip(
        byte_ranges, [*byte_ranges[1:], (len(text), None)], strict=True
    ):
        next_chunk = text[stop:start]
        left, right = chunk.rstrip(), next_chunk.lstrip()
        whitespace = chunk[len(left) :] + next_chunk[: len(next_chunk) - len(right)]
        parts += [
            left,
            (b"\n" if b"\n" in whitespace else b" ") if left and right else b"",
        ]
        chunk = right
    return b"".join([*parts, chunk])
