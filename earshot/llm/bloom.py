"""Bloom filters that let most rows skip a shuffle.

The filters are register-blocked (Putze, Sanders and Singler, 2007): each key sets four bits of one
64-bit word. A filter is stored as a DataFrame of its non-zero words, so probing is a broadcast join.

A filter stays selective up to about ten keys per word. If duplicate or rejected documents exceed the
default capacity, raise `spark.earshot.llm.filterWords` on the session, within the broadcast size limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from earshot.llm.arrays import frequent_bits, run_bounds, rebatch_by_key
from earshot.session import materialize

MAX_FILTER_WORDS = 1 << 21
FILTER_WORDS_CONF = "spark.earshot.llm.filterWords"
_BITS_PER_KEY = 4
_PARTIAL_FILTER_SCHEMA = "word bigint, once bigint, twice bigint"


@dataclass(frozen=True)
class BloomFilter:
    """A filter of at most `size` rows in `words`. Undersizing adds false positives, never false negatives."""

    words: DataFrame
    size: int

    @classmethod
    def of_keys(cls, df: DataFrame, key: str, size: int | None = None) -> BloomFilter:
        """Build a filter of all values in the `key` column."""
        size = size or _get_configured_size(df)
        return cls._folded(
            df.select(
                _word_index(key, size).alias("word"), _bit_mask(key).alias("bits")
            ),
            size,
        )

    @classmethod
    def of_repeated_keys(
        cls, df: DataFrame, key: str, row_count: int, max_size: int | None = None
    ) -> BloomFilter:
        """Build a filter of the keys that may be duplicated.

        Each task tracks the bits set at least once and at least twice, in a filter with one word per row.
        These partial filters are merged by word across the cluster. Only the few words with enough bits
        set twice can contain a duplicate key, and they are folded into at most `max_size` words.
        """
        size = min(max_size or _get_configured_size(df), max(1, row_count))
        full_size = size * max(1, -(-row_count // size))
        merged = (
            df.select(_word_index(key, full_size), _bit_mask(key))
            .mapInArrow(_build_partial_filters, _PARTIAL_FILTER_SCHEMA)
            .repartition("word")
            .sortWithinPartitions("word")
            .mapInArrow(_merge_partial_filters, _PARTIAL_FILTER_SCHEMA)
        )
        candidate_words = merged.where(bit_count("twice") >= _BITS_PER_KEY)
        return cls._folded(
            candidate_words.select("word", col("twice").alias("bits")), size
        )

    @classmethod
    def _folded(cls, words: DataFrame, size: int) -> BloomFilter:
        grouped = words.groupBy((col("word") % size).alias("_word"))
        return cls(materialize(grouped.agg(bit_or("bits").alias("_bits"))), size)

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows by key into (definitely absent, possibly present), without a shuffle."""
        probed = df.join(
            broadcast(self.words), _word_index(key, self.size) == col("_word"), "left"
        )
        might_contain = (
            col("_bits").bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
        )
        return probed.where(~might_contain).select(df.columns), probed.where(
            might_contain
        ).select(df.columns)


def _get_configured_size(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(FILTER_WORDS_CONF, None) or MAX_FILTER_WORDS)


def _word_index(key: str, size: int) -> Column:
    return pmod(xxhash64(key), lit(size))


def _bit_mask(key: str) -> Column:
    """Hash the key to a mask with one bit set in each 16-bit lane of the word."""
    bit_exprs = (
        f"shiftleft(1L, {16 * lane} + (shiftright(hash({key}), {4 * lane}) & 15))"
        for lane in range(_BITS_PER_KEY)
    )
    return expr(" | ".join(bit_exprs))


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, masks = (column.to_numpy() for column in batch.columns)
        order = np.argsort(words)
        yield _merge_filter_words(words[order], masks[order], np.zeros_like(masks))


def _merge_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for columns in rebatch_by_key(batches):
        yield _merge_filter_words(*columns)


def _merge_filter_words(
    words: np.ndarray, set_once: np.ndarray, set_twice: np.ndarray
) -> pa.RecordBatch:
    bounds = run_bounds(words)
    starts = bounds[:-1]
    return pa.record_batch(
        {
            "word": words[starts],
            "once": np.bitwise_or.reduceat(set_once, starts),
            "twice": np.bitwise_or.reduceat(set_twice, starts)
            | frequent_bits(set_once, bounds, over=1),
        }
    )
