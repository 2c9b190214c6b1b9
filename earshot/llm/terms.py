"""Count the terms in a corpus and join per-term weights back to per-document frequencies.

Term frequencies are highly skewed, so the join is split in two. The *head*, a bounded set of the most
frequent terms, is sent to every task for a map-side join. Only occurrences of the remaining terms,
the *tail*, are shuffled. The sums do not depend on the cutoff between head and tail.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, log2, octet_length

from earshot.llm import corpus
from earshot.llm.arrays import lookup_strings, bounds_to_group_ids
from earshot.operators.joins import lookup

MAX_HEAD_TERMS = 1 << 19
TAIL_COLUMN_DDL = "tail array<struct<term: string, frequency: bigint>>"
_MAX_HEAD_TERM_BYTES = 48


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded terms for a batch of texts. Text i has `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def places_in(self, head: pa.Table) -> np.ndarray:
        """Return the row index in `head` of each term occurrence, or -1 if the term is absent."""
        return lookup_strings(head["term"], self.distinct)[self.codes]

    def frequencies(self, mask: np.ndarray) -> pa.Array:
        """Return each text's (term, frequency) pairs, counting only the occurrences selected by `mask`."""
        stride = max(1, len(self.distinct))
        pair_keys = bounds_to_group_ids(self.bounds)[mask] * stride + self.codes[mask]
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        terms = self.distinct.take(pair_keys % stride).cast(pa.string())
        offsets = np.searchsorted(pair_keys, np.arange(len(self.bounds)) * stride)
        entries = pa.StructArray.from_arrays(
            [terms, pa.array(counts)], ["term", "frequency"]
        )
        return pa.ListArray.from_arrays(offsets, entries)


Splitter = Callable[[pa.Array], Terms]


def count_terms(texts: DataFrame, split: Splitter) -> DataFrame:
    """Return each distinct `term` in the `text` column with its `count`."""
    partial_counts = corpus.map_batches(
        texts.select("text"), partial(_count_batch, split), "term string, count bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def split_head_and_tail(
    vocabulary: DataFrame, head_terms: int = MAX_HEAD_TERMS
) -> tuple[pa.Table, DataFrame]:
    """Return up to `head_terms` short terms, most frequent first, and a DataFrame of the remaining terms."""
    is_short = octet_length("term") <= _MAX_HEAD_TERM_BYTES
    count_bucket = floor(log2("count") * 8)
    bucket_sizes = vocabulary.where(is_short).groupBy(count_bucket).count().collect()
    min_bucket, capacity = 8 * 64, head_terms
    for bucket, size in sorted(bucket_sizes, reverse=True):
        if size > capacity:
            break
        min_bucket, capacity = bucket, capacity - size
    in_head = is_short & (count_bucket >= min_bucket)
    head = (
        vocabulary.where(in_head)
        .toArrow()
        .sort_by([("count", "descending"), ("term", "ascending")])
    )
    return head.combine_chunks(), vocabulary.where(~in_head)


def sum_tail_weights(
    df: DataFrame, tail: DataFrame, weights: Mapping[str, Column]
) -> DataFrame:
    """Sum weight times frequency over the tail terms of each `row` that has any.

    Weights are expressions over the columns of `tail`. Those columns are null for terms missing from it.
    """
    joined = lookup(df.select("row", inline("tail")), tail, "term")
    return joined.groupBy("row").agg(
        *(
            F.sum(weight * col("frequency")).alias(name)
            for name, weight in weights.items()
        )
    )


def _count_batch(split: Splitter, batch: pa.RecordBatch) -> corpus.Columns:
    terms = split(batch["text"])
    return {
        "term": terms.distinct,
        "count": np.bincount(terms.codes, minlength=len(terms.distinct)),
    }
