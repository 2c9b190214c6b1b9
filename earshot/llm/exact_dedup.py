"""Exact deduplication using two-pass Bloom filtering.

The first pass builds a Bloom filter of the digests that may be duplicated. The second pass groups only the
rows that match the filter by digest; the rest are guaranteed to be unique and skip the aggregation.

Texts are duplicates if they are identical after ASCII lowercasing. Null is treated as the empty string.
Among duplicates, the row with the largest `doc_id` is kept, and null ids rank lowest.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, max_by, struct

from earshot.llm import corpus
from earshot.llm.bloom import BloomFilter
from earshot.operators.joins import lookup
from earshot.session import materialize


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int | None = None
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the binary SHA-256 `digest` for every row.

    Identical rows each count toward `group_size` and get the same `kept` value. Empty input returns
    no rows. `max_filter_words` caps the size of the broadcast filter and does not affect the result.
    """
    digests = materialize(docs.select(corpus.doc_id(), _text_digest(docs)))
    unique, candidates = _build_duplicate_filter(digests, max_filter_words).split(
        digests, "digest"
    )
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return singletons.unionByName(lookup(candidates, groups, "digest", "inner")).select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int | None = None
) -> DataFrame:
    """Return exactly one row per distinct text, with all input columns, even when entire rows are duplicated."""
    rank = struct(corpus.doc_id(), corpus.text_hash()).alias("rank")
    rows = docs.select(struct("*").alias("row"), rank, _text_digest(docs))
    unique, candidates = _build_duplicate_filter(
        materialize(rows.select("digest")), max_filter_words
    ).split(rows, "digest")
    deduplicated = candidates.groupBy("digest").agg(max_by("row", "rank").alias("row"))
    return unique.select("row").unionByName(deduplicated.select("row")).select("row.*")


def _build_duplicate_filter(
    digests: DataFrame, max_filter_words: int | None
) -> BloomFilter:
    """Build a Bloom filter of repeated digests.

    Materialize `digests` first, or each task will hold a second Python worker to compute them.
    """
    return BloomFilter.of_repeated_keys(
        digests, "digest", digests.count(), max_filter_words
    )


def _text_digest(docs: DataFrame) -> Column:
    corpus.limit_arrow_batch_bytes(docs.sparkSession)

    def compute_digests(texts: pa.Array) -> pa.Array:
        lowercased = pc.ascii_lower(texts)
        return pa.array(
            [hashlib.sha256(text.as_buffer()).digest() for text in lowercased],
            pa.binary(),
        )

    return arrow_udf(compute_digests, "binary")(corpus.text()).alias("digest")
