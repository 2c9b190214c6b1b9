"""Near-duplicate detection with SimHash (Charikar, 2002), using anchor points to find similar pairs."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from earshot.llm import corpus
from earshot.llm.anchors import find_spanning_edges
from earshot.llm.arrays import sizes_to_bounds, frequent_bits, concat_ranges
from earshot.llm.words import Words
from earshot.operators.components import connected_components
from earshot.operators.joins import lookup
from earshot.session import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
_SEED = 42


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the 64-bit SimHash `fingerprint` for each row.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A fingerprint bit is set if it is set in
    the XXH64 hash of more than half the shingles, counting duplicates. A text shorter than `shingle_words`
    forms a single shingle, and a null or blank text has a fingerprint of zero.
    """
    return corpus.map_batches(
        corpus.select_texts(docs, corpus.text_hash()),
        partial(_fingerprint_batch, shingle_words),
        "doc_id bigint, text_hash bigint, fingerprint bigint",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return the columns of `compute_fingerprints` plus each row's `component_id` and `group_size`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and `component_id` is
    the smallest `doc_id` in the connected component. Rows with a null id are grouped like any other, and
    a group with only null ids has a null `component_id`. Duplicate rows each count toward `group_size`.
    Only distinct fingerprints are searched, so exact duplicates add no search cost. Empty input returns
    no rows.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("rows")
        )
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    members = materialize(
        distinct_fingerprints.join(
            components, col("fingerprint") == col("vertex"), "left"
        )
        .where(col("component").isNotNull() | (col("rows") > 1))
        .select(
            *distinct_fingerprints.columns,
            coalesce("component", "fingerprint").alias("class"),
        )
    )
    group_stats = members.groupBy("class").agg(
        F.min("first_id").alias("lowest"), F.sum("rows").alias("size")
    )
    duplicate_groups = lookup(members, group_stats, "class", "inner").select(
        "fingerprint", "lowest", "size"
    )
    return lookup(fingerprints, duplicate_groups, "fingerprint").select(
        *fingerprints.columns,
        coalesce("lowest", "doc_id").alias("component_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the rows whose `doc_id` equals their group's `component_id`.

    All input columns are preserved, regardless of name. Texts are never truncated for fingerprinting, and
    null and blank texts are duplicates of each other. Identical rows are kept or dropped together. Empty
    input returns no rows.
    """
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return corpus.exclude_documents(
        docs, groups.where(~col("doc_id").eqNullSafe(col("component_id")))
    )


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> corpus.Columns:
    words = Words.of(pc.ascii_lower(batch["text"]))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingles = words.runs(starts, starts + np.repeat(widths, shingle_counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(starts)
    )
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "fingerprint": frequent_bits(
            hashes, sizes_to_bounds(shingle_counts), over=shingle_counts // 2
        ),
    }
