"""Count tokens per document without materializing token ids.

Subword merges run once per distinct pre-token in the corpus. The resulting subword counts are then
joined to each document's pre-token frequencies and summed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, zeroifnull

from earshot.llm import corpus, terms
from earshot.llm.arrays import group_sums, bounds_to_group_ids
from earshot.llm.tokenizer import FragmentTokenizer, load_tokenizer
from earshot.session import materialize


def count_tokens(
    docs: DataFrame, tokenizer_path: str, head_terms: int = terms.MAX_HEAD_TERMS
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for every row, including duplicates.

    Counts match encoding the full text with `tokenizers`, without adding special tokens. Null and empty
    texts have zero tokens, null ids are preserved, and empty input returns no rows. `head_terms` limits
    how many pre-tokens are sent to every task and does not affect the result.
    """
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)
    texts = corpus.select_texts(docs).withColumn("n_bytes", octet_length("text"))

    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return tokenizer.count_pieces(pre_tokens)

    vocabulary = terms.count_terms(texts, tokenizer.pre_tokenize)
    piece_counts = materialize(
        vocabulary.withColumn("pieces", arrow_udf(count_pieces, "bigint")("term"))
    )
    head, tail = terms.split_head_and_tail(piece_counts, head_terms)

    schema = f"doc_id bigint, n_bytes bigint, in_head bigint, {terms.TAIL_COLUMN_DDL}"
    join_head = partial(_join_head, tokenizer, head.select(["term", "pieces"]))
    head_counts = corpus.with_row_ids(corpus.map_batches(texts, join_head, schema))
    counts = head_counts.join(
        terms.sum_tail_weights(head_counts, tail, {"in_tail": col("pieces")}),
        "row",
        "left",
    )
    n_tokens = col("in_head") + zeroifnull("in_tail")
    return counts.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))


def _join_head(
    tokenizer: FragmentTokenizer, head: pa.Table, batch: pa.RecordBatch
) -> corpus.Columns:
    pre_tokens = tokenizer.pre_tokenize(batch["text"])
    head_idx = pre_tokens.places_in(head)
    stride = max(1, head.num_rows)
    pair_keys = (bounds_to_group_ids(pre_tokens.bounds) * stride + head_idx)[
        head_idx >= 0
    ]
    pair_keys, frequencies = np.unique(pair_keys, return_counts=True)
    bounds = np.searchsorted(pair_keys, np.arange(batch.num_rows + 1) * stride)
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": batch["n_bytes"],
        "in_head": group_sums(
            frequencies * head["pieces"].to_numpy()[pair_keys % stride], bounds
        ),
        "tail": pre_tokens.frequencies(head_idx < 0),
    }
