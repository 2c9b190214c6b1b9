"""Pack documents into training sequences using best-fit vector bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). A sequence has three capacity limits: tokens, documents and attention cost. Pieces are
processed longest first, and each is assigned to the sequence that satisfies all three limits with the
smallest weighted residual norm (Panigrahy et al., "Heuristics for vector bin packing", 2011).

    sequences = assemble_sequences(pack_pieces(split_into_pieces(docs, "tokenizer.json")))
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    struct,
)

from earshot.llm import corpus
from earshot.llm.arrays import sizes_to_bounds, bounds_to_group_ids, concat_ranges
from earshot.llm.tokenizer import FragmentTokenizer, load_tokenizer
from earshot.operators.ordering import assign_sequential_ids

SEQUENCE_TOKENS = 2048


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits, and the weight of each residual in the best-fit score.

    A piece's attention cost is the square of its length, as with a block-diagonal attention mask. Unset
    limits default to the values implied by `tokens`, which produces the fewest sequences.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self) -> None:
        if self.limits.min() < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def limits(self) -> np.ndarray:
        max_documents = self.tokens if self.documents is None else self.documents
        max_attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, max_documents, max_attention])

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, int(np.sqrt(self.limits[2])))


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: SequenceCapacity = SequenceCapacity(),
    end_id: int = 0,
) -> DataFrame:
    """Tokenize and split each document, returning `doc_id`, `piece` (0-based), `start`, `length` and `ids`.

    `ids` holds little-endian uint32 token IDs. Every document ends with `end_id`, so a null or empty text
    yields a single one-token piece. Duplicate rows and rows with a null ID are split like any other row.
    """
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)
    return corpus.map_batches(
        corpus.select_texts(docs),
        partial(_split_batch, tokenizer, capacity.longest_piece, end_id),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_pieces: int = 8192,
) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous `offset`, replacing those columns if present.

    Pieces are sorted by length and distributed round-robin to shards of at most `shard_pieces`. Every shard
    therefore has the length distribution of the full corpus, and packing shards independently costs about
    one extra sequence per shard. Sort ties are broken by `doc_id` and `piece`, and best-fit ties go to the
    earliest sequence. Empty input returns no rows. Only the lengths are sorted and sharded; the other
    columns are shuffled once, in the join with the assignments.
    """
    rows_df = corpus.with_row_ids(
        pieces.drop("sequence_id", "offset").select(struct("*").alias("whole"))
    )
    lengths_df = rows_df.select("row", "whole.length", "whole.doc_id", "whole.piece")
    ranked_df, num_pieces = assign_sequential_ids(
        lengths_df, "rank", [desc("length"), "doc_id", "piece"], start=0
    )
    num_shards = max(1, -(-num_pieces // shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        first_pieces, offsets = pack_best_fit(shard["length"].to_numpy(), capacity)
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": shard["rank"].take(first_pieces),
                "offset": offsets,
            }
        )

    assignments_df = (
        ranked_df.select(
            "row", "rank", "length", (col("rank") % num_shards).alias("shard")
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "row bigint, sequence_id bigint, offset bigint")
    )
    return rows_df.join(assignments_df, "row").select(
        "whole.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and its `doc_ids`, `pieces` and `lengths`.

    Each group is one sequence, so group size is bounded by the capacity regardless of document length. Pieces
    from duplicate rows and null IDs are included. Other columns are dropped, and empty input returns no rows.
    """
    sorted_parts = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.piece").alias("pieces"),
            col("parts.length").alias("lengths"),
            aggregate(
                "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
            ).alias("ids"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order. For each, return the index of its sequence's first piece and its offset."""
    if len(lengths) and lengths.max() > capacity.longest_piece:
        raise ValueError(
            f"a piece of {lengths.max()} tokens fits no sequence of {capacity}"
        )
    limits = capacity.limits
    weights = np.array(capacity.weights)
    demands = np.column_stack(
        [lengths, np.ones_like(lengths), lengths.astype(np.int64) ** 2]
    )
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    first_pieces: list[int] = []
    assignments = np.zeros((2, len(lengths)), np.int64)
    for piece_idx, demand in enumerate(demands):
        candidates = np.flatnonzero(residuals[0, : len(first_pieces)] >= demand[0])
        remaining = (residuals[:, candidates] - demand[:, None]) / limits[:, None]
        fits = (remaining[1] >= 0) & (remaining[2] >= 0)
        if fits.any():
            sequence_idx = candidates[
                np.where(fits, weights @ remaining**2, np.inf).argmin()
            ]
        else:
            sequence_idx = len(first_pieces)
            first_pieces.append(piece_idx)
        assignments[:, piece_idx] = (
            first_pieces[sequence_idx],
            limits[0] - residuals[0, sequence_idx],
        )
        residuals[:, sequence_idx] -= demand
    return assignments[0], assignments[1]


def _split_batch(
    tokenizer: FragmentTokenizer, piece_tokens: int, end_id: int, batch: pa.RecordBatch
) -> corpus.Columns:
    ids, bounds = tokenizer.encode(batch["text"])
    ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(bounds) + 1
    piece_counts = -(-doc_lengths // piece_tokens)
    doc_idx = bounds_to_group_ids(sizes_to_bounds(piece_counts))
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * piece_tokens, piece_tokens)
    buffers = [
        None,
        pa.py_buffer(sizes_to_bounds(lengths) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "piece": piece_idx,
        "start": piece_idx * piece_tokens,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
    }
