"""Test token counts and sequence packing against the `tokenizers` library run on full texts."""

import os
import random
import string
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from earshot.llm import queries
from earshot.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack_pieces,
)
from earshot.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from earshot.llm.token_counts import count_tokens
from earshot.llm.tokenizer import load_tokenizer
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_documents,
    generate_prose,
    read_sample_documents,
)
from tests.support import to_multiset


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_counts(rows):
    ids_per_doc = reference_token_ids(COUNTING_TOKENIZER, [text for _, text in rows])
    return [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, ids_per_doc, strict=True)
    ]


def expected_pieces(rows, max_length):
    for (doc_id, _), ids in zip(
        rows,
        reference_token_ids(PACKING_TOKENIZER, [text for _, text in rows]),
        strict=True,
    ):
        ids = np.array([*ids, 0], "<u4")
        for piece_idx, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, piece_idx, start, len(ids[start : start + max_length]), ids[
                start : start + max_length
            ].tobytes()


def gapless_sequences(pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return sequences


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_fragment_tokenization_matches_full_text_tokenization(spark, name):
    # Fuzz with characters that trigger boundary cases in pre-tokenizers and normalizers.
    alphabet = [
        *"aZ9'.<|é中Σİ\n\t\r\x00\x1c\x85\xa0́ 　\U0001f600",
        *[" "] * 8,
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(4000)]
    alphabet += [*string.punctuation, *"×÷ßÿ\u0338\n\n", *["word", "é", "7"] * 6]
    alphabet += ["<|ENDOFTEXT|>", "<|startoftext|>"]
    texts += [
        "".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(12_000)
    ]
    expected = reference_token_ids(name, texts)
    tokenizer = load_tokenizer(spark, name)
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected
    pre_tokens = tokenizer.pre_tokenize(pa.array(texts))
    token_counts = tokenizer.count_pieces(pre_tokens.distinct).to_numpy()[
        pre_tokens.codes
    ]
    assert [
        counts.sum() for counts in np.split(token_counts, pre_tokens.bounds[1:-1])
    ] == list(map(len, expected))


def test_rejects_tokenizer_that_merges_across_spaces(spark, tmp_path):
    Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])).save(
        str(tmp_path / "joined.json")
    )
    with pytest.raises(ValueError, match="across spaces"):
        load_tokenizer(spark, str(tmp_path / "joined.json"))


@pytest.mark.parametrize("head_terms", [0, 50, 1 << 19])
def test_token_counts_are_independent_of_head_term_cutoff(scattered, head_terms):
    counts_df = count_tokens(
        make_corpus_df(scattered, make_edge_case_documents()),
        COUNTING_TOKENIZER,
        head_terms,
    )
    assert to_multiset(counts_df) == to_multiset(
        expected_counts(make_edge_case_documents())
    )


def test_token_count_report_matches_reference(spark, sample):
    expected = [
        (*row, row[2] > 512) for row in expected_counts(read_sample_documents(sample))
    ]
    assert to_multiset(queries.document_token_counts(spark, sample)) == to_multiset(
        expected
    )


def test_packing_plan_covers_all_tokens_with_near_minimal_sequence_count(spark, sample):
    plan_df = queries.packing_plan(spark, sample)
    assert plan_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    pieces = plan_df.collect()
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in expected_pieces(read_sample_documents(sample), 2048)
    ]
    assert to_multiset(row[:5] for row in pieces) == to_multiset(expected)
    sequence_lengths = [
        sum(piece.length for piece in sequence)
        for sequence in gapless_sequences(pieces).values()
    ]
    assert max(sequence_lengths) <= 2048
    assert len(sequence_lengths) <= sum(sequence_lengths) / 2048 + 2


def test_packing_respects_all_capacity_limits_and_preserves_token_ids(scattered):
    rows = [
        *make_edge_case_documents(),
        *((doc_id, generate_prose(doc_id, doc_id % 30)) for doc_id in range(300)),
    ]
    capacity = SequenceCapacity(
        tokens=256, documents=5, attention=160**2, weights=(1, 1, 1)
    )
    pieces_df = split_into_pieces(
        make_corpus_df(scattered, rows), PACKING_TOKENIZER, capacity
    )
    packed_df = pack_pieces(pieces_df, capacity, shard_pieces=400)
    packed_rows = packed_df.collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        expected_pieces(rows, 160)
    )
    sequences = gapless_sequences(packed_rows)
    for row in assemble_sequences(packed_df).collect():
        assert row.ids == b"".join(
            piece.ids for piece in sequences.pop(row.sequence_id)
        )
        assert sum(row.lengths) <= 256 and len(row.doc_ids) <= 5
        assert sum(length**2 for length in row.lengths) <= 160**2
    assert not sequences


def test_best_fit_picks_sequence_with_least_remaining_capacity():
    lengths = np.array([60, 45, 45, 10])
    assert pack_best_fit(lengths, SequenceCapacity(100))[0].tolist() == [0, 1, 1, 1]
    assert pack_best_fit(lengths, SequenceCapacity(100, documents=2))[0].tolist() == [
        0,
        1,
        1,
        0,
    ]
    assert pack_best_fit(lengths, SequenceCapacity(100, attention=4100))[
        0
    ].tolist() == [0, 1, 1, 0]
    assert pack_best_fit(
        np.array([80, 45, 45, 10]), SequenceCapacity(100, weights=(0, 0, 1))
    )[0].tolist() == [0, 1, 1, 0]


@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(64),
        SequenceCapacity(64, 4, 2048, (1, 1, 1)),
        SequenceCapacity(64, 8, 2048, (0, 2, 1)),
    ],
)
def test_best_fit_matches_exhaustive_search(capacity):
    lengths = random.Random(1).choices(range(1, 46), k=400)
    sequences = {}
    expected = []

    def compute_residuals(piece_lengths):
        usage = (
            sum(piece_lengths),
            len(piece_lengths),
            sum(length**2 for length in piece_lengths),
        )
        return [
            1 - used / limit
            for used, limit in zip(usage, capacity.limits.tolist(), strict=True)
        ]

    for piece_idx, length in enumerate(lengths):
        residuals = {
            seq_id: compute_residuals([*piece_lengths, length])
            for seq_id, piece_lengths in sequences.items()
        }
        norms = {
            seq_id: np.dot(capacity.weights, np.square(residual))
            for seq_id, residual in residuals.items()
            if min(residual) >= 0
        }
        piece_lengths = sequences.setdefault(
            seq_id := min(norms, key=norms.get, default=piece_idx), []
        )
        expected.append((seq_id, sum(piece_lengths)))
        piece_lengths.append(length)
    assert (
        list(zip(*pack_best_fit(np.array(lengths), capacity), strict=True)) == expected
    )


def test_packing_is_independent_of_partitioning(spark):
    docs_df = make_corpus_df(
        spark, [(doc_id, generate_prose(doc_id % 7, 200)) for doc_id in range(60)]
    )
    assert to_multiset(queries.plan_sequences(docs_df)) == to_multiset(
        queries.plan_sequences(docs_df.coalesce(1))
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_corpus_df(spark, [])
    assert (
        count_tokens(docs_df, COUNTING_TOKENIZER).collect()
        == queries.plan_sequences(docs_df).collect()
        == []
    )
