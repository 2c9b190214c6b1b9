"""Tests that the backtracking BPE encoder matches merge-based BPE and that decoding restores the text."""

import base64
import copy
import hashlib
import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from earshot.llm import byte_pairs, queries
from earshot.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from earshot.operators.frames import from_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_edge_case_documents,
    read_sample_documents,
)
from tests.support import to_multiset, collect_tuples

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@cache
def codec_and_library(name=queries.BPE_RANKS_FILE):
    lines = map(
        bytes.split, Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return BytePairCodec(ranks), reference


def reference_bpe_encode(ranks, data):
    if data in ranks:
        return [ranks[data]]
    parts = [bytes([byte]) for byte in data]
    while candidates := [
        (ranks[pair], pos)
        for pos in range(len(parts) - 1)
        if (pair := parts[pos] + parts[pos + 1]) in ranks
    ]:
        pos = min(candidates)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


def test_random_vocabularies_match_reference_bpe():
    rng, num_tested = random.Random(1), 0
    for _ in range(400):
        ranks, tokens = dict(BYTE_RANKS), [b"a", b"b"]
        for _ in range(rng.randrange(25)):
            token = rng.choice(tokens) + rng.choice(tokens)
            if token not in ranks and len(token) < 9:
                ranks[token] = len(ranks)
                tokens.append(token)
        try:
            codec = BytePairCodec(ranks)
        except ValueError:
            continue
        texts = [b"".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(30)]
        assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
            reference_bpe_encode(ranks, text) for text in texts
        ]
        num_tested += 1
    assert num_tested > 200


@pytest.mark.parametrize(
    ("ranks", "pattern"),
    [
        ({b"a": 0}, SPLIT_PATTERN),
        (BYTE_RANKS | {b"ab": 0}, SPLIT_PATTERN),
        (BYTE_RANKS | {b"abc": 256, b"ab": 257}, SPLIT_PATTERN),
        (BYTE_RANKS, r"(\w)+"),
    ],
)
def test_rejects_invalid_vocabulary_or_pattern(ranks, pattern):
    with pytest.raises(ValueError):
        BytePairCodec(ranks, pattern)


@pytest.mark.parametrize(
    "name", [queries.BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_public_vocabularies_match_tiktoken(monkeypatch, name):
    monkeypatch.setattr(byte_pairs, "_MEMO_PAIRS", 500)
    codec, reference = codec_and_library(name)
    rng = random.Random(2)
    texts = [
        reference.decode(rng.choices(range(reference.n_vocab), k=12))
        for _ in range(3000)
    ]
    texts += [text.replace(" ", "") for text in texts] + list(
        filter(None, EDGE_CASE_TEXTS)
    )
    texts += [
        unit * count
        for unit in ("-", "=", " ", "\n", "a", "ab", "0", "é")
        for count in range(150)
    ]
    texts += ["".join(rng.choices("etaoin", k=20_000))]
    parts = [*" \n\t\r'.-_s1é×中\xa0\u2003\u0558", "  ", "'ll", "re", "\n\n"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_unicode_splitting_matches_tiktoken():
    codec, reference = codec_and_library()
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 61),
    ]
    texts = [
        f"{chr(code_point)}'s {chr(code_point)}\n\n{chr(code_point)}"
        for code_point in code_points
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_pair_checks_are_linear_in_word_length():
    class LookupCounter(dict):
        trials = 0

        def __missing__(self, pair):
            self.trials += 1
            return codec._stay_apart(pair)

    codec = copy.copy(codec_and_library()[0])
    for word in (
        "x" * 50_000,
        "-" * 50_001,
        "".join(random.Random(3).choices("ab", k=50_000)),
    ):
        codec._compatible = LookupCounter()
        codec.encode(pa.array([word]))
        assert 0 < codec._compatible.trials < 4 * len(word)


@pytest.mark.parametrize("texts", [[], [""], ["", ""], [" "], ["a", "", "\n"]])
def test_empty_and_near_empty_batches(texts):
    codec, reference = codec_and_library()
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_custom_pattern_can_span_word_boundaries():
    codec = BytePairCodec(BYTE_RANKS | {b"a ": 256}, r"[^,]*")
    assert codec.encode(pa.array(["a a, a", "", "a a, a"])).to_pylist()[1:] == [
        [],
        [256, 97, 32, 97],
    ]


def test_edge_case_rows_round_trip(spark):
    codec, (_, reference) = (
        byte_pairs.load_codec(spark, queries.BPE_RANKS_FILE),
        codec_and_library(),
    )
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_documents()]
    expected = [
        (doc_id, reference.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert to_multiset(
        decode_ids(
            encode_texts(make_corpus_df(spark, make_edge_case_documents()), codec),
            codec,
        )
    ) == to_multiset(expected)
    assert decode_ids(encode_texts(make_corpus_df(spark, []), codec), codec).isEmpty()


def test_unknown_ids_decode_to_null(spark):
    expected = [(None, None), ([], b""), ([97, 300], b"aab"), ([195], b"\xc3")]
    expected += [([97, unknown_id], None) for unknown_id in (None, -1, 256, 301, 2**40)]
    ids_df = from_rows(
        spark,
        [(ids, "extra") for ids, _ in expected],
        "ids array<bigint>, decoded string",
    )
    assert (
        collect_tuples(decode_ids(ids_df, BytePairCodec(BYTE_RANKS | {b"ab": 300})))
        == expected
    )


def test_sample_corpus_matches_tiktoken(spark, sample):
    def summarize(doc_id, text):
        ids = codec_and_library()[1].encode_ordinary(text or "")
        hash_inputs = (" ".join(map(str, ids)), text or "")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [summarize(*document) for document in read_sample_documents(sample)]
    assert to_multiset(queries.byte_pair_round_trip(spark, sample)) == to_multiset(
        expected
    )
