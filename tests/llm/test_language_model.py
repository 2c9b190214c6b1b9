"""Tests for the GRU language model: exact counts, held-out gain over the baseline and numerical correctness."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from earshot.llm import language_model, queries
from earshot.llm.gru import END_TOKEN, RADIX, GruArchitecture, Gru
from earshot.llm.language_model import (
    TrainingSchedule,
    score_documents,
    size_codes_for_vocabulary,
)
from tests.llm.corpora import (
    make_corpus_df,
    ascii_lower,
    make_edge_case_documents,
    generate_prose,
    read_sample_documents,
)
from tests.support import to_multiset

SMALL_ARCHITECTURE = GruArchitecture(classes=3, class_size=4, embedding=5, hidden=6)


def reference_baseline_scores(rows, is_held_out):
    tokenized_docs = [
        [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), None] for _, text in rows
    ]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs, strict=True)
        if not is_held_out(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for (doc_id, _), tokens in zip(rows, tokenized_docs, strict=True):
        score = math.fsum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), round(score, 4)


def round_scores(scores):
    return to_multiset((*row[:5], round(row.base_score, 4)) for row in scores)


def make_random_network():
    return Gru(
        SMALL_ARCHITECTURE,
        np.random.default_rng(0).normal(
            0, 0.5, len(Gru(SMALL_ARCHITECTURE).parameters)
        ),
    )


def reference_sequence_log_prob(network, symbols):
    """Compute a sequence's log-probability one symbol at a time using the standard GRU equations."""
    weights = network.weights
    total = 0.0
    previous = END_TOKEN
    state = np.zeros(SMALL_ARCHITECTURE.hidden)
    for symbol in symbols:
        state = state * (previous != END_TOKEN)
        input_proj = np.split(
            weights.from_input @ weights.embedding[previous] + weights.gate_bias[:, 0],
            3,
        )
        state_proj = np.split(weights.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id, member_id = divmod(symbol, SMALL_ARCHITECTURE.class_size)
        for layer, target in (
            (weights.to_class, class_id),
            (weights.to_member[class_id], member_id),
        ):
            logits = layer @ np.append(state, 1)
            total += logits[target] - np.log(np.exp(logits).sum())
        previous = symbol
    return total


def test_state_carries_across_windows_and_resets_between_documents():
    network = make_random_network()
    rng = np.random.default_rng(1)
    sequences = [
        np.append(rng.integers(1, 12, size), END_TOKEN)
        for size in (700, 0, 3, 300, 256)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert actual == pytest.approx(
        [reference_sequence_log_prob(network, sequence) for sequence in sequences]
    )


def test_factored_softmax_is_normalised():
    network = make_random_network()
    symbols = np.array([[5, 7, last] for last in range(SMALL_ARCHITECTURE.symbols)])
    probs = np.exp(
        network.log_likelihoods(symbols.ravel(), np.arange(0, symbols.size + 1, 3))
    )
    assert probs.sum() == pytest.approx(
        np.exp(reference_sequence_log_prob(network, [5, 7]))
    )


@pytest.mark.parametrize("shift", [-200, -50, 50, 200])
def test_softmax_is_stable_under_extreme_logit_shifts(shift):
    network = Gru(
        SMALL_ARCHITECTURE, make_random_network().parameters.astype(np.float32)
    )
    symbols = np.array([5, 7, 11, END_TOKEN])
    network.weights.to_class[:, -1] += shift
    network.weights.to_member[:, :, -1] += shift
    actual = network.log_likelihoods(symbols, np.array([0, len(symbols)]))
    assert actual == pytest.approx(
        [reference_sequence_log_prob(make_random_network(), symbols)], rel=1e-4
    )


def test_backpropagation_matches_finite_differences():
    network = make_random_network()
    targets = np.array([[3, 9], [7, END_TOKEN], [11, 2], [1, 2], [END_TOKEN, 6]])
    inputs = np.vstack([[END_TOKEN, END_TOKEN], targets[:-1]])
    gradient, _ = network.gradient(
        inputs, targets, np.zeros((SMALL_ARCHITECTURE.hidden, 2))
    )

    def loss(delta):
        perturbed = Gru(SMALL_ARCHITECTURE, network.parameters + delta)
        return (
            -sum(
                reference_sequence_log_prob(perturbed, sequence)
                for sequence in targets.T
            )
            / targets.size
        )

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in np.eye(len(gradient)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_report_has_exact_counts_and_beats_baseline_on_held_out_text(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    scores = queries.language_model_scores(spark, corpus_dir).collect()
    assert round_scores(scores) == to_multiset(
        reference_baseline_scores(
            read_sample_documents(corpus_dir),
            lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1,
        )
    )
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )


@pytest.mark.parametrize("head_terms", [0, 100])
def test_edge_case_counts_are_exact_regardless_of_head_terms(scattered, head_terms):
    docs_df = make_corpus_df(scattered, make_edge_case_documents())
    scores = score_documents(
        docs_df, col("doc_id") % 2 == 1, SMALL_ARCHITECTURE, head_terms=head_terms
    ).collect()
    assert round_scores(scores) == to_multiset(
        reference_baseline_scores(
            make_edge_case_documents(),
            lambda doc_id: doc_id is not None and doc_id % 2 == 1,
        )
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_shard_averaged_model_prefers_monolingual_text(spark):
    rows = [
        (doc_id, generate_prose(doc_id, 100, vocabulary=30, prefix="ab"[doc_id % 2]))
        for doc_id in range(300)
    ]
    mixed_text = " ".join(
        map(" ".join, zip(rows[0][1].split(), rows[1][1].split(), strict=True))
    )
    docs_df = make_corpus_df(spark, [*rows, (-1, mixed_text)])
    schedule = TrainingSchedule(shard_tokens=3000, updates=60)
    scores = sorted(
        score_documents(
            docs_df, col("doc_id") < 20, GruArchitecture(12, 12), schedule
        ).collect()
    )
    assert scores[0].score < scores[0].base_score
    assert all(row.score > row.base_score + 0.15 * row.n_tokens for row in scores[1:21])


@pytest.mark.parametrize("head_terms", [0, 1000])
def test_rare_word_order_affects_score(spark, head_terms):
    # Synthetic data: the frequent words outnumber the symbols, and the phrase consists of rarer words.
    frequent_text = " ".join(f"w{index}" for index in range(150))
    phrase = "walking slowly homeward"
    rows = [
        (doc_id, f"{frequent_text} {phrase} {frequent_text}") for doc_id in range(200)
    ]
    rows += [
        (-2, f"{frequent_text} {phrase}"),
        (-1, f"{frequent_text} homeward slowly walking"),
    ]
    docs_df = make_corpus_df(spark, rows)
    scores_df = score_documents(
        docs_df, col("doc_id") < 0, GruArchitecture(12, 12), head_terms=head_terms
    )
    forward_row, reversed_row = sorted(scores_df.where("held_out").collect())
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert forward_row.score > reversed_row.score + 1


def test_word_class_probability_is_distributed_by_exact_counts(spark):
    docs_df = make_corpus_df(
        spark,
        [
            *((doc_id, generate_prose(doc_id, 80)) for doc_id in range(20)),
            (-1, "unseen wörds"),
        ],
    )
    scores = score_documents(
        docs_df,
        col("doc_id") < 0,
        SMALL_ARCHITECTURE,
        TrainingSchedule(rate=0),
        head_terms=30,
    ).collect()
    # The untrained model equals the baseline with one extra unknown word, because it has two word classes.
    smoothed_total = 20 * 81 + 0.5 * (
        len(
            {
                word
                for doc_id in range(20)
                for word in generate_prose(doc_id, 80).split()
            }
        )
        + 2
    )
    for row in scores:
        gain = (row.score - row.base_score) / row.n_tokens
        assert gain == pytest.approx(
            math.log10(smoothed_total / (smoothed_total + 0.5)), abs=1e-6
        )


def reference_words_log_prob(network, vocabulary, words):
    """Compute the log-probability of `words`, normalising explicitly over the vocabulary's (token, count) entries."""
    architecture = network.shape
    weights = network.weights

    def digit_indices(token):
        positions = range(architecture.digits if token >> 16 else 0)
        return [RADIX * pos + (token >> 17) // RADIX**pos % RADIX for pos in positions]

    total = 0.0
    previous = END_TOKEN
    state = np.zeros(architecture.hidden)
    for token, count in map(vocabulary.__getitem__, words):
        embedding = weights.embedding[previous % 2**16] + weights.from_digit[
            digit_indices(previous)
        ].sum(axis=0)
        input_proj = np.split(
            weights.from_input @ embedding + weights.gate_bias[:, 0], 3
        )
        state_proj = np.split(weights.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id, member_id = divmod(token % 2**16, architecture.class_size)
        for layer, target in (
            (weights.to_class, class_id),
            (weights.to_member[class_id], member_id),
        ):
            logits = layer @ np.append(state, 1)
            total += logits[target] - np.log(np.exp(logits).sum())
        if digit_indices(token):
            digit_scores = np.exp(np.append(state, 1) @ weights.to_digit)
            candidates = [
                (candidate, n)
                for candidate, n in vocabulary.values()
                if candidate % 2**16 == token % 2**16
            ]
            target_score, *candidate_scores = (
                n * digit_scores[digit_indices(candidate)].sum()
                for candidate, n in [(token, count), *candidates]
            )
            total += np.log(target_score / sum(candidate_scores))
        previous = token
    return total


def test_backpropagation_with_digit_codes_matches_finite_differences():
    architecture = GruArchitecture(2, 2, embedding=3, hidden=3, digits=6)
    rng = np.random.default_rng(2)
    tokens = np.append(
        [END_TOKEN, 1],
        architecture.coded(np.array([2, 3, 3, 3]), rng.integers(1 << 40, size=4)),
    )
    digit_shares, (_, codes) = np.zeros((4, 6 * RADIX)), architecture.digits_of(tokens)
    for symbol, share, digits in zip(
        [2, 3, 3, 3], [1, 0.5, 0.3, 0.2], codes, strict=True
    ):
        digit_shares[symbol, RADIX * np.arange(6) + digits] += share
    vocabulary = dict(enumerate(zip(tokens.tolist(), [1, 1, 1, 5, 3, 2], strict=True)))
    parameters = rng.normal(0, 0.5, len(Gru(architecture).parameters))
    words = [3, 1, 5, 2, 4, 0]
    sequence = tokens.astype(architecture.token_type)[[0, *words], None]
    gradient, _ = Gru(architecture, parameters, digit_shares).gradient(
        sequence[:-1], sequence[1:], np.zeros((3, 1))
    )

    def loss(delta):
        return -reference_words_log_prob(
            Gru(architecture, parameters + delta), vocabulary, words
        ) / len(words)

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in np.eye(len(gradient)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_scores_match_trained_network_and_distinguish_rare_words_with_same_suffix(
    spark, monkeypatch
):
    # Synthetic data: nine frequent words use up all the symbols, and three rare words share a class.
    frequent_words = list("abcdefghi")
    rare_words = ["walking", "talking", "wasting"]
    rows = [
        (doc_id, " ".join(frequent_words + rare_words + frequent_words))
        for doc_id in range(40)
    ]
    held_out_sequences = [
        frequent_words + rare_words,
        frequent_words + rare_words[::-1],
    ]
    networks = []
    original_train = language_model._train
    monkeypatch.setattr(
        language_model,
        "_train",
        lambda *args: networks.append(original_train(*args)) or networks[0],
    )
    docs_df = make_corpus_df(
        spark, rows + list(enumerate(map(" ".join, held_out_sequences), start=-2))
    )
    scores = [
        row.score
        for row in sorted(
            score_documents(docs_df, col("doc_id") < 0, SMALL_ARCHITECTURE).collect()
        )[:2]
    ]
    assert scores[0] > scores[1] + 1

    architecture = networks[0].shape
    tokens = language_model._words_to_tokens(
        pa.array(frequent_words + rare_words),
        np.array([*range(9), -1, -1, -1]),
        architecture,
    )
    token_counts = zip(tokens.tolist(), [80.5] * 9 + [40.5] * 3, strict=True)
    vocabulary = dict(zip(frequent_words + rare_words, token_counts, strict=True)) | {
        None: (END_TOKEN, 40.5)
    }
    for digit in range(RADIX):
        unknown_token = architecture.coded(
            int(tokens[-1]) % 2**16, int(str(digit) * architecture.digits, RADIX)
        )
        vocabulary[digit] = unknown_token, 0.5 / RADIX
    expected = [
        reference_words_log_prob(networks[0], vocabulary, [*words, None]) / math.log(10)
        for words in held_out_sequences
    ]
    assert scores == pytest.approx(expected, abs=1e-3)


def test_code_length_grows_with_vocabulary_size():
    assert [
        size_codes_for_vocabulary(10**power, GruArchitecture()).digits
        for power in (3, 6, 9, 12)
    ] == [5, 5, 8, 11]


def test_empty_training_set(spark):
    assert score_documents(make_corpus_df(spark, [])).collect() == []
    assert to_multiset(
        score_documents(make_corpus_df(spark, [(1, "a b")]), lit(True))
    ) == to_multiset([(1, True, 3, 0, 0, 0.0, 0.0)])
