"""Tests for the quality and toxicity classifiers: held-out accuracy, numerical correctness and edge cases."""

import math
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, when

from earshot.llm import quality, queries, toxicity
from earshot.llm.quality import TwoLayerNetwork, drop_low_quality, score_quality
from earshot.llm.toxicity import KneserNeyPair, SmoothingConfig, score_toxicity
from earshot.llm.training import LabelledSample, SampleLimits, calibrate, sigmoid
from tests.llm.corpora import make_corpus_df, make_edge_case_documents, generate_prose
from tests.support import to_multiset

# Synthetic examples: every fourth text is corrupted with symbols and an invented insult.
EXAMPLES = [
    (
        number,
        generate_prose(number, 80).replace(
            " ", "$$$ grobnik ", 0 if number % 4 else 20
        ),
    )
    for number in range(100, 260)
]
UNSEEN_WORDS = ["grobniks", "GROBNISH", "lanterns"]
PROBE_TEXTS = [*(text for _, text in EXAMPLES[118:126]), "", "Été 42,\n\nGROBNIKS!? ka"]


def make_labels_df(spark, rows):
    return make_corpus_df(spark, rows, "doc_id bigint, given int").withColumn(
        "label", col("given")
    )


def make_noisy_labels(spark, label):
    rows = [
        (doc_id, label if doc_id % 4 == 0 else 1 - label)
        for doc_id, _ in EXAMPLES[:120]
    ]
    return make_labels_df(
        spark, [*rows, *rows[:3], (None, 1), (101, None), (102, 7), (5, 1), (9000, 1)]
    )


def score_unseen_words(spark, examples):
    unseen_rows = enumerate(
        generate_prose(7, 80).replace(" ", f" {word} ", 20) for word in UNSEEN_WORDS
    )
    scored_df = score_toxicity(
        make_corpus_df(spark, [*examples, *unseen_rows]),
        make_noisy_labels(spark, label=1),
    )
    return [row.score for row in sorted(scored_df.collect())[: len(UNSEEN_WORDS)]]


@pytest.mark.parametrize(
    ("query", "column", "folds", "remainder", "recall"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.95),
        (queries.toxicity_scores, "toxic", 3, 1, 0.85),
    ],
)
def test_held_out_accuracy(spark, data_dir, query, column, folds, remainder, recall):
    scores = query(spark, str(data_dir / "sf0.1")).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % folds == remainder for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    labelled = scores[scores.held_out].merge(
        pd.read_parquet(data_dir / "sf0.1" / "labels.parquet")
    )
    is_correct = labelled.predicted == labelled[column]
    assert is_correct.mean() >= 0.97
    assert is_correct.groupby(labelled[column]).mean().min() >= recall
    assert abs(labelled.score.mean() - labelled[column].mean()) < 0.02


@pytest.mark.parametrize(
    ("query", "holdout"),
    [
        (queries.quality_scores, queries.QUALITY_HOLDOUT),
        (queries.toxicity_scores, queries.TOXICITY_HOLDOUT),
    ],
)
def test_scores_ignore_held_out_labels_extra_columns_and_partitioning(
    spark, sample, tmp_path, query, holdout
):
    flipped_labels = {
        name: when(holdout.column(), 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    queries.read_corpus_table(spark, sample, "labels").withColumns(
        flipped_labels
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = queries.read_corpus_table(spark, sample).select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        [row.score for row in sorted(query(spark, str(path)).collect())]
        for path in (sample, tmp_path)
    )
    assert after == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_every_edge_case_row_is_scored_from_its_text(scattered, score):
    rows = [*EXAMPLES, *make_edge_case_documents()]
    scored_rows = score(
        make_corpus_df(scattered, rows), make_noisy_labels(scattered, label=1)
    ).collect()
    assert to_multiset([row.doc_id] for row in scored_rows) == to_multiset(
        [doc_id] for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[9000] == pytest.approx(scores[9001])
    assert [scores[doc_id] > 0.5 for doc_id, _ in EXAMPLES[120:]] == [
        True,
        False,
        False,
        False,
    ] * 10


def test_toxic_stem_is_learned_from_rare_word_forms(spark):
    """No two examples share a word form, so whole-word features alone would give no signal."""
    varied_examples = [
        (doc_id, text.replace("grobnik", f"grobnik{doc_id}"))
        for doc_id, text in EXAMPLES
    ]
    assert [score >= 0.7 for score in score_unseen_words(spark, varied_examples)] == [
        True,
        True,
        False,
    ]


def test_single_known_form_raises_scores_of_words_with_same_stem(spark):
    *same_stem_scores, unrelated_score = score_unseen_words(spark, EXAMPLES)
    assert min(same_stem_scores) > 2 * unrelated_score


def test_drops_low_quality_documents(spark):
    docs_df = make_corpus_df(spark, EXAMPLES)
    filtered_df = drop_low_quality(docs_df, make_noisy_labels(spark, label=0))
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        row for row in EXAMPLES if row[0] % 4
    )


@pytest.mark.parametrize(
    ("score", "default"), [(score_quality, 1.0), (score_toxicity, 0.0)]
)
def test_insufficient_training_data(spark, score, default):
    docs_df = make_corpus_df(spark, [(1, None), (2, ""), (3, "words")])
    assert (
        score(
            make_corpus_df(spark, []), make_labels_df(spark, [(1, 0), (2, 1)])
        ).collect()
        == []
    )
    assert {
        row.score for row in score(docs_df, make_labels_df(spark, [])).collect()
    } == {default}
    assert {
        row.score
        for row in score(
            docs_df, make_labels_df(spark, [(3, 1 - int(default))])
        ).collect()
    } == {1 - default}
    assert (
        score(docs_df, make_labels_df(spark, [(1, 0), (2, 1)]))
        .where("score BETWEEN 0 AND 1")
        .count()
        == 3
    )


def test_sample_respects_row_and_byte_limits(spark):
    sample = LabelledSample.draw(
        make_corpus_df(spark, EXAMPLES),
        make_noisy_labels(spark, 1),
        SampleLimits(rows=12, bytes=6000),
    )
    sizes = sorted(
        sample.rows.groupBy("label")
        .agg(F.count("*"), F.sum(octet_length("text")))
        .collect()
    )
    assert sample.population == (90, 30)
    assert (
        sample.sizes == (sizes[0][1], sizes[1][1]) and sizes[0][1] == 12 > sizes[1][1]
    )
    assert all(size <= 6000 for _, _, size in sizes)


def test_sampling_continues_past_oversized_text(spark):
    long_docs = [(doc_id, generate_prose(doc_id, 5000)) for doc_id in range(4)]
    labels_df = make_labels_df(
        spark, [(doc_id, 0) for doc_id, _ in long_docs + EXAMPLES[:20]]
    )
    byte_limit = max(len(text) for _, text in long_docs) + sum(
        len(text) for _, text in EXAMPLES[:20]
    )
    sample = LabelledSample.draw(
        make_corpus_df(spark, long_docs + EXAMPLES),
        labels_df,
        SampleLimits(bytes=byte_limit),
    )
    assert sample.sizes == (21, 0) and sample.rows.count() == 21


def test_quality_scores_match_word_by_word_reference(spark):
    def tokenize(text):
        for word in re.findall(r"[0-9A-Za-z\x80-\U0010FFFF]+|\n+|[^\w\s]+", text):
            shape = sum(len(word) >= length for length in (2, 3, 4, 8, 20))
            for predicate in (
                str.islower,
                str.isupper,
                str.isalpha,
                str.isdigit,
                str.isalnum,
            ):
                shape = 2 * shape + predicate(word)
            yield xxhash.xxh3_64_intdigest(word.lower().encode()) % 512, shape

    sample = LabelledSample.draw(
        make_corpus_df(spark, EXAMPLES), make_noisy_labels(spark, 0), SampleLimits()
    )
    index_vectors = quality._build_index_vectors(512, 48)
    shape_vectors = quality._build_index_vectors(256, 32)
    contexts = np.zeros((512, 48))
    counts = np.zeros(512)
    for row in sample.rows.collect():
        slots = [slot for slot, _ in tokenize(row.text)]
        for pos, slot in enumerate(slots):
            counts[slot] += 1
            for offset in (-2, -1, 1, 2):
                if 0 <= pos + offset < len(slots):
                    contexts[slot] += np.roll(
                        index_vectors[slots[pos + offset]], offset
                    )
    vectors = contexts / np.linalg.norm(contexts, axis=1, keepdims=True).clip(min=1)
    vectors[counts > 0] -= counts @ vectors / counts.sum()

    def pool_features(text):
        embeddings = np.array(
            [[*vectors[slot], *shape_vectors[shape]] for slot, shape in tokenize(text)]
        ).reshape(-1, 80)
        size = len(embeddings) + 20
        distinct_size = len(set(tokenize(text))) + 20
        mean = embeddings.sum(axis=0) / size
        return [
            *mean,
            *((embeddings**2).sum(axis=0) / size - mean**2),
            math.log(size),
            math.log(distinct_size / size),
        ]

    model = quality.fit_quality_model(sample, word_slots=512)
    expected = sigmoid(
        model.network.logits(np.array(list(map(pool_features, PROBE_TEXTS))))
        / model.temperature
    )
    assert model.probabilities(pa.array(PROBE_TEXTS)) == pytest.approx(
        expected, abs=1e-3
    )


def test_toxicity_evidence_matches_reference_kneser_ney(spark):
    def extract_bigrams(text):
        words = [
            word.lower() for word in re.findall(r"[0-9A-Za-z\x80-\U0010FFFF]+", text)
        ]
        return list(
            pairwise(
                [
                    "",
                    *(
                        part
                        for word in words
                        for part in dict.fromkeys([word[:5], word])
                    ),
                    "",
                ]
            )
        )

    def pool_shared_counts(counts):
        sizes = [class_counts.total() + 1 for class_counts in counts]
        pooled = [Counter(), Counter()]
        for key in counts[0] | counts[1]:
            expected = [
                (counts[1 - label][key] + 1) * sizes[label] / sizes[1 - label]
                for label in (0, 1)
            ]
            excess = [
                max(0, counts[label][key] - 5 * expected[label] - 1.25)
                for label in (0, 1)
            ]
            for label in (0, 1):
                shared = counts[0][key] + counts[1][key] - sum(excess)
                pooled[label][key] = shared + excess[label] * sum(sizes) / sizes[label]
        return pooled

    def discounted_prob(counts, key, backoff_prob):
        discount_mass = sum(min(count, 0.75) for count in counts.values())
        return (
            (max(0, counts[key] - 0.75) + discount_mass * backoff_prob) / counts.total()
            if counts
            else backoff_prob
        )

    sample = LabelledSample.draw(
        make_corpus_df(spark, EXAMPLES), make_noisy_labels(spark, 1), SampleLimits()
    )
    doc_freqs = [Counter(), Counter()]
    for row in sample.rows.collect():
        doc_freqs[row.label].update(set(extract_bigrams(row.text)))
    bigram_counts = pool_shared_counts(doc_freqs)
    continuations = pool_shared_counts(
        [Counter(word for _, word in freqs) for freqs in doc_freqs]
    )

    def bigram_prob(label, previous, word):
        successors = Counter(
            {
                second: n
                for (first, second), n in bigram_counts[label].items()
                if first == previous
            }
        )
        backoff_prob = discounted_prob(
            continuations[label], word, 1 / (len(continuations[label]) + 1)
        )
        return discounted_prob(successors, word, backoff_prob)

    def reference_evidence(text):
        known_bigrams = [
            bigram for bigram in extract_bigrams(text) if bigram[1] in continuations[0]
        ]
        return sum(
            math.log(bigram_prob(1, *bigram) / bigram_prob(0, *bigram))
            for bigram in known_bigrams
        ) / (len(extract_bigrams(text)) + 20)

    actual = toxicity.fit_toxicity_model(sample).models.evidence(pa.array(PROBE_TEXTS))
    assert actual == pytest.approx(list(map(reference_evidence, PROBE_TEXTS)), abs=1e-6)


def test_calibration_recovers_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits / 3)).astype(int)
    assert 1 / calibrate(logits[:, None], labels, np.ones(len(labels)))[
        0
    ] == pytest.approx(3, rel=0.05)


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(30, 4))
    labels = rng.integers(2, size=30)
    network = TwoLayerNetwork(inputs, labels, np.ones(30))
    direction = rng.normal(size=len(network.parameters)) * 1e-7

    def loss():
        logits = network.forward(inputs)[1]
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    predicted_change = network.gradient(inputs, labels, np.ones(30)) @ direction
    initial_loss = loss()
    network.parameters += direction
    assert loss() - initial_loss == pytest.approx(predicted_change, rel=1e-3)


def test_language_models_are_normalised_and_differ_only_on_class_specific_words():
    # The vocabulary is words 0 to 3 plus the unknown word 4. Word 3 follows every context, but only in the toxic class.
    bigrams = [(previous, word) for previous in range(3) for word in range(4)]
    counts = np.array(
        [[0 if word == 3 else 40 for _, word in bigrams], [30 for _ in bigrams]]
    )
    counts[:, 0] = 0, 1
    models = KneserNeyPair(
        np.arange(4),
        np.array([5 * a + b for a, b in bigrams]),
        counts,
        SmoothingConfig(),
    )
    for previous in range(5):
        assert models.probabilities(np.full(5, previous), np.arange(5)).sum(
            axis=1
        ) == pytest.approx([1, 1])
    non_toxic_probs, toxic_probs = models.probabilities(
        np.array([0, 0, 4]), np.array([3, 0, 4])
    )
    assert toxic_probs[0] > 3 * non_toxic_probs[0]
    assert toxic_probs[1:] == pytest.approx(non_toxic_probs[1:], rel=0.3)
