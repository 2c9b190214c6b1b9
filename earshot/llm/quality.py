"""Classify document quality with a two-layer network over pooled random-indexing word vectors.

Random indexing (Kanerva et al., 2000) assigns each word a sparse random *index vector*. A word's
*context vector* is the sum of its neighbours' index vectors, each rotated by its offset, so words used
in similar contexts get similar vectors. Runs of punctuation and of line breaks count as words. Words
are hashed into buckets, so every word has a vector. The index vector of the word shape (case, digits,
length) is appended, which provides a signal even for out-of-vocabulary words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from earshot.llm import corpus
from earshot.llm.arrays import bounds_to_group_ids
from earshot.llm.training import (
    NUM_FOLDS,
    Adam,
    LabelledSample,
    SampleLimits,
    calibrate,
    sigmoid,
    views,
)
from earshot.llm.words import Words, byte_classes, hash_strings

QUALITY_THRESHOLD = 0.7
WORD_BUCKETS = 1 << 15

_TOKEN_BYTES = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"\n", rb"[^\x20\x09-\x0D]")
_SHAPE_PREDICATES = (
    "utf8_is_lower",
    "utf8_is_upper",
    "utf8_is_alpha",
    "utf8_is_digit",
    "utf8_is_alnum",
)
_SHAPE_LENGTHS = (2, 3, 4, 8, 20)
_MAX_BUCKETS = 1 << 23
_CONTEXT_DIMENSIONS = 48
_SHAPE_DIMENSIONS = 32
_NON_ZEROS = 4
_CONTEXT_OFFSETS = (-2, -1, 1, 2)
_PRIOR_WORDS = 20
_HIDDEN_UNITS = 32


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier. `vectors` has one context vector per hash bucket; logits are divided by `temperature`."""

    vectors: np.ndarray
    network: TwoLayerNetwork
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            self.network.logits(pool_word_vectors(self.vectors, texts))
            / self.temperature
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    word_slots: int = WORD_BUCKETS,
) -> DataFrame:
    """Return `doc_id`, `text_hash` and `score` (the probability of label 1) for every row, including duplicates.

    `labels` has `doc_id` and `label` columns; see `LabelledSample`. The score depends only on the full text,
    and null text is scored as empty. Training requires examples of both classes; otherwise every score is 1,
    or 0 if there are only negative examples. Empty input returns no rows.
    """
    sample = LabelledSample.draw(docs, labels, bound)
    if not all(sample.sizes):
        constant_score = lit(0.0 if sample.sizes[0] else 1.0)
        return docs.select(
            corpus.doc_id(), corpus.text_hash(), constant_score.alias("score")
        )
    return apply_quality_model(docs, fit_quality_model(sample, word_slots))


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = QUALITY_THRESHOLD,
    bound: SampleLimits = SampleLimits(),
    word_slots: int = WORD_BUCKETS,
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all input columns regardless of name.

    Texts are scored without truncation, and null text is scored as empty. Duplicate rows are kept or dropped
    together, and empty input returns no rows.
    """
    scores_df = score_quality(docs, labels, bound, word_slots)
    return corpus.exclude_documents(docs, scores_df.where(col("score") < threshold))


def fit_quality_model(
    sample: LabelledSample, word_slots: int = WORD_BUCKETS
) -> QualityModel:
    """Build and pool word vectors in Spark, then fit the network on the driver from one small row per example."""
    if not 1 <= word_slots <= _MAX_BUCKETS:
        raise ValueError(f"words must be hashed to between 1 and {_MAX_BUCKETS} slots")
    vectors = _build_context_vectors(sample.rows, word_slots)
    schema = "example bigint, fold int, label int, features array<float>"
    pooled = corpus.map_batches(
        sample.rows, partial(_pool_examples, vectors), schema
    ).toArrow()
    pooled = pooled.sort_by([("example", "ascending"), ("label", "ascending")])
    features = (
        pc.list_flatten(pooled["features"]).to_numpy().reshape(pooled.num_rows, -1)
    )
    labels = pooled["label"].to_numpy()
    folds = pooled["fold"].to_numpy()
    weights = sample.weights(labels)

    # Fit the temperature on out-of-fold logits, so no example is scored by a network trained on it.
    oof_logits = np.zeros(len(labels))
    for held_out in (folds == fold for fold in range(NUM_FOLDS)):
        if held_out.any() and not held_out.all():
            network = TwoLayerNetwork(
                features[~held_out], labels[~held_out], weights[~held_out]
            )
            oof_logits[held_out] = network.logits(features[held_out])
    inverse_temperature = calibrate(oof_logits[:, None], labels, weights)[0]
    temperature = 1 / inverse_temperature if inverse_temperature > 0 else 1.0
    return QualityModel(
        vectors, TwoLayerNetwork(features, labels, weights), temperature
    )


def apply_quality_model(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score any corpus with a fitted model in a single scan."""
    return corpus.map_batches(
        corpus.select_texts(docs, corpus.text_hash()),
        partial(_score_batch, model),
        "doc_id bigint, text_hash bigint, score double",
    )


class TwoLayerNetwork:
    """MLP with standardised inputs, one ReLU hidden layer and a single output logit, trained on construction."""

    STEPS, BATCH, RATE, DECAY, INPUT_NOISE = 600, 128, 0.005, 1e-3, 0.5

    def __init__(
        self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> None:
        self.centre = features.mean(axis=0)
        self.scale = features.std(axis=0) + 1e-3
        self.shapes = [
            (features.shape[1], _HIDDEN_UNITS),
            (_HIDDEN_UNITS,),
            (_HIDDEN_UNITS,),
            (1,),
        ]
        rng = np.random.default_rng(0)
        self.parameters = rng.normal(
            0, 0.02, sum(np.prod(shape) for shape in self.shapes)
        )

        inputs = (features - self.centre) / self.scale
        optimizer = Adam(self.parameters)
        for step in range(self.STEPS):
            batch_idx = rng.integers(len(labels), size=self.BATCH)
            noisy_inputs = rng.normal(inputs[batch_idx], self.INPUT_NOISE)
            gradient = (
                self.gradient(noisy_inputs, labels[batch_idx], weights[batch_idx])
                + self.DECAY * self.parameters
            )
            optimizer.step(gradient, self.RATE * (1 - step / self.STEPS))

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.forward((features - self.centre) / self.scale)[1]

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = views(
            self.parameters, self.shapes
        )
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def gradient(
        self, inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean weighted cross-entropy loss."""
        hidden, logits = self.forward(inputs)
        grad_logits = weights * (sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, views(self.parameters, self.shapes)[2]) * (
            hidden > 0
        )
        grads = [
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(),
        ]
        return np.concatenate([np.ravel(grad) for grad in grads])


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return features for each text: word vector mean and variance, log length and log type-token ratio.

    Context vectors are centred and pooling is smoothed with zero-vector pseudo-words, so the features of
    short texts shrink towards the average instead of taking extreme values.
    """
    buckets, shapes, bounds = _extract_buckets_and_shapes(texts, len(vectors))
    shape_vectors = _build_index_vectors(256, _SHAPE_DIMENSIONS).astype(np.float32)
    pooled = np.zeros(
        (len(texts), 2 * (_CONTEXT_DIMENSIONS + _SHAPE_DIMENSIONS) + 2), np.float32
    )
    for row, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        word_types, counts = np.unique(
            buckets[start:stop] << 8 | shapes[start:stop], return_counts=True
        )
        word_vectors = np.hstack(
            [vectors[word_types >> 8], shape_vectors[word_types & 255]]
        )
        smoothed_length = stop - start + _PRIOR_WORDS
        frequencies = (counts / smoothed_length).astype(np.float32)
        mean = frequencies @ word_vectors
        type_token_ratio = (len(word_types) + _PRIOR_WORDS) / smoothed_length
        pooled[row] = np.concatenate(
            [
                mean,
                frequencies @ (word_vectors * word_vectors) - mean * mean,
                np.log([smoothed_length, type_token_ratio]),
            ]
        )
    return pooled


def _extract_buckets_and_shapes(
    texts: pa.Array, word_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words.of(texts, _TOKEN_BYTES)
    encoded = words.strings().dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    buckets = (hash_strings(pc.utf8_lower(vocabulary)) % word_slots).astype(np.int32)
    shapes = np.searchsorted(
        _SHAPE_LENGTHS, pc.utf8_length(vocabulary).to_numpy(), "right"
    )
    for predicate in _SHAPE_PREDICATES:
        shapes = shapes << 1 | pc.call_function(predicate, [vocabulary]).to_numpy(
            zero_copy_only=False
        )
    return buckets[codes], shapes.astype(np.int32)[codes], words.bounds


def _build_index_vectors(num_vectors: int, dimensions: int) -> np.ndarray:
    """Build sparse random vectors of +1 and -1, seeded to be identical in every process."""
    nonzero_indices = np.random.RandomState(dimensions).randint(
        dimensions, size=(_NON_ZEROS, num_vectors)
    )
    vectors = np.zeros((num_vectors, dimensions), np.int8)
    for i, indices in enumerate(nonzero_indices):
        vectors[np.arange(num_vectors), indices] += (-1) ** i
    return vectors


def _build_context_vectors(examples_df: DataFrame, word_slots: int) -> np.ndarray:
    """Build L2-normalised context vectors, centred on their frequency-weighted mean."""
    schema = "slot int, count bigint, context array<int>"
    partial_sums_df = corpus.map_batches(
        examples_df.select("text"), partial(_sum_contexts, word_slots), schema
    )
    sum_exprs = (
        F.sum(col("context")[dim]).cast("float") for dim in range(_CONTEXT_DIMENSIONS)
    )
    table = (
        partial_sums_df.groupBy("slot").agg(F.sum("count"), array(*sum_exprs)).toArrow()
    )
    buckets, counts, contexts = table.sort_by("slot").columns
    observed_vectors = (
        pc.list_flatten(contexts).to_numpy().reshape(-1, _CONTEXT_DIMENSIONS)
    )
    observed_vectors = observed_vectors / np.linalg.norm(
        observed_vectors, axis=1, keepdims=True
    ).clip(min=1)
    frequencies = counts.to_numpy() / max(1, counts.to_numpy().sum())
    vectors = np.zeros((word_slots, _CONTEXT_DIMENSIONS), np.float32)
    vectors[buckets.to_numpy()] = observed_vectors - frequencies @ observed_vectors
    return vectors


def _sum_contexts(word_slots: int, batch: pa.RecordBatch) -> corpus.Columns:
    buckets, _, bounds = _extract_buckets_and_shapes(batch["text"], word_slots)
    doc_idx = bounds_to_group_ids(bounds)
    index_vectors = _build_index_vectors(word_slots, _CONTEXT_DIMENSIONS)
    contexts = np.zeros((_CONTEXT_DIMENSIONS, word_slots))
    for offset in _CONTEXT_OFFSETS:
        positions = np.arange(max(0, -offset), len(buckets) - max(0, offset))
        positions = positions[doc_idx[positions] == doc_idx[positions + offset]]
        targets = buckets[positions].astype(np.intp)
        neighbours = buckets[positions + offset].astype(np.intp)
        for total, column in zip(
            contexts, np.roll(index_vectors, offset, axis=1).T.copy(), strict=True
        ):
            total += np.bincount(targets, column[neighbours], word_slots)
    observed_buckets, counts = np.unique(buckets, return_counts=True)
    return {
        "slot": observed_buckets,
        "count": counts,
        "context": _to_list_array(contexts.T[observed_buckets].astype(np.int32)),
    }


def _pool_examples(vectors: np.ndarray, batch: pa.RecordBatch) -> corpus.Columns:
    passthrough_cols = {name: batch[name] for name in ("example", "fold", "label")}
    return passthrough_cols | {
        "features": _to_list_array(pool_word_vectors(vectors, batch["text"]))
    }


def _score_batch(model: QualityModel, batch: pa.RecordBatch) -> corpus.Columns:
    scores = model.probabilities(batch["text"])
    return {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "score": scores}


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
