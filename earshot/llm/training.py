"""Shared training utilities for the classifiers: size-limited sampling of labelled texts, and calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from earshot.llm import corpus
from earshot.operators.frames import from_rows, union_all
from earshot.operators.joins import matching
from earshot.session import materialize

NUM_FOLDS = 4


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the rows and total text bytes in a training sample. Texts are never truncated."""

    rows: int = 10_000
    bytes: int = 8 << 20


@dataclass(frozen=True)
class LabelledSample:
    """A training sample. `rows` has `example` (a hash used as the sort key), `fold`, `label` and `text`.

    `sizes` holds the sampled row count per label, and `population` the count per label before sampling.
    """

    rows: DataFrame
    sizes: tuple[int, int]
    population: tuple[int, int]

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, limits: SampleLimits
    ) -> LabelledSample:
        """Sample by hash, so that the result does not depend on partitioning or row order.

        `labels` has `doc_id` and `label`. Labels other than 0 and 1, or with no matching document, are
        ignored. Texts are deduplicated per label, and identical texts share a fold. A text that would
        exceed the byte limit is skipped, and sampling continues.
        """
        valid_labels = labels.select(corpus.doc_id(), col("label").cast("int")).where(
            "label IN (0, 1)"
        )
        valid_labels = materialize(
            matching(valid_labels.distinct(), docs.select(corpus.doc_id()), "doc_id")
        )
        population = dict(valid_labels.groupBy("label").count().collect())
        sampled_labels = union_all(
            valid_labels.where(col("label") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(limits.rows)
            for label in (0, 1)
        )
        texts = (
            corpus.select_texts(docs)
            .join(broadcast(sampled_labels), "doc_id")
            .select("label", "text")
        )
        text_bytes = octet_length("text")
        sample_df = materialize(
            texts.where(text_bytes <= limits.bytes)
            .distinct()
            .withColumn("example", xxhash64("text"))
        )

        selected, sizes, used_bytes = [], [0, 0], [0, 0]
        for example, label, length in sorted(
            sample_df.select("example", "label", text_bytes).collect()
        ):
            if used_bytes[label] + length <= limits.bytes:
                selected.append((example, label))
                sizes[label], used_bytes[label] = (
                    sizes[label] + 1,
                    used_bytes[label] + length,
                )
        selected_df = broadcast(
            from_rows(docs.sparkSession, selected, "example bigint, label int")
        )
        sample_df = sample_df.join(selected_df, ["example", "label"], "left_semi")
        sample_df = sample_df.withColumn(
            "fold", pmod("example", lit(NUM_FOLDS)).cast("int")
        )
        return cls(
            sample_df,
            (sizes[0], sizes[1]),
            (population.get(0, 0), population.get(1, 0)),
        )

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights, normalized to mean 1, that restore the population's class proportions."""
        weights = (np.array(self.population) / np.array(self.sizes))[labels]
        return weights / weights.mean()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def calibrate(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression coefficients to held-out scores using Newton's method with step halving.

    Targets are smoothed as in Platt (1999), which keeps the coefficients finite on separable scores.
    """
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        probs = sigmoid(features @ coefficients)
        hessian = features.T @ (features * (weights * probs * (1 - probs))[:, None])
        step = np.linalg.pinv(hessian) @ (features.T @ (weights * (probs - targets)))
        coefficients = min(
            (coefficients - step / 2**halvings for halvings in range(8)), key=loss
        )
    return coefficients


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates a flat parameter array in place."""

    def __init__(self, parameters: np.ndarray, epsilon: float = 1e-8) -> None:
        self._parameters = parameters
        self._epsilon = epsilon
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._parameters -= (
            learning_rate * self._mean / (np.sqrt(self._square) + self._epsilon)
        )


def views(flat: np.ndarray, shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
    """Split a flat array into consecutive views with the given shapes."""
    parts = np.split(flat, np.cumsum([np.prod(shape) for shape in shapes])[:-1])
    return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]
