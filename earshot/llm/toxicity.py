"""Toxicity scoring with class-conditional Kneser-Ney bigram models.

One model is fitted on toxic texts and one on non-toxic texts. Each interpolates discounted bigram counts
with continuation counts (Kneser and Ney, 1995). At both orders the classes back off to shared counts, so
an n-gram that is rare, or about equally frequent in both classes, gets the same probability from both.
This cancels incidental differences in topic or language. The evidence is the per-token log-likelihood ratio.

Long words are predicted in two steps, as in a class-based model (Brown et al., 1992): first the stem,
then the full word. Rare word forms therefore pool their evidence, and unseen forms inherit it from the stem.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from earshot.llm import corpus
from earshot.llm.arrays import (
    sizes_to_bounds,
    lookup_sorted,
    group_sums,
    bounds_to_group_ids,
)
from earshot.llm.training import (
    NUM_FOLDS,
    LabelledSample,
    SampleLimits,
    calibrate,
    sigmoid,
)
from earshot.llm.words import Words, byte_classes, hash_strings

TOXICITY_THRESHOLD = 0.7

_WORD_BYTES = byte_classes(rb"[0-9A-Za-z\x80-\xFF]")
_BOUNDARY = 0
_STEM_LENGTH = 5
_PRIOR_TOKENS = 20
_EXAMPLES_PER_BATCH = 256


@dataclass(frozen=True)
class SmoothingConfig:
    """Parameters for sharing counts between classes, and the Kneser-Ney `discount` applied to each count.

    An n-gram's count is shared up to `contrast` times its frequency in the other class, plus a further
    `rare` occurrences. Only the excess is class-specific.
    """

    discount: float = 0.75
    contrast: float = 5.0
    rare: float = 1.25

    def with_shared(self, counts: np.ndarray) -> np.ndarray:
        """Return the pooled shared counts plus each class's excess, scaled to the combined class size."""
        totals = counts.sum(axis=1, keepdims=True, dtype=np.float32) + 1
        expected = (counts[::-1].astype(np.float32) + 1) * (totals / totals[::-1])
        excess = (
            counts.astype(np.float32) - self.contrast * expected - self.rare
        ).clip(min=0)
        return (
            counts.sum(axis=0, dtype=np.float32)
            - excess.sum(axis=0)
            + excess * (totals.sum() / totals)
        )


class KneserNeyPair:
    """Both language models in backoff form. In two-row arrays, row 0 is non-toxic and row 1 is toxic.

    `words` is the vocabulary as sorted hashes, and id `len(words)` is reserved for out-of-vocabulary
    words. `bigrams` holds sorted pairs of word ids, each packed into a single integer.
    """

    def __init__(
        self,
        words: np.ndarray,
        bigrams: np.ndarray,
        counts: np.ndarray,
        smoothing: SmoothingConfig,
    ) -> None:
        seen = counts.any(axis=0)
        self.words, self.bigrams, counts = words, bigrams[seen], counts[:, seen]
        vocab_size = len(words) + 1
        prev_ids, next_ids = np.divmod(self.bigrams, vocab_size)

        continuations = np.stack(
            [np.bincount(next_ids[row > 0], minlength=vocab_size) for row in counts]
        )
        continuations = smoothing.with_shared(continuations).astype(np.float64)
        discounted = (continuations - smoothing.discount).clip(min=0)
        discounted /= continuations.sum(axis=1, keepdims=True).clip(min=1)
        self.unigram = (
            discounted + (1 - discounted.sum(axis=1, keepdims=True)) / vocab_size
        )

        self.direct = smoothing.with_shared(counts)
        self.backoff = np.ones((2, vocab_size))
        for direct, backoff in zip(self.direct, self.backoff, strict=True):
            totals = np.bincount(prev_ids, direct, vocab_size)
            discounts = np.minimum(direct, smoothing.discount)
            np.divide(
                np.bincount(prev_ids, discounts, vocab_size),
                totals,
                out=backoff,
                where=totals > 0,
            )
            direct[:] = (direct - discounts) / totals[prev_ids]

    def probabilities(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Return P(next word | previous word) for each pair of word ids, under both classes."""
        probs = self.backoff[:, prev_ids] * self.unigram[:, next_ids]
        unique_bigrams, inverse = np.unique(
            prev_ids * (len(self.words) + 1) + next_ids, return_inverse=True
        )
        indices = lookup_sorted(self.bigrams, unique_bigrams)[inverse]
        probs[:, indices >= 0] += self.direct[:, indices[indices >= 0]]
        return probs

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-token log-likelihood ratio of toxic to non-toxic.

        A prior of a few neutral tokens keeps noise from dominating very short texts. Out-of-vocabulary
        tokens are also neutral; otherwise an unseen word form would cancel the evidence of its stem.
        """
        hashes, codes, bounds = _tokens(texts)
        token_ids = (lookup_sorted(self.words, hashes) % (len(self.words) + 1))[codes]
        non_toxic_probs, toxic_probs = self.probabilities(
            np.roll(token_ids, 1), token_ids
        )
        log_ratios = np.log(toxic_probs / non_toxic_probs) * (
            token_ids < len(self.words)
        )
        return group_sums(log_ratios, bounds) / (np.diff(bounds) + _PRIOR_TOKENS)


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the logistic calibration that maps their evidence to a probability."""

    models: KneserNeyPair
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            self.slope * _log_scale_evidence(self.models.evidence(texts))
            + self.intercept
        )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    smoothing: SmoothingConfig = SmoothingConfig(),
) -> DataFrame:
    """Return `doc_id`, `text_hash` and `score` (the probability of label 1) per row, including duplicates.

    `labels` has `doc_id` and `label`; see `LabelledSample`. The score depends only on the full text, and
    null is scored as an empty string. If either class has no examples, no model is fitted: every score
    is 0, or 1 if all examples are toxic. Empty input returns no rows.
    """
    sample = LabelledSample.draw(docs, labels, bound)
    if not all(sample.sizes):
        constant_score = lit(1.0 if sample.sizes[1] else 0.0)
        return docs.select(
            corpus.doc_id(), corpus.text_hash(), constant_score.alias("score")
        )
    return apply_toxicity_model(docs, fit_toxicity_model(sample, smoothing))


def fit_toxicity_model(
    sample: LabelledSample, smoothing: SmoothingConfig = SmoothingConfig()
) -> ToxicityModel:
    """Fit a model on all bigrams in the sample. Nothing is pruned, so the sample limits bound the model size.

    The calibration is fitted on out-of-fold evidence. If there are too few examples to give a positive
    slope, it falls back to the standard logistic function.
    """
    words, bigrams, fold_counts = _count_bigrams(sample.rows)
    total_counts = fold_counts.sum(axis=0, dtype=np.int32)
    held_out = []
    for fold in range(NUM_FOLDS):
        # A fold's texts are smaller than its model, so collect them rather than ship the model to executors.
        examples = (
            sample.rows.where(col("fold") == fold).select("label", "text").toArrow()
        )
        fold_models = KneserNeyPair(
            words, bigrams, total_counts - fold_counts[fold], smoothing
        )
        for batch in examples.to_batches(_EXAMPLES_PER_BATCH):
            held_out += zip(
                fold_models.evidence(batch["text"]),
                batch["label"].to_pylist(),
                strict=True,
            )
    evidence, labels = map(np.array, zip(*sorted(held_out), strict=True))
    features = np.column_stack([_log_scale_evidence(evidence), np.ones(len(labels))])
    slope, intercept = calibrate(features, labels, sample.weights(labels))
    if slope <= 0:
        slope, intercept = 1.0, 0.0
    return ToxicityModel(
        KneserNeyPair(words, bigrams, total_counts, smoothing), slope, intercept
    )


def apply_toxicity_model(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score a corpus with a fitted model in a single scan."""
    return corpus.map_batches(
        corpus.select_texts(docs, corpus.text_hash()),
        partial(_score_batch, model),
        "doc_id bigint, text_hash bigint, score double",
    )


def _log_scale_evidence(evidence: np.ndarray) -> np.ndarray:
    """Scale evidence logarithmically beyond a magnitude of 0.01, so outliers do not skew the calibration."""
    return np.arcsinh(100 * evidence)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts into stem and word hashes, each token's index into those hashes, and per-text bounds.

    A word no longer than a stem produces a single token. Every text ends with a boundary token, so the
    first token of a text is always preceded by a boundary too.
    """
    words = Words.of(texts, _WORD_BYTES)
    encoded = words.strings().dictionary_encode()
    vocab = pc.utf8_lower(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    stem_hashes = hash_strings(pc.utf8_slice_codeunits(vocab, 0, _STEM_LENGTH))
    word_hashes = hash_strings(vocab)
    hashes = np.concatenate([stem_hashes, word_hashes, [_BOUNDARY]])

    is_long = (stem_hashes != word_hashes)[codes]
    codes = np.insert(codes, np.flatnonzero(is_long) + 1, codes[is_long] + len(vocab))
    bounds = words.bounds + sizes_to_bounds(group_sums(is_long, words.bounds))
    return (
        hashes,
        np.insert(codes, bounds[1:], len(hashes) - 1),
        bounds + np.arange(len(bounds)),
    )


def _count_bigrams(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted word hashes, sorted packed bigrams, and bigram document frequencies by fold and label."""
    bigrams_df = corpus.map_batches(
        examples, _list_bigrams, "before bigint, after bigint, cell tinyint"
    )
    counts_df = bigrams_df.groupBy("before", "after", "cell").agg(
        count("*").cast("int")
    )
    prev_hashes, next_hashes, cells, doc_freqs = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    words = np.unique(next_hashes)
    packed = np.searchsorted(words, prev_hashes) * (len(words) + 1) + np.searchsorted(
        words, next_hashes
    )
    bigrams, inverse = np.unique(packed, return_inverse=True)
    counts = np.zeros((2 * NUM_FOLDS, len(bigrams)), np.int32)
    counts[cells, inverse] = doc_freqs
    return words, bigrams, counts.reshape(NUM_FOLDS, 2, -1)


def _list_bigrams(batch: pa.RecordBatch) -> corpus.Columns:
    """Return bigrams deduplicated per text, so that a single repetitive text cannot skew its class."""
    hashes, codes, bounds = _tokens(batch["text"])
    text_ids = bounds_to_group_ids(bounds)
    cells = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
    bigrams = pa.table(
        {
            "text": text_ids,
            "before": hashes[np.roll(codes, 1)],
            "after": hashes[codes],
            "cell": cells[text_ids],
        }
    )
    distinct = bigrams.group_by(bigrams.column_names, use_threads=False).aggregate([])
    return {name: distinct[name].to_numpy() for name in ("before", "after", "cell")}


def _score_batch(model: ToxicityModel, batch: pa.RecordBatch) -> corpus.Columns:
    scores = model.probabilities(batch["text"])
    return {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "score": scores}
