"""The language model's network: a gated recurrent unit (GRU) with a class-factored softmax.

The GRU follows Cho et al. (2014). Symbols are ranked by frequency and partitioned into equal-sized
classes, so a prediction costs one softmax over the classes and one within a class (Goodman, 2001).

Any number of words can share a symbol; a third level distinguishes them by a *code* of octal digits.
A word's embedding is the sum of its symbol and digit embeddings. Within a symbol, a word's probability is
proportional to its count times the sum of its digits' exponentiated logits. The normalizer is computed
exactly from each digit's share of the symbol's count, so the cost is logarithmic in the vocabulary size.

Activations have shape (features, batch), with one column per sequence.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from earshot.llm.training import Adam, views

END_TOKEN = 0
RADIX = 8
_SYMBOL_BITS, _DIGIT_BITS = 16, 3
_SYMBOLS_PER_BATCH = 8000
_MAX_WINDOW_LENGTH = 512

# Block size chosen so that the logits fit in a CPU core's cache.
_CACHED_SYMBOLS = 1050

# Up to this magnitude, exponentials and their sums fit in float32 without subtracting the max logit.
_MAX_SAFE_LOGIT = 60


@dataclass(frozen=True)
class GruArchitecture:
    """Network dimensions. The output covers `classes * class_size` symbols and codes of `digits` digits."""

    classes: int = 80
    class_size: int = 64
    embedding: int = 16
    hidden: int = 16
    digits: int = 0

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    @property
    def token_type(self) -> np.dtype:
        """The dtype of a packed token. From the low bits up, it holds the symbol, a has-code flag and the code."""
        return np.dtype(
            "<u4" if _SYMBOL_BITS + 1 + _DIGIT_BITS * self.digits <= 32 else "<u8"
        )

    def coded(self, symbols: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Pack symbols and arbitrary integer codes into tokens, keeping each code's lowest `digits` digits."""
        return symbols + (codes % RADIX**self.digits * 2 + 1 << _SYMBOL_BITS)

    def digits_of(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat indices of the tokens that have a code, and a row of digits for each."""
        indices = np.flatnonzero(tokens >= 1 << _SYMBOL_BITS)
        shifts = (_SYMBOL_BITS + 1 + _DIGIT_BITS * np.arange(self.digits)).astype(
            tokens.dtype
        )
        return (
            indices,
            ((tokens.take(indices) >> shifts[:, None]) & RADIX - 1).astype(np.intp).T,
        )


class _Weights(NamedTuple):
    """Network weights. Gates are stacked as update, reset, candidate. An output layer's last column is its bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    gate_bias: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray
    from_digit: np.ndarray
    to_digit: np.ndarray


class Gru:
    """A GRU network whose weights are views into the flat `parameters` array.

    For each symbol, `shares` holds the count-weighted distribution of values at each digit of the code.
    """

    def __init__(
        self,
        shape: GruArchitecture,
        parameters: np.ndarray | None = None,
        shares: np.ndarray | None = None,
    ) -> None:
        gate_dim = 3 * shape.hidden
        feature_dim = shape.hidden + 1
        weight_shapes = [
            (shape.symbols, shape.embedding),
            (gate_dim, shape.embedding),
            (gate_dim, 1),
            (gate_dim, shape.hidden),
            (shape.classes, feature_dim),
            (shape.classes, shape.class_size, feature_dim),
            (shape.digits * RADIX, shape.embedding),
            (feature_dim, shape.digits * RADIX),
        ]
        n_parameters = sum(np.prod(dims) for dims in weight_shapes)
        self.shape, self.shares = shape, shares
        self.parameters = (
            np.zeros(n_parameters, np.float32)
            if parameters is None
            else parameters.copy()
        )
        self.weights = _Weights(*views(self.parameters, weight_shapes))

    def __reduce__(self) -> tuple:
        return type(self), (self.shape, self.parameters, self.shares)

    @classmethod
    def from_unigrams(
        cls, shape: GruArchitecture, probs: np.ndarray, shares: np.ndarray
    ) -> Gru:
        """Initialize a network that predicts the given unigram probabilities regardless of context."""
        network = cls(shape, shares=shares.astype(np.float32))
        rng = np.random.default_rng(0)
        weights = network.weights
        for matrix, gain in (
            (weights.embedding, 0.5),
            (weights.from_input, 1.5),
            (weights.from_state, 0.5),
        ):
            matrix[:] = rng.normal(0, gain / np.sqrt(matrix.shape[1]), matrix.shape)
        # Spread the update gate biases so that initial memory timescales range from about 2 to 50 steps.
        weights.gate_bias[: shape.hidden, 0] = np.linspace(0, 4, shape.hidden)
        probs = probs.reshape(shape.classes, shape.class_size).clip(min=1e-18)
        weights.to_class[:, -1] = np.log(probs.sum(axis=1))
        weights.to_member[:, :, -1] = np.log(probs / probs.sum(axis=1, keepdims=True))
        return network

    def log_likelihoods(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each sequence, carrying the hidden state across windows.

        For tokens with a code, the result omits the factor for the word's share of its symbol's count.
        """
        order = np.argsort(-np.diff(bounds), kind="stable")
        starts = bounds[order]
        lengths = np.diff(bounds)[order]
        totals = np.zeros(len(order))
        state = np.zeros((self.shape.hidden, len(order)), self.parameters.dtype)
        offset = 0
        while n_active := np.count_nonzero(lengths > offset):
            n_steps = min(
                max(1, _SYMBOLS_PER_BATCH // n_active),
                _MAX_WINDOW_LENGTH,
                lengths[0] - offset,
            )
            steps = offset + np.arange(n_steps)[:, None]
            positions = starts[:n_active] + np.minimum(steps, lengths[:n_active] - 1)
            inputs = np.where(steps > 0, tokens[positions - 1], END_TOKEN)
            states, _ = self._unroll(
                inputs, self._embed(inputs, *self._spell(inputs)), state[:, :n_active]
            )
            log_probs = self._predict(states, tokens[positions])[0]
            totals[order[:n_active]] += log_probs.sum(
                axis=0, dtype=np.float64, where=steps < lengths[:n_active]
            )
            state, offset = states[-1], offset + n_steps
        return totals

    def train(
        self, tokens: np.ndarray, window: int, n_updates: int, learning_rate: float
    ) -> None:
        """Train for one epoch on concatenated sequences, using truncated backpropagation through time.

        The batch size is chosen to give about `n_updates` windows. The hidden state is carried across
        windows, but gradients are not.
        """
        batch_size = max(1, len(tokens) // (window * n_updates))
        n_steps = -(-len(tokens) // batch_size)
        inputs, targets = (
            np.resize(sequence, (batch_size, n_steps)).T
            for sequence in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((self.shape.hidden, batch_size), self.parameters.dtype)
        optimizer = Adam(self.parameters, epsilon=0.05 / (window * batch_size))
        for start in range(0, n_steps, window):
            gradient, state = self.gradient(
                inputs[start : start + window], targets[start : start + window], state
            )
            gradient /= max(1.0, np.linalg.norm(gradient))
            optimizer.step(gradient, learning_rate * (1 - start / n_steps))

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean cross-entropy over a (steps, batch) window, and the final hidden state."""
        grad_buffer = Gru(self.shape, np.zeros_like(self.parameters))
        weights = self.weights
        grads = grad_buffer.weights
        hidden_dim = self.shape.hidden
        coded_indices, one_hot_digits = self._spell(inputs)
        embeddings = self._embed(inputs, coded_indices, one_hot_digits)
        states, cache = self._unroll(inputs, embeddings, state)
        d_states = self._predict(states, targets, grads)[1]

        d_gates = np.empty((len(inputs), 3 * hidden_dim, inputs.shape[1]), states.dtype)
        d_carry = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            prev_state, update, reset, recurrent_candidate, candidate = cache[step]
            d_state = d_states[step] + d_carry
            d_step_gates = d_gates[step]
            d_candidate = d_state * (1 - update)
            d_step_gates[:hidden_dim] = d_candidate * update * (prev_state - candidate)
            d_step_gates[2 * hidden_dim :] = d_candidate * (1 - candidate * candidate)
            d_recurrent_candidate = d_step_gates[2 * hidden_dim :] * reset
            d_step_gates[hidden_dim : 2 * hidden_dim] = (
                d_recurrent_candidate * recurrent_candidate * (1 - reset)
            )
            d_recurrent_proj = np.vstack(
                [d_step_gates[: 2 * hidden_dim], d_recurrent_candidate]
            )
            grads.from_state[:] += d_recurrent_proj @ prev_state.T
            d_carry = (d_state * update + weights.from_state.T @ d_recurrent_proj) * (
                inputs[step] != END_TOKEN
            )

        grads.gate_bias[:, 0] = d_gates.sum(axis=(0, 2))
        grads.from_input[:] = (d_gates @ embeddings).sum(axis=0)
        d_embeddings = (
            (weights.from_input.T @ d_gates).transpose(1, 0, 2).reshape(-1, inputs.size)
        )
        input_symbols = inputs.astype(np.uint16).ravel().astype(np.intp)
        for dim, values in enumerate(d_embeddings):
            grads.embedding[:, dim] = np.bincount(
                input_symbols, values, self.shape.symbols
            )
        grads.from_digit[:] = (
            d_embeddings.take(coded_indices, axis=1) @ one_hot_digits
        ).T
        grad_buffer.parameters /= inputs.size
        return grad_buffer.parameters, states[-1]

    def _spell(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat indices of the tokens that have a code, and a row of one-hot encoded digits for each."""
        coded_indices, digits = self.shape.digits_of(tokens)
        one_hot_digits = np.eye(RADIX, dtype=self.parameters.dtype).take(digits, axis=0)
        return coded_indices, one_hot_digits.reshape(
            len(coded_indices), self.shape.digits * RADIX
        )

    def _embed(
        self, tokens: np.ndarray, coded_indices: np.ndarray, one_hot_digits: np.ndarray
    ) -> np.ndarray:
        embeddings = self.weights.embedding.take(tokens.astype(np.uint16), axis=0)
        embeddings.reshape(tokens.size, -1)[coded_indices] += (
            one_hot_digits @ self.weights.from_digit
        )
        return embeddings

    def _unroll(
        self, inputs: np.ndarray, embeddings: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Return each step's hidden state and the activations for backpropagation. `END_TOKEN` resets the state."""
        weights = self.weights
        hidden_dim = self.shape.hidden
        input_proj = weights.from_input @ embeddings.transpose(0, 2, 1)
        input_proj += weights.gate_bias
        states = np.empty((len(inputs), *state.shape), state.dtype)
        cache = []
        for step, state_mask in enumerate((inputs != END_TOKEN).astype(state.dtype)):
            prev_state = state * state_mask
            recurrent_proj = weights.from_state @ prev_state
            gates = recurrent_proj[: 2 * hidden_dim]
            recurrent_candidate = recurrent_proj[2 * hidden_dim :]
            gates += input_proj[step, : 2 * hidden_dim]
            _sigmoid_inplace(gates)
            update = gates[:hidden_dim]
            reset = gates[hidden_dim:]
            candidate = input_proj[step, 2 * hidden_dim :]
            candidate += reset * recurrent_candidate
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=states[step])
            state *= update
            state += candidate
            cache.append((prev_state, update, reset, recurrent_candidate, candidate))
        return states, cache

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: _Weights | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the targets' log-probabilities and, if `grads` is given, the hidden state gradients.

        The output layers' gradients are accumulated into `grads`.
        """
        hidden_dim = self.shape.hidden
        order = np.argsort(targets.astype(np.uint16).ravel(), kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        features = np.ones((*targets.shape, hidden_dim + 1), states.dtype)
        features[:, :, :hidden_dim] = states.transpose(0, 2, 1)
        features, tokens = features.reshape(-1, hidden_dim + 1).take(
            order, axis=0
        ), targets.take(order)

        blocks = (
            slice(start, start + _CACHED_SYMBOLS)
            for start in range(0, len(order), _CACHED_SYMBOLS)
        )
        log_probs = [
            self._predict_block(features[block], tokens[block], grads)
            for block in blocks
        ]
        log_probs = np.concatenate(log_probs).take(inverse_order).reshape(targets.shape)
        if grads is None:
            return log_probs, None
        d_features = features.take(inverse_order, axis=0).reshape(
            *targets.shape, hidden_dim + 1
        )
        return log_probs, d_features.transpose(0, 2, 1)[:, :hidden_dim]

    def _predict_block(
        self, features: np.ndarray, tokens: np.ndarray, grads: _Weights | None
    ) -> np.ndarray:
        """Return the log-probabilities of a block of tokens sorted by symbol.

        If `grads` is given, accumulate into it and overwrite `features` with the feature gradients.
        """
        weights = self.weights
        is_training = grads is not None
        symbols = tokens.astype(np.uint16)
        classes, members = np.divmod(symbols, self.shape.class_size)
        bounds = np.searchsorted(classes, np.arange(self.shape.classes + 1)).tolist()
        class_slices = [
            (class_id, slice(*span))
            for class_id, span in enumerate(pairwise(bounds))
            if span[0] < span[1]
        ]

        class_logits = weights.to_class @ features.T
        log_probs = _log_softmax(class_logits, classes, leave_gradient=is_training)
        member_logits = np.empty((self.shape.class_size, len(tokens)), features.dtype)
        for class_id, rows in class_slices:
            np.matmul(
                weights.to_member[class_id],
                features[rows].T,
                out=member_logits[:, rows],
            )
        log_probs += _log_softmax(member_logits, members, leave_gradient=is_training)
        coded_indices, one_hot_digits = self._spell(tokens)
        coded_features = features.take(coded_indices, axis=0)
        digit_logits = coded_features @ weights.to_digit
        if len(coded_indices):
            shares = self.shares.take(symbols.take(coded_indices), axis=0)
            log_probs[coded_indices] += _log_relative_likelihood(
                digit_logits, one_hot_digits, shares, leave_gradient=is_training
            )
        if not is_training:
            return log_probs

        grads.to_class[:] += class_logits @ features
        grads.to_digit[:] += coded_features.T @ digit_logits
        for class_id, rows in class_slices:
            d_logits = member_logits[:, rows]
            class_features = features[rows]
            grads.to_member[class_id] += d_logits @ class_features
            np.matmul(d_logits.T, weights.to_member[class_id], out=class_features)
        features += class_logits.T @ weights.to_class
        features[coded_indices] += digit_logits @ weights.to_digit.T
        return log_probs


def _sigmoid_inplace(values: np.ndarray) -> None:
    """Apply the logistic sigmoid in place."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _log_softmax(
    logits: np.ndarray, targets: np.ndarray, leave_gradient: bool
) -> np.ndarray:
    """Return the log-probability of each column's target row.

    Overwrites `logits`. If `leave_gradient` is set, it holds the cross-entropy gradient on return.
    """
    flat_logits = logits.reshape(-1)
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    target_logits = flat_logits.take(target_indices)
    if logits.max() > _MAX_SAFE_LOGIT or target_logits.min() < -_MAX_SAFE_LOGIT:
        logits -= logits.max(axis=0)
        target_logits = flat_logits.take(target_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if leave_gradient:
        logits *= 1 / sum_exp
        flat_logits[target_indices] -= 1
    return target_logits - np.log(sum_exp)


def _log_relative_likelihood(
    logits: np.ndarray,
    one_hot_digits: np.ndarray,
    shares: np.ndarray,
    leave_gradient: bool,
) -> np.ndarray:
    """Return the log ratio of each row's word score to the count-weighted mean score for its symbol.

    May overwrite all three arrays. If `leave_gradient` is set, `logits` holds the loss gradient on return.
    """
    np.exp(logits.clip(-_MAX_SAFE_LOGIT, _MAX_SAFE_LOGIT, out=logits), out=logits)
    word_scores, mean_scores = (
        np.einsum("ij,ij->i", logits, weights) for weights in (one_hot_digits, shares)
    )
    if leave_gradient:
        shares *= (1 / mean_scores)[:, None]
        one_hot_digits *= (1 / word_scores)[:, None]
        logits *= np.subtract(shares, one_hot_digits, out=shares)
    return np.log(word_scores) - np.log(mean_scores)
