"""Document scoring with a recurrent language model trained on the corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The network models
every word individually, for both input and output. The end token and the most frequent words have dedicated
symbols. A fifth of the symbols are word classes (Brown et al., 1992) for the remaining words, assigned by a
hash of the last three characters. Within its class, a word has a code: one digit from its first character and
the rest from a hash of the whole word. Code length grows with the vocabulary to keep several codes per word.

Counts are exact, with add-0.5 smoothing for each word and for each class's unknown word. The unigram
baseline uses the same smoothing, so the two scores are comparable.

Training runs for a single epoch. Shards are trained in parallel from the same weights and their parameters
are averaged (McDonald et al., 2010). Each round has eight times as many shards as the previous one, so even
a large corpus needs only a few rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    log10,
    pmod,
    sequence,
    substring,
    xxhash64,
    zeroifnull,
)

from earshot.llm import corpus, terms
from earshot.llm.arrays import lookup_strings, group_sums
from earshot.llm.gru import END_TOKEN, RADIX, GruArchitecture, Gru
from earshot.llm.terms import Terms
from earshot.llm.words import Words, hash_strings, strings_to_bytes
from earshot.session import materialize

_FIRST_WORD = 1
_FEWEST_SYMBOLS = 2
_MOST_SYMBOLS = 65_535
_SUFFIX_LENGTH = 3
_FEWEST_DIGITS, _CODES_PER_WORD = 5, 8
_SMOOTHING_ALPHA = 0.5
_PASSAGE_TOKENS = 1 << 16
_ROUND_GROWTH_FACTOR = 8
_SCORING_BATCH_BYTES = 12 << 20
_ENCODED_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, known_in_head bigint, log_counts_in_head double, "
    f"symbols binary, {terms.TAIL_COLUMN_DDL}"
)


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters.

    Each shard has about `shard_tokens` tokens and gets about `updates` optimizer steps, each of which
    backpropagates through `window` tokens.
    """

    shard_tokens: int = 1 << 20
    updates: int = 256
    window: int = 16
    rate: float = 0.04


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    shape: GruArchitecture = GruArchitecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
    head_terms: int = terms.MAX_HEAD_TERMS,
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score every row, including duplicates.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and
    the text's log10 probability under the unigram baseline (`base_score`) and under the model (`score`).
    A null or blank text has only the end token. With no training rows, the unknown word is the only
    token, so both scores are 0. Empty input returns no rows. Texts of any length are scored in one pass
    without truncation, though a single long text does not benefit from batching. Other columns are dropped.
    """
    if not _FEWEST_SYMBOLS <= shape.symbols <= _MOST_SYMBOLS:
        raise ValueError(
            f"the network must have from {_FEWEST_SYMBOLS} to {_MOST_SYMBOLS} symbols"
        )
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = corpus.select_texts(docs, held_out.alias("held_out"))
    train_texts = texts.where(~col("held_out"))
    vocabulary = materialize(terms.count_terms(train_texts, _split_words))
    vocab_size, n_words = vocabulary.agg(
        F.count("*"), zeroifnull(F.sum("count"))
    ).first()
    n_train_docs = train_texts.count()
    n_train_tokens = n_words + n_train_docs
    total_mass = n_train_tokens + _SMOOTHING_ALPHA * (
        vocab_size + (n_train_docs > 0) + 1
    )

    shape = size_codes_for_vocabulary(vocab_size, shape)
    head, tail = terms.split_head_and_tail(vocabulary, head_terms)
    rows = corpus.with_row_ids(
        corpus.map_batches(
            texts, partial(_encode_batch, head, n_train_docs, shape), _ENCODED_SCHEMA
        )
    )
    if n_train_docs:
        masses, shares = _compute_symbol_masses(vocabulary, head, n_train_docs, shape)
        unigrams = masses / total_mass
        initial_network = Gru.from_unigrams(shape, unigrams, shares)
        network = _train(
            rows.where(~col("held_out")), n_train_tokens, initial_network, schedule
        )
        compute_gains = partial(_score_against_unigrams, network, unigrams)
        gains = rows.select("row", "symbols").mapInArrow(
            compute_gains, "row bigint, gain double"
        )
    else:
        gains = rows.select("row", lit(0.0).alias("gain"))

    count = zeroifnull("count")
    tail_weights = {
        "known_in_tail": (count > 0).cast("int"),
        "log_counts_in_tail": log10(count + _SMOOTHING_ALPHA),
    }
    log_counts = col("log_counts_in_head") + zeroifnull("log_counts_in_tail")
    base_score = log_counts - col("n_tokens") * float(np.log10(total_mass))
    return (
        rows.join(gains, "row")
        .join(terms.sum_tail_weights(rows, tail, tail_weights), "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("known_in_head") + zeroifnull("known_in_tail")).alias("n_known"),
            lit(n_train_tokens).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
            (base_score + col("gain")).alias("score"),
        )
    )


def size_codes_for_vocabulary(
    vocab_size: int, shape: GruArchitecture
) -> GruArchitecture:
    """Return a copy of the architecture with enough code digits for `vocab_size` distinct words."""
    n_word_classes = shape.symbols - _FIRST_WORD - _count_dedicated_symbols(shape)
    n_digits = max(shape.digits, _FEWEST_DIGITS)
    while n_word_classes * RADIX**n_digits < _CODES_PER_WORD * vocab_size:
        n_digits += 1
    return replace(shape, digits=n_digits)


def _split_words(texts: pa.Array) -> Terms:
    words = Words.of(pc.ascii_lower(texts))
    encoded = words.strings().dictionary_encode()
    return Terms(encoded.dictionary, encoded.indices.to_numpy(), words.bounds)


def _count_dedicated_symbols(shape: GruArchitecture) -> int:
    """Return how many words can have a dedicated symbol. Word class symbols are numbered after these."""
    return shape.symbols - _FIRST_WORD - max(1, shape.symbols // 5)


def _words_to_tokens(
    words: pa.Array, ranks: np.ndarray, shape: GruArchitecture
) -> np.ndarray:
    """Map each word to its token, given its frequency rank (-1 if unranked)."""

    def hash_substrings(start: int, stop: int | None) -> np.ndarray:
        substrings = pc.utf8_slice_codeunits(words, start, stop).dictionary_encode()
        return hash_strings(substrings.dictionary)[substrings.indices.to_numpy()]

    n_dedicated = _count_dedicated_symbols(shape)
    classes = n_dedicated + hash_substrings(-_SUFFIX_LENGTH, None) % (
        shape.symbols - _FIRST_WORD - n_dedicated
    )
    codes = hash_strings(words) * RADIX + hash_substrings(0, 1) % RADIX
    tokens = np.where(
        (ranks >= 0) & (ranks < n_dedicated), ranks, shape.coded(classes, codes)
    )
    return (_FIRST_WORD + tokens).astype(shape.token_type)


def _encode_batch(
    head: pa.Table, ends: int, shape: GruArchitecture, batch: pa.RecordBatch
) -> corpus.Columns:
    """Encode each text as tokens, and compute the unigram baseline's sums over head terms and the end token."""
    words = _split_words(batch["text"])
    ranks = lookup_strings(head["term"], words.distinct)
    head_indices = ranks[words.codes]
    log_counts = np.append(np.log10(head["count"].to_numpy() + _SMOOTHING_ALPHA), 0)[
        head_indices
    ]
    tokens = np.insert(
        _words_to_tokens(words.distinct, ranks, shape)[words.codes],
        words.bounds[1:],
        END_TOKEN,
    )
    bounds = words.bounds + np.arange(len(words.bounds))
    buffers = [None, pa.py_buffer(bounds * tokens.itemsize), pa.py_buffer(tokens)]
    return {
        "doc_id": batch["doc_id"],
        "held_out": batch["held_out"],
        "n_tokens": np.diff(bounds),
        "known_in_head": group_sums(head_indices >= 0, words.bounds) + (ends > 0),
        "log_counts_in_head": group_sums(log_counts, words.bounds)
        + np.log10(ends + _SMOOTHING_ALPHA),
        "symbols": pa.Array.from_buffers(pa.large_binary(), batch.num_rows, buffers),
        "tail": words.frequencies(head_indices < 0),
    }


def _decode_tokens(
    encoded: pa.Array, shape: GruArchitecture
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts, and the bounds of each text."""
    data, bounds = strings_to_bytes(encoded)
    return data.view(shape.token_type), bounds // shape.token_type.itemsize


def _compute_symbol_masses(
    vocabulary: DataFrame, head: pa.Table, ends: int, shape: GruArchitecture
) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's total smoothed word count, and each digit value's share of that total."""
    frequent_terms = pa.array(
        head["term"][: _count_dedicated_symbols(shape)].to_pylist(), pa.string()
    )
    masses = np.zeros((shape.symbols, 1 + shape.digits * RADIX))
    n_columns = masses.shape[1]

    def sum_batch_masses(batch: pa.RecordBatch) -> corpus.Columns:
        tokens = _words_to_tokens(
            batch["term"], lookup_strings(frequent_terms, batch["term"]), shape
        )
        symbol_cells = tokens.astype(np.uint16) * np.intp(n_columns)
        counts = batch["count"].to_numpy() + _SMOOTHING_ALPHA
        coded_indices, digits = shape.digits_of(tokens)
        digit_cells = (
            symbol_cells[coded_indices, None]
            + 1
            + RADIX * np.arange(shape.digits)
            + digits
        )
        sums = np.bincount(
            np.append(symbol_cells, digit_cells),
            np.append(counts, counts[coded_indices].repeat(shape.digits)),
        )
        return {"cell": np.flatnonzero(sums), "mass": sums[sums > 0]}

    partial_sums = corpus.map_batches(
        vocabulary, sum_batch_masses, "cell bigint, mass double", "term"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("mass").alias("mass")).toArrow()
    masses.flat[totals["cell"].to_numpy()] = totals["mass"].to_numpy()
    masses[END_TOKEN, 0] = ends + _SMOOTHING_ALPHA
    # Assume that the codes of unknown words are uniformly distributed.
    masses[_FIRST_WORD + _count_dedicated_symbols(shape) :] += (
        np.append(1, np.full(n_columns - 1, 1 / RADIX)) * _SMOOTHING_ALPHA
    )
    return masses[:, 0], masses[:, 1:] / masses[:, :1].clip(min=_SMOOTHING_ALPHA)


def _train(
    rows: DataFrame, tokens: int, network: Gru, schedule: TrainingSchedule
) -> Gru:
    """Train on hash-partitioned shards. Long texts are split and repeated rows deduplicated to avoid skew."""
    n_shards = -(-tokens // schedule.shard_tokens)
    passage_bytes = _PASSAGE_TOKENS * network.shape.token_type.itemsize
    starts = explode(sequence(lit(1), length("symbols"), lit(passage_bytes)))
    passages = (
        rows.withColumn("start", starts)
        .withColumn("symbols", substring("symbols", col("start"), passage_bytes))
        .select("symbols", xxhash64("doc_id", "start", "symbols").alias("key"))
        .withColumn("shard", pmod("key", lit(n_shards)))
    )
    first_shard, round_size = 0, 1
    while first_shard < n_shards:
        round_passages = passages.where(
            col("shard").between(first_shard, first_shard + round_size - 1)
        ).distinct()
        network = _train_round(round_passages, network, schedule)
        first_shard = first_shard + round_size
        round_size = round_size * _ROUND_GROWTH_FACTOR
    return network


def _train_round(passages: DataFrame, network: Gru, schedule: TrainingSchedule) -> Gru:
    def train_shard(shard: pa.Table) -> pa.Table:
        tokens, _ = _decode_tokens(
            shard.sort_by("key")["symbols"].combine_chunks(), network.shape
        )
        replica = Gru(network.shape, network.parameters, network.shares)
        replica.train(tokens, schedule.window, schedule.updates, schedule.rate)
        parameter_indices = np.arange(len(replica.parameters))
        token_counts = np.full_like(parameter_indices, len(tokens))
        return pa.table(
            {
                "place": parameter_indices,
                "value": replica.parameters,
                "tokens": token_counts,
            }
        )

    shard_parameters = passages.groupBy("shard").applyInArrow(
        train_shard, "place bigint, value float, tokens bigint"
    )
    weighted_mean = F.sum(col("value").cast("double") * col("tokens")) / F.sum("tokens")
    averaged = (
        shard_parameters.groupBy("place")
        .agg(weighted_mean.cast("float").alias("value"))
        .toArrow()
    )
    parameters = averaged.sort_by("place")["value"].to_numpy()
    return (
        Gru(network.shape, parameters, network.shares) if len(parameters) else network
    )


def _score_against_unigrams(
    network: Gru, unigrams: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's `gain`, the log10 likelihood ratio of the network to the unigram baseline.

    A word's share of its symbol's count is a factor in both models, so it cancels out.
    """
    log_unigrams = np.log(unigrams.clip(min=1e-300))
    for batch in _coalesce_batches(batches):
        tokens, bounds = _decode_tokens(batch["symbols"], network.shape)
        baseline = group_sums(log_unigrams[tokens.astype(np.uint16)], bounds)
        gains = (network.log_likelihoods(tokens, bounds) - baseline) / np.log(10)
        yield pa.record_batch({"row": batch["row"], "gain": gains})


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small batches into larger ones.

    Scoring a batch takes one step per token of its longest text, regardless of how many texts it holds.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(b.nbytes for b in buffered) >= _SCORING_BATCH_BYTES:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)
