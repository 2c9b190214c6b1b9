"""Linear-time byte-level byte-pair encoding (BPE) and decoding, for vocabularies given as merge ranks.

BPE always merges the adjacent pair whose concatenated bytes have the lowest rank, leftmost first. Two
tokens are *compatible* if running BPE on their bytes yields exactly those two tokens. A token sequence is
the BPE encoding if and only if all its adjacent pairs are compatible (van Antwerpen and Neubeck, 2024).

The encoder therefore performs no merges. An Aho-Corasick automaton finds the longest token at each position.
The encoder accepts it if it is compatible with the previous token, otherwise tries shorter ones, and
backtracks if none fits. Each prefix has only one compatible sequence, so no position is reached twice.
Bytes are represented as Latin-1 text because the automaton operates on strings.

    codec = load_codec(spark, "ranks.tiktoken")
    encode_texts(docs, codec).write.parquet(folder)
    decode_ids(spark.read.parquet(folder), codec)
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Mapping
from functools import cached_property
from itertools import accumulate, chain, pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from earshot.llm import corpus
from earshot.llm.arrays import sizes_to_bounds
from earshot.llm.terms import Terms
from earshot.llm.tokenizer import (
    MemoCache,
    expand_fragments,
    split_into_fragments,
    read_vocabulary_file,
    build_separator_table,
)

# Pre-tokenization pattern of the 50,000-token byte-level vocabularies. Each piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Letters and numbers added to Unicode after version 16.0. They are still split as symbols, matching
# `tiktoken`, so that upgrading `regex` does not change any token ids.
_ADDED_SINCE_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE
    1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
    3D000-3FC3F
"""
_RECENT_UNICODE_PATTERN = (
    "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", _ADDED_SINCE_UNICODE_16) + "]"
)

# This separator is outside the byte range, so no token can match across two pieces.
_PIECE_END = "\u0100"
_NO_TOKEN = -1
_MEMO_PAIRS = 1 << 19


def load_codec(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> BytePairCodec:
    """Load a codec from lines of base64 token and rank. A bare file name is looked up in `TOKENIZER_DIR`."""
    lines = filter(None, map(str.split, read_vocabulary_file(spark, path).splitlines()))
    return BytePairCodec(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each row's full text. Special tokens are encoded as plain text.

    Null text is treated as empty and has no ids. Time and memory are linear in text length, even for one
    very long word. Duplicate rows and rows with a null `doc_id` are preserved, and there is no shuffle.
    Other columns are dropped, and empty input returns no rows.

    With `round_trip`, the same Python worker also decodes the ids into `decoded`. Prefer this to calling
    `decode_ids` on unmaterialized ids, which chains two workers per task with full texts queued between them.
    """
    # Python workers keep broadcast values across tasks, so a codec stored here keeps its caches warm.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def encode(batch: pa.RecordBatch) -> corpus.Columns:
        cached_codec = worker_cache.value.setdefault("codec", codec)
        columns = {"doc_id": batch["doc_id"], "ids": cached_codec.encode(batch["text"])}
        return columns | (
            {"decoded": cached_codec.decode(columns["ids"])} if round_trip else {}
        )

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return corpus.map_batches(corpus.select_texts(docs), encode, schema)


def decode_ids(
    rows: DataFrame, codec: BytePairCodec, column: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Decode the token ids in `column` into a binary `output` column, replacing any column of that name.

    The bytes may not be valid UTF-8. The result is null if the list is null or has a null or unknown id.
    """
    corpus.limit_arrow_batch_bytes(rows.sparkSession)
    token_bytes = codec.spellings

    def decode(ids: pa.Array) -> pa.Array:
        return _spell(token_bytes, ids)

    return rows.withColumn(output, arrow_udf(decode, "binary")(column))


class BytePairCodec:
    """A BPE encoder and decoder that uses ranks as token ids. `spellings` maps each id to its bytes, or null.

    Every byte must be a token, and no token may rank before a token it is merged from.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._pattern = regex.compile(pattern)
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        if self._pattern.groups:
            raise ValueError("the split pattern must not capture groups")
        if any(chr(byte) not in self._ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "every byte must be a token, and every token must have a rank of its own"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.spellings = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        self._halves = {
            rank: pair
            for token, rank in self._ranks.items()
            if (pair := self._last_merge(token))
        }
        if any(
            half > rank and half in self._halves
            for rank, pair in self._halves.items()
            for half in pair
        ):
            raise ValueError("a token ranks before one that it is merged from")
        self._known_ids = MemoCache(pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Texts must not be null."""
        pieces = self._pieces(texts)
        ids = self._known_ids.apply(self._encode_all, pieces.distinct)
        indices, bounds = expand_fragments(pieces, ids)
        return pa.ListArray.from_arrays(bounds, ids.flatten().to_numpy()[indices])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, as in `decode_ids`."""
        return _spell(self.spellings, ids)

    def _pieces(self, texts: pa.Array) -> Terms:
        """Pre-tokenize texts. Plain words bypass the default pattern, since it never splits them."""
        if self._pattern.pattern == SPLIT_PATTERN:
            fragments = split_into_fragments(texts, build_separator_table())
            is_plain = pc.match_substring_regex(
                fragments.distinct, _PLAIN_WORD_PATTERN
            ).to_numpy(zero_copy_only=False)
        else:
            fragments = Terms(
                texts.cast(pa.large_string()),
                np.arange(len(texts)),
                np.arange(len(texts) + 1),
            )
            is_plain = np.zeros(len(texts), bool)
        words = pa.ListArray.from_arrays(
            np.arange(is_plain.sum() + 1), fragments.distinct.filter(is_plain)
        )
        pieces = pa.concat_arrays(
            [words, self._split_all(fragments.distinct.filter(~is_plain))]
        )
        pieces = pieces.take(np.argsort(np.argsort(~is_plain, kind="stable")))
        dict_encoded = pieces.flatten().dictionary_encode()
        indices, bounds = expand_fragments(fragments, pieces)
        return Terms(
            dict_encoded.dictionary, dict_encoded.indices.to_numpy()[indices], bounds
        )

    def _split_all(self, fragments: pa.Array) -> pa.Array:
        def split(text: str, masked: str) -> list[str]:
            if text == masked:
                return self._pattern.findall(text)
            return [
                text[match.start() : match.end()]
                for match in self._pattern.finditer(masked)
            ]

        masked_fragments = pc.replace_substring_regex(
            fragments, _RECENT_UNICODE_PATTERN, "\ufffd"
        )
        texts = (
            column.to_numpy(zero_copy_only=False)
            for column in (fragments, masked_fragments)
        )
        return pa.array(
            map(split, *texts), pa.list_(pa.large_string()), size=len(fragments)
        )

    def _encode_all(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece by backtracking. A piece that is in the vocabulary becomes a single token."""
        sizes = self._sizes
        longest_prefix = self._shorter
        compatible = self._compatible
        latin1_pieces = [
            piece.decode("latin-1")
            for piece in pieces.cast(pa.large_binary()).to_numpy(False)
        ]
        longest_match = self._longest_tokens(_PIECE_END.join([*latin1_pieces, ""]))
        ids, bounds, pos = [], [0], 0
        for piece in latin1_pieces:
            piece_start = len(ids)
            if piece and piece in self._ranks:
                longest_match[pos] = self._ranks[piece]
            while (token := longest_match[pos]) != _NO_TOKEN:
                while (
                    len(ids) > piece_start
                    and not compatible[ids[-1] * len(sizes) + token]
                ):
                    while sizes[token] == 1:
                        token = ids.pop()
                        pos -= sizes[token]
                    token = longest_prefix[token]
                ids.append(token)
                pos += sizes[token]
            bounds.append(len(ids))
            pos += 1
        return pa.ListArray.from_arrays(bounds, np.array(ids, np.int32))

    def _longest_tokens(self, text: str) -> memoryview:
        """Return the longest token starting at each position. Matches are ordered by end position."""
        matches = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int32)
        ends, tokens = matches.reshape(-1, 2).T
        byte_tokens = [*(self._ranks[chr(byte)] for byte in range(256)), _NO_TOKEN]
        match_indices = np.frombuffer(text.encode("utf-16-le"), "<u2").astype(np.int64)
        starts = ends + 1 - np.asarray(self._sizes)[tokens]
        np.maximum.at(match_indices, starts, len(byte_tokens) + np.arange(len(starts)))
        return np.append(byte_tokens, tokens)[match_indices].data

    def _stay_apart(self, pair_key: int) -> bool:
        """Check compatibility: undo merges at the token boundary and verify none across it has priority."""
        (left, right), rank_limit = divmod(pair_key, len(self._sizes)), inf
        ranks = self._ranks
        tokens = self._tokens
        merge_pairs = self._halves
        while ranks.get(tokens[left] + tokens[right], inf) >= rank_limit:
            if right in merge_pairs and (right >= left or left not in merge_pairs):
                # On a rank tie, the merge across the boundary has priority because it is further left.
                rank_limit = right + 1
                right = merge_pairs[right][0]
            elif left in merge_pairs:
                rank_limit, left = left, merge_pairs[left][1]
            else:
                return True
        return False

    def _last_merge(self, token: str) -> tuple[int, int] | None:
        """Return the two ids that merge into this token, or None for a single byte or unreachable token."""
        parts = list(token)
        while len(parts) > 2:
            pair_ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            if (rank := min(pair_ranks)) == inf:
                return None
            pos = pair_ranks.index(rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return (
            (self._ranks[parts[0]], self._ranks[parts[1]]) if len(parts) == 2 else None
        )

    @cached_property
    def _tokens(self) -> dict[int, str]:
        """The tokens that BPE can produce, keyed by id."""
        return {
            rank: token
            for token, rank in self._ranks.items()
            if len(token) == 1 or rank in self._halves
        }

    @cached_property
    def _sizes(self) -> array:
        return array(
            "i", pc.binary_length(self.spellings).fill_null(0).to_numpy().tobytes()
        )

    @cached_property
    def _shorter(self) -> dict[int, int]:
        """A mapping from each multi-byte token to its longest proper prefix that is also a token."""
        return {
            rank: self._ranks[prefix]
            for rank, token in self._tokens.items()
            for prefix in accumulate(token[:-1])
            if self._ranks.get(prefix) in self._tokens
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """The token matcher. Single bytes match everywhere, so it omits them unless there are no merges."""
        automaton = ahocorasick.Automaton()
        for rank in self._halves or self._tokens:
            automaton.add_word(self._tokens[rank], rank)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _compatible(self) -> Mapping[int, bool]:
        """Memoized token pair compatibility, keyed by `left_id * num_ids + right_id`."""
        return _PairCheckCache(self._stay_apart)


class _PairCheckCache(dict):
    """A bounded cache of a predicate's results for token pairs. It is cleared when full."""

    def __init__(self, predicate: Callable[[int], bool]) -> None:
        self._test = predicate

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= _MEMO_PAIRS:
            self.clear()
        result = self[pair_key] = self._test(pair_key)
        return result


def _spell(token_bytes: pa.Array, ids: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = token_bytes.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_bytes)))
    )
    bounds = sizes_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds, tokens, mask=ids.is_null()), b""
    )
