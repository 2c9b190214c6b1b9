"""Tokenization that exactly matches `tokenizers` but calls the library once per distinct fragment.

Texts are split into fragments before a space, or around a newline, that precedes a word, and before a
space, newline or punctuation mark that follows one. Tokenizers that pre-tokenize into words never merge
across these boundaries, so a text's tokens are the concatenation of its fragments' tokens. Special token
strings within a text are encoded as special tokens, matching the library's default.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from earshot.llm.arrays import sizes_to_bounds, lookup_strings, concat_ranges
from earshot.llm.terms import Terms
from earshot.llm.words import bytes_to_strings, byte_classes, strings_to_bytes
from earshot.sources.filesystem import FileSystem

# ASCII letters and digits, plus the lead bytes of UTF-8 ranges that contain no whitespace.
_WORD_START = byte_classes(rb"[0-9A-Za-z\xC3-\xE0\xE4-\xED]").astype(bool)
_WORD_END = byte_classes(rb"[0-9A-Za-z]").astype(bool)
# In UTF-8, accented Latin-1 letters are 0xC3 plus a second byte, excluding the multiplication and division signs.
_ACCENTED_START = 0xC3
_ACCENTED_END = byte_classes(rb"[^\x97\xB7]").astype(bool)
# Some tokenizers treat apostrophes or underscores as part of a word.
_PUNCTUATION = frozenset(string.punctuation) - set("'_")
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = "It's a  test of\n 12 words, in New York \u00e9t\u00e9 \u4e2d\u6587 and so on.\n\nAt 3.5: end! "
_PROBE_TEXT += "".join(
    f"the{mark}{mark}s \u00e9{mark} 1{mark}0 {mark}\n" for mark in sorted(_PUNCTUATION)
)
_MAX_CACHE_BYTES = 32 << 20
_CALLS_PER_BATCH = 1 << 14


def read_vocabulary_file(spark: SparkSession, path: str) -> str:
    """Read a local file or a URI. A bare file name is resolved against the `TOKENIZER_DIR` directory."""
    if "/" not in path:
        path = os.path.join(os.environ.get("TOKENIZER_DIR", "."), path)
    uri = path if ":/" in path else f"file://{os.path.abspath(path)}"
    return FileSystem(spark, uri).read_text(uri)


def load_tokenizer(spark: SparkSession, path: str) -> FragmentTokenizer:
    """Load a tokenizer from a JSON file, resolving `path` as in `read_vocabulary_file`."""
    definition = read_vocabulary_file(spark, path)
    if not FragmentTokenizer(definition).splits_at_spaces():
        raise ValueError(f"{path} forms tokens across spaces, which is not supported")
    return FragmentTokenizer(definition)


class FragmentTokenizer:
    """A tokenizer that is serialized to executors as its JSON definition. It never truncates or pads."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._ids = MemoCache(pa.list_(pa.uint32()))
        self._pre_tokens = MemoCache(pa.list_(pa.large_string()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's bounds within them."""
        pre_tokens = self.pre_tokenize(texts)
        ids = self._ids.apply(self._merge_all, pre_tokens.distinct)
        indices, bounds = expand_fragments(pre_tokens, ids)
        return ids.flatten().to_numpy()[indices], bounds

    def pre_tokenize(self, texts: pa.Array) -> Terms:
        """Split texts into special tokens and the pre-tokens that the tokenizer would pass to its model."""
        fragments = split_into_fragments(texts, self._separators)
        pre_tokens = self._pre_tokens.apply(self._pre_tokenize_all, fragments.distinct)
        encoded = pre_tokens.flatten().dictionary_encode()
        indices, bounds = expand_fragments(fragments, pre_tokens)
        return Terms(encoded.dictionary, encoded.indices.to_numpy()[indices], bounds)

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of subword tokens in each pre-token."""
        tokenize = self._library.model.tokenize
        special_ids = self._special_ids
        counts = (
            1 if term in special_ids else len(tokenize(term))
            for term in pre_tokens.to_numpy(False)
        )
        return pa.array(counts, pa.int64())

    def splits_at_spaces(self) -> bool:
        """Check whether fragments can be tokenized independently, based on added tokens and a probe text."""
        added_tokens = self._library.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or re.search(r"^\w|\s\w|\w\s", token.content)
            for token in added_tokens
        ):
            return False
        expected = self._library.encode(_PROBE_TEXT, add_special_tokens=False).ids
        has_pre_tokenizer = self._library.pre_tokenizer is not None
        return (
            has_pre_tokenizer
            and self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _special_ids(self) -> dict[str, int]:
        return {
            token.content: token_id
            for token_id, token in self._library.get_added_tokens_decoder().items()
        }

    @cached_property
    def _separators(self) -> bytes:
        """Separator lookup table, excluding punctuation that would split a special token."""
        return build_separator_table(
            _PUNCTUATION - set(re.findall(r"\w(\W)", " ".join(self._special_ids)))
        )

    @cached_property
    def _spellings(self) -> dict[int, str] | None:
        """Translation table from spaces and Latin letters to their pre-tokenized form.

        None if the library does not keep a word of these letters as a single pre-token.
        """
        char_map = {letter: "".join(self._split(letter)) for letter in _LETTERS}
        char_map[" "] = "".join(self._split(" a")).removesuffix(char_map["a"])
        table = str.maketrans(char_map)
        preserves_words = all(
            self._split(word) == [word.translate(table)]
            for word in (_LETTERS, f" {_LETTERS}")
        )
        return table if preserves_words else None

    def _split(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _merge_all(self, pre_tokens: pa.Array) -> pa.Array:
        tokenize = self._library.model.tokenize
        special_ids = self._special_ids
        ids, offsets = [], [0]
        for term in pre_tokens.to_numpy(zero_copy_only=False):
            ids += (
                [special_ids[term]]
                if term in special_ids
                else [token.id for token in tokenize(term)]
            )
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))

    def _pre_tokenize_all(self, fragments: pa.Array) -> pa.Array:
        """Pre-tokenize fragments. Most are plain words, which only need a character translation."""
        is_plain = pc.match_substring_regex(fragments, f"^ ?[{_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        is_plain = is_plain & (self._spellings is not None)
        fragments = fragments.to_numpy(zero_copy_only=False)
        translated = pa.array(
            [word.translate(self._spellings) for word in fragments[is_plain]],
            pa.large_string(),
        )
        plain_tokens = pa.ListArray.from_arrays(
            np.arange(len(translated) + 1), translated
        )

        longest_first = sorted(self._special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            "(" + "|".join([*map(re.escape, longest_first), "(?!)"]) + ")"
        )

        def split_fragment(fragment: str) -> list[str]:
            parts = enumerate(special_pattern.split(fragment))
            return [
                pre_token
                for i, part in parts
                for pre_token in ([part] if i % 2 else self._split(part))
            ]

        other_tokens = pa.array(
            map(split_fragment, fragments[~is_plain]), plain_tokens.type
        )
        return pa.concat_arrays([plain_tokens, other_tokens]).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )


class MemoCache:
    """Per-task cache of function results, keyed by string. Cleared when it exceeds the size limit."""

    def __init__(self, result_type: pa.DataType) -> None:
        self._strings = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)

    def apply(
        self, func: Callable[[pa.Array], pa.Array], distinct_keys: pa.Array
    ) -> pa.Array:
        if self._strings.nbytes + self._results.nbytes > _MAX_CACHE_BYTES:
            self._strings, self._results = self._strings[:0], self._results[:0]
        indices = lookup_strings(self._strings, distinct_keys)
        misses = distinct_keys.filter(indices < 0)
        indices[indices < 0] = len(self._strings) + np.arange(len(misses))
        results = (
            func(misses[i : i + _CALLS_PER_BATCH])
            for i in range(0, len(misses), _CALLS_PER_BATCH)
        )
        self._results = pa.concat_arrays([self._results, *results])
        self._strings = pa.concat_arrays([self._strings, misses])
        return self._results.take(indices)


def build_separator_table(punctuation: frozenset[str] = _PUNCTUATION) -> bytes:
    """Build a lookup table indicating, for each byte value, whether a fragment may end before it."""
    return bytes(chr(byte) in punctuation or chr(byte) in " \n" for byte in range(256))


def split_into_fragments(texts: pa.Array, separators: bytes) -> Terms:
    """Split texts into fragments at `separators` that are adjacent to a word."""
    data, byte_bounds = strings_to_bytes(texts)
    positions = (
        np.flatnonzero(np.frombuffer(data[1:-1].tobytes().translate(separators), bool))
        + 1
    )
    separator_bytes = data[positions]
    before_word = _WORD_START[data[positions + 1]]
    starts_line = before_word & (separator_bytes == ord("\n"))
    is_word_prefix = starts_line | (before_word & (separator_bytes == ord(" ")))
    other_positions = positions[~is_word_prefix]
    prev_bytes = data[other_positions - 1]
    after_word = _WORD_END[prev_bytes] | (
        (data[other_positions - 2] == _ACCENTED_START) & _ACCENTED_END[prev_bytes]
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = is_word_prefix
    # A text's trailing space is not a prefix of the next text's first word.
    is_boundary[byte_bounds - 1] = False
    is_boundary[positions[starts_line] + 1] = True
    is_boundary[other_positions[after_word]] = True
    is_boundary[byte_bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = bytes_to_strings(data, boundaries).dictionary_encode()
    return Terms(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, byte_bounds),
    )


def expand_fragments(
    fragments: Terms, lists: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each fragment to its list, returning indices into the flattened lists and each text's bounds."""
    sizes = lists.value_lengths().to_numpy()
    counts = sizes[fragments.codes]
    return (
        concat_ranges(sizes_to_bounds(sizes)[fragments.codes], counts),
        sizes_to_bounds(counts)[fragments.bounds],
    )
