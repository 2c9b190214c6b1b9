"""Vectorized word tokenization for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from earshot.llm.arrays import sizes_to_bounds

_RUNS_PER_BATCH = 1 << 16


def byte_classes(*patterns: bytes) -> np.ndarray:
    """Map each byte value to the 1-based index of the first matching pattern, or to 0 for a separator."""
    matches = [
        [re.match(pattern, bytes([byte])) for pattern in patterns]
        for byte in range(256)
    ]
    return np.array(
        [next((i for i, match in enumerate(row, 1) if match), 0) for row in matches],
        np.uint8,
    )


NON_WHITESPACE_BYTES = byte_classes(rb"[^\x20\x09-\x0D]")


def strings_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's bounds. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from bytes and bounds; the inverse of `strings_to_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    hashes = map(
        xxhash.xxh3_64_intdigest, strings.cast(pa.large_binary()).to_numpy(False)
    )
    return np.fromiter(hashes, np.uint64, len(strings)).view(np.int64)


@dataclass(frozen=True)
class Words:
    """Word i is `data[starts[i]:ends[i]]`. `bounds` and `byte_bounds` delimit each text's words and bytes."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, class_table: np.ndarray = NON_WHITESPACE_BYTES
    ) -> Words:
        """Tokenize texts into words: maximal runs of bytes in the same non-separator class."""
        data, byte_bounds = strings_to_bytes(texts)
        class_ids = np.zeros(len(data) + 2, np.uint8)
        class_ids[1:-1] = np.frombuffer(
            data.tobytes().translate(class_table.tobytes()), np.uint8
        )
        is_boundary = class_ids[1:] != class_ids[:-1]
        is_boundary[byte_bounds] = True
        in_word = class_ids != 0
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(
            data,
            in_word[1:-1],
            starts,
            ends,
            np.searchsorted(starts, byte_bounds),
            byte_bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        return bytes_to_strings(
            self.data[self.inside], sizes_to_bounds(self.ends - self.starts)
        )

    def runs(self, run_starts: np.ndarray, run_stops: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each index range [start, stop), joined by spaces."""
        sizes = self.ends - self.starts
        joined = np.insert(self.data[self.inside], np.cumsum(sizes), ord(" ")).tobytes()
        offsets = sizes_to_bounds(sizes + 1)
        for batch_start in range(0, len(run_starts), _RUNS_PER_BATCH):
            batch = slice(batch_start, batch_start + _RUNS_PER_BATCH)
            spans = zip(
                offsets[run_starts[batch]].tolist(),
                (offsets[run_stops[batch]] - 1).tolist(),
                strict=True,
            )
            yield from [joined[start:end] for start, end in spans]
