"""Group sliding word windows by content-defined anchors, using winnowing (Schleimer et al., 2003).

A window's *anchor* (its minimizer) is the word n-gram in it with the lowest hash, the leftmost on a tie.
A *segment* is a run of consecutive windows with the same anchor position. Identical windows select the same
anchor, so two of them always fall in different segments with equal anchors, even if hashes collide.
"""

from __future__ import annotations

import numpy as np

from earshot.llm.arrays import concat_ranges, run_bounds
from earshot.llm.words import Words, hash_strings

_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)
_POSITION_MASK = (1 << 32) - 1


def winnow_segments(
    words: Words, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's word range [start, stop) and anchor hash. Each window is in exactly one segment."""
    # Longer anchors produce fewer chance matches but more segments.
    anchor_size = max(1, window_size * 2 // 5)
    encoded = words.strings().dictionary_encode()
    word_hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
    ngram_hashes = np.zeros(max(0, len(word_hashes) - anchor_size + 1), np.int64)
    for offset in range(anchor_size):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER

    sort_keys = ngram_hashes & ~_POSITION_MASK | np.arange(len(ngram_hashes))
    min_keys = sort_keys[: max(0, len(word_hashes) - window_size + 1)].copy()
    for offset in range(1, window_size - anchor_size + 1):
        np.minimum(min_keys, sort_keys[offset : offset + len(min_keys)], out=min_keys)

    starts = concat_ranges(
        words.bounds[:-1], (words.counts - window_size + 1).clip(min=0)
    )
    anchor_positions = min_keys[starts] & _POSITION_MASK
    bounds = run_bounds(anchor_positions)
    return (
        starts[bounds[:-1]],
        starts[bounds[1:] - 1] + window_size,
        ngram_hashes[anchor_positions[bounds[:-1]]],
    )
