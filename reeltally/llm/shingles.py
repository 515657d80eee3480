"""Vectorized word shingling for batches of texts."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from reeltally.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    concat_ranges,
    splitmix64_mix,
    split_words,
)


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes that are stable across calls."""
    words, word_counts = split_words(texts)
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return _build_shingle_sets(
        hashes[words.indices.to_numpy()],
        word_counts,
        width,
        lambda acc, word: splitmix64_mix(acc * 3 + word),
    )


def encode_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as small, collision-free integer ids, comparable only within one call."""
    words, word_counts = split_words(texts)

    def encode_pairs(prefix_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        return (
            pa.array(prefix_ids << 32 | word_ids)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    return _build_shingle_sets(
        words.indices.to_numpy().astype(np.int64) + 1, word_counts, width, encode_pairs
    )


def _build_shingle_sets(
    words: np.ndarray, word_counts: np.ndarray, width: int, combine: Callable
) -> list[np.ndarray]:
    """Build each text's sorted shingle set. A non-blank text under ``width`` words is zero-padded to one shingle."""
    sizes = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    offsets = sizes_to_offsets(sizes)
    padded = np.zeros(offsets[-1] + width, words.dtype)
    padded[concat_ranges(offsets[:-1], word_counts)] = words
    shingles = padded[: offsets[-1]]
    for shift in range(1, width):
        shingles = combine(shingles, padded[shift : offsets[-1] + shift])
    sorted_shingles = (
        np.sort(shingles[start : max(stop - width + 1, start)])
        for start, stop in pairwise(offsets.tolist())
    )
    return [
        text_shingles[run_start_mask(text_shingles)]
        for text_shingles in sorted_shingles
    ]
