"""Suffix array and longest common prefix (LCP) array construction for byte shards, and shard merging."""

from __future__ import annotations

import numpy as np

from reeltally.llm.arrays import run_start_mask

# Two ranks and a position are packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_BYTES = 2**POSITION_BITS - 1
INITIAL_DEPTH = 5


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions sorted by their first ``depth`` bytes, breaking ties by position.

    Uses Larsson-Sadakane prefix doubling: each group of tied suffixes is ranked by its index in the array, each
    pass doubles the sorted depth by sorting on the rank at that offset, and singleton groups are skipped.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"A shard holds at most {MAX_BYTES} bytes.")
    sorted_depth = min(INITIAL_DEPTH, depth)
    indices = np.arange(len(data))
    keys = (uint64_windows(data).byteswap() >> (64 - 8 * sorted_depth)).view(
        np.int64
    ) << POSITION_BITS | indices
    suffix_array = np.empty_like(indices)
    ranks = np.zeros(len(data) + depth, np.int32)
    while len(keys):
        keys.sort()
        suffix_array[indices] = suffixes = keys & MAX_BYTES
        if sorted_depth == depth:
            break
        is_group_start = run_start_mask(keys >> POSITION_BITS)
        ranks[suffixes] = group_ranks = (
            np.maximum.accumulate(indices * is_group_start) + 1
        )
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        step = min(sorted_depth, depth - sorted_depth)
        keys = (
            group_ranks[unsorted] << POSITION_BITS | ranks[step:][suffixes]
        ) << POSITION_BITS | suffixes
        sorted_depth += step
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, capped at ``depth`` bytes.

    Advancing one position in the text shortens the LCP by one as long as the predecessor also advances by one
    (Kasai et al.), so bytes are only compared at the end of each such run. The data is treated as zero-padded.
    """
    words = uint64_windows(data, depth + 1)
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.append(len(data), suffix_array[:-1])
    continues_run = np.append(predecessors[1:] == predecessors[:-1] + 1, False) & (
        data == np.append(data, data[:1])[predecessors]
    )
    run_ends = np.flatnonzero(~continues_run)

    match_ends = run_ends.copy()
    offsets = predecessors[run_ends] - run_ends
    active_runs = np.arange(len(run_ends))
    for _ in range(0, depth, 8):
        positions = match_ends[active_runs]
        diff_bits = words[positions] ^ words[positions + offsets[active_runs]]
        match_ends[active_runs] = positions + (
            np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        )
        active_runs = active_runs[diff_bits == 0]
    lcp = np.minimum(
        np.repeat(match_ends, np.diff(run_ends, prepend=-1)) - np.arange(len(data)),
        depth,
    )[suffix_array]
    lcp[:1] = 0
    return lcp


def uint64_windows(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the 8-byte window at each position, plus ``padding`` positions past the end, as little-endian integers."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=1).copy()


class MergedShards:
    """The sorted, distinct windows of several shards, stored as offsets into a buffer of the bytes they cover."""

    def __init__(self, length: int):
        self.length = length
        self.data = np.empty(0, np.uint8)
        self.starts = np.empty(0, np.int64)

    def merge(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Insert a shard's distinct, sorted windows by binary search, and return a mask of those already present."""
        windows = self._windows(data, starts)
        positions = np.zeros(len(starts), np.int64)
        for bit in reversed(range(len(self.starts).bit_length())):
            probes = np.minimum(positions + (1 << bit), len(self.starts))
            positions = np.where(
                self._windows(self.data, self.starts[probes - 1]) < windows,
                probes,
                positions,
            )
        is_duplicate = positions < len(self.starts)
        is_duplicate[is_duplicate] = (
            self._windows(self.data, self.starts[positions[is_duplicate]])
            == windows[is_duplicate]
        )

        new_starts = starts[~is_duplicate]
        coverage_deltas = np.zeros(len(data) + 1, np.int64)
        coverage_deltas[new_starts] += 1
        coverage_deltas[new_starts + self.length] -= 1
        is_covered = np.cumsum(coverage_deltas[:-1]) > 0
        self.starts = np.insert(
            self.starts,
            positions[~is_duplicate],
            len(self.data) + np.cumsum(is_covered)[new_starts] - 1,
        )
        self.data = np.concatenate([self.data, data[is_covered]])
        return is_duplicate

    def _windows(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.ndarray(
            max(len(data) - self.length + 1, 0), f"S{self.length}", data, strides=1
        )[starts]
