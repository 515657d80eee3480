"""HyperMinHash sketches (Yu and Weber, 2020), LSH banding and Jaccard similarity estimation.

The top 8 bits of a hash select its bucket. Each bucket's minimum hash is stored in a 16-bit register: 6 bits for the
leading-zero count plus one, and 10 bits for the mantissa that follows. An empty bucket's register is 0.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np

from reeltally.llm.arrays import run_starts, splitmix64_mix

BUCKET_BITS, MANTISSA_BITS, REST_BITS = 8, 10, 53
NUM_BUCKETS = 2**BUCKET_BITS
FALSE_NEGATIVE_RATE = 2e-6
STANDARD_ERRORS = 5


def sketch(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of registers for each sorted array of hashes."""
    hashes = np.concatenate(hash_sets)
    rows = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    min_positions = run_starts(rows, hashes >> (64 - BUCKET_BITS))
    hashes = hashes[min_positions]
    fraction, exponent = np.frexp(
        (hashes << BUCKET_BITS >> (64 - REST_BITS) | 1).astype(np.float64)
    )
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(hash_sets), NUM_BUCKETS), np.uint16)
    registers[rows[min_positions], hashes >> (64 - BUCKET_BITS)] = (
        REST_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def choose_band_width(threshold: float) -> int:
    """Return the largest band width whose estimated miss rate at ``threshold`` is within ``FALSE_NEGATIVE_RATE``."""
    valid_widths = (
        width
        for width in range(1, 65)
        if (1 - threshold**width) ** (NUM_BUCKETS // width) <= FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return one LSH key per sketch and band of ``width`` registers. ``key % NUM_BUCKETS`` is the band index.

    Each empty bucket copies the register of the first non-empty bucket in its own random probe order, so registers
    match as often for short texts as for long ones (optimal densification, Shrivastava, 2017).
    """
    source_buckets = (
        np.array(
            [
                _densification_order()[row > 0].min(axis=0, initial=0xFFFF)
                for row in registers
            ]
        )
        % NUM_BUCKETS
    )
    densified = source_buckets.astype(np.uint64) << 16 | np.take_along_axis(
        registers, source_buckets, axis=1
    )
    num_bands = NUM_BUCKETS // width
    keys = np.zeros((len(registers), num_bands), np.uint64)
    for offset in range(width):
        keys = splitmix64_mix(
            keys + densified[:, offset * num_bands : (offset + 1) * num_bands]
        )
    return (keys << BUCKET_BITS).view(np.int64) | np.arange(num_bands)


@dataclass
class Sketches:
    """A batch of sketches and their set cardinalities. Methods take pairs as two arrays of row indices."""

    registers: np.ndarray
    sizes: np.ndarray

    def __post_init__(self):
        # For each set, the probability that a bucket's minimum hash has 0, 1, 2, ... leading zeros.
        survival_probs = np.exp(
            self.sizes[:, None] * np.log1p(-(0.5 ** np.arange(32)) / NUM_BUCKETS)
        )
        self._level_chances = np.diff(survival_probs, axis=1).astype(np.float32)

    def jaccard(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return Jaccard estimates, corrected for expected collisions, and the number of buckets used for each."""
        left_registers = self.registers[left]
        right_registers = self.registers[right]
        num_occupied = np.count_nonzero(left_registers | right_registers, axis=1)
        num_matching = num_occupied - np.count_nonzero(
            left_registers != right_registers, axis=1
        )
        same_level_prob = np.einsum(
            "ij,ij->i", self._level_chances[left], self._level_chances[right]
        )
        return (
            num_matching - same_level_prob * NUM_BUCKETS / 2**MANTISSA_BITS
        ) / num_occupied, num_occupied

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a mask of the pairs that could reach ``threshold``, given their set sizes and Jaccard estimate."""
        estimate, num_occupied = self.jaccard(left, right)
        error_margin = (
            STANDARD_ERRORS
            * math.sqrt(threshold * (1 - threshold))
            / np.sqrt(num_occupied)
        )
        # Small sets have a tighter bound: each mismatched register requires a shingle in the symmetric difference.
        max_symmetric_diff = (self.sizes[left] + self.sizes[right]) * (
            1 - threshold
        ) / (1 + threshold) + 0.5
        lower_bound = np.maximum(
            threshold - error_margin - 1 / num_occupied,
            1 - max_symmetric_diff / num_occupied,
        )
        return (estimate >= lower_bound) & (
            abs(self.sizes[left] - self.sizes[right]) <= max_symmetric_diff
        )


@cache
def _densification_order() -> np.ndarray:
    """Return probe order as ``[source, target] = rank * NUM_BUCKETS + source``. Each bucket probes itself first."""
    random_keys = splitmix64_mix(
        np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    ).reshape(NUM_BUCKETS, NUM_BUCKETS)
    np.fill_diagonal(random_keys, 0)
    return (
        random_keys.argsort(axis=0).argsort(axis=0) * NUM_BUCKETS
        + np.arange(NUM_BUCKETS)[:, None]
    ).astype(np.uint16)
