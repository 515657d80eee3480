"""Deterministic random sampling from per-row seeds.

Samples depend only on the seed, so they are reproducible across task retries, repartitioning and reruns.
"""

import numpy as np

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
SPLITMIX64_INCREMENT = 0x9E3779B97F4A7C15
SPLITMIX64_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def sample_uniform(seeds: np.ndarray, size: int) -> np.ndarray:
    """Draw ``size`` uniform samples from [0, 1) for each 64-bit seed."""
    state = seeds.astype(np.uint64)[:, None] + np.arange(
        1, size + 1, dtype=np.uint64
    ) * np.uint64(SPLITMIX64_INCREMENT)
    for shift, multiplier in SPLITMIX64_MIX_STEPS:
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    return (state >> np.uint64(11)) / 2.0**53


def sample_poisson(seeds: np.ndarray, means: np.ndarray, size: int) -> np.ndarray:
    """Draw ``size`` Poisson samples for each seed and positive mean, using inverse transform sampling."""
    uniforms = sample_uniform(seeds, size)
    samples = np.empty(uniforms.shape, np.int64)
    for mean in np.unique(means):
        half_width = 10 * np.sqrt(mean) + 20
        support = np.arange(max(int(mean - half_width), 0), int(mean + half_width))
        log_mass = np.cumsum(np.log(mean / np.maximum(support, 1)))
        cumulative_mass = np.cumsum(np.exp(log_mass - log_mass.max()))
        mask = means == mean
        samples[mask] = support[
            np.searchsorted(cumulative_mass / cumulative_mass[-1], uniforms[mask])
        ]
    return samples
