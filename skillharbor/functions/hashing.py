"""Hash-based random numbers for executor-side code, deterministic per key and independent of call order."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
XXH64_PRIMES = np.uint64(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5]
)
# At or above this mean, Poisson sampling uses a rounded normal approximation.
NORMAL_APPROX_THRESHOLD = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def derive_subkeys(keys: np.ndarray, counters: np.ndarray | int) -> np.ndarray:
    """Derive an independent subkey for each key and counter, with NumPy broadcasting."""
    return mix64(
        keys
        + (np.array(counters, ndmin=1).astype(np.uint64) + np.uint64(1)) * GOLDEN_GAMMA
    )


def xxhash64(seeds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute XXH64 hashes of 32-bit integers, with NumPy broadcasting.

    Seeding with ``F.xxhash64(key)`` reproduces ``F.xxhash64(key, value)``.
    """
    prime1, prime2, prime3, prime5 = XXH64_PRIMES
    hashes = (seeds + prime5 + np.uint64(4)) ^ (values.astype(np.uint32) * prime1)
    hashes = ((hashes << np.uint64(23)) | (hashes >> np.uint64(41))) * prime2 + prime3
    hashes = (hashes ^ (hashes >> np.uint64(33))) * prime2
    hashes = (hashes ^ (hashes >> np.uint64(29))) * prime3
    return hashes ^ (hashes >> np.uint64(32))


def uniform(keys: np.ndarray) -> np.ndarray:
    """Map each key to a uniform value in the open interval (0, 1)."""
    return ((keys >> np.uint64(24)) + 0.5) / 2**40


def sample_poisson(keys: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Draw a Poisson sample for each key and mean."""
    counts = np.zeros(len(keys))
    large = np.flatnonzero(means >= NORMAL_APPROX_THRESHOLD)
    normal = np.sqrt(-2 * np.log(uniform(keys[large]))) * np.cos(
        2 * np.pi * uniform(mix64(keys[large]))
    )
    counts[large] = np.rint(means[large] + np.sqrt(means[large]) * normal).clip(min=0)
    pmf = np.exp(-means)
    residual = np.where(means < NORMAL_APPROX_THRESHOLD, uniform(keys) - pmf, 0)
    active = np.flatnonzero(residual > 0)
    while len(active):
        counts[active] += 1
        pmf[active] *= means[active] / counts[active]
        residual[active] -= pmf[active]
        active = active[residual[active] > 0]
    return counts
