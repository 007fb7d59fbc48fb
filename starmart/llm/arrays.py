"""Small numpy idioms for the code that runs inside tasks."""

import numpy as np

# The multipliers of the SplitMix64 finaliser (Steele et al., 2014).
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit integers that spreads near values far apart."""
    bits = ~values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * _MIX_MULTIPLIERS[0]
    bits = (bits ^ (bits >> 27)) * _MIX_MULTIPLIERS[1]
    return (bits ^ (bits >> 31)).view(np.int64)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive word hashes."""
    count = max(len(hashes) - width + 1, 0)
    grams = np.zeros(count, np.uint64)
    for offset in range(width):
        grams *= _MIX_MULTIPLIERS[1]
        grams += hashes[offset : offset + count].view(np.uint64)
    return mix64(grams)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Marks the first value and each that differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def find_run_bounds(begins: np.ndarray) -> np.ndarray:
    """The positions at which runs begin, and last the position at which the final one ends."""
    return np.append(np.flatnonzero(begins), len(begins))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[mark_run_starts(ordered)]


def find_in_sorted(
    ordered: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which values a sorted array holds, and at which positions it holds those."""
    places = np.searchsorted(ordered, values)
    found = places < len(ordered)
    found[found] = ordered[places[found]] == values[found]
    return found, places[found]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
