"""Word boundaries and word hashes of many texts at once, as array operations."""

from __future__ import annotations

import numpy as np

# Any odd multiplier serves; this one comes from the golden ratio.
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_starts(letters: np.ndarray) -> np.ndarray:
    """Where words start, given for every byte whether it belongs to a word."""
    starts = letters.copy()
    starts[1:] &= ~letters[:-1]
    return np.flatnonzero(starts)


def word_hashes(data: np.ndarray, letters: np.ndarray, starts: np.ndarray, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """64-bit hashes of every word, then of the words' first bytes for each length in ``prefixes``."""
    if not len(starts):
        return [np.empty(0, np.uint64) for _ in range(1 + len(prefixes))]
    # Bytes are followed to the next word's start; those between words count nothing.
    data, letters = data[starts[0] :], letters[starts[0] :]
    at = starts - starts[0]
    runs = np.diff(at, append=len(data))
    place = np.arange(len(data), dtype=np.int64) - np.repeat(at, runs)
    powers = np.multiply.accumulate(np.full(int(runs.max()), STEP, dtype=np.uint64))
    terms = powers[place] * (data.astype(np.uint64) + np.uint64(1)) * letters
    out = [mix(np.add.reduceat(terms, at))]
    for n in prefixes:
        out.append(mix(np.add.reduceat(terms * (place < n), at) + np.uint64(n)))
    return out
