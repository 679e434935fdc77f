"""Sets of word shingles as sorted hashes that are the same on every worker."""

from __future__ import annotations

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C15)
SIGNS = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) ^ np.uint64(0x2545F4914F6CDD1D)
WHITE = " \t\n\r\x0b\x0c"  # what separates words
SIGNS[list(map(ord, WHITE))] = 0


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word of a text, with A-Z in lower case.

    It is the sum of a mixed value for each byte at its place. Unmixed, the values would form
    a polynomial modulo 2^64, under which some long words of two letters are equal.
    """
    data = np.frombuffer(text.strip(WHITE).encode().lower(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = SIGNS[data] != 0
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    powers = np.cumprod(np.append(np.uint64(1), np.full(int(place.max()), FACTOR)))
    return mixed(np.add.reduceat(mixed(SIGNS[data] * powers[place]), starts))


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = runs * FACTOR + words[i : i + len(runs)]
    return np.unique(mixed(runs))
