"""Character n-grams of many texts at once, as hashes."""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15


def text_points(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of texts laid end to end, each after ``order - 1`` zeros, and where each text starts."""
    gap = "\0" * (order - 1)
    points = np.frombuffer((gap + gap.join(texts)).encode("utf-32-le"), "<u4")
    sizes = np.array([len(text) + order - 1 for text in texts])
    return points, np.cumsum(sizes) - sizes + order - 1


def gram_hashes(points: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters that end at each place, from place ``order - 1`` on."""
    with np.errstate(over="ignore"):
        signs = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03)
        signs ^= signs >> np.uint64(29)
        size = len(points) - order + 1
        hashes = np.zeros(max(size, 0), np.uint64)
        for i in range(order):
            hashes = hashes * np.uint64(FACTOR) + signs[i : i + size]
        return hashes ^ (hashes >> np.uint64(32))
