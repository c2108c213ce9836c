"""Hashes of all words of many texts at once.

A word is a run of ASCII letters, digits and non-ASCII characters; letters are
lower-cased, and everything else separates words.
"""

from __future__ import annotations

import numpy as np

#: A random number for each byte that belongs to words; 0 for separators.
WORD_BYTE = np.zeros(256, np.uint64)
WORD_BYTES = [*range(48, 58), *range(97, 123), *range(128, 256)]
WORD_BYTE[WORD_BYTES] = np.random.default_rng(1).integers(1, 1 << 63, len(WORD_BYTES), np.uint64)
POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words start; the last entry is the end."""
    parts = [b" " + t.lower().encode() for t in texts]
    data = np.frombuffer(b"".join(parts) + b" ", np.uint8)
    values = WORD_BYTE[data]
    inside = values != 0
    first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    starts = np.searchsorted(first, np.cumsum([0, *map(len, parts)]))
    if not len(first):
        return np.zeros(0, np.uint64), starts
    place = np.zeros(len(data), np.int64)
    place[first[0] :] = np.arange(first[0], len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
    return mix(np.add.reduceat(values * POWERS[place & 255], first)), starts
