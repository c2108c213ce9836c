"""All words of many texts at once: where they stand, and a hash of each.

Callers say which bytes belong to words and which of the others also end a
passage. Only the letters A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salescope.llm.hashing import mix

WORD, SPACE, BREAK = 0, 1, 2
#: Bytes hashed at a time, so that the numbers kept for each byte stay few.
BLOCK = 1 << 20
#: Rows and bytes of the texts that are handled together, about.
ROWS, BYTES = 4096, 1 << 21

_BYTE = np.random.default_rng(12).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(BLOCK, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(BLOCK, pow(_BASE, -1, 1 << 64), np.uint64))


@dataclass
class Words:
    """Words in reading order. ``passage`` and ``text`` number the passage and the text that each word stands in."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    passage: np.ndarray
    text: np.ndarray


def byte_kinds(spaces: bytes, breaks: bytes) -> np.ndarray:
    """The kind of every byte value; those in neither list belong to words. A line feed must be in one of them."""
    kinds = np.full(256, WORD, np.uint8)
    kinds[list(spaces)] = SPACE
    kinds[list(breaks)] = BREAK
    return kinds


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hashes of ``data[start:end]``, from running sums over blocks that end between words."""
    found = np.zeros(len(start), np.uint64)
    at = 0
    while at < len(start):
        first = start[at]
        upto = max(int(np.searchsorted(end, first + BLOCK, "right")), at + 1)
        block = data[first : end[upto - 1]]
        if len(block) > BLOCK:  # one word longer than a block: hash it piece by piece
            total = np.uint64(0)
            for piece in range(0, len(block), BLOCK):
                part = block[piece : piece + BLOCK]
                total = mix(total + (_BYTE[part] * _POWERS[: len(part)]).sum(dtype=np.uint64))
            found[at] = total
        else:
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(_BYTE[block] * _POWERS[: len(block)], out=sums[1:])
            a, b = start[at:upto] - first, end[at:upto] - first
            found[at:upto] = (sums[b] - sums[a]) * _INVERSES[a]
        at = upto
    return mix(found)


def find_words(texts: list[str | None], kinds: np.ndarray) -> Words:
    """The words of all texts; NULL has none. Each text is a passage of its own at least."""
    parts = [(t or "").encode() for t in texts]
    raw = b"\n".join(parts).lower()
    data = np.frombuffer(raw, np.uint8)
    kind = kinds[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind == WORD
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    ends = np.cumsum([len(p) + 1 for p in parts])
    text = np.searchsorted(ends, start, "right")
    passage = np.searchsorted(np.flatnonzero(kind == BREAK), start) + text
    return Words(raw, start, end, _hashes(data, start, end), passage, text)


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``length`` words, by its first word, and whether it lies within one passage."""
    n = max(len(words.hash) - length + 1, 0)
    total = np.full(n, length, np.uint64)
    for k in range(length):
        total = mix(total * np.uint64(_BASE) + words.hash[k : k + n])
    return total, words.passage[:n] == words.passage[length - 1 : length - 1 + n]


def slices(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The batches cut into parts of few rows and bytes; a very long text is a part of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy().astype(np.int64)
        total, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            upto = int(np.searchsorted(total, before + BYTES, "right"))
            upto = min(max(upto, at + 1), at + ROWS)
            yield batch.slice(at, upto - at)
            at = upto
