"""Find licence notices in documents by their likeness to known templates.

Texts and templates are reduced to lower-case words. A passage is compared with
a template by the Dice coefficient of their word pairs, twice the shared pairs
over the sum of both. Two sides of very different size can't be alike, so a
template is skipped where the document holds too few of its pairs, and passages
have the template's length. Each text is read once, in Arrow batches without a
shuffle; the work grows with the text, not with its square.

Templates are the notices below, and the full texts and the file headers in the
folder ``licenses``, several for each identifier.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salescope.llm.batches import map_texts
from salescope.llm.hashing import mix, word_hashes

#: Short notices by SPDX identifier, as authors put them into files.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def license_templates() -> list[tuple[str, str]]:
    """Identifier and text of every template. What follows a space in a file's name isn't part of its identifier."""
    files = sorted((Path(__file__).parent / "licenses").glob("*.txt"))
    return [*TEMPLATES.items(), *((file.stem.split(" ")[0], file.read_text()) for file in files)]


def pair_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of neighbouring words of all texts, 0 across two texts, and where each text's words start."""
    words, starts = word_hashes(texts)
    pairs = mix(words * np.uint64(3) + np.append(words[1:], np.uint64(0)))[: len(words)]
    last = starts[1:] - 1
    pairs[last[last >= 0]] = 0
    return pairs, starts


def distinct_ahead(pairs: np.ndarray, known: np.ndarray, size: int) -> np.ndarray:
    """For each position, how many different known pairs the next ``size`` positions hold."""
    at = np.flatnonzero(known)
    order = at[np.argsort(pairs[at], kind="stable")]
    before = np.full(len(pairs), -1)
    same = pairs[order[1:]] == pairs[order[:-1]]
    before[order[1:][same]] = order[:-1][same]
    # A pair counts for every start after its previous occurrence that reaches it.
    change = np.bincount(np.maximum(before[at] + 1, np.maximum(at - size + 1, 0)), minlength=len(pairs) + 1)
    return np.cumsum(change - np.bincount(at + 1, minlength=len(pairs) + 1))[:-1]


def passages(
    pairs: np.ndarray, template: np.ndarray, length: int, threshold: float
) -> list[tuple[int, float, int, int]]:
    """Shared pairs, Dice coefficient, first and last word of all separate passages that reach the threshold.

    ``template`` holds different pairs, and ``length`` is its number of pairs with repeats.
    """
    size, found, parts = len(template), [], [(0, len(pairs))]
    known = np.isin(pairs, template)
    least = threshold * size / (2 - threshold)
    while parts:
        low, high = parts.pop()
        if high - low < least:
            continue
        own, own_known = pairs[low:high], known[low:high]
        held = distinct_ahead(own, own_known, length)
        starts = np.flatnonzero(own_known & (held >= least - 1e-9))
        taken, hits = np.zeros(len(own), bool), []
        for start in starts[np.argsort(-held[starts], kind="stable")]:
            if taken[start]:
                continue
            end = int(start + np.flatnonzero(own_known[start : start + length])[-1]) + 1
            if taken[start:end].any():
                continue
            dice = 2 * held[start] / (len(np.unique(own[start:end])) + size)
            if dice >= threshold:
                taken[start:end] = True
                hits.append((int(held[start]), float(dice), low + int(start), low + end))
        if hits:
            found += hits
            # What lies between may hold shorter passages, whose windows reached into these.
            edges = [low, *(e for h in sorted(hits, key=lambda h: h[2]) for e in h[2:]), high]
            parts += zip(edges[::2], edges[1::2], strict=True)
    return found


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: list[tuple[str, str]] | None = None,
    threshold: float = 0.85,
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with license, the name of the template found first in the text's list, and licenses, all that were found.

    Each entry of licenses has name, dice and the numbers of the passage's first
    and last word. Of templates that match overlapping words only the one that
    shares most word pairs is listed, then the most similar, by name on a tie.
    Separate passages are listed each, in the same order. Texts without a notice, and
    NULL, have NULL and an empty list. Repeated rows each get their own result.
    """
    patterns = []
    for name, value in templates or license_templates():
        pairs = pair_hashes([value])[0][:-1]
        patterns.append((name, np.unique(pairs), len(pairs)))
    every = np.unique(np.concatenate([pattern for _, pattern, _ in patterns]))
    member = np.stack([np.isin(every, pattern) for _, pattern, _ in patterns], 1)
    least = np.array([threshold * len(pattern) / (2 - threshold) for _, pattern, _ in patterns])

    def possible(pairs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Whether each text (row) holds enough pairs of each template (column)."""
        place = np.minimum(np.searchsorted(every, pairs), len(every) - 1)
        at = np.flatnonzero(every[place] == pairs)
        owner, held = np.searchsorted(starts, at, "right") - 1, member[place[at]]
        n = len(starts) - 1
        return np.stack([np.bincount(owner[column], minlength=n) for column in held.T], 1) >= least - 1e-9

    def matches(pairs: np.ndarray, chosen: np.ndarray) -> list[dict]:
        found = [
            (patterns[k][0], *hit) for k in np.flatnonzero(chosen) for hit in passages(pairs, *patterns[k][1:], threshold)
        ]
        taken, kept = np.zeros(len(pairs) + 1, bool), []
        for name, _, dice, first, last in sorted(found, key=lambda f: (-f[1], -f[2], f[0], f[3])):
            if not taken[first : last + 1].any():
                taken[first : last + 1] = True
                kept.append({"name": name, "dice": dice, "first_word": first, "last_word": last})
        return kept

    def run(texts: list[str | None]) -> list[pa.Array]:
        pairs, starts = pair_hashes([t or "" for t in texts])
        enough = possible(pairs, starts)
        found = [
            matches(pairs[a : max(b - 1, a)], own) if own.any() else []
            for a, b, own in zip(starts[:-1], starts[1:], enough, strict=True)
        ]
        kind = pa.struct(
            [("name", pa.string()), ("dice", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())]
        )
        return [pa.array([f[0]["name"] if f else None for f in found], pa.string()), pa.array(found, pa.list_(kind))]

    entry = "array<struct<name:string,dice:double,first_word:int,last_word:int>>"
    return map_texts(docs, text, run, f"license string, licenses {entry}", keep_text)
