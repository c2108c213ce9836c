"""Collocations: phrases that occur together more often than their parts suggest.

A phrase's score compares its count with the counts of the two parts it is cut
into, for the cut that speaks least for it. Counting goes level by level. A
phrase is only counted if the two phrases one word shorter inside it are frequent,
since it can't occur more often than they do. Candidates are found by counting
hashes, and one last pass counts the frequent ones exactly, as text.

The exact counts then meet as sorted streams, in two orders. In prefix order a
phrase lies next to the one that lacks its last word, in suffix order next to
the one that lacks its first. Each level is merged with the level below once in
each order. It takes over the counts of all its left (or right) parts from there,
and tells it how many of its occurrences this extension covers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.bit_filter import bit_filter, may_hold
from salescope.llm.word_positions import Words, byte_kinds, find_words, runs, slices
from salescope.session import stored

KINDS = byte_kinds(spaces=b" \t", breaks=b".,;:!?\n\x0b\x0c\r")
UNKNOWN = "und"
SCALE = 2_000_000
#: Different phrases that a task adds up before it passes them on.
PENDING = 1 << 20
#: Parts that each language is ranked in before the best of all parts are ranked.
RANKING_PARTS = 64


def language_seeds(langs: list[str]) -> np.ndarray:
    """A number for each text's language, so that equal phrases of two languages have different hashes."""
    seed = {v: int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little") for v in set(langs)}
    return np.array([seed[v] for v in langs], np.uint64)


def frequent_runs(
    words: Words, seeds: np.ndarray, length: int, below: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all runs of ``length`` words within a passage that may be frequent.

    ``below`` is the filter of frequent runs one word shorter; both of those in a run must be in it.
    """
    found, whole = runs(words, length)
    found = found ^ seeds[words.text[: len(found)]]
    if below is not None:
        shorter = runs(words, length - 1)[0]
        known = may_hold(below, shorter ^ seeds[words.text[: len(shorter)]])
        whole = whole & known[:-1] & known[1:]
    at = np.flatnonzero(whole)
    return at, found[at]


def each_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, list[str]]]:
    for part in slices(batches, 0):
        langs = [v if v is not None else UNKNOWN for v in part.column(1).to_pylist()]
        yield find_words(part.column(0).to_pylist(), KINDS), language_seeds(langs), langs


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def count_hashes(length: int, below: np.ndarray | None) -> Callable:
    """A task that counts the hashes of runs of ``length`` words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for words, seeds, _ in each_part(batches):
            found, n = np.unique(frequent_runs(words, seeds, length, below)[1], return_counts=True)
            keys.append(found)
            counts.append(n)
            if sum(map(len, keys)) > PENDING:
                keys, counts = ([a] for a in summed(keys, counts))
                if len(keys[0]) > PENDING // 2:
                    yield pa.RecordBatch.from_arrays([keys[0].view(np.int64), counts[0]], ["hash", "n"])
                    keys, counts = [], []
        if keys:
            keys, counts = summed(keys, counts)
            yield pa.RecordBatch.from_arrays([keys.view(np.int64), counts], ["hash", "n"])

    return count


def count_phrases(filters: list[np.ndarray]) -> Callable:
    """A task that counts, as text, the runs of 1, 2, ... words that are in the filter of their length.

    The row with 0 words counts all words of a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, seeds, langs in each_part(batches):
            rows = []
            totals = np.bincount(words.text, minlength=len(langs))
            rows += [(lang, 0, "", int(n)) for lang, n in zip(langs, totals, strict=True) if n]
            for length, known in enumerate(filters, 1):
                at, found = frequent_runs(words, seeds, length, filters[length - 2] if length > 1 else None)
                held = may_hold(known, found)
                _, first, n = np.unique(found[held], return_index=True, return_counts=True)
                first = at[held][first]
                spans = zip(words.start[first], words.end[first + length - 1], words.text[first], n, strict=True)
                # bytes.split() also splits at line breaks, but none lies within a passage
                rows += [
                    (langs[text], length, b" ".join(words.data[a:b].split()).decode(), int(times))
                    for a, b, text, times in spans
                ]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.string(), pa.int64()))],
                    ["lang", "words", "phrase", "n"],
                )

    return count


def phrase_counts(docs: DataFrame, text: str, lang: str, min_count: int, max_words: int) -> DataFrame:
    """lang, words, phrase and n of every phrase that occurs at least ``min_count`` times, and totals with 0 words."""
    texts = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL")
    filters: list[np.ndarray] = []
    for length in range(1, max_words + 1):
        counted = texts.mapInArrow(count_hashes(length, filters[-1] if filters else None), "hash long, n long")
        frequent = stored(counted.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("hash"))
        filters.append(bit_filter(frequent, "hash", frequent.count()))
    exact = texts.mapInArrow(count_phrases(filters), "lang string, words int, phrase string, n long")
    exact = exact.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return stored(exact.where((F.col("n") >= min_count) | (F.col("words") == 0)))


def merge_level(level: DataFrame, below: DataFrame, part: Column, counts: str, percent: int) -> DataFrame:
    """``level`` with the counts of its parts on one side, taken over from the phrase one word shorter.

    ``part`` is that phrase and ``counts`` the array of part counts, shortest first. A further column
    named after ``counts`` holds the shorter phrase if this one covers at least ``percent`` of it.
    """
    shorter = below.select(
        "lang", F.col("phrase").alias("_part"), F.concat(counts, F.array("n")).alias(counts), F.col("n").alias("_n")
    )
    merged = level.withColumn("_part", part).join(shorter.hint("merge"), ["lang", "_part"])
    covers = F.when(F.col("n") * F.lit(100).cast("decimal(20)") >= F.col("_n") * F.lit(percent), F.col("_part"))
    return merged.withColumn(f"{counts}_covered", covers).drop("_part", "_n")


def mine_phrases(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    min_count: int = 30,
    max_words: int = 4,
    covered_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """The best phrases of two to ``max_words`` words of each language: lang, rank, phrase, a, l, r, n and score.

    a counts the phrase, at least ``min_count``; n all words of its language. Of
    all cuts into a first part (count l) and a rest (count r), the one with the
    lowest score, ``floor(2000000 * a / (l + r))``, counts; among equal ones the
    first. Phrases are left out where a longer one covers ``covered_percent``
    of their occurrences. Texts are split into passages at punctuation and line
    breaks, and A-Z are lower-cased. Rows without a language form the language
    ``und``; NULL and empty texts add nothing, repeated rows each count, and a
    table without phrases gives no rows.
    """
    counts = phrase_counts(docs, text, lang, min_count, max_words)
    level = counts.where("words = 1").withColumns({c: F.array().cast("array<long>") for c in ("left", "right")})
    levels = []
    for length in range(2, max_words + 1):
        head = F.substring_index("phrase", " ", length - 1)
        tail = F.substring_index("phrase", " ", 1 - length)
        longer = counts.where(F.col("words") == length)
        longer = merge_level(longer, level.select("lang", "phrase", "n", "left"), head, "left", covered_percent)
        longer = merge_level(longer, level.select("lang", "phrase", "n", "right"), tail, "right", covered_percent)
        level = stored(longer)
        levels.append(level)
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    covered = phrases.select("lang", F.explode(F.array("left_covered", "right_covered")).alias("phrase"))
    kept = phrases.join(covered.where("phrase IS NOT NULL").distinct(), ["lang", "phrase"], "left_anti")

    def cut(first: Column, k: Column) -> Column:
        rest = F.get("right", F.size("right") - 1 - k)
        # integer division of decimals, as the product may pass 64 bits
        score = F.call_function("div", F.col("n").cast("decimal(28)") * F.lit(SCALE).cast("decimal(8)"), first + rest)
        return F.struct(score.alias("score"), k.alias("k"), first.alias("l"), rest.alias("r"))

    scored = kept.withColumn("cut", F.array_min(F.transform("left", cut)))
    scored = scored.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    within = F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))
    best = scored.withColumn("_place", within).where(F.col("_place") <= top).drop("_place")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    total = counts.where("words = 0").select("lang", F.col("n").alias("_words"))
    return ranked.where(F.col("rank") <= top).join(total, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("_words").alias("n"), "score"
    )
