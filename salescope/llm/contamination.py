"""Documents that hold passages of a benchmark, found by winnowed fingerprints.

A passage is a run of ``window`` words of an item. Texts are fingerprinted by
winnowing (Schleimer et al., 2003): every run of a few words less has a hash, and
of the neighbouring runs inside one passage the least hash is kept. Two texts that
share a passage thus keep the same run of it, wherever it stands in them.

Most documents share nothing with the benchmark. So a filter of all its
fingerprints goes to every task, and only documents' fingerprints that pass it are
joined with those of the items. Each meeting is then extended word by word in both
directions as far as a passage can reach, and counts if it covers one. A longer
shared text has several fingerprints, whose extensions together cover all of it.

Items shorter than the window are passages as a whole. Documents are fingerprinted
once more for each such length that occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.bit_filter import bit_filter, may_hold
from salescope.llm.word_positions import Words, byte_kinds, find_words, runs, slices
from salescope.session import stored

LETTERS = bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
KINDS = byte_kinds(spaces=bytes(set(range(256)) - set(LETTERS)), breaks=b"")
#: Neighbouring runs of which a passage keeps one.
CHOICES = 3
MARKS = "marks array<struct<size:int,at:long,hash:long,around:binary>>"


def fingerprints(words: Words, size: int, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the runs kept for passages of ``size`` words, those in ``known`` if given."""
    choices = min(CHOICES, size)
    found, whole = runs(words, size - choices + 1)
    n = max(len(words.hash) - size + 1, 0)
    least = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    for k in range(choices):
        least = np.minimum(least, found[k : k + n])
    inside = words.text[:n] == words.text[size - 1 : size - 1 + n]
    kept = np.zeros(len(found), bool)
    for k in range(choices):  # equal least hashes are all kept, so both texts keep the same ones
        kept[k : k + n] |= inside & (found[k : k + n] == least)
    if known is not None:
        kept &= may_hold(known, found)
    at = np.flatnonzero(kept & whole)
    return at, found[at]


def surroundings(words: Words, at: np.ndarray, size: int, edge: int) -> np.ndarray:
    """Hashes of the words at and around the runs that start at ``at``, as far as a passage of ``size`` reaches.

    Places beyond the text hold ``edge``, which differs for the two sides of a comparison.
    """
    reach = min(CHOICES, size) - 1
    place = at[:, None] + np.arange(-reach, size)
    text = words.text[at][:, None]
    inside = (place >= 0) & (place < len(words.hash))
    place = np.clip(place, 0, max(len(words.hash) - 1, 0))
    return np.where(inside & (words.text[place] == text), words.hash[place], np.uint64(edge))


def extend(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How many words before, and from, the start of each run agree without a gap; 0 and 0 if they hold no passage."""
    reach = min(CHOICES, size) - 1
    same = a == b
    before = np.cumprod(same[:, :reach][:, ::-1], 1).sum(1)
    after = np.cumprod(same[:, reach:], 1).sum(1)
    shared = (after >= size - reach) & (before + after >= size)
    return before * shared, after * shared


def marks(words: Words, sizes: list[int], texts: int, known: np.ndarray | None, edge: int) -> pa.ListArray:
    """The fingerprints of every text as a list of structs (:data:`MARKS`), ``at`` counted within the text."""
    first = np.searchsorted(words.text, np.arange(texts))
    columns: list[list[np.ndarray]] = [[], [], [], []]
    around: list[bytes] = []
    for size in sizes:
        at, found = fingerprints(words, size, known)
        near = surroundings(words, at, size, edge)
        text = words.text[at]
        for column, values in zip(columns, (text, np.full(len(at), size), at - first[text], found.view(np.int64))):
            column.append(values)
        around += [row.tobytes() for row in near]
    text, size, at, found = (np.concatenate([*c, np.zeros(0, np.int64)]).astype(np.int64) for c in columns)
    order = np.argsort(text, kind="stable")
    values = pa.StructArray.from_arrays(
        [
            pa.array(size[order], pa.int32()),
            pa.array(at[order]),
            pa.array(found[order]),
            pa.array([around[i] for i in order], pa.binary()),
        ],
        ["size", "at", "hash", "around"],
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[order], np.arange(texts + 1)), pa.int32()), values)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit and items.

    n_hit counts the words inside any passage of ``window`` words that an item
    of the benchmark holds too; a shorter item is one passage. ``items`` lists the
    ids, as text and sorted, of all items with such a passage. Words are runs of
    letters, digits and non-ASCII characters with A-Z lower-cased. NULL texts have no
    words, items without words no passages; items without an id count as hits
    but aren't listed. Repeated rows each get their own, equal, result.
    """

    def mark_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            words = find_words(part.column(1).to_pylist(), KINDS)
            lengths = np.bincount(words.text, minlength=part.num_rows)
            for size in np.unique(np.minimum(lengths[lengths > 0], window)):
                its = np.flatnonzero(np.minimum(lengths, window) == size)
                chosen = part.take(pa.array(its))
                held = find_words(chosen.column(1).to_pylist(), KINDS)
                found = marks(held, [int(size)], len(its), None, edge=1)
                yield pa.RecordBatch.from_arrays([chosen.column(0), found], ["item", "marks"])

    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    marked = items.mapInArrow(mark_items, f"item string, {MARKS}")
    held = stored(marked.select("item", F.inline("marks")).drop("at").distinct())
    sizes = sorted(r["size"] for r in held.select("size").distinct().collect())
    known = bit_filter(held, "hash", held.count())

    def mark_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            texts = part.column(1).to_pylist()
            words = find_words(texts, KINDS)
            found = marks(words, sizes, len(texts), known, edge=0)
            digests = [
                hashlib.blake2b(t.encode(), digest_size=16).digest() if n else None
                for t, n in zip(texts, found.value_lengths().to_pylist(), strict=True)
            ]
            n_words = np.bincount(words.text, minlength=len(texts))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(digests, pa.binary()), pa.array(n_words, pa.int64()), found],
                ["doc_id", "digest", "n_words", "marks"],
            )

    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    measured = stored(narrow.mapInArrow(mark_documents, f"doc_id {kind}, digest binary, n_words long, {MARKS}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, a, b = (batch.column(i) for i in (1, 4, 5))
            before, after = (np.zeros(batch.num_rows, np.int64) for _ in range(2))
            for one in np.unique(size.to_numpy()):
                rows = np.flatnonzero(size.to_numpy() == one)
                sides = (
                    np.frombuffer(b"".join(c.take(pa.array(rows)).to_pylist()), np.uint64).reshape(len(rows), -1)
                    for c in (a, b)
                )
                before[rows], after[rows] = extend(*sides, int(one))
            start = batch.column(2).to_numpy() - before
            upto = batch.column(2).to_numpy() + after
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in (0, 1, 3, 5)), start, upto], ["digest", "size", "hash", "near", "start", "upto"]
            ).filter(pa.array(after > 0))

    # Equal texts are compared once, and so are items with equal passages.
    each = measured.where("digest IS NOT NULL").select("digest", F.inline("marks"))
    each = each.groupBy("digest", "size", "at", "hash").agg(F.first("around").alias("around"))
    passages = held.select("size", "hash", F.col("around").alias("near")).distinct()
    met = each.join(passages, ["size", "hash"]).select("digest", "size", "at", "hash", "around", "near")
    spans = stored(
        met.mapInArrow(compare, "digest binary, size int, hash long, near binary, start long, upto long")
    )
    before = Window.partitionBy("digest").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = spans.groupBy("digest", "start").agg(F.max("upto").alias("upto"))
    covered = covered.withColumn("seen", F.greatest("start", F.coalesce(F.max("upto").over(before), F.col("start"))))
    hits = covered.groupBy("digest").agg(F.sum(F.greatest(F.col("upto") - F.col("seen"), F.lit(0))).alias("n_hit"))
    named = held.withColumnRenamed("around", "near")
    listed = spans.select("digest", "size", "hash", "near").distinct().join(named, ["size", "hash", "near"])
    listed = listed.groupBy("digest").agg(F.sort_array(F.collect_set("item")).alias("items"))
    found = stored(hits.join(listed, "digest"))
    return measured.select("doc_id", "digest", "n_words").join(found, "digest", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
