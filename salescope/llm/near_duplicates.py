"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A text is the multiset of its runs of five words, lower-cased and without
punctuation. A run weighs more the fewer documents hold it. Improved consistent
weighted sampling (Ioffe, 2010) draws samples that two texts share with a
probability equal to their weighted Jaccard similarity. Samples are banded:
texts that agree on a whole band become a candidate pair, and every candidate is
verified on the full multisets. Groups are the connected components of the
verified links.

What keeps this linear on hostile data:

* Equal texts are folded into one representative first, however many there are.
* Document frequencies live in a fixed table of hashed counters, summed over all
  documents. Rare runs share a counter's background, so they weigh alike.
* Only band values that several texts share are looked at, and only the word runs
  of those texts are moved.
* Texts that share a band value are first compared with two pivots of their group,
  other ones in every band, which joins families of close copies. Where that leaves
  several components, the rest is compared completely: small groups pair by pair,
  large ones in tiles, inside tasks that return one link per text at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.batches import ROWS, map_texts
from salescope.llm.bit_filter import bit_filter, may_be_member
from salescope.llm.components import connected_components
from salescope.llm.embedding_duplicates import smallest_linked
from salescope.llm.hashing import mix, word_hashes
from salescope.session import stored

BANDS, DEPTH = 20, 4
SHINGLE = 5
COUNTERS = 1 << 17
#: Groups of one band value up to this size are compared pair by pair.
SMALL_GROUP = 16
#: Texts and word runs in one tile of a larger group, about.
TILE, TILE_RUNS = 1024, 1 << 20
#: Word runs that one matrix product covers.
COLUMNS = 4096


#: Documents' share at and below which word runs have the highest weight.
RARE = 1e-3
_random = np.random.default_rng(2)
DRAWS, LOG_DRAWS = _random.gamma(2, 1, 1 << 16).astype(np.float32), np.log(
    _random.gamma(2, 1, 1 << 16)
).astype(np.float32)
ODD, OFFSET = (_random.integers(0, 1 << 32, BANDS * DEPTH, np.uint32) | np.uint32(1) for _ in range(2))


def shingles(texts: list[str]) -> tuple[list[np.ndarray], list[bytes]]:
    """Sorted 32-bit hashes of each text's word runs, repeats included, and a digest of its words.

    A text of one to four words is one run. Texts without any word have none,
    and their digest is that of the characters.
    """
    words, starts = word_hashes(texts)
    padded = np.append(words, np.zeros(SHINGLE, np.uint64))
    runs = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + padded[k : k + len(words)]
    runs = (mix(runs) >> np.uint64(32)).astype(np.uint32)
    found, digests = [], []
    for text, a, b in zip(texts, starts[:-1], starts[1:], strict=True):
        digests.append(hashlib.blake2b(words[a:b].tobytes() or b"\0" + text.encode(), digest_size=16).digest())
        if b - a >= SHINGLE:
            found.append(np.sort(runs[a : b - SHINGLE + 1]))
        else:
            found.append(
                np.frombuffer(hashlib.blake2b(words[a:b].tobytes(), digest_size=4).digest(), np.uint32)[: b - a]
            )
    return found, digests


def run_weights(docs: DataFrame, text: str) -> np.ndarray:
    """Weight of the word runs behind each counter: 1 if all documents hold them, up to 2 for rare ones.

    The narrow range keeps a large family of copies from making its own text
    look common enough to hide that its members are copies.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(COUNTERS + 1, np.int64), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                found, _ = shingles([t or "" for t in batch.column(0).slice(at, ROWS).to_pylist()])
                total[COUNTERS] += len(found)
                for runs in found:
                    total[np.unique(runs & np.uint32(COUNTERS - 1))] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"counter": used.astype(np.int32), "n": total[used]})

    counts = docs.select(text).mapInArrow(
        count, "counter int, n long"
    ).groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(COUNTERS + 1)
    total[counts["counter"]] = counts["n"]
    share = np.clip(total[:COUNTERS] / max(total[COUNTERS], 1), RARE, 1)
    return (1 + np.log(share) / np.log(RARE)).astype(np.float32)


def counted(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of all texts one after another, how often each occurs, and where each text's runs start."""
    runs = np.concatenate([*found, np.zeros(0, np.uint32)])
    ends = np.cumsum([0, *map(len, found)])
    new = np.ones(len(runs), bool)
    new[1:] = runs[1:] != runs[:-1]
    new[ends[:-1][ends[:-1] < len(runs)]] = True
    first = np.flatnonzero(new)
    return runs[first], np.diff(np.append(first, len(runs))), np.searchsorted(first, ends)


def band_values(found: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """One value per text (row) and band. Rows of texts without runs are meaningless.

    For each sample, every run draws r, c and beta from its hash; the least
    ``ln c - r * (floor(ln w / r + beta) - beta + 1)`` is the sample. Two texts
    have the same least number exactly when they sampled the same run at the
    same weight level, so the number itself is compared.
    """
    runs, times, starts = counted(found)
    values = np.zeros((len(found), BANDS), np.uint64)
    full = np.flatnonzero(np.diff(starts))
    if not len(full):
        return values
    log_weight = np.log(times * weights[runs & np.uint32(COUNTERS - 1)]).astype(np.float32)
    for sample in range(BANDS * DEPTH):
        h = runs * ODD[sample] + OFFSET[sample]
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        h ^= h >> np.uint32(13)
        beta = ((h * np.uint32(0x297A2D39)) >> np.uint32(8)).astype(np.float32) * np.float32(2**-24)
        r = DRAWS[h & np.uint32(0xFFFF)]
        level = np.floor(log_weight / r + beta)
        least = np.minimum.reduceat(LOG_DRAWS[h >> np.uint32(16)] - r * (level - beta + 1), starts[full])
        band = sample // DEPTH
        values[full, band] = mix(values[full, band] + least.view(np.uint32) + np.uint64(sample + 1 << 32))
    return values


def similarity(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets of runs, by frequency alone or by TF-IDF, whichever is higher."""
    (x, nx), (y, ny) = (np.unique(z, return_counts=True) for z in (x, y))
    _, ix, iy = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = np.minimum(nx[ix], ny[iy])
    wx, wy = weights[x & np.uint32(COUNTERS - 1)], weights[y & np.uint32(COUNTERS - 1)]
    plain = both.sum() / max(nx.sum() + ny.sum() - both.sum(), 1)
    shared = (both * wx[ix]).sum()
    return float(max(plain, shared / max((nx * wx).sum() + (ny * wy).sum() - shared, 1e-9)))


def near_pairs(
    a: list[np.ndarray], b: list[np.ndarray], weights: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of all pairs whose :func:`similarity` is at least ``threshold``.

    The n-th occurrence of a run is an item of its own, so what two texts share
    is a product of two 0/1 rows over the items that both lists hold.
    """
    sides = []
    for found in (a, b):
        runs, (_, times, _) = np.concatenate(found), counted(found)
        nth = np.arange(len(runs)) - np.repeat(np.cumsum(times) - times, times)
        row = np.repeat(np.arange(len(found)), [len(r) for r in found])
        weight = weights[runs & np.uint32(COUNTERS - 1)]
        sides.append((runs.astype(np.uint64) | nth.astype(np.uint64) << np.uint64(32), row, weight))
    items = np.intersect1d(sides[0][0], sides[1][0])
    if a is b:
        items, held = np.unique(sides[0][0], return_counts=True)
        items = items[held > 1]
    held = []
    for item, row, weight in sides:
        column = np.searchsorted(items, item)
        known = np.append(items, np.uint64(0))[column] == item
        known &= column < len(items)
        order = np.argsort(column[known], kind="stable")
        held.append([part[known][order] for part in (column, row, weight)])
    plain, shared = (np.zeros((len(a), len(b)), np.float32) for _ in range(2))
    for start in range(0, len(items), COLUMNS):
        width = min(COLUMNS, len(items) - start)
        blocks = []
        for size, (column, row, weight) in zip((len(a), len(b)), held, strict=True):
            part = slice(*np.searchsorted(column, [start, start + width]))
            ones, weighted = (np.zeros((size, width), np.float32) for _ in range(2))
            ones[row[part], column[part] - start] = 1
            weighted[row[part], column[part] - start] = weight[part]
            blocks.append((ones, weighted))
        plain += blocks[0][0] @ blocks[1][0].T
        shared += blocks[0][1] @ blocks[1][0].T
    near = np.zeros(plain.shape, bool)
    for both, weighted in ((plain, False), (shared, True)):
        x, y = (
            np.bincount(row, weight if weighted else None, len(found))
            for found, (_, row, weight) in zip((a, b), sides, strict=True)
        )
        near |= both >= threshold * (x[:, None] + y - both)
    if a is b:
        np.fill_diagonal(near, False)
    return np.nonzero(near)


def shared_bands(texts: DataFrame) -> DataFrame:
    """band, node, size and weight of the ``texts`` (node, bands, size, weight) for each band value that several hold."""
    rows = texts.select(F.explode("bands").alias("band"), "node", "size", "weight")
    several = stored(rows.groupBy("band").count().where("count > 1").select("band"), "near_duplicates")
    known = bit_filter(several, "band", several.count())
    passing = rows.where(may_be_member(texts.sparkSession, known, F.col("band")))
    return stored(passing.join(several, "band"), "near_duplicates")


def can_be_near(threshold: float) -> Column:
    """Whether the sizes or total weights of two texts (size and weight, other_size and other_weight) allow it."""
    within = lambda x, y: F.least(x, y) >= F.greatest(x, y) * (threshold - 1e-6)
    return within("size", "other_size") | within("weight", "other_weight")


def pivot_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b), a < b, of each text with the first and with a drawn text of every group."""
    text = F.struct("node", "size", "weight")
    groups = members.groupBy("band").agg(
        F.min(text).alias("low"), F.min_by(text, F.xxhash64("node", "band")).alias("drawn")
    )
    pivots = stored(groups.select("band", F.explode(F.array("low", "drawn")).alias("other")), "near_duplicates")
    pairs = members.join(pivots, "band").select(
        "node", "size", "weight", F.col("other.size").alias("other_size"), F.col("other.weight").alias("other_weight"),
        F.col("other.node").alias("other"),
    )
    return ordered_pairs(pairs.where(can_be_near(threshold)))


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    pairs = pairs.where("node <> other").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
    return pairs.distinct()


def open_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """``members`` with component and n, of the groups that hold texts of several components."""
    found = components.withColumnRenamed("node", "_node")
    rows = members.join(found, F.col("node") == F.col("_node"), "left").withColumn(
        "component", F.coalesce("component", "node")
    ).drop("_node")
    groups = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("size").alias("runs"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    tiles = F.ceil(F.greatest(F.col("n") / TILE, F.col("runs") / TILE_RUNS))
    groups = groups.where("n > 2 AND low < high").select("band", "n", tiles.alias("tiles"))
    return stored(rows.join(stored(groups, "near_duplicates"), "band"), "near_duplicates")


def remaining_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b), a < b, of different components in the small groups of :func:`open_groups`."""
    text = F.struct("node", "size", "weight", "component")
    small = members.where(F.col("n") <= SMALL_GROUP).groupBy("band").agg(F.sort_array(F.collect_list(text)).alias("texts"))
    each = small.select("texts", F.posexplode("texts").alias("at", "one"))
    pairs = each.select("one", F.explode(F.slice("texts", F.col("at") + 2, F.lit(SMALL_GROUP))).alias("two"))
    pairs = pairs.where("one.component <> two.component").select(
        F.col("one.node").alias("node"),
        F.col("two.node").alias("other"),
        *(F.col(f"one.{c}").alias(c) for c in ("size", "weight")),
        *(F.col(f"two.{c}").alias(f"other_{c}") for c in ("size", "weight")),
    )
    return ordered_pairs(pairs.where(can_be_near(threshold)))


def links_of_pairs(pairs: DataFrame, runs: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """The pairs (a, b) whose :func:`similarity` is at least ``threshold``, from ``runs`` (node, runs)."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(2), batch.column(3), strict=True)
            near = [
                similarity(
                    *(np.frombuffer(z.as_buffer(), np.uint32) for z in pair), weights
                ) >= threshold for pair in pairs
            ]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    sides = pairs.join(runs.select(F.col("node").alias("a"), F.col("runs").alias("of_a")), "a")
    sides = sides.join(runs.select(F.col("node").alias("b"), F.col("runs").alias("of_b")), "b")
    return sides.select("a", "b", "of_a", "of_b").mapInArrow(verify, "a binary, b binary")


def links_in_groups(members: DataFrame, runs: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """Links (a, b) that connect all near pairs of each large group of :func:`open_groups`.

    A group's texts are dealt over its tiles, and every two tiles are compared in one task.
    """

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        tiles = [rows.filter(pc.equal(rows["tile"], t)) for t in rows["tile"].unique().sort()]
        if key[1] != key[2] and len(tiles) == 1:
            return  # the other tile got no text
        nodes = pa.concat_arrays([chunk for tile in tiles for chunk in tile["node"].chunks])
        found = [[np.frombuffer(r.as_buffer(), np.uint32) for r in tile["runs"]] for tile in tiles]
        x, y = near_pairs(found[0], found[-1], weights, threshold)
        label = smallest_linked(len(nodes), x, y + (len(found[0]) if len(found) > 1 else 0))
        linked = np.flatnonzero(label != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays(
            [nodes.take(pa.array(linked)), nodes.take(pa.array(label[linked]))], ["a", "b"]
        )

    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other")
    tile = F.pmod(F.xxhash64("node"), "tiles").alias("tile")
    places = members.where(F.col("n") > SMALL_GROUP).select("band", "node", tile, other)
    return (
        places.select("band", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "tile", "node")
        .join(runs, "node")
        .groupBy("band", "i", "j")
        .applyInArrow(compare, "a binary, b binary")
    )


def text_groups(texts: DataFrame, threshold: float) -> DataFrame:
    """Each row of ``texts`` (id, text) as id, digest, component_id, n_copies and kept; see :func:`find_near_duplicates`."""
    weights = run_weights(texts, "text")

    def sign(values: list[str | None]) -> list[pa.Array]:
        found, digests = shingles([v or "" for v in values])
        digests = [None if v is None else d for v, d in zip(values, digests, strict=True)]
        bands = band_values(found, weights).view(np.int64)
        rows = [row if len(runs) else row[:0] for row, runs in zip(bands, found, strict=True)]
        sizes = pa.array([len(runs) for runs in found], pa.int32())
        total = pa.array([weights[runs & np.uint32(COUNTERS - 1)].sum(dtype=np.float64) for runs in found], pa.float64())
        return [pa.array(digests, pa.binary()), pa.array(rows, pa.list_(pa.int64())), sizes, total]

    def list_runs(values: list[str | None]) -> list[pa.Array]:
        found, digests = shingles([v or "" for v in values])
        return [pa.array(digests, pa.binary()), pa.array([runs.tobytes() for runs in found], pa.binary())]

    keyed = texts.withColumn("key", F.xxhash64("text"))
    columns = "digest binary, bands array<bigint>, size int, weight double"
    signed = stored(map_texts(keyed, "text", sign, columns, keep_text=False), "near_duplicates")
    equal = signed.where("digest IS NOT NULL").groupBy(F.col("digest").alias("node")).agg(
        F.min("id").alias("id"),
        F.first(F.struct("bands", "size", "weight", "key")).alias("one"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    folded = stored(equal.select("node", "id", "n_copies", "one.*"), "near_duplicates")
    members = shared_bands(folded.where("id IS NOT NULL"))

    # Word runs of one copy of each text that shares a band value; others that pass the filter are dropped later.
    sharing = stored(
        members.select("node").distinct().join(folded, "node").select("node", "key"), "near_duplicates"
    )
    passing = may_be_member(texts.sparkSession, bit_filter(sharing, "key", sharing.count()), F.col("key"))
    runs = map_texts(keyed.where(passing), "text", list_runs, "node binary, runs binary", keep_text=False)
    runs = runs.join(sharing.withColumnRenamed("key", "_key"), "node").where("key = _key")
    runs = stored(runs.select("node", "runs").groupBy("node").agg(F.first("runs").alias("runs")), "near_duplicates")

    links = links_of_pairs(pivot_pairs(members, threshold), runs, weights, threshold)
    groups = connected_components(links)
    rest = open_groups(members, groups)
    if not rest.isEmpty():
        found = links_of_pairs(remaining_pairs(rest, threshold), runs, weights, threshold)
        found = found.union(links_in_groups(rest, runs, weights, threshold))
        groups = connected_components(groups.toDF("a", "b").union(found))
    joined = folded.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = joined.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "node")).alias("first"))
    found = joined.join(stored(first, "near_duplicates"), "component").select(
        F.col("node").alias("digest"),
        "n_copies",
        F.col("first.id").alias("component_id"),
        F.col("first.node").alias("kept_text"),
    )
    component = F.coalesce("component_id", "id")
    same_text = F.coalesce(F.col("digest") == F.col("kept_text"), F.lit(True))
    return signed.select("digest", "id", "key").join(stored(found, "near_duplicates"), "digest", "left").select(
        "id",
        "key",
        component.alias("component_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        F.coalesce((F.col("id") == component) & same_text, component.isNull()).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8
) -> DataFrame:
    """One row per document: doc_id, component_id, n_copies and kept.

    component_id is the smallest id among the documents reachable through texts
    whose similarity is at least ``threshold``; that one is kept. n_copies
    counts the documents with the same words in the same order, itself included.
    Texts without words are duplicates only of equal texts, and a NULL text of
    none. Rows with the same id and text are copies of each other; different texts
    with one id are told apart. A row without an id joins the group of its text, or
    stays alone with a NULL component and is kept.
    """
    found = text_groups(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), threshold)
    return found.select(F.col("id").alias("doc_id"), "component_id", "n_copies", "kept")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8
) -> DataFrame:
    """The rows of ``docs`` that :func:`find_near_duplicates` keeps, one for each group, and all rows without an id.

    Only rows that may be dropped are moved; the others stay where they are read.
    """
    found = text_groups(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), threshold)
    rows = found.where("id IS NOT NULL").groupBy("id", "key").agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")
    )
    listed = stored(
        rows.where("NOT kept OR n > 1").withColumn("row_hash", F.xxhash64("id", "key")), "near_duplicates"
    )
    suspects = bit_filter(listed, "row_hash", listed.count())
    whole = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("key"))
    suspect = F.col("id").isNotNull() & may_be_member(docs.sparkSession, suspects, F.xxhash64("id", "key"))
    moved = whole.where(suspect).join(listed.select("id", "key", "kept"), ["id", "key"], "left")
    moved = moved.where("coalesce(kept, true)").dropDuplicates(["id", "key"])
    return whole.where(~suspect).select("row.*").union(moved.select("row.*"))
