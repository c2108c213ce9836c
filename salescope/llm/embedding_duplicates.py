"""Near-duplicate vectors: every pair with a cosine at or above a threshold, without writing pairs out.

Equal vectors are folded first. The distinct ones are packed into tiles, and
every pair of tiles is one group of work. Within a pair, dimensions are ordered
by principal components. Dot products are accumulated from the leading
dimensions on; the rest of a product can't exceed the product of both vectors'
remaining norms, so a pair is dropped as soon as that bound stays below the
threshold. What is left is decided by the exact cosine in double precision. The
rotation only changes how early pairs drop out, never the result.

A pair of tiles reports how many links each vector has and one link to the
smallest id of its connected part, so its output grows with the vectors, not
with the links, even if all vectors are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.session import materialize, stored

TILE = 4096
BLOCK = 1024
#: Leading dimensions after which pairs are tested, as shares of all.
STEPS = (0.3, 0.6)
#: Covers rounding of single-precision sums.
MARGIN = 1e-4


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL, no NULL or non-finite component, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def smallest_linked(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest one reachable over the links left-right."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


class Tile:
    """Vectors of one tile, rotated for early bounds."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, rotation: np.ndarray):
        self.ids, self.copies, self.vectors = ids, copies, vectors.astype(np.float64)
        # Dividing by the largest component first keeps the squares within range.
        self.vectors /= np.abs(self.vectors).max(1, keepdims=True)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        rotated = self.vectors / self.norms[:, None] @ rotation
        self.rotated = rotated.astype(np.float32)
        self.rest = np.sqrt(np.cumsum(rotated[:, ::-1] ** 2, axis=1)[:, ::-1]).astype(np.float32)


def linked(a: Tile, rows: slice, b: Tile, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` (within ``rows``) and ``b`` of all pairs with a cosine of at least ``threshold``."""
    width = a.vectors.shape[1]
    first, *further = [max(1, int(width * share)) for share in STEPS] if width > 1 else [1]
    # The remaining norms as one more dimension make the product the upper bound itself.
    lead = lambda t: np.column_stack(
        [t.rotated[:, :first], t.rest[:, first] if first < width else np.zeros(len(t.ids), np.float32)]
    )
    bound = lead(a)[rows] @ lead(b).T
    x, y = np.nonzero(bound >= threshold - MARGIN)
    if len(x) > bound.size // 50:
        cosine = a.vectors[rows] @ b.vectors.T / a.norms[rows, None] / b.norms
        x, y = np.nonzero(cosine >= threshold)
        return x + rows.start, y
    x += rows.start
    done, product = first, np.einsum("ij,ij->i", a.rotated[x, :first], b.rotated[y, :first])
    for until in further:
        product = product + np.einsum("ij,ij->i", a.rotated[x, done:until], b.rotated[y, done:until])
        near = product + a.rest[x, until] * b.rest[y, until] >= threshold - MARGIN
        x, y, product, done = x[near], y[near], product[near], until
    near = np.einsum("ij,ij->i", a.vectors[x], b.vectors[y]) / a.norms[x] / b.norms[y] >= threshold
    return x[near], y[near]


def compare(a: Tile, b: Tile, threshold: float) -> pa.RecordBatch:
    """For each vector with links between the tiles: its id, its number of linked vectors, and its part's smallest id."""
    same = a is b
    ids = a.ids if same else np.concatenate([a.ids, b.ids])
    order = np.argsort(ids)
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    shift = 0 if same else len(a.ids)
    links = np.zeros(len(ids), np.int64)
    stars: list[np.ndarray] = []
    for start in range(0, len(a.ids), BLOCK):
        x, y = linked(a, slice(start, min(start + BLOCK, len(a.ids))), b, threshold)
        if same:
            x, y = x[x != y], y[x != y]
        links += np.bincount(x, b.copies[y], len(ids)).astype(np.int64)
        if not same:
            links += np.bincount(y + shift, a.copies[x], len(ids)).astype(np.int64)
        # A block's links shrink to one per vector before the next block is compared.
        stars.append(smallest_linked(len(ids), place[x], place[y + shift]))
    left = np.tile(np.arange(len(ids)), len(stars))
    low = smallest_linked(len(ids), left, np.concatenate(stars))[place]
    found = links > 0
    return pa.RecordBatch.from_pydict({"id": ids[found], "links": links[found], "low": ids[order][low[found]]})


def find_duplicate_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.9, sample: int = 4_096
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    n_links counts the other vectors whose cosine reaches ``threshold``.
    component_id is the smallest id reachable by such links, itself included,
    and that vector is kept. Vectors without a direction (see :func:`usable`) or
    without an id have no links, and vectors of different lengths none with each
    other. The rotation is fitted on at most ``sample`` vectors of the most common
    length; those of other lengths are compared as they are.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.withColumn("vector", F.when(usable(F.col("vector")) & F.col("vec_id").isNotNull(), F.col("vector")))
    distinct = materialize(
        rows.where("vector IS NOT NULL").groupBy("vector").agg(
            F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")
        )
    )
    widths = stored(distinct.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n")), "vectors")
    tiles = F.ceil(F.col("n") / TILE).alias("tiles")
    common = widths.orderBy(F.desc("n"), "width").first()
    width = common.width if common else 0

    drawn = distinct.where(F.size("vector") == width).orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").collect()
    units = np.array([r.vector for r in drawn]).reshape(-1, max(width, 1))
    units = units / np.abs(units).max(1, keepdims=True, initial=1e-300)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rotation = np.linalg.eigh(units.T @ units)[1][:, ::-1]

    def pack(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        parts = [table["id"].to_numpy().astype(np.int64), table["copies"].to_numpy(), flat]
        yield pa.RecordBatch.from_pydict(
            {
                **{n: [k.as_py()] for n, k in zip(("width", "tiles", "tile"), key, strict=True)},
                **{n: [p.tobytes()] for n, p in zip(("ids", "copies", "flat"), parts, strict=True)},
            }
        )

    def compare_pair(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = []
        for row in (r for batch in batches for r in batch.select(["ids", "copies", "flat"]).to_pylist()):
            ids, copies = (np.frombuffer(row[n], np.int64) for n in ("ids", "copies"))
            own = np.frombuffer(row["flat"], np.float64).reshape(len(ids), -1)
            pair.append(Tile(ids, copies, own, rotation if own.shape[1] == width else np.eye(own.shape[1])))
        if key[1] == key[2] or len(pair) == 2:  # else the other tile got no vector
            yield compare(pair[0], pair[-1], threshold)

    placed = distinct.withColumn("width", F.size("vector")).join(widths, "width").select("*", tiles)
    tile = F.pmod(F.xxhash64("id"), "tiles").alias("tile")
    packed = placed.select("width", "tiles", tile, "id", "copies", "vector").groupBy("width", "tiles", "tile").applyInArrow(
        pack, "width long, tiles long, tile long, ids binary, copies binary, flat binary"
    )
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other")
    pairs = packed.select("*", other).groupBy(
        "width", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j")
    )
    found = materialize(pairs.applyInArrow(compare_pair, "id long, links long, low long"))

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(
        found.select(F.col("id").alias("a"), F.col("low").alias("b"))
    ).withColumnRenamed("node", "id")
    folded = distinct.join(counts, "id", "left").join(groups, "id", "left")
    folded = folded.select(
        F.col("vector").alias("_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    joined = rows.join(folded, rows["vector"] == F.col("_vector"), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
