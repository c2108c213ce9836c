"""Links, groups and counts against the full matrix of cosines."""

from __future__ import annotations

import numpy as np

from salescope.llm import embedding_duplicates
from salescope.llm.embedding_duplicates import Tile, compare, find_duplicate_vectors


def expected(vectors: np.ndarray, threshold: float = 0.9) -> tuple[list[int], list[int]]:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    label = np.arange(len(vectors))
    for _ in range(20):
        for i in range(len(label)):
            label[i] = min(label[i], label[near[i]].min(initial=label[i]))
    return near.sum(1).tolist(), label.tolist()


def clustered(generator: np.random.Generator, n: int, noise: float) -> np.ndarray:
    centres = generator.normal(size=(12, 24))
    return (centres[generator.integers(0, 12, n)] + noise * generator.normal(size=(n, 24))).astype(np.float32)


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "TILE", 64)
    generator = np.random.default_rng(4)
    vectors = np.vstack(
        [clustered(generator, 200, 0.35), generator.normal(size=(60, 24)), clustered(generator, 40, 0.05)]
    ).astype(np.float32)
    vectors[250:260] = vectors[3]
    rows = spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>"
    )
    found = find_duplicate_vectors(rows).orderBy("vec_id").collect()
    links, components = expected(vectors.astype(np.float64))
    assert [r.n_links for r in found] == links
    assert [r.component_id for r in found] == components
    assert [r.kept for r in found] == [i == c for i, c in enumerate(components)]


def test_dense_tiles_report_a_row_per_vector():
    generator = np.random.default_rng(6)
    vectors = np.ones((900, 16)) + 0.01 * generator.normal(size=(900, 16))
    rotation = np.linalg.qr(generator.normal(size=(16, 16)))[0]
    a, b = (Tile(np.arange(s, s + 450), np.ones(450, np.int64), vectors[s : s + 450], rotation) for s in (0, 450))
    found = compare(a, b, 0.9).to_pydict()
    assert sorted(found["id"]) == list(range(900)) and set(found["links"]) == {450} and set(found["low"]) == {0}
    assert set(compare(a, a, 0.9).to_pydict()["links"]) == {449}


def test_vectors_without_a_direction(spark):
    nan, big = float("nan"), 3e38
    rows = [
        (1, None),
        (2, [0.0, 0.0]),
        (3, [1.0, None]),
        (4, [nan, 1.0]),
        (5, [float("inf"), 1.0]),
        (6, []),
        (7, [1.0, 1.0]),
        (8, [big, big]),
        (8, [big, big]),
        (9, [1.0, 1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, kept string")
    found = [(r.vec_id, r.n_links, r.component_id) for r in find_duplicate_vectors(frame).collect()]
    alone = [(i, 0, i) for i in (1, 2, 3, 4, 5, 6, 9, None)]
    assert sorted(found, key=str) == sorted([*alone, (7, 2, 7), (8, 2, 7), (8, 2, 7)], key=str)
    assert find_duplicate_vectors(frame.limit(0)).count() == 0
    assert find_duplicate_vectors(frame.limit(1)).count() == 1


def test_vectors_of_different_lengths(spark):
    short, long = ([[1.0, 0.01 * i] for i in range(4)], [[1.0, 0.0, 0.01 * i] for i in range(3)])
    frame = spark.createDataFrame(list(enumerate(short + long)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in find_duplicate_vectors(frame).collect()}
    assert found == {i: (3, 0) for i in range(4)} | {i: (2, 4) for i in range(4, 7)}
