"""Groups against a brute-force comparison of all pairs, large families and odd inputs."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np

from salescope.llm.components import connected_components
from salescope.llm.near_duplicates import (
    COUNTERS,
    drop_near_duplicates,
    find_near_duplicates,
    near_pairs,
    run_weights,
    shingles,
)
from salescope.llm.near_duplicates import similarity as similarity_of_runs
from tests.llm.corpora import documents, odd_documents, prose


def edited(text: str, changes: int, seed: int) -> str:
    generator = random.Random(seed)
    words = text.split(" ")
    for _ in range(changes):
        words[generator.randrange(len(words))] = f"changed{generator.randrange(10**6)}"
    return " ".join(words)


def similarity(a: str, b: str) -> float:
    runs = [
        {tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (
            "".join(c if c.isalnum() else " " for c in t.lower()).split() for t in (a, b)
        )
    ]
    return len(runs[0] & runs[1]) / len(runs[0] | runs[1])


def groups(rows) -> dict[int, set[int]]:
    found = defaultdict(set)
    for r in rows:
        found[r.component_id].add(r.doc_id)
    return dict(found)


def test_same_groups_as_comparing_all_pairs(spark):
    texts = {}
    for family in range(30):
        base = prose(family, words=240)
        for copy in range(family % 6 + 1):
            texts[10 * family + copy] = edited(base, copy * 2, copy)
    alike = {p: similarity(texts[p[0]], texts[p[1]]) for p in combinations(texts, 2)}
    # Pairs close to the threshold may fall on either side, as rare runs weigh more.
    texts = {i: t for i, t in texts.items() if not any(0.72 < s < 0.8 and i == max(p) for p, s in alike.items())}
    expected = {i: i for i in texts}
    for _ in texts:
        for (a, b), s in alike.items():
            if s >= 0.8 and a in texts and b in texts:
                expected[a] = expected[b] = min(expected[a], expected[b])
    found = find_near_duplicates(documents(spark, list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_large_family_and_shared_passage(spark):
    base, passage = prose(1, words=240), prose(2, words=60)
    family = [(i, edited(base, 2, i)) for i in range(300)]
    copies = [(1000 + i, base.upper()) for i in range(300)]
    others = [(5000 + i, passage + "\n" + prose(100 + i, words=120)) for i in range(300)]
    found = groups(
        find_near_duplicates(documents(spark, family + copies + others, "doc_id long, text string")).collect()
    )
    assert found[0] == {i for i, _ in family + copies}
    assert all(found[i] == {i} for i, _ in others)


def variant(original: str, seed: int, changes: int = 4) -> str:
    """The text with one word changed in each of ``changes`` equal stretches."""
    generator, words = random.Random(seed), original.split()
    for k in range(changes):
        words[k * len(words) // changes + generator.randrange(5, len(words) // changes - 5)] = f"variant{seed}part{k}"
    return " ".join(words)


def test_variants_that_are_close_to_their_original_only(spark, monkeypatch):
    original = prose(1, words=240)
    variants = {i: variant(original, i) for i in range(200)}
    pages = {1000 + i: variant(original, 1000 + i, 12) for i in range(50)}
    assert similarity(original, variants[0]) > 0.8 > 0.75 > similarity(variants[0], variants[1])
    docs = documents(spark, [*variants.items(), *pages.items(), (5000, original)], "doc_id long, text string")
    for tile in (1024, 50):
        monkeypatch.setattr("salescope.llm.near_duplicates.TILE", tile)
        found = groups(find_near_duplicates(docs).collect())
        assert found == {0: {*variants, 5000}} | {i: {i} for i in pages}


def test_near_pairs_match_single_comparisons():
    texts = [edited(prose(i % 3, words=90) + " again and again" * (i % 4), i % 5, i) for i in range(40)]
    found, weights = shingles(texts)[0], np.linspace(1, 2, COUNTERS, dtype=np.float32)
    expected = {(i, j) for i in range(40) for j in range(40) if similarity_of_runs(found[i], found[j], weights) >= 0.7}
    x, y = near_pairs(found, found, weights, 0.7)
    assert set(zip(x.tolist(), y.tolist(), strict=True)) == {(i, j) for i, j in expected if i != j}
    x, y = near_pairs(found[:15], found[15:], weights, 0.7)
    assert set(zip(x.tolist(), (y + 15).tolist(), strict=True)) == {(i, j) for i, j in expected if i < 15 <= j}


def test_odd_documents(spark):
    docs = odd_documents(spark)
    found = find_near_duplicates(docs)
    assert found.count() == docs.count()
    by_id = groups(found.collect())
    assert by_id[9] == {9, 10} and by_id[0] == {0} and by_id[1] == {1} and by_id[2] == {2}
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == [0, 1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert kept.where("doc_id IS NULL").count() == 1
    assert find_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 50)] + [(101, 100), (100, 100)]
    links = spark.createDataFrame(chain + star, "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}
    assert connected_components(links.limit(0)).count() == 0


def test_joins_all_pairs_that_an_exact_comparison_finds(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    rows = [r for r in docs.select("doc_id", "text").collect() if r.text]
    weights = run_weights(docs, "text")
    found = shingles([r.text for r in rows])[0]
    x, y = near_pairs(found, found, weights, 0.8)
    component = {r.doc_id: r.component_id for r in find_near_duplicates(docs).collect()}
    apart = [(rows[i].doc_id, rows[j].doc_id) for i, j in zip(x, y) if component[rows[i].doc_id] != component[rows[j].doc_id]]
    assert len(x) > 20 and not apart


def test_different_texts_of_one_id_are_both_kept(spark):
    rows = [(1, prose(1)), (1, prose(2)), (1, prose(1)), (2, prose(3)), (3, prose(3).upper())]
    kept = drop_near_duplicates(documents(spark, rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([rows[0], rows[1], rows[3]])
