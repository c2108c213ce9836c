"""Targets by repeated resharing, and what the mix takes of each source."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salescope.llm.source_mixing import mix_sources, mixed_documents, sampling_key
from tests.llm.corpora import documents, odd_documents, prose


def targets(sizes: dict[str, int], weights: dict[str, int]) -> dict[str, float]:
    """Share by weight; what exceeds three times a source's size is shared again among the others."""
    full: dict[str, float] = {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        open_ = [s for s in sizes if s not in full]
        share = {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s: 3.0 * sizes[s] for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return full | share
        full |= over


def test_targets_and_taken_words(spark):
    counts = {"a": 300, "b": 10, "c": 5, "d": 60, None: 4}
    rows = [(i, prose(i, words=30), "en", s) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    found = mix_sources(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    source = {r[0]: r[3] for r in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r.size == len(rows[r.doc_id][1].split())
        assert r.taken in (r.size * r.copies, 0) and r.taken <= 3 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    expected = targets(sizes, dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2], strict=True)))
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - expected[s]) <= 16 for s in sizes)  # half a document
    by_source = defaultdict(set)
    for r in found:
        by_source[source[r.doc_id]].add(r.copies)
    assert all(max(c) - min(c) <= 1 for c in by_source.values())
    assert sorted(found) == sorted(mix_sources(documents(spark, rows).repartition(5)).collect())


def test_better_documents_are_taken_sooner(spark):
    clean = [(i, "word " * 20, "en", "a") for i in range(600)]
    marked = [(1000 + i, "wo#$% " * 20, "en", "a") for i in range(600)]
    filler = [(5000 + i, "word " * 20, "en", "b") for i in range(600)]
    copies = {r.doc_id: r.copies for r in mix_sources(documents(spark, clean + marked + filler)).collect()}
    assert sum(copies[r[0]] for r in clean) > 1.3 * sum(copies[r[0]] for r in marked)


def test_partial_epochs_take_the_smallest_keys(spark):
    """The documents taken once more are those that a walk in key order takes until the budget is filled."""
    rows = [(i if i % 5 else None, prose(i, words=5 + i % 40), "en", "ab"[i % 3 == 0]) for i in range(900)]
    docs = documents(spark, rows + rows[:20])
    quality = F.length("text") % 7
    keys = docs.select("source", "doc_id", sampling_key(F.col("doc_id"), F.col("text"), quality).alias("key"), "text")
    words, order = Counter(), defaultdict(lambda: defaultdict(list))
    for r in keys.collect():
        words[r.source] += len(r.text.split())
        order[r.source][r.key].append(len(r.text.split()))
    expected, goal = Counter(), targets(words, {"a": 1, "b": 2})
    for source, by_key in order.items():
        epochs, rest = divmod(goal[source], words[source])
        for key in sorted(by_key):
            taken = rest - sum(by_key[key]) / 2 > 0
            rest -= sum(by_key[key])
            expected.update((source, size, epochs + taken) for size in by_key[key])
    mixed = mix_sources(docs, quality=quality).collect()
    name = {size: source for source, size in words.items()}
    assert Counter((name[r.source_size], r.size, r.copies) for r in mixed) == expected
    assert len({r.copies for r in mixed if name[r.source_size] == "a"}) == 2
    assert mixed_documents(docs, quality=quality).count() == sum(n * copies for (_, _, copies), n in expected.items())


def test_mixed_documents_repeat_whole_rows(spark):
    docs = odd_documents(spark).where("doc_id IS NULL OR doc_id <> 3")
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    mixed = mixed_documents(docs)
    assert mixed.schema == docs.schema
    rows = {r.doc_id: r for r in docs.collect()}
    found = Counter(mixed.collect())
    assert found == Counter({rows[i]: n for i, n in copies.items() if n})


def test_empty_table(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    assert mixed_documents(documents(spark, [])).count() == 0


def test_documents_without_words_follow_complete_epochs_only(spark):
    rows = [(i, prose(i, words=30), "en", "big") for i in range(60)]
    rows += [(100, prose(100, words=12), "en", "small"), (101, "", "en", "small"), (102, None, "en", "small")]
    rows += [(200, " ", "en", "wordless"), (201, None, "en", "wordless")]
    docs = documents(spark, rows)
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    assert copies[101] == copies[102] == 3 and copies[200] == copies[201] == 1
    assert mixed_documents(docs).where("doc_id = 101").count() == 3
