"""Benchmark passages in documents against comparing every window of words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from salescope.llm.contamination import find_contamination
from tests.llm.corpora import documents, odd_documents, prose


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(docs, items, window: int = 10) -> Counter:
    holders = defaultdict(set)
    for item, text in items:
        its = words(text)
        size = min(window, len(its))
        for i in range(len(its) - size + 1 if size else 0):
            holders[tuple(its[i : i + size])].add(item)
    found = Counter()
    for doc_id, text in docs:
        its, hit, held = words(text), set(), set()
        for size in {len(w) for w in holders}:
            for i in range(len(its) - size + 1):
                if passage := holders.get(tuple(its[i : i + size])):
                    hit |= set(range(i, i + size))
                    held |= passage
        found[doc_id, len(its), len(hit), tuple(sorted(str(i) for i in held if i is not None))] += 1
    return found


def rows_of(found) -> Counter:
    return Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found.collect())


def planted():
    """Texts that hold whole items, parts of 9 to 25 words of them, and parts of two items side by side."""
    items = [(i, prose(1000 + i, words=45)) for i in range(12)] + [(12, prose(1000, words=45)), (None, prose(1013, words=45))]
    rows = []
    for i in range(60):
        own, its = prose(i, words=60).split(), items[i % 14][1].split()
        start, length = i % 20, (9, 10, 11, 25, 45)[i % 5]
        rows.append((i, " ".join(own[:30] + its[start : start + length] + own[30:]).upper() if i % 3 else " ".join(own)))
    rows.append((60, " ".join(items[1][1].split()[-10:] + items[2][1].split()[:10])))
    return rows + rows[:4], items


def test_planted_passages(spark):
    rows, items = planted()
    docs = documents(spark, rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = rows_of(find_contamination(docs, benchmark))
    assert found == plain(rows, items)
    assert sum(n for r, n in found.items() if r[2]) > 20


def test_short_items_and_odd_rows(spark):
    docs = odd_documents(spark)
    items = [(1, "one"), (2, "A b. a"), (3, None), (4, ""), (5, "?!"), (6, "b a b a b a b a b a b a"), (None, "same text")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert rows_of(find_contamination(docs, benchmark)) == plain([(r.doc_id, r.text) for r in docs.collect()], items)
    assert all(not r[2] for r in rows_of(find_contamination(docs, benchmark.where("false"))))
    assert find_contamination(docs.where("false"), benchmark).count() == 0
