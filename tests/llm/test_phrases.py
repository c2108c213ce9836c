"""Mined phrases against counting and cutting every phrase of a small corpus in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from salescope.llm.phrases import mine_phrases
from tests.llm.corpora import documents, odd_documents, prose


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(rows: list[tuple[str | None, str | None]], min_count: int, top: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for passage in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", passage)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= min_count}
        parts = lambda p: (p[i:j] for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p))
        covered = {q for p, a in frequent.items() for q in parts(p) if 100 * a >= 80 * count[q]}
        scored = []
        for p, a in frequent.items():
            if len(p) > 1 and p not in covered:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return found


def test_phrases_of_a_small_corpus(spark):
    rows = [(i, prose(i % 40, lang, words=90), lang, "s") for i in range(120) for lang in ("en", "de")]
    rows += [(900, "Again again\tagain AGAIN again, again again", None, "s"), (901, "Zoë saw  Zoë. saw Zoë saw", None, "s")] * 2
    docs = documents(spark, rows)
    for min_count, top in ((3, 2000), (5, 7)):
        found = {tuple(r) for r in mine_phrases(docs, min_count=min_count, top=top).collect()}
        assert found == plain([(r[2], r[1]) for r in rows], min_count, top)
        assert {r[0] for r in found} >= {"en", "de"}


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    found = {tuple(r) for r in mine_phrases(docs, min_count=2).collect()}
    assert found == plain([(r.lang, r.text) for r in docs.collect()], 2, 2000)
    empty = mine_phrases(docs.where("false"))
    assert empty.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and empty.count() == 0
