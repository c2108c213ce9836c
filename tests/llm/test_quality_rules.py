"""Base measures against a plain Python count; verdicts on spoilt and on trusted text."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salescope.llm import quality_rules
from salescope.llm.quality_rules import apply_quality_rules, ngram_buckets, ngram_rows, trusted_ratio_model
from tests.llm.corpora import documents, junk, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(
        re.findall(r"[#*$%&|<>]", text)
    ), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_count(spark):
    passage = prose(1, words=12).replace("\n", " ")
    texts = [
        prose(2) + "\n" + passage + " and " + passage,
        "again " * 30,
        "a\nb\na\n\n\na",
        "1 2 3 4 5 6 7 8 1 2 3 4 5 6 7 8 1",
    ]
    docs = odd_documents(spark).select("doc_id", "text").union(
        documents(spark, [(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    )
    found = apply_quality_rules(docs, docs.select("doc_id").limit(0)).collect()
    assert len(found) == docs.count()
    for row in found:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == measures(row.text)
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert row.kept == (not row.base_failed)  # nothing trusted: the ratio is 0 everywhere


def test_keeps_text_like_the_trusted_and_drops_spoilt_text(spark):
    good = [(i, prose(i)) for i in range(200)]
    bad = [(1000 + i, junk(i)) for i in range(40)]
    stutter = [(2000 + i, " ".join(w for word in prose(i, words=9).split() for w in [word] * 7)) for i in range(20)]
    docs = documents(spark, good + bad + stutter, "doc_id long, text string")
    trusted = docs.where("doc_id < 80").select("doc_id")
    kept = {r.doc_id for r in apply_quality_rules(docs, trusted).where("kept").collect()}
    assert kept == set(range(200))


def test_empty_table(spark):
    docs = documents(spark, [])
    assert apply_quality_rules(docs, docs).count() == 0


def test_all_trusted_documents_count_however_they_are_joined(spark, monkeypatch):
    docs = documents(spark, [(i, "good words" if i % 2 else "bad news", "en", None) for i in range(3_000)])
    trusted = docs.where("doc_id % 2 = 1")
    models = []
    for most in (1_000_000, 10):
        monkeypatch.setattr(quality_rules, "MOST_BROADCAST", most)
        models.append(trusted_ratio_model(docs, trusted, smoothing=1.0).first().ratios)
    assert models[0] == models[1]
    # 4,500 trusted n-grams of 9,000: a word of all trusted documents has 1,500 and 1,500 halved counts
    assert max(models[0]) == pytest.approx(math.log(1501 / 751))


def test_counted_and_scored_ngrams_are_the_same(spark):
    docs = odd_documents(spark).select("doc_id", "text").union(documents(spark, [(50, prose(1))], "doc_id long, text string"))
    scored = docs.select("doc_id", F.explode(ngram_buckets(F.col("text"), 1 << 16)).alias("b"))
    counts = [Counter(tuple(r) for r in frame.collect()) for frame in (scored, ngram_rows(docs, "text", 1 << 16))]
    assert counts[0] == counts[1] and counts[0].total() > 80_000
