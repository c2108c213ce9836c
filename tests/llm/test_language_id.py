"""Code lengths against a direct definition, held-out accuracy and odd inputs."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from salescope.llm.language_id import GAP, ORDER, ContextTree, bits_of_texts, gram_codes, identify_languages, joined, learn_languages
from tests.llm.corpora import documents, odd_documents, prose


def test_costs_follow_the_definition():
    """With room for all contexts, a byte costs its share after the longest known context, or escapes."""
    learned, text = [prose(i) for i in range(8)], prose(99) + " ñ"
    data, _ = joined(learned)
    codes, counts = np.unique(gram_codes(data), return_counts=True)
    tree = ContextTree.of(codes, counts, 1 << 15)
    grams = Counter(data[i - ORDER : i + 1].tobytes() for i in range(ORDER, len(data)))
    after: dict[bytes, Counter] = {}
    for gram, n in grams.items():
        for size in range(ORDER + 1):
            after.setdefault(gram[ORDER - size : ORDER], Counter())[gram[-1]] += n

    def odds(context: bytes, byte: int) -> float:
        known = after.get(context, Counter())
        if context and known.total() < 2:
            return odds(context[1:], byte)
        whole = known.total() + len(known)
        return known[byte] / whole if known[byte] else len(known) / whole * (
            odds(context[1:], byte) if context else 1 / 256
        )

    coded = GAP + text.lower().encode() + GAP
    expected = sum(-math.log2(odds(coded[i - ORDER : i], coded[i])) for i in range(ORDER, len(coded)))
    assert bits_of_texts([text], [tree])[0, 0] == pytest.approx(expected, rel=1e-4)


def test_held_out_accuracy(spark):
    rows = [(i, prose(i, lang), lang, None) for i in range(150) for lang in ("en", "de")]
    trees = learn_languages(documents(spark, rows))
    fresh = documents(spark, [(i, prose(i, lang, 12), lang, None) for i in range(900, 1000) for lang in ("en", "de")])
    found = identify_languages(fresh, trees).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    assert all(0.5 <= r.score <= 1 for r in found)


def test_texts_without_letters_or_languages(spark):
    docs = odd_documents(spark)
    trees = learn_languages(
        documents(spark, [(1, prose(1), "en", None), (2, prose(2, "de"), "de", None), (3, None, "fr", None)])
    )
    assert list(trees) == ["de", "en"]
    found = {r.text: (r.lang_pred, r.score) for r in identify_languages(docs, trees).collect()}
    assert {t for t, (lang, _) in found.items() if lang == "und"} == {None, "", "   \n\t ", "***"}
    assert found[None] == ("und", 0.0)
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(docs)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), trees).count() == 0


def test_equal_texts_do_not_hide_a_language(spark):
    names = [f"l{i}" for i in range(6)]
    rows = [(i, f"{name} {prose(1)}", name, None) for name in names for i in range(600)]
    assert list(learn_languages(documents(spark, rows), sample=100)) == names


def test_only_letters_make_a_language(spark):
    trees = learn_languages(documents(spark, [(1, prose(1), "en", None), (2, prose(2, "de"), "de", None)]))
    texts = ["½ ² 12", "Ⅷ ①", "_", "ª", "漢", "12 a"]
    found = identify_languages(documents(spark, list(enumerate(texts)), "doc_id long, text string"), trees)
    assert [r.lang_pred == "und" for r in found.orderBy("doc_id").collect()] == [True, True, True, False, False, False]
