"""Notices inside other text, changed notices, look-alikes and odd inputs."""

from __future__ import annotations

import random

import pytest

from salescope.llm.license_scan import TEMPLATES, license_templates, pair_hashes, scan_licenses
from tests.llm.corpora import documents, odd_documents, prose


def found(spark, *texts: str) -> list[list[str]]:
    rows = documents(spark, list(enumerate(texts)), "doc_id long, text string")
    return [[m.name for m in r.licenses] for r in scan_licenses(rows).orderBy("doc_id").collect()]


def test_every_template_is_found_inside_prose(spark):
    texts = [f"{prose(i)}\n  {t.upper()} ;\n{prose(50 + i)}" for i, t in enumerate(TEMPLATES.values())]
    assert found(spark, *texts) == [[name] for name in TEMPLATES]


def test_changed_and_similar_notices(spark):
    changed = TEMPLATES["BSD"].replace("following conditions", "conditions below")
    both = TEMPLATES["MIT"] + ". " + prose(1) + " " + TEMPLATES["Apache-2.0"]
    unrelated = "The driver's license was released under public pressure, version 2.0 of the story."
    assert [
        sorted(f) for f in found(spark, changed, both, unrelated, prose(3))
    ] == [["BSD"], ["Apache-2.0", "MIT"], [], []]


def test_every_separate_passage_is_found(spark):
    second = "This work is licensed under GNU General Public License, version 3"
    joined = f"{TEMPLATES['GPL-2.0']}. {prose(1)} {second}. {prose(2)} {TEMPLATES['MIT']}. {TEMPLATES['MIT']}."
    assert [sorted(f) for f in found(spark, joined, f"{second}. {TEMPLATES['GPL-3.0']}")] == [
        ["GPL-2.0", "GPL-3.0", "MIT", "MIT"],
        ["GPL-3.0", "GPL-3.0"],
    ]


def test_positions_and_best_name(spark):
    row = scan_licenses(
        documents(spark, [(1, "Before it: " + TEMPLATES["MIT"] + " and after")], "doc_id long, text string")
    ).first()
    assert row.license == "MIT"
    assert (row.licenses[0].dice, row.licenses[0].first_word, row.licenses[0].last_word) == (1.0, 2, 6)


def test_odd_documents(spark):
    docs = odd_documents(spark)
    assert scan_licenses(docs).where("license IS NULL AND size(licenses) = 0").count() == docs.count()
    assert scan_licenses(docs.limit(0)).count() == 0


def test_full_texts_and_file_headers(spark):
    """Each is found inside prose and on its own lines, also with one word in forty changed."""
    templates = license_templates()[len(TEMPLATES) :]
    generator = random.Random(4)
    changed = [" ".join("changed" if generator.random() < 1 / 40 else w for w in t.split()) for _, t in templates]
    texts = [f"{prose(i)}\n{t}\n{prose(50 + i)}" for i, t in enumerate([t for _, t in templates] + changed)]
    names = [name for name, _ in templates] * 2
    assert [f[0] for f in found(spark, *texts)] == names


def test_as_similar_as_every_window_compared(spark):
    """For one notice, the best passage has the highest coefficient of all windows of its length."""
    notice = TEMPLATES["GPL-3.0"]
    texts = [f"{prose(i)} {' '.join(w for k, w in enumerate(notice.split()) if k % (5 + i))} {prose(9 + i)}" for i in range(8)]
    rows = documents(spark, list(enumerate(texts)), "doc_id long, text string")
    scanned = scan_licenses(rows, templates=[("GPL", notice)], threshold=0.6).orderBy("doc_id").collect()
    pattern = set(pair_hashes([notice])[0][:-1].tolist())
    for text, row in zip(texts, scanned, strict=True):
        pairs = pair_hashes([text])[0][:-1].tolist()
        windows = (set(pairs[i : i + n]) for i in range(len(pairs)) for n in range(1, len(pattern) + 1))
        best = max(2 * len(w & pattern) / (len(w) + len(pattern)) for w in windows)
        assert (row.licenses[0].dice if row.licenses else 0) == pytest.approx(best if best >= 0.6 else 0, abs=0.05)
