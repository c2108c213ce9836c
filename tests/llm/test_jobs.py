"""The jobs' own rules and columns on whole snapshots, against plain Python over the same rows."""

from __future__ import annotations

import base64
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha1, sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from salescope.llm import jobs
from tests.llm.test_contamination import plain as plain_passages
from tests.llm.test_merkle_manifest import climb, digest
from tests.llm.test_phrases import plain as plain_phrases
from tests.llm.test_source_mixing import targets

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def checksum(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


def test_quality_scores_hold_out_a_fold(spark, folder):
    found = jobs.score_document_quality(spark, folder).collect()
    assert Counter(r.doc_id for r in found) == Counter(d["doc_id"] for d in read(folder, "documents"))
    for r in found:
        assert r.held_out == (checksum(r.doc_id) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)


def test_languages_hold_out_a_fold(spark, folder):
    docs = {d["doc_id"]: d for d in read(folder, "documents")}
    learned = {d["lang"] for d in docs.values() if checksum(d["doc_id"]) % 3 != 1} - {None}
    found = jobs.identify_document_languages(spark, folder).collect()
    assert len(found) == len(docs)
    for r in found:
        letters = any(c.isalpha() for c in docs[r.doc_id]["text"] or "")
        assert r.held_out == (checksum(r.doc_id) % 3 == 1) and 0 <= r.score <= 1
        assert r.lang_pred in learned if letters else r.lang_pred == "und"
    known = [r for r in found if r.held_out and docs[r.doc_id]["lang"] and r.lang_pred != "und"]
    assert sum(r.lang_pred == docs[r.doc_id]["lang"] for r in known) >= 0.9 * len(known)


def text_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORDS.findall(text)
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    repeated = {i + k for starts in places.values() if len(starts) > 1 for i in starts for k in range(8)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_rules(spark, folder):
    texts = {d["doc_id"]: d["text"] for d in read(folder, "documents")}
    found = jobs.filter_by_quality_rules(spark, folder).collect()
    assert len(found) == len(texts)
    for r in found:
        expected = text_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.doc_id
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)


def test_mix(spark, folder):
    docs = {d["doc_id"]: d for d in read(folder, "documents")}
    sizes, taken, largest, target = Counter(), Counter(), Counter(), {}
    found = jobs.mix_document_sources(spark, folder).collect()
    assert len(found) == len(docs)
    for r in found:
        source = docs[r.doc_id]["source"]
        assert r.size == len(WORDS.findall(docs[r.doc_id]["text"] or "")) and 0 <= r.taken <= 3 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size)
        target[source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = targets(sizes, {s: 1 + i % 3 for i, s in enumerate(order)})
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - expected[s]) <= largest[s] / 2 + 1 for s in sizes)


def test_duplicate_vectors(spark, folder):
    rows = {r["vec_id"]: r["embedding"] for r in read(folder, "embeddings")}
    usable = {i: np.array(v, float) for i, v in rows.items() if v and None not in v}
    usable = {i: v / np.linalg.norm(v) for i, v in usable.items() if np.isfinite(v).all() and v.any()}
    linked = {i: set() for i in rows}
    for length in {len(v) for v in usable.values()}:
        ids = [i for i, v in usable.items() if len(v) == length]
        same = np.stack([usable[i] for i in ids])
        for a, b in np.argwhere(same @ same.T >= 0.9):
            if a != b:
                linked[ids[a]].add(ids[b])
    smallest = {}
    for i in sorted(rows):
        reached = [] if i in smallest else [i]
        while reached:
            if (j := reached.pop()) not in smallest:
                smallest[j] = i
                reached += linked[j]
    found = jobs.find_duplicate_embeddings(spark, folder).select("vec_id", "n_links", "component_id", "kept").collect()
    assert {tuple(r) for r in found} == {(i, len(linked[i]), smallest[i], smallest[i] == i) for i in rows}


def test_page_archives(spark, folder):
    pages = {p["page_id"]: (p["html"] or "").encode() for p in read(folder, "pages")}
    last = {payload: i for i, payload in sorted(pages.items())}
    role = lambda i, original: ("response", None) if i == original else ("revisit", original)
    expected = {
        (i, len(p), base64.b32encode(sha1(p).digest()).decode(), *role(i, last[p])) for i, p in pages.items()
    }
    assert {tuple(r) for r in jobs.archive_pages(spark, folder).collect()} == expected


def test_manifest(spark, folder):
    docs = read(folder, "documents")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {d["doc_id"]: digest(*(field(d[c]) for c in ("doc_id", "source", "lang", "n_chars", "text"))) for d in docs}
    groups, beside = defaultdict(list), defaultdict(str)
    for d in sorted(docs, key=lambda d: d["doc_id"]):
        groups[d["lang"]].append((leaf[d["doc_id"]], [d["doc_id"]]))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: climb(groups[g], 2, beside) for g in order}
    root = climb(list(subroots.values()), 2, beside)[0]
    found = {r.doc_id: r for r in jobs.verify_document_manifest(spark, folder).collect()}
    assert len(found) == len(docs)
    for d in docs:
        r = found[d["doc_id"]]
        changed = checksum(r.doc_id) % 7 == 0 and d["n_chars"] is not None
        proof = sha256(beside[r.doc_id].encode()).hexdigest()
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf[r.doc_id], subroots[d["lang"]][0], root, proof)
        assert r.verified == (r.folded_root == root) == (not changed)


def test_phrases(spark, folder):
    rows = [(d["lang"], d["text"]) for d in read(folder, "documents")]
    assert {tuple(r) for r in jobs.mine_document_phrases(spark, folder).collect()} == plain_phrases(rows, 30, 2000)


def test_benchmark_passages(spark, folder):
    docs = [(d["doc_id"], d["text"]) for d in read(folder, "documents")]
    items = [(b["item_id"], b["text"]) for b in read(folder, "benchmark")]
    expected = {
        (i, words, hit, len(held), sha256(",".join(held).encode()).hexdigest(), hit > 0)
        for i, words, hit, held in plain_passages(docs, items)
    }
    assert {tuple(r) for r in jobs.find_benchmark_passages(spark, folder).collect()} == expected
