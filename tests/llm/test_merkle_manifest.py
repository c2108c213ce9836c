"""Manifests against hashing the trees node by node, with pairs and with runs of three."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from salescope.llm.merkle_manifest import build_manifest, fold_proof, proof_text, record_digest
from tests.llm.corpora import odd_documents


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[tuple[str, list[int]]], fanout: int, beside: dict[int, str]) -> tuple[str, list[int]]:
    """The top of the tree over ``nodes``, each with the rows below it; adds to every row's siblings."""
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), fanout):
            run = nodes[i : i + fanout]
            for node in run:
                for row in node[1]:
                    beside[row] += "".join(other[0] for other in run if other is not node)
            above.append((digest(*(n[0] for n in run)), [row for n in run for row in n[1]]))
        nodes = above
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 3])
def test_every_row_is_proved(spark, fanout):
    rows = [(i, ["en", "de", None, "é"][min(i % 7, 3)], f"text {i}") for i in range(90)] + [(200, "alone", "x")]
    docs = spark.createDataFrame(rows, "id long, lang string, text string")
    leaves = docs.withColumn("leaf", record_digest(F.col("id"), F.col("lang"), F.col("text"))).withColumn("root", F.lit(1))
    found = build_manifest(leaves, "leaf", "lang", ["id"], fanout).select(
        "*",
        proof_text(F.col("proof")).alias("siblings"),
        fold_proof(F.col("leaf"), F.col("proof")).alias("folded"),
        fold_proof(F.sha2("leaf", 256), F.col("proof")).alias("forged"),
    ).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups, beside = defaultdict(list), defaultdict(str)
    for i, lang, text in rows:
        groups[lang].append((digest(field(i), field(lang), field(text)), [i]))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = [climb(groups[g], fanout, beside) for g in order]
    root = climb(subroots, fanout, beside)[0]
    assert len(found) == len(rows)
    for r in found:
        assert (r.subroot, r.root, r.siblings) == (subroots[order.index(r.lang)][0], root, beside[r.id])
        assert r.folded == root and r.forged != root


def test_odd_rows_and_empty_table(spark):
    leaves = odd_documents(spark).withColumn("leaf", record_digest(F.col("doc_id"), F.col("text")))
    found = build_manifest(leaves, "leaf", "source", ["doc_id"])
    proved = found.where(fold_proof(F.col("leaf"), F.col("proof")) == F.col("root"))
    assert proved.count() == leaves.count()
    assert found.select("root").distinct().count() == 1
    assert build_manifest(leaves.where("false"), "leaf", "source", ["doc_id"]).count() == 0
