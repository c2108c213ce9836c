"""Each stage's decisions take effect and leave the documents' columns alone."""

from __future__ import annotations

from collections import Counter

import numpy as np

import corpus_pipeline
from salescope.session import run_folder
from tests.llm.corpora import documents, junk, odd_documents, prose


def test_stages_on_a_small_corpus(spark):
    folder = run_folder(spark, "test_pipeline")
    good = [(i, prose(i, words=90), "en", f"s{i % 3}") for i in range(240)]
    copies = [(1000 + i, good[i][1].replace(" ", " also ", 1), "en", "s1") for i in range(20)]
    bad = [(2000 + i, junk(i), "en", "s2") for i in range(40)]
    documents(spark, good + copies + bad).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(
        [(i, 1) for i in range(0, 240, 2)], "doc_id long, quality int"
    ).write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, folder)
        assert after.schema == docs.schema, name
        after.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept[name] = Counter(r.doc_id for r in docs.collect())
    assert set(kept["quality_rules"]) == {r[0] for r in good + copies}
    assert len(kept["quality_classifier"]) >= 0.98 * 260
    assert set(kept["near_duplicates"]) <= {r[0] for r in good}
    assert max(kept["source_mixing"].values()) <= 3
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert Counter(r.doc_id for r in tokens) == kept["source_mixing"]
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.n_tokens > 0 for r in tokens)


def test_stages_survive_odd_and_empty_documents(spark):
    folder = run_folder(spark, "test_pipeline")
    spark.createDataFrame(
        [(1, 1), (None, 1), (3, None)], "doc_id long, quality int"
    ).write.parquet(f"{folder}/labels.parquet")
    for docs in (odd_documents(spark), odd_documents(spark).limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            after = stage(spark, docs, folder)
            assert name == "byte_bpe" or after.schema == docs.schema
            assert after.count() <= 3 * docs.count()
