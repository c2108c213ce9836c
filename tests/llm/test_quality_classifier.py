"""Held-out accuracy without any labelled bad document, and odd inputs."""

from __future__ import annotations

import numpy as np

from salescope.llm.quality_classifier import (
    estimated_prior,
    features,
    half_models,
    score_counts,
    score_cuts,
    score_quality,
    slope_of_sample,
    slope_over_all,
    train_quality_model,
)
from tests.llm.corpora import documents, junk, odd_documents, prose


def test_separates_unlabelled_text(spark):
    rows = [(i, junk(i) if i % 4 == 0 else prose(i)) for i in range(800)]
    docs = documents(spark, rows, "doc_id long, text string")
    model = train_quality_model(docs, docs.where("doc_id % 4 = 1").select("doc_id"))
    assert 0.6 < model.prior < 0.9  # three quarters are good
    fresh = documents(
        spark, [(i, junk(i) if i % 2 else prose(i)) for i in range(5000, 5200)], "doc_id long, text string"
    )
    right = [(r.score >= 0.7) == (r.doc_id % 2 == 0) for r in score_quality(fresh, model).collect()]
    assert np.mean(right) > 0.97


def test_prior_of_known_mixtures():
    generator = np.random.default_rng(3)
    good = generator.normal(3, 1, 4000)
    for share in (0.3, 0.7):
        mixed = np.concatenate(
            [generator.normal(3, 1, int(4000 * share)), generator.normal(-3, 1, int(4000 * (1 - share)))]
        )
        assert abs(estimated_prior(good, mixed) - share) < 0.08


def test_share_of_good_text_is_counted_over_all_documents(spark):
    texts = [junk(i) if i % 4 == 0 else prose(i) for i in range(600)]
    rows = features(texts)
    models = half_models(rows[1:80:2], rows[:80], splits=1)
    docs = documents(spark, list(enumerate(texts)), "doc_id long, text string")
    counts = score_counts(docs, "text", models, np.zeros_like(rows[0]), np.ones_like(rows[0]))
    assert counts.sum(1).tolist() == [600, 600]
    for (w, b, good), times in zip(models, counts, strict=True):
        whole = estimated_prior(good, rows @ w + b)
        assert abs(estimated_prior(good, np.append(-np.inf, score_cuts(good)), times) - whole) < 0.01


def test_odd_documents_get_scores(spark):
    docs = odd_documents(spark)
    model = train_quality_model(docs, docs.select("doc_id"))
    scored = score_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "lang", "source", "kept", "score"]
    assert scored.count() == docs.count() == scored.where("score BETWEEN 0 AND 1").count()


def test_nothing_trusted_or_empty_tables(spark):
    docs = documents(spark, [(1, "a b c", None, None)])
    model = train_quality_model(docs, docs.limit(0))
    assert [r.score for r in score_quality(docs, model).collect()] == [0.5]
    assert score_quality(docs.limit(0), model).count() == 0


def test_slope_over_all_documents(spark):
    texts = [junk(i) if i % 4 == 0 else prose(i) for i in range(300)] + [None]
    rows = features([t or "" for t in texts])
    mean, scale = rows.mean(0), rows.std(0) + np.float32(0.01)
    w = np.random.default_rng(1).normal(size=len(mean) + 1) / 10
    docs = documents(spark, list(enumerate(texts)), "doc_id long, text string")
    found = slope_over_all(docs.repartition(5), "text", w, mean, scale)
    assert np.allclose(found, slope_of_sample((rows - mean) / scale, w), atol=1e-4)
