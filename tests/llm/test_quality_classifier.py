"""The quality classifier: features and model against plain versions, and accuracy on texts it never saw."""

from __future__ import annotations

import numpy as np
import pytest

from actigrid.llm import quality_classifier as qc


def test_fit_reaches_the_least_loss():
    """The dual value equals the primal one only at the optimum; the loss must also beat nearby weights."""
    draw = np.random.default_rng(0)
    good = np.arange(60) % 3 > 0
    texts = [np.unique(draw.integers(0, 30, 12) + (8 if label else 0)) for label in good]
    ratio, weights, bias = qc.fit_weights(texts, good, epochs=300)
    vectors = np.zeros((60, len(ratio)))
    for row, features in zip(vectors, texts):
        row[features] = qc.unit(ratio[features])
    cost = np.where(good, 60 / 2 / good.sum(), 60 / 2 / (~good).sum())

    def loss(w, b):
        return (w @ w + b * b) / 2 + cost @ np.maximum(0, 1 - np.where(good, 1, -1) * (vectors @ w + b))

    least = loss(weights, bias)
    for _ in range(300):
        step = np.where(weights != 0, draw.normal(size=len(weights)), 0) * 0.02
        assert loss(weights + step, bias + draw.normal() * 0.02) > least - 1e-3


@pytest.fixture(scope="module")
def judged(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    return qc.document_quality_scores(spark, medium_dir).join(labels, "doc_id", "left").toPandas()


def test_held_out_accuracy(judged):
    assert judged["score"].between(0, 1).all() and (judged["predicted"] == (judged["score"] >= 0.5)).all()
    unseen = judged[judged["held_out"] & judged["quality"].notna()]
    for quality in (0, 1):
        rows = unseen[unseen["quality"] == quality]
        assert len(rows) > 10 and (rows["predicted"] == quality).mean() >= 0.95
