from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    add_conflicting_columns,
    get_fold,
    random_words,
    random_sentence,
    table,
)
from tests.support import rows
from tillhouse.llm import jobs
from tillhouse.llm.arrays import sigmoid
from tillhouse.llm.corpus import read_table
from tillhouse.llm.quality_classifier import (
    Network,
    fit_quality,
    fit_temperature,
    score_quality,
)
from tillhouse.llm.random_indexing import fit_word_vectors

LABEL_SCHEMA = "doc_id long, label int"


def test_words_in_same_context_have_similar_vectors(spark):
    texts = [f"drink {drink} slowly" for drink in ("tea", "coffee")] + [
        "mend fences today"
    ]
    vectors = fit_word_vectors(
        table(spark, enumerate([*texts, random_sentence(5000, 1)])), dimensions=128
    )
    tea, coffee, fences = vectors.pooled(pa.array(["tea", "coffee", "fences"]))[:, :128]
    assert tea @ coffee > 0.8 > 0.4 > abs(tea @ fences)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20, 3))
    labels = rng.integers(2, size=20)
    network = Network(np.zeros(3), np.ones(3), rng.normal(size=21), hidden=4)

    def compute_loss(delta: np.ndarray) -> float:
        logits = replace(network, weights=network.weights + delta).logits(features)
        return np.logaddexp(0, np.where(labels, -logits, logits)).mean()

    expected = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6 for step in 1e-6 * np.eye(21)
    ]
    assert network.gradient(features, labels) == pytest.approx(expected, abs=1e-5)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(2).normal(size=(2000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = Network.fit(features[:1000], labels[:1000], hidden=16)
    assert ((network.logits(features[1000:]) > 0) == labels[1000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_handles_edge_case_rows(spark):
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)]
    data = [
        (doc_id, (" " if label else "!! ").join(random_words(40 + doc_id, doc_id)))
        for doc_id, label in labels
    ]
    edge_cases = [(None, random_sentence(90, 900)), (900, None), (901, "")]
    edge_cases += [(902, "!! ".join(random_words(90, 902)))] * 2
    labels += [(None, 1), (900, None), (901, 7), (0, 0)]
    model = fit_quality(
        add_conflicting_columns(table(spark, data + edge_cases)),
        table(spark, labels, LABEL_SCHEMA),
    )

    docs = add_conflicting_columns(
        table(spark, [*edge_cases, (903, random_sentence(200_000, 3))])
    )
    scores = [score for _, score in rows(score_quality(docs, model))]
    assert scores[0] > 0.9 and scores[3] == scores[4] < 0.1 and scores[1] == scores[2]
    assert all(0 <= score <= 1 for score in scores)
    assert rows(score_quality(docs.limit(0), model)) == []


def test_score_defaults_to_half_without_training_data(spark):
    model = fit_quality(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert rows(score_quality(table(spark, [(1, "a b")]), model)) == [(1, 0.5)]


def test_job_is_accurate_and_calibrated_on_held_out_fold(spark, samples):
    sf_dir = str(samples / "sf0.1")
    scored_df = jobs.quality_scores(spark, sf_dir)
    scored_df = scored_df.join(
        read_table(spark, sf_dir, "labels"), "doc_id", "left"
    ).toPandas()
    assert list(scored_df.held_out) == [
        get_fold(doc_id, 5) == 0 for doc_id in scored_df.doc_id
    ]
    assert (scored_df.predicted == (scored_df.score >= 0.3)).all()
    held_out_df = scored_df[scored_df.held_out].dropna()
    assert (held_out_df.predicted == held_out_df.quality).mean() > 0.97
    assert abs(held_out_df.score.mean() - held_out_df.quality.mean()) < 0.02
