"""A quality classifier: a two-layer network over pooled random-indexing vectors.

The logits are calibrated by temperature scaling on a held-out set (Guo et al., 2017), so the
scores can be interpreted as probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import Batches, to_list_array, mix64, sigmoid, slice_batches
from tillhouse.llm.corpus import texts
from tillhouse.llm.learning import (
    Adam,
    flatten_weights,
    sample_labelled_examples,
    unflatten_weights,
)
from tillhouse.llm.random_indexing import WordVectors, fit_word_vectors

STEPS = 3000
BATCH_SIZE = 256
LEARNING_RATE = 0.003
# Precision of the Gaussian prior on each weight (L2 regularisation strength).
WEIGHT_PRECISION = 1.0
# One in this many examples is held out to fit the temperature.
CALIBRATION_SHARE = 5
# Search grid for the log temperature, which has a standard normal prior.
LOG_TEMPERATURES = np.linspace(-2, 2, 201)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and one output logit."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    hidden: int

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, hidden: int) -> Network:
        """Train by minimising cross-entropy. With no examples, every logit is zero."""
        rng, (n_examples, n_features) = np.random.default_rng(0), features.shape
        w1 = rng.normal(0, n_features**-0.5, (n_features, hidden))
        weights = flatten_weights(w1, np.zeros(2 * hidden + 1))
        if not n_examples:
            return cls(np.zeros(n_features), np.ones(n_features), weights, hidden)
        network = cls(
            features.mean(axis=0), features.std(axis=0) + 1e-3, weights, hidden
        )
        optimiser = Adam(weights, LEARNING_RATE)
        for batch in rng.integers(n_examples, size=(STEPS, BATCH_SIZE)):
            gradient = network.gradient(features[batch], labels[batch])
            optimiser.descend(gradient + WEIGHT_PRECISION / n_examples * weights)
        return network

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(features)[-1]

    def gradient(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy, in the same layout as `weights`."""
        inputs, activations, logits = self._forward(features)
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        d_hidden = np.outer(d_logits, self._layers()[2]) * (activations > 0)
        return flatten_weights(
            inputs.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ activations,
            d_logits.sum(),
        )

    def _layers(self) -> list[np.ndarray]:
        n_features, hidden = len(self.centre), self.hidden
        return unflatten_weights(
            self.weights, (n_features, hidden), (hidden,), (hidden,), (1,)
        )

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self._layers()
        inputs = (features - self.centre) / self.spread
        activations = np.maximum(inputs @ w1 + b1, 0)
        return inputs, activations, activations @ w2 + b2


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network
    temperature: float


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, hidden: int = 32
) -> QualityModel:
    """Fit word vectors on all of `docs` and train the network on those with a `label`.

    The network is trained on the driver, using the pooled vectors of at most `max_examples`
    documents (about half a kilobyte each); see `sample_labelled_examples`.
    """
    vectors = fit_word_vectors(docs)

    def extract_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            pooled = vectors.pooled(batch["text"])
            column = to_list_array(
                pooled.ravel(), np.full(len(batch), vectors.n_features)
            )
            yield batch.select(["doc_id", "label"]).append_column("features", column)

    examples = sample_labelled_examples(docs, labels, max_examples)
    table = examples.mapInArrow(
        extract_features, "doc_id long, label int, features array<float>"
    ).toArrow()
    order = np.argsort(mix64(table["doc_id"].to_numpy()))
    features = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, vectors.n_features)
    )
    targets = table["label"].to_numpy()

    holdout_idx, train_idx = np.split(order, [len(order) // CALIBRATION_SHARE])
    network = Network.fit(features[train_idx], targets[train_idx], hidden)
    temperature = fit_temperature(
        network.logits(features[holdout_idx]), targets[holdout_idx]
    )
    return QualityModel(vectors, network, temperature)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability of label 1, for each row of `docs`.

    The score depends only on the text, so identical texts get the same score. A null or empty
    text is scored as the zero vector. Rows with a null or duplicate id are scored normally, and
    other columns are ignored. Texts are never truncated, and no shuffle is needed.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            logits = model.network.logits(
                model.vectors.pooled(batch["text"]).astype(float)
            )
            scores = sigmoid(logits / model.temperature)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return texts(docs).mapInArrow(score_batches, "doc_id long, score double")


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum a posteriori temperature by grid search, or 1 if there are no labels."""
    margins = np.where(labels == 1, logits, -logits).astype(float)
    losses = [
        np.logaddexp(0, -margins / np.exp(x)).sum() + x**2 / 2 for x in LOG_TEMPERATURES
    ]
    return float(np.exp(LOG_TEMPERATURES[np.argmin(losses)]))
