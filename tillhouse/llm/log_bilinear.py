"""A log-bilinear trigram model (Mnih and Hinton, 2007), trained by noise-contrastive estimation.

The embeddings of the two context symbols are projected by position-specific matrices and summed
to predict the target embedding. A symbol's score is the dot product of its embedding with that
prediction, plus a bias. Training only has to distinguish observed symbols from unigram noise
(Mnih and Teh, 2012); scoring uses the exact softmax.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    Batches,
    positions_within_runs,
    sigmoid,
    slice_batches,
    sum_over_partitions,
)
from tillhouse.llm.learning import Adam, flatten_weights, unflatten_weights

# End-of-text symbol, also used to pad the context at the start of a text.
END = 0
SYMBOL_TYPE = np.dtype("<u2")

NOISE_SAMPLES = 2
# Size of the noise sampling table, where each symbol appears in proportion to its probability.
NOISE_TABLE_SIZE = 1 << 16
# Bytes of symbols in a task's trigram shuffle buffer, and gradient steps per buffer.
SHUFFLE_BYTES, STEPS = 4 << 20, 40
LEARNING_RATE = 0.03


class Trigrams(NamedTuple):
    older: np.ndarray
    newer: np.ndarray
    target: np.ndarray

    @classmethod
    def of(cls, encoded: pa.Array) -> Trigrams:
        """Build one trigram per symbol from texts encoded as binary strings of two-byte symbols."""
        lengths = pc.binary_length(encoded).to_numpy() // SYMBOL_TYPE.itemsize
        target = np.frombuffer(b"".join(encoded.to_pylist()), SYMBOL_TYPE)
        positions = positions_within_runs(lengths)
        return cls(
            *(np.where(positions < lag, END, np.roll(target, lag)) for lag in (2, 1)),
            target,
        )

    def take(self, indices: np.ndarray) -> Trigrams:
        return Trigrams(*(symbols[indices].astype(np.intp) for symbols in self))


@dataclass(frozen=True)
class LogBilinear:
    """Model parameters. Learned biases are added to the log of `noise`, the unigram distribution."""

    noise: np.ndarray
    dimensions: int
    weights: np.ndarray

    @classmethod
    def untrained(cls, noise: np.ndarray, dimensions: int) -> LogBilinear:
        """Initialise a model with zero target embeddings, so it predicts the unigram distribution."""
        contexts = np.random.default_rng(0).normal(0, 0.1, (len(noise), dimensions))
        projections = np.stack([np.eye(dimensions), np.eye(dimensions)])
        targets_and_biases = np.zeros((len(noise), dimensions + 1))
        return cls(
            noise,
            dimensions,
            flatten_weights(contexts, projections, targets_and_biases),
        )

    def gradient(self, trigrams: Trigrams, noise_samples: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean NCE loss. `noise_samples` has one row per sample."""
        contexts, projections, targets, _ = self._parts()
        n_symbols = len(self.noise)
        predicted = contexts @ projections
        symbols = np.vstack([trigrams.target, noise_samples])
        pair_indices = [
            (context * n_symbols + symbols).ravel() for context in trigrams[:2]
        ]
        scores = sum(
            table.ravel()[idx] for table, idx in zip(self.pair_scores(), pair_indices)
        )
        errors = sigmoid(scores - np.float32(np.log(len(noise_samples))))
        errors[: len(trigrams.target)] -= 1

        # Aggregate errors by (context, target) pair first, so only small dense products remain.
        pair_errors = np.zeros((2, n_symbols, n_symbols), np.float32)
        for sums, idx in zip(pair_errors, pair_indices):
            np.add.at(sums.ravel(), idx, errors)
        prediction_grad = pair_errors @ targets
        gradient = flatten_weights(
            (prediction_grad @ projections.swapaxes(1, 2)).sum(axis=0),
            contexts.T @ prediction_grad,
            pair_errors[0].T @ predicted[0] + pair_errors[1].T @ predicted[1],
            pair_errors[0].sum(axis=0),
        )
        return gradient / len(trigrams.target)

    def pair_scores(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the additive (context, target) score matrices for the older and newer positions."""
        contexts, projections, targets, biases = self._parts()
        older, newer = (contexts @ projection @ targets.T for projection in projections)
        return older + biases, newer

    def normalised(self) -> NormalisedModel:
        """Precompute the softmax normaliser for every context.

        Scores are additive across positions, so a single matrix product covers all contexts.
        """
        older, newer = (table.astype(float) for table in self.pair_scores())
        older += np.log(self.noise)
        older, newer = (
            table - table.max(axis=1, keepdims=True) for table in (older, newer)
        )
        return NormalisedModel(older, newer, np.log(np.exp(older) @ np.exp(newer).T))

    def _parts(self) -> list[np.ndarray]:
        n_symbols, dim = len(self.noise), self.dimensions
        return unflatten_weights(
            self.weights,
            (n_symbols, dim),
            (2, dim, dim),
            (n_symbols, dim),
            (n_symbols,),
        )


class NormalisedModel(NamedTuple):
    """Score matrices with the log-sum-exp normaliser for each context."""

    older: np.ndarray
    newer: np.ndarray
    log_sums: np.ndarray

    def log10_probabilities(self, trigrams: Trigrams) -> np.ndarray:
        older, newer, target = trigrams
        scores = self.older[older, target] + self.newer[newer, target]
        return (scores - self.log_sums[older, newer]) / np.log(10)


def train(
    encoded: DataFrame, model: LogBilinear, n_shards: int, epochs: int
) -> LogBilinear:
    """Train on every text in the `symbols` column using local updates and parameter averaging.

    Each epoch splits the texts into `n_shards` shards by hash. For each shard, every task trains
    its own copy of the model, and the copies are averaged, weighted by the number of symbols
    processed. The learning rate decays linearly. A retried task draws the same noise samples.
    """
    n_rounds = n_shards * epochs
    for round_idx in range(n_rounds):
        shard = encoded.filter(
            F.pmod(F.xxhash64("symbols"), F.lit(n_shards)) == round_idx % n_shards
        )
        train_fn = partial(
            _train_partition, model, LEARNING_RATE * (1 - round_idx / n_rounds)
        )
        totals = sum_over_partitions(
            shard.select("symbols"), train_fn, len(model.weights) + 1
        )
        if totals[-1]:
            model = replace(
                model, weights=(totals[:-1] / totals[-1]).astype(np.float32)
            )
    return model


def _train_partition(model: LogBilinear, rate: float, batches: Batches) -> np.ndarray:
    """Train for one pass and return the weights scaled by the symbol count, followed by that count."""
    model = replace(model, weights=model.weights.copy())
    total_count = 0
    optimiser = Adam(model.weights, rate)
    quantiles = (np.arange(NOISE_TABLE_SIZE) + 0.5) / NOISE_TABLE_SIZE
    noise_table = np.searchsorted(np.cumsum(model.noise), quantiles)
    for batch in slice_batches(batches, "symbols", SHUFFLE_BYTES):
        trigrams = Trigrams.of(batch["symbols"])
        count = len(trigrams.target)
        rng = np.random.default_rng([count, int(trigrams.target.sum())])
        for minibatch in np.array_split(rng.permutation(count), min(STEPS, count)):
            noise_indices = rng.integers(
                NOISE_TABLE_SIZE, size=(NOISE_SAMPLES, len(minibatch))
            )
            optimiser.descend(
                model.gradient(trigrams.take(minibatch), noise_table[noise_indices])
            )
        total_count += count
    return np.append(model.weights.astype(float) * total_count, total_count)
