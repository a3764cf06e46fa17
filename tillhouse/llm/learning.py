"""Shared training utilities: sampling of labelled examples and the Adam optimiser."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import Batches, sizes_to_offsets, slice_batches
from tillhouse.llm.corpus import sample_labels, deduplicate_by_id, staged, texts
from tillhouse.llm.sketches import ShingleSets

# Words per shingle. Texts with the same minimum shingle hash are treated as duplicates.
FAMILY_SHINGLE_WIDTH = 5


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_examples` documents; see `sample_labels`.

    Exact duplicates and most near-duplicates are reduced to one example per label. Otherwise the
    model would overfit to the words of a page that was crawled many times.
    """
    candidates = texts(docs).join(sample_labels(labels, max_examples), "doc_id")
    minhash_keys = candidates.mapInArrow(
        _compute_minhash_keys, "doc_id long, label int, family long"
    )
    representatives = minhash_keys.groupBy("family", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    representatives = staged(representatives.select("doc_id", "label").distinct())
    return deduplicate_by_id(texts(docs).join(F.broadcast(representatives), "doc_id"))


def _compute_minhash_keys(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        sets = ShingleSets.of(batch["text"], FAMILY_SHINGLE_WIDTH)
        min_hashes = np.append(sets.hashes.view(np.int64), 0)[
            sizes_to_offsets(sets.sizes)[:-1]
        ]
        keys = np.where(sets.sizes > 0, min_hashes, 0)
        yield batch.select(["doc_id", "label"]).append_column("family", pa.array(keys))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a flat weight array in place."""

    MEAN_DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.99, 1e-8

    def __init__(self, weights: np.ndarray, rate: float):
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def descend(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += (1 - self.MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self.SQUARE_DECAY) * (gradient**2 - self._square)
        first_moment = self._mean / (1 - self.MEAN_DECAY**self._steps)
        second_moment = self._square / (1 - self.SQUARE_DECAY**self._steps)
        self._weights -= (
            self._rate * first_moment / (np.sqrt(second_moment) + self.EPSILON)
        )


def unflatten_weights(
    weights: np.ndarray, *shapes: tuple[int, ...]
) -> list[np.ndarray]:
    """Split a flat array into consecutive views with the given shapes, without copying."""
    parts = np.split(weights, np.cumsum([np.prod(shape) for shape in shapes])[:-1])
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]


def flatten_weights(*parts: np.ndarray) -> np.ndarray:
    return np.concatenate([part.ravel() for part in parts], dtype=np.float32)
