"""Word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000), pooled by document.

Every term has a fixed sparse random index vector. Its context vector is the sum of the index
vectors of its neighbours over the whole corpus, so terms in similar contexts get similar vectors.
Each word maps to two terms: the word itself and its shape (the class of its first character, plus
its last two bytes), which provides a representation for out-of-vocabulary words. Terms are hashed
into a fixed-size table, so no vocabulary is stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    Batches,
    mix64,
    slice_batches,
    sum_over_partitions,
    window_hashes,
)
from tillhouse.llm.corpus import texts
from tillhouse.llm.words import Words, between

# Number of non-zero (+1 or -1) entries in an index vector.
NONZEROS = 4
# N-grams of these lengths also get index vectors, so that pooling captures word order.
RUN_LENGTHS = (1, 2, 4)
# Number of vectors gathered at a time during pooling.
POOLING_CHUNK_SIZE = 1 << 14


@dataclass(frozen=True)
class WordVectors:
    """An embedding table of hashed terms: words in the first half, word shapes in the second."""

    table: np.ndarray

    @property
    def n_features(self) -> int:
        return 2 * self.table.shape[1] + len(RUN_LENGTHS) + 2

    def pooled(self, text: pa.Array) -> np.ndarray:
        """Return each text's mean word and shape vectors, coherence, repeat rate and log length.

        The repeat rate is the fraction of words equal to the previous word. It is the noise-free
        equivalent of the mean dot product of adjacent index vectors.
        """
        tokens = Words.of(text)
        rows = tokens.rows()
        hashes = tokens.hashes()
        counts = np.maximum(tokens.counts, 1)
        terms = _term_indices(tokens, hashes, len(self.table) // 2)
        means = [
            self._sums(indices, tokens.offsets) / counts[:, None] for indices in terms
        ]
        coherence = [
            self._coherence(tokens, rows, hashes, length) for length in RUN_LENGTHS
        ]
        left = tokens.window_starts(2)
        n_repeats = np.bincount(
            rows[left[hashes[left] == hashes[left + 1]]], minlength=len(text)
        )
        features = [*means, *coherence, n_repeats / counts, np.log1p(tokens.counts)]
        return np.column_stack(features).astype(np.float32)

    def _sums(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(offsets) - 1, self.table.shape[1]))
        for row, (start, stop) in enumerate(pairwise(offsets)):
            for chunk_start in range(start, stop, POOLING_CHUNK_SIZE):
                chunk = terms[chunk_start : min(chunk_start + POOLING_CHUNK_SIZE, stop)]
                sums[row] += np.ones(len(chunk), np.float32) @ self.table.take(
                    chunk, axis=0
                )
        return sums

    def _coherence(
        self, tokens: Words, rows: np.ndarray, hashes: np.ndarray, length: int
    ) -> np.ndarray:
        """Return log(squared norm / n-gram count) of each text's summed n-gram index vectors.

        Distinct n-grams are nearly orthogonal and score about zero. If each occurs k times, the
        score is about log k.
        """
        n_dims = 8 * self.table.shape[1]
        starts = tokens.window_starts(length)
        dims, signs = _hash_to_dimension_and_sign(
            window_hashes(hashes, length)[starts], n_dims
        )
        sums = np.bincount(
            rows[starts] * n_dims + dims, signs, len(tokens.counts) * n_dims
        )
        n_ngrams = np.maximum(tokens.counts - length + 1, 0)
        return np.log(
            ((sums.reshape(-1, n_dims) ** 2).sum(axis=1) + 1) / (n_ngrams + 1)
        )


def fit_word_vectors(
    docs: DataFrame, n_buckets: int = 1 << 13, dimensions: int = 64
) -> WordVectors:
    """Fit word vectors on the full texts. Each task emits one table of partial context sums.

    A term's vector is the sum of its index vector and its context vector, both L2-normalised. The
    component common to all terms is first projected out of the context vector.
    """
    dims, signs = _hash_to_dimension_and_sign(
        mix64(np.arange(1, 2 * n_buckets * NONZEROS + 1)), dimensions
    )
    dims, signs = dims.reshape(NONZEROS, -1), signs.reshape(NONZEROS, -1)
    table_size = 2 * n_buckets * dimensions

    def accumulate_contexts(batches: Batches) -> np.ndarray:
        contexts = np.zeros(table_size)
        for batch in slice_batches(batches):
            tokens = Words.of(batch["text"])
            left = tokens.window_starts(2)
            for terms in _term_indices(tokens, tokens.hashes(), n_buckets):
                pairs = np.sort(terms[left] * 2 * n_buckets + terms[left + 1])
                unique_idx = np.flatnonzero(np.diff(pairs, prepend=-1))
                bigrams = np.divmod(pairs[unique_idx], 2 * n_buckets)
                counts = np.diff(unique_idx, append=len(pairs))
                for (term, neighbour), entry in product(
                    (bigrams, bigrams[::-1]), range(NONZEROS)
                ):
                    flat_idx = term * dimensions + dims[entry, neighbour]
                    np.add.at(contexts, flat_idx, signs[entry, neighbour] * counts)
        return contexts

    context_sums = sum_over_partitions(
        texts(docs).select("text"), accumulate_contexts, table_size
    )
    contexts = context_sums.reshape(2, n_buckets, dimensions)
    mean_direction = _l2_normalise(contexts.sum(axis=1, keepdims=True))
    contexts = (
        contexts
        - (contexts * mean_direction).sum(axis=2, keepdims=True) * mean_direction
    )

    index = np.zeros((2 * n_buckets, dimensions))
    np.add.at(index, (np.arange(2 * n_buckets), dims), signs)
    return WordVectors(
        (_l2_normalise(index) + _l2_normalise(contexts.reshape(index.shape))).astype(
            np.float32
        )
    )


def _term_indices(
    tokens: Words, hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table indices of each word and of its shape."""
    first = tokens.data[tokens.starts]
    last = tokens.data[tokens.ends - 1]
    char_class = (
        between(first, "a", "z")
        + 2 * between(first, "A", "Z")
        + 3 * between(first, "0", "9")
    )
    second_last = np.where(
        tokens.ends - tokens.starts > 1, tokens.data[tokens.ends - 2], 0
    )
    shape_hashes = mix64(
        (char_class << 16) + (second_last.astype(np.int64) << 8) + last
    )
    return (
        _hash_to_range(hashes, n_buckets),
        _hash_to_range(shape_hashes, n_buckets) + n_buckets,
    )


def _hash_to_dimension_and_sign(
    hashes: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to a dimension index and a sign (+1 or -1)."""
    return _hash_to_range(hashes, dimensions), (hashes & 1).view(np.int64) * 2.0 - 1


def _hash_to_range(hashes: np.ndarray, size: int) -> np.ndarray:
    return ((hashes >> 32) * size >> 32).view(np.int64)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)
