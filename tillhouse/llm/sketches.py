"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    positions_within_runs,
    window_hashes,
)
from tillhouse.llm.words import Words

EMPTY_BIN = np.iinfo(np.uint64).max
# The round number is stored above these low bits, so earlier rounds always give smaller values.
VALUE_BITS = 48


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text as sorted 64-bit hashes, concatenated into one array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of `width` words. A shorter text yields one shingle."""
        tokens = Words.of(pc.ascii_lower(texts))
        counts = tokens.counts
        word_hashes = tokens.hashes()
        # Zero-pad short texts to one full window. No word hashes to zero.
        padded_counts = np.where(counts > 0, np.maximum(counts, width), 0)
        starts = sizes_to_offsets(padded_counts)
        padded = np.zeros(starts[-1], np.uint64)
        padded[np.repeat(starts[:-1], counts) + positions_within_runs(counts)] = (
            word_hashes
        )

        sizes = np.maximum(padded_counts - width + 1, 0)
        hashes = window_hashes(padded, width)[
            np.repeat(starts[:-1], sizes) + positions_within_runs(sizes)
        ]
        for start, stop in pairwise(sizes_to_offsets(sizes)):
            hashes[start:stop].sort()
        rows = np.repeat(np.arange(len(sizes)), sizes)
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        return cls(hashes[is_first], np.bincount(rows[is_first], minlength=len(sizes)))

    def digests(self) -> list[bytes]:
        """Return a 16-byte digest of each set. Identical sets have the same digest."""
        ranges = pairwise(sizes_to_offsets(self.sizes))
        return [
            hashlib.sha256(self.hashes[start:stop]).digest()[:16]
            for start, stop in ranges
        ]

    def sketches(self, n_bins: int) -> np.ndarray:
        """Return a sketch of `n_bins` values per set, for estimating Jaccard similarity.

        Each round hashes every shingle to a bin and a value, and each bin keeps its minimum. A set
        is done once all its bins are filled, which takes a single round for a large set. After
        `n_bins` rounds, each further round assigns all shingles to one bin, so no bin stays empty.
        The estimate is the fraction of matching bins, which obeys Chernoff bounds as it would with
        independent hashes.
        """
        sketch = np.full((len(self.sizes), n_bins), EMPTY_BIN, np.uint64)
        hashes = self.hashes
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        for round_idx, seed in enumerate(
            np.arange(1, 2 * n_bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ):
            if not len(hashes):
                break
            rehashed = mix64(hashes + seed)
            bin_idx = (
                ((rehashed >> 32) * n_bins >> 32).view(np.int64)
                if round_idx < n_bins
                else round_idx - n_bins
            )
            values = (rehashed & (1 << VALUE_BITS) - 1) | round_idx << VALUE_BITS
            np.minimum.at(sketch.reshape(-1), rows * n_bins + bin_idx, values)

            active_rows = rows[np.diff(rows, prepend=-1) > 0]
            has_empty_bin = np.zeros(len(sketch), bool)
            has_empty_bin[active_rows] = (sketch[active_rows] == EMPTY_BIN).any(axis=1)
            hashes = hashes[has_empty_bin[rows]]
            rows = rows[has_empty_bin[rows]]
        return sketch


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return each sketch's LSH keys, hashing every band together with its band index."""
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(sketches), 1))
    for values in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = mix64(keys * GOLDEN_RATIO_64 + values)
    return keys.view(np.int64)
