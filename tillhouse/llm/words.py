"""Tokenize and hash a batch of texts within a task, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    positions_within_runs,
)

# Words are hashed in 8-byte chunks (limbs). The masks select the first 0 to 8 bytes of a limb.
LIMB = 8
LIMB_MASKS = np.array([(1 << 8 * size) - 1 for size in range(LIMB + 1)], np.uint64)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters and digits, and non-ASCII bytes outside punctuation blocks."""
    mask = (data >= 0x80) | between(data | 0x20, "a", "z") | between(data, "0", "9")
    # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general and E3 80 for CJK punctuation.
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero(((data[:-1] | 1) == 0xE3) & (data[1:] == 0x80))
    mask[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    return mask


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words stored as byte ranges of a shared buffer.

    Text `i` starts at byte `bounds[i]` and is followed by one separator space. Its word indices
    run from `offsets[i]` to `offsets[i + 1]`, exclusive.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space,
    ) -> Words:
        """Split texts into runs of bytes that satisfy `is_word_byte`. Null texts have no words."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        bounds = sizes_to_offsets(pc.binary_length(padded).to_numpy())
        data = np.full(bounds[-1] + LIMB, ord(" "), np.uint8)
        data[:-LIMB] = np.frombuffer(padded.buffers()[2], np.uint8, bounds[-1])
        edges = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the first word index of every sliding window of `width` words within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(self.offsets[:-1], window_counts) + positions_within_runs(
            window_counts
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        limbs = np.ndarray(len(self.data) - LIMB + 1, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = limbs[self.starts] & LIMB_MASKS[np.minimum(sizes, LIMB)]
        hashes += sizes.view(np.uint64) * GOLDEN_RATIO_64

        long_words = np.flatnonzero(sizes > LIMB)
        n_extra_limbs = (sizes[long_words] - 1) // LIMB
        word_ids = np.repeat(long_words, n_extra_limbs)
        limb_offsets = (positions_within_runs(n_extra_limbs) + 1) * LIMB
        extra_limbs = (
            limbs[self.starts[word_ids] + limb_offsets]
            & LIMB_MASKS[np.minimum(sizes[word_ids] - limb_offsets, LIMB)]
        )
        np.add.at(
            hashes,
            word_ids,
            mix64(extra_limbs + limb_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return mix64(hashes)

    def strings(self) -> pa.Array:
        word_mask = _range_mask(len(self.data), self.starts, self.ends)
        return _to_string_array(self.data[word_mask], self.ends - self.starts)

    def passage(self, first: int, last: int) -> str:
        """Return the text from word `first` to word `last`, inclusive."""
        return (
            self.data[self.starts[first] : self.ends[last]]
            .tobytes()
            .decode(errors="replace")
        )

    def without(self, to_remove: np.ndarray) -> pa.Array:
        """Return the texts with the selected words and their trailing whitespace removed."""
        text_ends = self.bounds[1:] - 1
        rows = self.rows()[to_remove]
        starts = self.starts[to_remove]
        stops = np.minimum(
            np.append(self.starts, len(self.data))[1:][to_remove], text_ends[rows]
        )
        keep_mask = ~_range_mask(self.bounds[-1], starts, stops)
        keep_mask[text_ends] = False
        removed_bytes = np.bincount(rows, stops - starts, len(text_ends)).astype(
            np.int64
        )
        return _to_string_array(
            self.data[:-LIMB][keep_mask], text_ends - self.bounds[:-1] - removed_bytes
        )


def _range_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true inside the ranges, which must not overlap."""
    deltas = np.zeros(size, np.int8)
    deltas[starts] += 1
    deltas[stops] -= 1
    return np.cumsum(deltas, dtype=np.int8).view(bool)


def _to_string_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32))
    return pa.StringArray.from_buffers(len(sizes), offsets, pa.py_buffer(data))
