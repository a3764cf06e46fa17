"""Template extraction: replace numbers, names and units in text with typed placeholders."""

from __future__ import annotations

from dataclasses import dataclass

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
from tillhouse.llm.words import Words, alphanumeric, between

LITERAL, NUMBER, NAME, UNIT = range(4)

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, weight, volume, time, currency, etc. Only treated as units after a number.
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles mph kph
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    ms sec second seconds min minute minutes h hr hour hours day days week weeks month months
    year years cent cents dollar dollars euro euros yen usd eur gbp percent degree degrees
    watt watts volt volts joule joules calorie calories kb mb gb
""".split()

# Common sentence-initial words, which are not treated as names even when capitalised.
OPENING_WORDS = """
    a after all an and are as at before but by calculate can do does each every find for from given
    he her his how i if in is it its let no of on she so suppose that the their then there these
    they this to we what when where which while who why with you
""".split()


@dataclass(frozen=True)
class Template:
    """Tokenized texts: each token's case-insensitive hash and kind, and token counts per text."""

    values: np.ndarray
    kinds: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Template:
        """Split texts into alphanumeric tokens, merging adjacent placeholders of the same kind.

        For example, `1,250.75`, `twenty-five` and `Mary Ann` each fill one slot. A name is a
        title-case word. A unit is a word in `UNIT_WORDS` that follows a number.
        """
        lowered = Words.of(pc.utf8_lower(texts), alphanumeric)
        hashes = lowered.hashes()
        positions = positions_within_runs(lowered.counts)
        lexicon_kinds = _lookup_token_kinds(hashes)
        is_number = between(lowered.data[lowered.starts], "0", "9") | (
            lexicon_kinds == NUMBER
        )

        kinds = np.zeros(len(hashes), np.uint8)
        kinds[
            _find_capitalised(Words.of(texts, alphanumeric), lowered)
            & (lexicon_kinds != LITERAL)
        ] = NAME
        kinds[(lexicon_kinds == UNIT) & np.roll(is_number, 1) & (positions > 0)] = UNIT
        kinds[is_number] = NUMBER

        is_adjacent = lowered.starts - np.roll(lowered.ends, 1) == 1
        is_continuation = (
            (kinds != LITERAL)
            & (kinds == np.roll(kinds, 1))
            & is_adjacent
            & (positions > 0)
        )
        head_idx = np.flatnonzero(~is_continuation)
        tail_idx = np.flatnonzero(is_continuation)
        merged = hashes[head_idx]
        group_ids = np.searchsorted(head_idx, tail_idx) - 1
        np.add.at(
            merged,
            group_ids,
            mix64(hashes[tail_idx] + (tail_idx - head_idx[group_ids]).view(np.uint64)),
        )
        return cls(
            merged, kinds[head_idx], np.diff(np.searchsorted(head_idx, lowered.offsets))
        )

    def wording_keys(self, width: int) -> np.ndarray:
        """Hash the window of `width` tokens at each position, without substituting placeholders."""
        return window_hashes(self.values, width)

    def template_keys(self, width: int) -> np.ndarray:
        """Hash each window using placeholders. Matches `wording_keys` for windows with no slots."""
        placeholders = mix64(np.arange(UNIT + 1))
        return window_hashes(
            np.where(self.kinds, placeholders[self.kinds], self.values), width
        )

    def locate(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each token index to the row of its text and its position within that text."""
        offsets = sizes_to_offsets(self.counts)
        rows = np.searchsorted(offsets, starts, "right") - 1
        return rows, starts - offsets[rows]

    def slot_counts(self, starts: np.ndarray, width: int) -> np.ndarray:
        cumulative_slots = sizes_to_offsets(self.kinds != LITERAL)
        return cumulative_slots[starts + width] - cumulative_slots[starts]

    def slot_patterns(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Hash the pattern of repeated slot values in each window.

        Each slot is encoded as the distance to the previous slot with the same value (Baker, 1993).
        Two windows get the same encoding if and only if their slot values map one-to-one.
        """
        window_idx = starts[:, None] + np.arange(width)
        values = self.values[window_idx]
        is_slot = self.kinds[window_idx] != LITERAL
        distances = np.zeros(window_idx.shape, np.uint64)
        for lag in range(width - 1, 0, -1):
            is_match = (
                (values[:, lag:] == values[:, :-lag])
                & is_slot[:, lag:]
                & is_slot[:, :-lag]
            )
            distances[:, lag:][is_match] = lag
        patterns = np.zeros(len(starts), np.uint64)
        for column in distances.T:
            patterns = mix64(patterns * GOLDEN_RATIO_64 + column)
        return patterns


def _lookup_token_kinds(hashes: np.ndarray) -> np.ndarray:
    """Look up each token's kind in the word lists, defaulting to `NAME`."""
    word_lists = {NUMBER: NUMBER_WORDS, UNIT: UNIT_WORDS, LITERAL: OPENING_WORDS}
    lexicon = Words.of(pa.array([" ".join(entries) for entries in word_lists.values()]))
    kinds = np.append(np.repeat(list(word_lists), lexicon.counts), NAME).astype(
        np.uint8
    )
    return kinds[
        pc.index_in(hashes, pa.array(lexicon.hashes())).fill_null(-1).to_numpy()
    ]


def _find_capitalised(original: Words, lowered: Words) -> np.ndarray:
    """Return a mask of tokens where lowercasing changes the first character but not the last."""

    def bytes_differ(original_idx: np.ndarray, lowered_idx: np.ndarray) -> np.ndarray:
        return original.data[original_idx] != lowered.data[lowered_idx]

    is_multibyte = original.data[original.starts] >= 0x80
    second_byte_differs = is_multibyte & bytes_differ(
        original.starts + 1, lowered.starts + 1
    )
    starts_uppercase = (
        bytes_differ(original.starts, lowered.starts) | second_byte_differs
    )
    return starts_uppercase & ~bytes_differ(original.ends - 1, lowered.ends - 1)
