"""Detect benchmark contamination, including items with altered numbers, names or units.

Documents and benchmark items are split into token windows. Each window is hashed twice: verbatim,
and as a template with typed placeholders. These hashes are the join keys. A template match also
requires consistent slots: values must be equal in the document if and only if they are equal in
the item.

A bounded-size Bloom filter drops nearly all corpus windows before the join, so the benchmark can
be of any size. Benchmark windows are deduplicated, so the join does not fan out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import Batches, slice_batches
from tillhouse.llm.corpus import (
    select_texts_with_unique_ids,
    deduplicate_by_id,
    staged,
    texts,
)
from tillhouse.llm.templates import Template
from tillhouse.operators.joins import lookup

# Log2 of the maximum filter size in bits (16 MB), and the target number of bits per window.
MAX_FILTER_BITS, BITS_PER_WINDOW = 27, 1024
# Maximum number of windows per output batch.
WINDOW_CHUNK_SIZE = 1 << 16

WINDOW_SCHEMA = (
    "doc_id long, start long, width int, key long, pattern long, wording long"
)


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching benchmark items.

    A match spans `window` tokens. Shorter items must match in full and have at least
    `min_item_tokens` tokens. A template with fewer than `min_literals` non-slot tokens, such as a
    row of numbers, is too generic and only matches verbatim.
    """

    window: int = 10
    min_item_tokens: int = 6
    min_literals: int = 5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Flag each `doc_id` as `contaminated` if it matches a benchmark item (`item_id`, `text`).

    - `item_ids`: the matched items. A window shared by several is attributed to the smallest id.
    - `window_starts`: the zero-based token offsets of the matching windows.
    - `n_reparameterised`: the number of those windows that match only with different slot values.

    Case and punctuation are ignored. Null, empty and very short texts on either side never match,
    and an empty benchmark yields no matches. Items with a null id still flag documents but are not
    listed. Documents with a null id are dropped, and duplicate ids keep the row with the greatest
    text. Other columns are ignored. Texts are searched in full, without truncation.
    """
    docs = select_texts_with_unique_ids(docs)
    by_start = _find_matches(docs, benchmark, settings).groupBy("doc_id", "start")
    windows = by_start.agg(
        F.collect_set("item_id").alias("items"), F.max("same").alias("same")
    )
    doc_matches = windows.groupBy("doc_id").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "items"
        ),
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.count_if(~F.col("same")).alias("changed"),
    )
    return (
        docs.select("doc_id")
        .join(doc_matches, "doc_id", "left")
        .select(
            "doc_id",
            F.col("starts").isNotNull().alias("contaminated"),
            F.coalesce("items", F.array()).alias("item_ids"),
            F.coalesce("starts", F.array()).alias("window_starts"),
            F.coalesce("changed", F.lit(0)).alias("n_reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the documents not flagged by `find_contamination`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    contamination = find_contamination(docs, benchmark, settings)
    contaminated_ids = staged(contamination.filter("contaminated").select("doc_id"))
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return document windows that match an `item_id`, with `same` marking verbatim matches."""
    items = texts(benchmark.select(F.col("item_id").alias("doc_id"), "text"))
    item_windows = staged(
        items.mapInArrow(
            lambda batches: _item_windows(batches, settings), WINDOW_SCHEMA
        )
    )
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    bit_filter = _BitFilter.of(item_windows, sum(counts_by_width.values()))

    def generate_candidates(batches: Batches) -> Batches:
        return _document_windows(batches, list(counts_by_width), bit_filter)

    candidates = staged(docs.mapInArrow(generate_candidates, WINDOW_SCHEMA))
    # Including the pattern in the join key enforces slot consistency.
    item_lookup = staged(
        item_windows.groupBy("key", "pattern").agg(F.min("doc_id").alias("item_id"))
    )
    matches = lookup(
        candidates, item_lookup, ["key", "pattern"], spread_by="doc_id", how="inner"
    )
    return matches.select("doc_id", "start", "item_id", F.expr("key = wording AS same"))


@dataclass(frozen=True)
class _BitFilter:
    """Single-hash Bloom filter indexed by a key's leading `bits` bits, with no false negatives."""

    bits: int
    cells: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame, num_windows: int) -> _BitFilter:
        bits = min(((num_windows + 1) * BITS_PER_WINDOW).bit_length(), MAX_FILTER_BITS)
        bit_indices = windows.select(
            F.shiftrightunsigned("key", 64 - bits).alias("bit")
        )
        by_cell = bit_indices.groupBy(F.expr("bit div 64 AS cell"))
        cell_masks = by_cell.agg(
            F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS value")
        ).toArrow()
        cells = np.zeros(1 << bits - 6, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["value"].to_numpy()
        return cls(bits, cells)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        bit_indices = (keys >> 64 - self.bits).view(np.int64)
        return np.flatnonzero(self.cells[bit_indices >> 6] >> (bit_indices & 63) & 1)


def _item_windows(batches: Batches, settings: MatchSettings) -> Batches:
    for batch in slice_batches(batches):
        template = Template.of(batch["text"])
        widths = np.repeat(
            np.minimum(template.counts, settings.window), template.counts
        )
        for width in np.unique(
            widths[widths >= min(settings.min_item_tokens, settings.window)]
        ):
            windows = _Windows(batch["doc_id"], template, int(width))
            starts = np.flatnonzero(widths[: len(windows.wording)] == width)
            has_min_literals = (
                width - template.slot_counts(starts, width) >= settings.min_literals
            )
            yield from windows.rows(
                as_worded=starts, as_templates=starts[has_min_literals]
            )


def _document_windows(
    batches: Batches, widths: list[int], bit_filter: _BitFilter
) -> Batches:
    for batch in slice_batches(batches):
        template = Template.of(batch["text"])
        for width in widths:
            windows = _Windows(batch["doc_id"], template, width)
            yield from windows.rows(
                *map(bit_filter.passing, (windows.wording, windows.keys))
            )


class _Windows:
    """Fixed-width token windows over the texts in a batch slice."""

    def __init__(self, ids: pa.Array, template: Template, width: int):
        self._ids = ids
        self._template = template
        self._width = width
        self.wording = template.wording_keys(width)
        self.keys = template.template_keys(width)

    def rows(
        self, as_worded: np.ndarray, as_templates: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of windows at the given start offsets. Verbatim windows have pattern 0."""
        for starts in self._chunks(as_worded):
            yield self._batch(
                starts, self.wording[starts], np.zeros(len(starts), np.uint64)
            )
        has_slots = self.keys[as_templates] != self.wording[as_templates]
        for starts in self._chunks(as_templates[has_slots]):
            patterns = self._template.slot_patterns(starts, self._width)
            yield self._batch(starts, self.keys[starts], patterns)

    def _chunks(self, starts: np.ndarray) -> list[np.ndarray]:
        """Drop windows that cross a text boundary and split the remaining starts into chunks."""
        row_indices, positions = self._template.locate(starts)
        starts = starts[positions + self._width <= self._template.counts[row_indices]]
        return [
            starts[i : i + WINDOW_CHUNK_SIZE]
            for i in range(0, len(starts), WINDOW_CHUNK_SIZE)
        ]

    def _batch(
        self, starts: np.ndarray, keys: np.ndarray, patterns: np.ndarray
    ) -> pa.RecordBatch:
        row_indices, positions = self._template.locate(starts)
        return pa.record_batch(
            {
                "doc_id": self._ids.take(row_indices),
                "start": positions,
                "width": np.full(len(starts), self._width, np.int32),
                "key": keys.view(np.int64),
                "pattern": patterns.view(np.int64),
                "wording": self.wording[starts].view(np.int64),
            }
        )
