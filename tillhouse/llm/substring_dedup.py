"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The reference is the corpus itself, split into overlapping blocks of words. Each document is parsed
greedily into the longest factors that occur earlier in those blocks, and factors of at least
`min_words` words are its duplicate spans.

1. Index every block by the hashes of its `min_words`-word windows, and link each document to the
   blocks that hold an earlier copy of one of its windows. No other block could extend its spans,
   so this is equivalent to parsing against every block, at a cost linear in the corpus size.
2. Extract those blocks and join them to the documents, spreading hot blocks across many tasks.
3. Parse by comparing the words themselves, so a hash collision cannot remove any text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    Batches,
    to_list_array,
    mix64,
    positions_within_runs,
    slice_batches,
    window_hashes,
)
from tillhouse.llm.corpus import bind, select_texts_with_unique_ids, staged, words
from tillhouse.llm.words import Words
from tillhouse.operators.joins import lookup
from tillhouse.sources import sizes

# Approximate bytes of text covered by each index shard, which bounds memory use per task.
SHARD_BYTES = 4 << 20
# Entries are shuffled in bundles, one per destination shard. With more shards than this, they
# are routed over several shuffle hops to keep the bundles large.
MAX_FAN_OUT = 4096

BUNDLE_SCHEMA = "shard long, keys array<long>, doc_ids array<long>, blocks array<int>"
LINK_SCHEMA = "doc_id long, source_id long, block int"
FACTOR_FIELDS = ("start", "length", "source_id", "source_start")
PARSED_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "factors array<struct<start: long, length: long, source_id: long, source_start: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, block_words: int = 128
) -> DataFrame:
    """Remove every span of at least `min_words` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller `doc_id`, or at an earlier position in the same one.
    Spans are matched against the original input, so the first occurrence is kept. Words are split
    on ASCII whitespace and compared exactly. `block_words` affects only performance and how spans
    are split into factors.

    The result has `doc_id`, the remaining `text`, `n_words`, `n_removed`, and the `factors`: the
    zero-based `start` and `length` in words of each duplicate span, with the `source_id` and
    `source_start` of an earlier copy. Factors may overlap.

    A null text is treated as empty. Rows with a null id are dropped, and rows that share an id are
    deduplicated by keeping the greatest text. Other columns are ignored. Texts are never
    truncated, so memory use is proportional to text length.
    """
    docs = select_texts_with_unique_ids(docs)
    links = staged(_find_source_blocks(docs, min_words, block_words))
    blocks = staged(_extract_blocks(docs, links, min_words, block_words))
    block = F.struct("source_id", "first_word", "text")
    # Handle skew explicitly: AQE measures the narrow link rows, not the block copies joined on.
    joined = lookup(
        links, blocks, ["source_id", "block"], spread_by="doc_id", how="inner"
    )
    references = joined.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(block)).alias("blocks")
    )

    def deduplicate(batches: Batches) -> Batches:
        return (
            _deduplicate_batch(batch, min_words)
            for batch in slice_batches(batches, max_bytes=1 << 20)
        )

    return docs.join(references, "doc_id", "left").mapInArrow(
        deduplicate, PARSED_SCHEMA
    )


class _IndexEntries(NamedTuple):
    """Index entries as parallel arrays: each window's hash, document id and starting block."""

    keys: np.ndarray
    doc_ids: np.ndarray
    blocks: np.ndarray

    def take(self, indexer: np.ndarray) -> _IndexEntries:
        return _IndexEntries(*(column[indexer] for column in self))

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each duplicate and of its key's first entry in corpus order."""
        key_order = np.argsort(self.keys)
        same_key = np.diff(self.keys[key_order]) == 0
        has_duplicate = np.zeros(len(key_order), bool)
        has_duplicate[key_order[1:][same_key]] = has_duplicate[
            key_order[:-1][same_key]
        ] = True
        order = np.flatnonzero(has_duplicate)[
            np.lexsort(self.take(has_duplicate)[::-1])
        ]
        first_idx = order[np.searchsorted(self.keys[order], self.keys[order])]
        return order[first_idx != order], first_idx[first_idx != order]

    def combined(self) -> _IndexEntries:
        """Deduplicate by key before the shuffle, so a very common passage cannot skew a shard.

        Matches from the dropped entries are preserved as one pair of entries per document and
        source block, under a synthetic key.
        """
        dup_idx, first_idx = self.repeats()
        source_keys = mix64(
            mix64(self.doc_ids[first_idx]) + self.blocks[first_idx].astype(np.uint64)
        )
        link_keys = mix64(source_keys + self.doc_ids[dup_idx].view(np.uint64)).view(
            np.int64
        )
        link_keys, link_idx = np.unique(link_keys, return_index=True)
        unique_idx = np.delete(np.arange(len(self.keys)), dup_idx)
        entries = self.take(
            np.concatenate([unique_idx, first_idx[link_idx], dup_idx[link_idx]])
        )
        return entries._replace(
            keys=np.concatenate([self.keys[unique_idx], link_keys, link_keys])
        )


@dataclass(frozen=True)
class _ShardRouter:
    """A multi-hop partitioner. Each hop shifts one base-`fan_out` key digit into the shard id."""

    hops: int
    fan_out: int

    @classmethod
    def to(cls, n_shards: int) -> _ShardRouter:
        hops = max(1, math.ceil(math.log(n_shards, MAX_FAN_OUT)))
        return cls(hops, math.ceil(n_shards ** (1 / hops)))

    def bundles(self, entries: _IndexEntries, shard: int, hop: int) -> pa.RecordBatch:
        entries = entries.combined()
        digits = (entries.keys // self.fan_out**hop % self.fan_out).astype(np.uint16)
        entries, counts = entries.take(np.argsort(digits, kind="stable")), np.bincount(
            digits
        )
        nonempty = np.flatnonzero(counts)
        columns = {
            name: to_list_array(values, counts[nonempty])
            for name, values in entries._asdict().items()
        }
        shard_ids = shard * self.fan_out % self.fan_out**self.hops + nonempty
        return pa.record_batch({"shard": shard_ids, **columns})


def _find_source_blocks(docs: DataFrame, width: int, block_words: int) -> DataFrame:
    """Link each document to the `source_id` and `block` of earlier copies of its windows."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    router = _ShardRouter.to(
        max(sizes.shuffle_partitions(docs), text_bytes // SHARD_BYTES)
    )

    def build_index(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=SHARD_BYTES):
            doc_ids = batch["doc_id"].to_numpy()
            tokens = Words.of(batch["text"])
            n_windows = np.maximum(tokens.counts - width + 1, 0)
            keys = window_hashes(tokens.hashes(), width)[tokens.window_starts(width)]
            blocks = (positions_within_runs(n_windows) // block_words).astype(np.int32)
            entries = _IndexEntries(
                keys.view(np.int64), np.repeat(doc_ids, n_windows), blocks
            )
            yield router.bundles(entries, int(mix64(doc_ids[:1])[0]), hop=0)

    def shuffle_bundles(bundles: DataFrame, hop: int) -> DataFrame:
        def reshard(shard: tuple, table: pa.Table) -> pa.Table:
            return pa.table(
                router.bundles(_flatten_bundles(table), shard[0].as_py(), hop)
            )

        return bundles.groupBy("shard").applyInArrow(reshard, BUNDLE_SCHEMA)

    def find_links(table: pa.Table) -> pa.Table:
        entries = _flatten_bundles(table)
        duplicates, sources = map(entries.take, entries.repeats())
        columns = {
            "doc_id": duplicates.doc_ids,
            "source_id": sources.doc_ids,
            "block": sources.blocks,
        }
        return (
            pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
        )

    bundles = docs.mapInArrow(build_index, BUNDLE_SCHEMA)
    for hop in range(1, router.hops):
        bundles = shuffle_bundles(bundles, hop)
    return bundles.groupBy("shard").applyInArrow(find_links, LINK_SCHEMA).distinct()


def _flatten_bundles(table: pa.Table) -> _IndexEntries:
    return _IndexEntries(
        *(pc.list_flatten(table[name]).to_numpy() for name in _IndexEntries._fields)
    )


def _extract_blocks(
    docs: DataFrame, links: DataFrame, width: int, block_words: int
) -> DataFrame:
    """Return the text of each block in `links`, extended to the end of its last window."""

    def slice_block(block: Column) -> Column:
        first_word = block * block_words
        text = F.array_join(
            F.slice("words", first_word + 1, block_words + width - 1), " "
        )
        return F.struct(
            block.alias("block"), first_word.alias("first_word"), text.alias("text")
        )

    block_ids = links.groupBy("source_id").agg(F.collect_set("block").alias("blocks"))
    sources = bind(
        docs.toDF("source_id", "text").join(block_ids, "source_id"), words=words("text")
    )
    return sources.select("source_id", F.inline(F.transform("blocks", slice_block)))


def _deduplicate_batch(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    target = Words.of(batch["text"])
    matches = list(
        _greedy_factors(batch["doc_id"].to_numpy(), target, batch["blocks"], width)
    )
    is_duplicate = np.zeros(len(target.starts), bool)
    for row, start, length, _, _ in matches:
        is_duplicate[target.offsets[row] + start :][:length] = True

    rows, *fields = np.array(matches, np.int64).reshape(-1, 1 + len(FACTOR_FIELDS)).T
    factors = pa.StructArray.from_arrays(fields, FACTOR_FIELDS)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": target.without(is_duplicate),
            "n_words": target.counts,
            "n_removed": np.bincount(target.rows()[is_duplicate], minlength=len(batch)),
            "factors": to_list_array(factors, np.bincount(rows, minlength=len(batch))),
        }
    )


def _greedy_factors(
    doc_ids: np.ndarray, target: Words, block_lists: pa.Array, width: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily parse each text against its blocks, yielding the row index and `FACTOR_FIELDS`."""
    blocks = block_lists.flatten()
    target_ids = np.repeat(doc_ids, block_lists.value_lengths().fill_null(0).to_numpy())
    source_ids, block_starts = (
        blocks.field(x).to_numpy() for x in ("source_id", "first_word")
    )
    reference = Words.of(blocks.field("text"))
    word_to_row = target.rows()
    word_to_block = reference.rows()
    all_words = pa.concat_arrays([target.strings(), reference.strings()])
    codes = all_words.dictionary_encode().indices.to_numpy()
    target_codes, reference_codes = np.split(codes, [len(word_to_row)])

    # The seeds are a suffix array of the blocks, ordered by a hash of each suffix's first window.
    seeds, seed_keys = _window_keys(reference, target_ids[word_to_block], width)
    order = np.argsort(seed_keys, kind="stable")
    seeds, seed_keys = seeds[order], seed_keys[order]
    probes, probe_keys = _window_keys(target, doc_ids[word_to_row], width)
    has_seed = pc.is_in(probe_keys, pa.array(seed_keys)).to_numpy(zero_copy_only=False)
    probes = probes[has_seed]
    probe_keys = probe_keys[has_seed]

    probe_idx = 0
    while probe_idx < len(probes):
        word_idx = probes[probe_idx]
        key = probe_keys[probe_idx]
        row = word_to_row[word_idx]
        start = word_idx - target.offsets[row]
        remaining = target_codes[word_idx : target.offsets[row + 1]]
        best_length, best_source = width - 1, None
        for seed in seeds[
            seed_keys.searchsorted(key) : seed_keys.searchsorted(key, "right")
        ]:
            block = word_to_block[seed]
            source = (
                source_ids[block],
                block_starts[block] + seed - reference.offsets[block],
            )
            suffix = reference_codes[seed : reference.offsets[block + 1]][
                : len(remaining)
            ]
            if len(suffix) > best_length and source < (doc_ids[row], start):
                length = _common_prefix_length(suffix, remaining)
                if length > best_length:
                    best_length, best_source = length, source
        if best_source:
            yield row, start, best_length, *best_source
        # A window that crosses the end of the factor may match a different source, so resume at
        # the first window that is not fully contained in the factor.
        probe_idx = probes.searchsorted(word_idx + max(best_length - width + 1, 1))


def _window_keys(
    tokens: Words, target_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start position and a hash of its words and target document id."""
    starts = tokens.window_starts(width)
    return starts, window_hashes(tokens.hashes(), width)[starts] + mix64(
        target_ids[starts]
    )


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    mismatches = shorter != longer[: len(shorter)]
    return int(mismatches.argmax()) if mismatches.any() else len(shorter)
