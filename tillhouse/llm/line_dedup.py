"""Deduplicate blocks of lines across the corpus using content-defined chunking.

A chunk ends at a local maximum of a rolling hash over the last few line hashes (Bjørner, Blass
and Gurevich, 2010). Boundaries depend only on nearby lines, so a repeated block is split at the
same points wherever it appears and produces identical interior chunks. Local maxima cannot be
adjacent, so every chunk spans several lines and a duplicate leaves no isolated lines behind.

Only built-in Spark expressions are used. Identical chunks are aggregated map-side before the
shuffle and chunks are never a join key, so a chunk that appears in every document causes no skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import bind, deduplicate_by_id, staged


@dataclass(frozen=True)
class ChunkSettings:
    """Rolling hash width (`window`) and minimum chunk size (`min_lines`), in non-blank lines.

    Chunks average `2 * min_lines - 1` lines. A text with fewer than `min_lines` forms a single
    chunk, which is never removed.
    """

    window: int = 2
    min_lines: int = 2

    def __post_init__(self):
        if self.window < 1 or self.min_lines < 1:
            raise ValueError("a window and a chunk must each have a line")


def remove_repeated_chunks(
    docs: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Remove byte-identical duplicate chunks, keeping the first occurrence of each.

    Occurrences are ordered by `doc_id`, then by position in the document. Lines are split on line
    feeds. The result has `doc_id`, the remaining `text`, `n_lines`, `n_chunks`,
    `n_removed_lines` and `n_removed_chunks`.

    A null text has no lines and stays null; an empty text is one blank line and stays empty. Rows
    with a null id are dropped, and duplicate ids resolve to the row with the greatest text.
    Other columns are ignored. Runtime is roughly linear in text length.
    """
    return _deduplicate_chunks(docs.select("doc_id", "text"), settings).drop("row")


def strip_repeated_chunks(
    docs: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Deduplicate `text` as in `remove_repeated_chunks` and drop documents that become blank.

    All other columns are preserved, regardless of their names.
    """
    became_blank = (F.col("n_removed_chunks") > 0) & ~_is_non_blank(F.col("text"))
    deduped = _deduplicate_chunks(docs, settings).filter(~became_blank)
    return deduped.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _deduplicate_chunks(docs: DataFrame, settings: ChunkSettings) -> DataFrame:
    docs = deduplicate_by_id(docs)
    first_seen = staged(
        _find_first_occurrences(docs.select("doc_id", "text"), settings)
    )
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        first_seen, "doc_id", "left"
    )

    first_seen_chunks = F.sort_array(F.coalesce("firsts", F.array()))
    chunked = bind(
        _split_into_chunks(joined.withColumn("text", F.col("row.text")), settings),
        kept_chunks=F.when(F.col("too_short"), F.col("chunks")).otherwise(
            first_seen_chunks
        ),
        kept_lines=F.flatten(F.transform("kept_chunks", _chunk_lines)),
    )
    return chunked.select(
        "doc_id",
        F.when(F.col("text").isNotNull(), F.array_join("kept_lines", "\n")).alias(
            "text"
        ),
        _array_size("lines").alias("n_lines"),
        _array_size("chunks").alias("n_chunks"),
        (_array_size("lines") - _array_size("kept_lines")).alias("n_removed_lines"),
        (_array_size("chunks") - _array_size("kept_chunks")).alias("n_removed_chunks"),
        "row",
    )


def _find_first_occurrences(docs: DataFrame, settings: ChunkSettings) -> DataFrame:
    """Return the chunks that first occur in each document, skipping documents that are too short.

    Chunks are grouped by content as well as by fingerprint to guard against hash collisions.
    """
    contents = F.transform(
        "chunks",
        lambda chunk: F.struct(
            chunk.alias("chunk"),
            F.array_join(_chunk_lines(chunk), "\n").alias("content"),
        ),
    )
    chunks = (
        _split_into_chunks(docs, settings)
        .filter("NOT too_short")
        .select("doc_id", F.inline(contents))
    )
    by_content = chunks.groupBy(F.xxhash64("content").alias("fingerprint"), "content")
    first_seen = by_content.agg(
        F.min(F.struct("doc_id", "chunk")).alias("first")
    ).select("first.*")
    return first_seen.groupBy("doc_id").agg(F.collect_list("chunk").alias("firsts"))


def _split_into_chunks(docs: DataFrame, settings: ChunkSettings) -> DataFrame:
    """Split `text` into `lines` and `chunks`, and flag texts that are `too_short` to deduplicate.

    Each chunk is a 1-based start and a length. Blank lines share a chunk with the following line.
    """

    def line_number_if_non_blank(line: Column, index: Column) -> Column:
        return F.when(_is_non_blank(line), index + 1)

    def rolling_hash_at(_: Column, index: Column) -> Column:
        return _rolling_hash(F.col("line_hashes"), index, settings.window)

    def is_boundary(_: Column, index: Column) -> Column:
        condition = (index + 1).between(
            settings.min_lines, F.size("filled") - settings.min_lines
        )
        for offset in range(1, settings.min_lines):
            neighbour_max = F.greatest(
                F.get("rolling", index - offset), F.get("rolling", index + offset)
            )
            condition &= F.get("rolling", index) > neighbour_max
        return condition

    def build_chunk(end: Column, index: Column) -> Column:
        prev_end = F.coalesce(F.get("ends", index - 1), F.lit(0))
        return F.struct((prev_end + 1).alias("start"), (end - prev_end).alias("length"))

    return bind(
        docs,
        lines=F.coalesce(F.split("text", "\n"), F.array()),
        filled=F.array_compact(F.transform("lines", line_number_if_non_blank)),
        line_hashes=F.transform(
            "filled", lambda line_no: F.xxhash64(F.get("lines", line_no - 1))
        ),
        rolling=F.transform("line_hashes", rolling_hash_at),
        ends=F.array_remove(
            F.array_append(F.filter("filled", is_boundary), F.size("lines")), 0
        ),
        chunks=F.transform("ends", build_chunk),
    ).withColumn("too_short", F.size("filled") < settings.min_lines)


def _rolling_hash(hashes: Column, end_index: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of the `window` hashes ending at `end_index`.

    Each hash is rotated left by its distance from `end_index`, and the results are XORed.
    """

    def rotate_hash(lag: int) -> Column:
        value = F.coalesce(F.get(hashes, end_index - lag), F.lit(0))
        return F.shiftleft(value, lag).bitwiseOR(F.shiftrightunsigned(value, 64 - lag))

    return reduce(
        lambda acc, term: acc.bitwiseXOR(term), map(rotate_hash, range(window))
    )


def _chunk_lines(chunk: Column) -> Column:
    return F.slice("lines", chunk["start"], chunk["length"])


def _is_non_blank(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


def _array_size(col_name: str) -> Column:
    return F.size(col_name).cast("long")
