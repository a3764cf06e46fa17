"""Build training batches that minimise padding for a given number of length buckets.

Each batch is padded to its bucket's length. Dynamic programming over the sequence length histogram
finds the bucket lengths that minimise total padding, and each bucket is then split into batches
that fit a token budget.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import bind, deduplicate_by_id, staged, words
from tillhouse.sources import sizes


@dataclass(frozen=True)
class BatchSettings:
    """Limits on sequence length, number of length buckets, and tokens per batch including padding."""

    max_length: int = 2048
    buckets: int = 16
    token_budget: int = 65_536

    def __post_init__(self):
        if self.buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ValueError(
                "there must be a bucket, and a batch must hold the longest sequence"
            )


def plan_batches(
    docs: DataFrame,
    settings: BatchSettings = BatchSettings(),
    tokens: Column | None = None,
) -> DataFrame:
    """Assign sequences to batches, returning one row per sequence.

    `tokens` is an array column over `docs` and defaults to the words of `text`. Documents longer
    than `max_length` are split into multiple sequences, so no tokens are lost. The output has
    `doc_id`, `piece` and `first_token` (both 0-based), `n_tokens`, `bucket_length`, `padding`,
    `batch_id` and the `slot` within the batch. All batches are full except the last in each bucket.
    Sequences are assigned in hash order, giving a pseudo-random order independent of partitioning.

    A null or empty text produces no sequences. Rows with a null id are dropped, and duplicate ids
    resolve to the row with the greatest text. Other columns are ignored.
    """
    length = F.size(words("text") if tokens is None else tokens).cast("long")
    lengths = staged(deduplicate_by_id(docs).select("doc_id", length.alias("length")))
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(settings.max_length))
    sequences = lengths.filter("length > 0").select(
        "*", F.posexplode(starts).alias("piece", "first")
    )
    n_tokens = F.least(F.col("length") - F.col("first"), F.lit(settings.max_length))
    sequences = sequences.withColumn("n_tokens", n_tokens)

    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = F.lit(optimal_buckets(histogram, settings.buckets)).cast("array<long>")
    bucket = F.size(F.filter(boundaries, lambda boundary: boundary < F.col("n_tokens")))
    ranked = _rank_within_bucket(sequences.withColumn("bucket", bucket))

    ranked = ranked.withColumn("bucket_length", boundaries[F.col("bucket")])
    batch_size = f"({settings.token_budget} div bucket_length)"
    return ranked.selectExpr(
        "doc_id",
        "piece",
        "first AS first_token",
        "n_tokens",
        "bucket_length",
        "bucket_length - n_tokens AS padding",
        f"rank div {batch_size} * {settings.buckets} + bucket AS batch_id",
        f"rank % {batch_size} AS slot",
    )


def assemble_batches(
    docs: DataFrame, plan: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """Return each `batch_id` in `plan` with its `bucket_length` and its `sequences` in slot order.

    Each aggregation group is a single batch, so its size is bounded by the token budget.
    """

    def attach_tokens(span: Column) -> Column:
        content = F.slice("tokens", span["first_token"] + 1, span["n_tokens"])
        return span.withField("content", content)

    tokens = words("text") if tokens is None else tokens
    tokenized = bind(deduplicate_by_id(docs), tokens=tokens).select("doc_id", "tokens")
    span = F.struct("batch_id", "bucket_length", "slot", "first_token", "n_tokens")
    doc_spans = plan.groupBy("doc_id").agg(F.collect_list(span).alias("pieces"))
    sequences = tokenized.join(doc_spans, "doc_id").select(
        F.inline(F.transform("pieces", attach_tokens))
    )
    sorted_sequences = F.sort_array(F.collect_list(F.struct("slot", "content")))[
        "content"
    ]
    return sequences.groupBy("batch_id", "bucket_length").agg(
        sorted_sequences.alias("sequences")
    )


def optimal_buckets(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return the bucket lengths, in ascending order, that minimise padding for a length histogram.

    Ties are broken in favour of shorter buckets.
    """
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cum_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths[1:])], dtype=np.int64
    )
    # `cost[j]` is the minimum total padded size of all sequences up to the j-th length.
    cost, backpointers = lengths * cum_counts, []
    for _ in range(min(max_buckets, len(histogram)) - 1):
        best_split = np.zeros(len(lengths), np.int64)
        for end in range(1, len(lengths)):
            best_split[end] = np.argmin(cost[:end] - lengths[end] * cum_counts[:end])
        cost = cost[best_split] + lengths * (cum_counts - cum_counts[best_split])
        backpointers.append(best_split)

    boundary_indices = [len(histogram)]
    for best_split in reversed(backpointers):
        boundary_indices.append(best_split[boundary_indices[-1]])
    return sorted({int(lengths[end]) for end in boundary_indices if end})


def _rank_within_bucket(sequences: DataFrame) -> DataFrame:
    """Add each sequence's 0-based `rank` in its bucket, without sorting a bucket in a single task.

    The hash space is split into ranges. Rows are numbered within each range, then offset by the row
    count of the preceding ranges. Regardless of data size, the broadcast offsets table has at most
    (buckets * shuffle partitions) rows.
    """
    sort_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "piece"), 32)
    range_id = F.shiftright(F.col("draw") * sizes.shuffle_partitions(sequences), 32)
    hashed = sequences.withColumn("draw", sort_hash).withColumn("stretch", range_id)

    running_total = F.sum("count").over(Window.partitionBy("bucket").orderBy("stretch"))
    offsets = hashed.groupBy("bucket", "stretch").count()
    offsets = offsets.select(
        "bucket", "stretch", (running_total - F.col("count")).alias("offset")
    )
    range_window = Window.partitionBy("bucket", "stretch").orderBy(
        "draw", "doc_id", "piece"
    )
    numbered = hashed.withColumn("number", F.row_number().over(range_window) - 1)
    joined = numbered.join(F.broadcast(offsets), ["bucket", "stretch"])
    return joined.withColumn("rank", F.col("offset") + F.col("number"))
