"""NumPy helpers for hashing, ragged arrays and conversion to and from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Batches = Iterable[pa.RecordBatch]

# Bytes of text a task processes at a time. Intermediate arrays are tens of times larger.
SLICE_BYTES = 2 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 256
# Elements per chunk and tasks per partial sum when aggregating arrays across tasks.
PIECE_SIZE, TASKS_PER_SUM = 1 << 14, 1024

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)


def slice_batches(
    batches: Batches, column: str = "text", max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into non-empty slices with about `max_bytes` in `column`."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * MIX_FIRST
    values ^= values >> 27
    values *= MIX_SECOND
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, indexed by window start."""
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + len(windows)]
    return mix64(windows)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


def sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Apply `partition_fn` to each partition and sum the length-`size` results element-wise.

    Spark aggregates the arrays in chunks over two stages, so only the total reaches the driver.
    """

    def compute_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
        starts = np.arange(0, size, PIECE_SIZE)
        values = to_list_array(
            partition_fn(batches).astype(np.float64).ravel(),
            np.diff(starts, append=size),
        )
        yield pa.record_batch({"start": starts, "values": values})

    vector_sum = vector_to_array(
        Summarizer.sum(array_to_vector(F.col("values")))
    ).alias("values")
    chunks = df.mapInArrow(compute_chunks, "start long, values array<double>")
    with_task_group = chunks.withColumn(
        "tasks", F.floor(F.spark_partition_id() / TASKS_PER_SUM)
    )
    subtotals = with_task_group.groupBy("start", "tasks").agg(vector_sum)
    totals = subtotals.groupBy("start").agg(vector_sum).toArrow().sort_by("start")
    return (
        pc.list_flatten(totals["values"]).to_numpy() if len(totals) else np.zeros(size)
    )
