"""Read WARC archives in parallel byte ranges, verifying every record boundary.

A task that starts mid-file cannot trust bytes that look like a record, since a payload may contain
a nested archive. Valid records are those on the chain that starts at the file's first byte, where
each record's length gives the offset of its successor.

1. Each task lists the candidate records in its range with their successors, and follows each
   chain to its exit: the offset at which it leaves the range.
2. Pointer jumping over those exits finds where the chain from the start of the file enters each
   range. The number of iterations is logarithmic in the number of ranges per file.
3. Each task reads its range from that entry offset. Candidates off the chain are never visited.

Tasks open archives through pyarrow, which supports local and mounted paths, HDFS, S3 and GCS.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import SLICE_BYTES, Batches
from tillhouse.llm.corpus import staged
from tillhouse.llm.warc_records import Archive, extract_payload
from tillhouse.sources import sizes

# Maps output columns to the WARC header fields they are read from.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
UNREADABLE = "unreadable"


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 16 << 20
) -> DataFrame:
    """Read all records from the archives at `path`, either uncompressed or gzipped per record.

    Each row has the record's `file`, `offset` and `length`, its `record_type`, `record_id`,
    `target_uri` and `refers_to`, its other `headers` keyed by lowercase name, and its `payload`.

    If a record chain breaks, a single `unreadable` row covers the rest of that file, since no
    later boundary can be verified. Empty files and folders produce no rows. `range_bytes` does not
    affect the result, and records may be longer than it.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    range_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    ranges = files.select(
        F.col("path").alias("file"), F.explode(range_starts).alias("offset")
    )
    max_file_size = files.agg(F.max("length")).first()[0] or 1

    def repartition_ranges(offsets: DataFrame) -> DataFrame:
        stop = F.expr(f"(offset div {range_bytes} + 1) * {range_bytes} AS stop")
        return offsets.select("file", "offset", stop).repartition(
            sizes.shuffle_partitions(offsets)
        )

    schema = "file string, offset long, successor long, exit long"
    candidates = staged(
        repartition_ranges(ranges).mapInArrow(_scan_candidate_records, schema)
    )
    entry_offsets = _find_reachable_offsets(
        ranges.where("offset = 0"), candidates, (max_file_size - 1) // range_bytes
    )
    return repartition_ranges(entry_offsets).mapInArrow(
        _read_records, from_arrow_schema(RECORD_SCHEMA)
    )


def _find_reachable_offsets(
    starts: DataFrame, candidates: DataFrame, max_hops: int
) -> DataFrame:
    """Return `starts` plus each `file` and `offset` reachable from them within `max_hops` exits."""
    join_keys = ["file", "offset"]
    exits = candidates.where("exit IS NOT NULL").select(*join_keys, "exit")
    entry_offsets = starts.union(exits.select("file", "exit")).distinct()
    reachable = starts
    jumps = exits.join(entry_offsets, join_keys, "left_semi")
    for _ in range(max_hops.bit_length()):
        jumps = staged(jumps)
        reachable = staged(
            reachable.union(reachable.join(jumps, join_keys).select("file", "exit"))
        )
        doubled_jumps = jumps.toDF("file", "origin", "offset").join(jumps, join_keys)
        jumps = doubled_jumps.select("file", F.col("origin").alias("offset"), "exit")
    return reachable


def _scan_candidate_records(batches: Batches) -> Batches:
    """Yield the offset, successor and chain exit of every well-formed record in each range.

    The exit is null if the chain breaks within the range or reaches the end of the file.
    """
    for file, start, stop in _iter_ranges(batches):
        with _open_archive(file, start, stop) as archive:
            records = (
                (offset, archive.record_at(offset))
                for offset in archive.magic_offsets()
            )
            candidates = [(offset, record.end) for offset, record in records if record]
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
        next_indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
        tail_indices = np.where(
            offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            tail_indices = tail_indices[tail_indices]
        exits = successors[tail_indices]
        yield pa.record_batch(
            {
                "file": pa.repeat(file, len(offsets)),
                "offset": offsets,
                "successor": successors,
                "exit": pa.array(exits, mask=(exits < stop) | (exits >= archive.size)),
            }
        )


def _read_records(batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for file, start, stop in _iter_ranges(batches):
        for row in _read_record_chain(file, start, stop):
            rows.append(row)
            buffered_bytes += max(row["length"], len(row.get("payload", b"")))
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_record_chain(file: str, offset: int, stop: int) -> Iterator[dict]:
    """Yield the records that start before `stop`, beginning at the verified boundary `offset`."""
    with _open_archive(file, offset, stop) as archive:
        while offset < min(stop, archive.size):
            location, record = {"file": file, "offset": offset}, archive.record_at(
                offset
            )
            if not record:
                yield location | {
                    "length": archive.size - offset,
                    "record_type": UNREADABLE,
                }
                return
            payload, headers = (
                extract_payload(record.fields, archive.block_of(record)),
                record.fields,
            )
            header_values = {
                column: headers.pop(name, None)
                for column, name in HEADER_COLUMNS.items()
            }
            content = {
                "length": record.end - offset,
                "headers": headers,
                "payload": payload,
            }
            yield location | header_values | content
            offset = record.end


def _iter_ranges(batches: Batches) -> Iterator[tuple[str, int, int]]:
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())


@contextmanager
def _open_archive(uri: str, start: int, stop: int) -> Iterator[Archive]:
    """Open an archive from the URI listed by Spark, which is not percent-encoded."""
    scheme, location = uri.split(":", 1)
    scheme = re.sub("^s3[an]$", "s3", scheme)
    file_system, path = FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")
    with file_system.open_input_file(path) as file:
        yield Archive(file, start, stop)
