"""File-based streaming with exactly-once micro-batch processing.

Till data can arrive months late and must still be counted, so Spark cannot use a watermark to
evict state. State is therefore kept in queryable, stored tables rather than on the executors,
and each batch is reduced with regular map-side aggregation before it is applied to them.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.sources import files
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.scratch import released_afterwards
from tillhouse.sources.store import Store, Update

log = logging.getLogger(__name__)


class LandingZone:
    """A directory of incoming Parquet files, read recursively from `<root_dir>/<table>/`."""

    def __init__(
        self, spark: SparkSession, root_dir: str, max_files_per_batch: int | None = None
    ):
        self._spark = spark
        self._folder = root_dir
        self._options = {"recursiveFileLookup": True}
        if max_files_per_batch:
            self._options["maxFilesPerTrigger"] = max_files_per_batch

    def stream(self, table: str) -> DataFrame:
        files.ensure_folder(self._spark, f"{self._folder}/{table}")
        reader = self._spark.readStream.schema(SCHEMAS[table]).options(**self._options)
        return reader.parquet(f"{self._folder}/{table}")

    def deliver(self, table: str, staging_dir: str) -> None:
        """Move a fully written directory into the landing zone so its files appear atomically."""
        target_dir = f"{self._folder}/{table}/{uuid.uuid4().hex}"
        files.commit_path(self._spark, staging_dir, target_dir)


StreamJob = Callable[[LandingZone, Store], DataStreamWriter]


def build_exactly_once_writer(
    stream_df: DataFrame, store: Store, apply_batch: Callable[[DataFrame, Update], None]
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch to the store. The caller sets the trigger.

    A batch's writes are committed together with its batch ID. If Spark replays the last batch
    after a crash, it is either skipped as already committed or applied in full.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.mark("batch", -1):
            log.info("skipping batch %d, which %s already holds", batch_id, store.root)
            return
        with released_afterwards(), store.update(batch=batch_id) as update:
            apply_batch(batch_df, update)

    checkpoint_dir = f"{store.root}/_stream"
    return stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all input that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
