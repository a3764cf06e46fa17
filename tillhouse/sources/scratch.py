"""Shared scratch storage that lets intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Only a single-machine session may leave it unset, and then gets a temporary folder that lasts
    as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="tillhouse-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        scratch_dir = temp_dir.name
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/tillhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, read_schema: StructType | None = None) -> DataFrame:
    """Compute `rows` once to Parquet, giving later steps column pruning and size statistics."""
    spark = rows.sparkSession
    staging_dir = files.SessionFolder(
        spark, f"{get_scratch_dir(spark)}/tillhouse/staged"
    )
    if stack := _cleanup_stack.get():
        stack.callback(staging_dir.remove)
    rows.write.parquet(f"{staging_dir.path}/rows")
    return spark.read.schema(read_schema or rows.schema).parquet(
        f"{staging_dir.path}/rows"
    )


@contextmanager
def released_afterwards() -> Iterator[None]:
    """On exit, delete the data that `materialize` wrote within the block."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage reliably; cheaper than `materialize` for narrow rows read in full."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()
