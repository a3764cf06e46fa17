"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place loses the table if the job fails midway. Instead, every
write goes to a new directory, and a small numbered JSON manifest, written last, lists the current
directories. Committed files are never modified or deleted.

    <root>/_versions/0000000002.json
    <root>/<table>/<write id>/part=<partition>/*.parquet
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.session import run_concurrently, started_together
from tillhouse.sources import files, scratch
from tillhouse.sources.literals import literal_table

log = logging.getLogger(__name__)

WHOLE_TABLE = "all"
# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# `Update.consolidate` compacts a partition's newest directories once it has more than this many.
MAX_FOLDERS = 16


def partition_by_year(date_column: str) -> str:
    return f"year({date_column})"


def partition_by_id_range(id_column: str) -> str:
    """Return SQL that partitions ids into contiguous ranges of about a million.

    New ids never fall into earlier ranges. Above four billion, the range width grows in
    proportion to the ids, which bounds the partition count.
    """
    shift = f"greatest(20, int(log2(abs(double({id_column})))) - 11)"
    return f"shiftleft(shiftright({id_column}, {shift}), {shift})"


class Version:
    """A point-in-time snapshot of a store's tables."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark, self.root = spark, root
        self._tables = manifest["tables"]
        self._marks = manifest["marks"]

    def current(self) -> Version:
        return self

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def mark(self, name: str, default=None):
        """Return a metadata value committed with the tables, such as the last batch applied."""
        return self._marks.get(name, default)

    def folders(self, name: str, partitions: Iterable | None = None) -> list[str]:
        """Return a table's Parquet directories, for tools that read the files directly."""
        partition_dirs = self._tables[name]["folders"]
        selected = (
            partition_dirs
            if partitions is None
            else sorted(set(map(_partition_name, partitions)))
        )
        return [
            f"{self.root}/{path}"
            for partition in selected
            for path in partition_dirs.get(partition, [])
        ]

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a table or selected partitions. Later updates do not affect the DataFrame."""
        return self._scan(name, self.folders(name, partitions))

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in names}

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        schema = self._tables[name]["schema"]
        if not paths:
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class Store:
    """A directory of versioned tables that supports a single writer and concurrent readers.

    Read methods delegate to the `current` version.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at `root`, or a new one in the shared scratch directory."""
        self.spark = spark
        self.root = str(root or scratch.new_scratch_path(spark, "output")).rstrip("/")
        self._last_seen = 0

    def current(self) -> Version:
        return Version(self.spark, self.root, self._current())

    def tables(self) -> list[str]:
        return self.current().tables()

    def mark(self, name: str, default=None):
        return self.current().mark(name, default)

    def folders(self, name: str, partitions: Iterable | None = None) -> list[str]:
        return self.current().folders(name, partitions)

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        return self.current().read(name, partitions)

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return self.current().read_all(names)

    def declare(self, name: str, schema: str, partition_by: str | None = None) -> None:
        """Create and commit an empty table if it does not already exist."""
        if name not in self.tables():
            with self.update() as update:
                update.create(name, schema, partition_by)

    @contextmanager
    def update(self, **marks) -> Iterator[Update]:
        """Atomically commit the block's writes and `marks`. Nothing is committed if it raises."""
        manifest = self._current()
        manifest["marks"].update(marks)
        yield Update(self.spark, self.root, manifest)
        self._publish(manifest)

    def replace(self, **tables: DataFrame) -> None:
        """Write replacement tables concurrently and commit them atomically."""
        with self.update() as update:
            update.replace_all(**tables)

    def replace_in_turn(
        self, writers: Iterable[Callable[[Update], object]], **marks
    ) -> None:
        """Run writers of new tables concurrently and commit each one's output in input order."""

        def stage_tables(writer: Callable[[Update], object]) -> dict:
            tables = {}
            writer(Update(self.spark, self.root, {"tables": tables, "marks": marks}))
            return tables

        manifest = self._current()
        manifest["marks"].update(marks)
        with started_together(
            self.spark, (partial(stage_tables, writer) for writer in writers)
        ) as futures:
            for future in futures:
                manifest["tables"].update(future.result())
                self._publish(manifest)

    def compact(self) -> None:
        """Compact each partition that spans multiple directories, without changing its rows."""
        with self.update() as update:
            for name, table in self._current()["tables"].items():
                fragmented = [
                    part for part, dirs in table["folders"].items() if len(dirs) > 1
                ]
                if fragmented:
                    rows = update.clustered(name, update.read(name, fragmented))
                    update.rewrite(name, rows, fragmented)

    def superseded(self) -> list[str]:
        """List unreferenced directories, for a retention job to delete while no jobs are running."""
        unreferenced = []
        for name, table in self._current()["tables"].items():
            active_ids = {
                path.split("/")[1]
                for paths in table["folders"].values()
                for path in paths
            }
            write_ids = files.list_matching_names(self.spark, f"{self.root}/{name}/*")
            unreferenced += [
                f"{self.root}/{name}/{write_id}"
                for write_id in write_ids
                if write_id not in active_ids
            ]
        return unreferenced

    def _current(self) -> dict:
        """Load the latest manifest. Versions are consecutive, so no directory listing is needed."""
        latest, stride = self._last_seen, 1
        while stride:
            if files.exists(self.spark, self._version_file(latest + stride)):
                latest, stride = latest + stride, 2 * stride
            else:
                stride //= 2
        self._last_seen = latest
        if not latest:
            return {"version": 0, "marks": {}, "tables": {}}
        return json.loads(files.read_text(self.spark, self._version_file(latest)))

    def _publish(self, manifest: dict) -> None:
        manifest["version"] += 1
        path = self._version_file(manifest["version"])
        files.create_text_atomically(self.spark, path, json.dumps(manifest, indent=1))
        log.info("published version %d of %s", manifest["version"], self.root)

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"


class Update(Version):
    """A transaction whose writes are invisible to readers until `Store.update` commits them."""

    def set_mark(self, name: str, value) -> None:
        self._marks[name] = value

    def partitions_of(self, name: str, rows: DataFrame) -> list[str]:
        """Return the table partitions that `rows` belong to."""
        if not self._tables[name]["partition_by"]:
            return [WHOLE_TABLE]
        partition_rows = rows.select(self._partition(name)).distinct().collect()
        return [_partition_name(row.part) for row in partition_rows]

    def clustered(self, name: str, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition so that each task does not write a file to every partition."""
        if not self._tables[name]["partition_by"]:
            return rows.hint("rebalance")
        return (
            rows.select("*", self._partition(name))
            .hint("rebalance", "part")
            .drop("part")
        )

    def create(self, name: str, schema: str, partition_by: str | None = None) -> None:
        """Create or reset a table. `partition_by` is a low-cardinality integer SQL expression."""
        self._tables[name] = {
            "schema": schema,
            "partition_by": partition_by,
            "folders": {},
        }

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        self.create(name, rows.schema.toNullable().toDDL(), partition_by)
        return self._write(name, rows)

    def replace_all(self, **tables: DataFrame) -> None:
        run_concurrently(
            self.spark, [partial(self.replace, *item) for item in tables.items()]
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Conform `rows` to the table schema, append them and return the appended rows."""
        return self._write(name, self._conformed(name, rows))

    def append_all(self, **tables: DataFrame) -> None:
        run_concurrently(
            self.spark, [partial(self.append, *item) for item in tables.items()]
        )

    def rewrite(
        self, name: str, rows: DataFrame, partitions: list | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows`, or only the given `partitions` that they belong to."""
        partition_dirs = self._tables[name]["folders"]
        for partition in list(partition_dirs) if partitions is None else partitions:
            partition_dirs.pop(_partition_name(partition), None)
        return self.append(name, rows)

    def rewrite_all(self, **tables: DataFrame) -> None:
        run_concurrently(
            self.spark, [partial(self.rewrite, *item) for item in tables.items()]
        )

    def rewrite_each(
        self,
        name: str,
        partitions: Iterable,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite each partition with `transform(rows)`. Rows must stay in the same partition.

        Rows are written directly to their partition directory, whereas `rewrite` makes every
        task sort its rows by partition first.
        """

        def rewrite_partition(partition: str) -> None:
            output_dir = f"{name}/{uuid.uuid4().hex}/part={partition}"
            log.info("writing %s/%s", self.root, output_dir)
            rows = self._conformed(name, transform(self.read(name, [partition])))
            rows.write.parquet(f"{self.root}/{output_dir}")
            self._tables[name]["folders"][partition] = [output_dir]

        run_concurrently(
            self.spark,
            [partial(rewrite_partition, _partition_name(part)) for part in partitions],
        )

    def consolidate(self, name: str, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the newest directories of each partition over `MAX_FOLDERS` with `combine(rows)`.

        Compaction is size-tiered: it starts at the oldest directory that is no larger than all
        newer ones combined, so write amplification stays logarithmic as the table grows.
        """
        paths_to_compact = []
        for dirs in self._tables[name]["folders"].values():
            if len(dirs) > MAX_FOLDERS:
                paths = [f"{self.root}/{directory}" for directory in dirs]
                sizes = [files.get_size_bytes(self.spark, path) for path in paths]
                candidates = (
                    i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
                )
                start_index = next(candidates, len(sizes))
                paths_to_compact += paths[start_index:]
                del dirs[start_index:]
        if paths_to_compact:
            self.append(
                name, self.clustered(name, combine(self._scan(name, paths_to_compact)))
            )

    def merge(
        self,
        name: str,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        """Overwrite only the partitions affected by `changes` with `combine(existing_df, changes)`.

        Returns the rows of those partitions before and after the merge.
        """
        affected_partitions = self.partitions_of(name, changes)
        existing_df = self.read(name, affected_partitions)
        return existing_df, self.rewrite(
            name, combine(existing_df, changes), affected_partitions
        )

    def _conformed(self, name: str, rows: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self._tables[name]["schema"])
        columns = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
        ]
        return rows.selectExpr(*columns)

    def _partition(self, name: str) -> Column:
        return F.expr(self._tables[name]["partition_by"]).alias("part")

    def _write(self, name: str, rows: DataFrame) -> DataFrame:
        table = self._tables[name]
        output_dir = f"{name}/{uuid.uuid4().hex}"
        path = f"{self.root}/{output_dir}"
        log.info("writing %s", path)
        if table["partition_by"]:
            rows.select("*", self._partition(name)).write.partitionBy("part").parquet(
                path
            )
            parts = files.list_matching_names(self.spark, f"{path}/part=*")
            new_dirs = {
                part.removeprefix("part="): f"{output_dir}/{part}" for part in parts
            }
        else:
            rows.write.parquet(path)
            new_dirs = {WHOLE_TABLE: output_dir}
        for partition, new_dir in new_dirs.items():
            table["folders"].setdefault(partition, []).append(new_dir)
        return self._scan(
            name, [f"{self.root}/{new_dir}" for new_dir in new_dirs.values()]
        )


def _partition_name(value) -> str:
    return NULL_PARTITION if value is None else str(value)
