"""Access to the raw input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.policy import Policy
from tillhouse.sources import files
from tillhouse.sources.flat_files import scan_csv
from tillhouse.sources.literals import literal_table
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.till_export import scan_export_files

POLICY_FILE = "policy.json"


class RawTables:
    """Input tables stored under `folder` as `<name>.parquet` or `<name>.csv` (file or directory).

    Raw POS exports may also be placed in the `sales_export` subdirectory. Tables are loaded
    lazily, so only those that a job reads need to exist. A DataFrame passed as a keyword argument
    overrides the table of that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: Policy | None = None,
        **tables: DataFrame,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._policy = policy
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    @cached_property
    def policy(self) -> Policy:
        """The supplied policy, falling back to the directory's `policy.json`, then the defaults."""
        if self._policy:
            return self._policy
        path = f"{self.folder}/{POLICY_FILE}"
        if files.exists(self.spark, path):
            return Policy.from_json(files.read_text(self.spark, path))
        return Policy()

    def replacing(self, **tables: DataFrame) -> RawTables:
        return RawTables(
            self.spark, self.folder, self.policy, **(self._tables | tables)
        )

    def under(self, policy: Policy) -> RawTables:
        return RawTables(self.spark, self.folder, policy, **self._tables)

    def with_optional(self, *names: str) -> RawTables:
        """Return a copy in which the named tables default to empty if they are missing."""
        return self.replacing(
            **{name: self.empty(name) for name in names if not self.has(name)}
        )

    def empty(self, name: str) -> DataFrame:
        return literal_table(self.spark, [], SCHEMAS[name])

    def has(self, name: str) -> bool:
        try:
            self[name]
        except FileNotFoundError:
            return False
        return True

    def _open(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if files.exists(self.spark, f"{path}.parquet"):
            return self.spark.read.schema(SCHEMAS[name]).parquet(f"{path}.parquet")
        if files.exists(self.spark, f"{path}.csv"):
            return scan_csv(self.spark, f"{path}.csv", SCHEMAS[name])
        if name == "sales_export" and files.exists(self.spark, path):
            return scan_export_files(self.spark, path)
        raise FileNotFoundError(
            f"{self.folder} has neither {name}.parquet nor {name}.csv"
        )
