"""Skew-aware joins between fact and dimension tables.

Anonymous shoppers, the jar deposit and occasional very large orders each create a hot key.
Adaptive query execution (AQE) can split a skewed partition only if both sides come directly from
a shuffle, which a deduplicated or aggregated dimension does not. Dimensions are therefore
broadcast when small enough, and otherwise joined with the hot keys salted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources import sizes
from tillhouse.sources.scratch import materialize

# Hot keys are split into salt buckets of at most an average shuffle partition divided by this.
PIECES_PER_PARTITION = 4
# The combined hash tables of this many tasks must fit within the broadcast limit.
TASKS_PER_EXECUTOR = 8
# Target rows per task for aggregations that produce nearly one group per fact row.
FACTS_PER_TASK = 1_000_000


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Add a broadcast hint if the dimension fits the broadcast limit. For joins without skew."""
    return F.broadcast(dimension) if sizes.is_broadcastable(dimension) else dimension


def join_copartitioned(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that have both just been grouped by `key`.

    The inputs are already co-partitioned, so no shuffle is needed. Without the hint, Spark's size
    estimates would often lead it to collect one side on the driver for a broadcast.
    """
    return left.join(right.hint("merge"), key, how)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a narrow selection from large inputs so join planning uses its actual size."""
    skip_materialize = sizes.is_materialized(df) or sizes.is_broadcastable(df)
    return df if skip_materialize else materialize(df)


def full_join(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    after_shuffle: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Full outer join on a unique key, avoiding a shuffle of unchanged rows where possible.

    Spark's full outer join requires a shuffle. If the changed keys can be broadcast, they are used
    to split the table so that only changed rows are joined. Otherwise the whole table is shuffled,
    and `after_shuffle` can restore its layout.
    """
    changed_keys = materialize_for_join(changes.select(key))
    if not sizes.is_broadcastable(changed_keys):
        shuffled = table.join(changes, key, "full")
        return after_shuffle(shuffled) if after_shuffle else shuffled
    unchanged = table.join(F.broadcast(changed_keys), key, "left_anti")
    changed = table.join(F.broadcast(changed_keys), key, "left_semi").join(
        changes, key, "right"
    )
    return unchanged.unionByName(changed, allowMissingColumns=True)


class DimensionLookup:
    """Joins rows of one fact table to dimensions that have one row per join key.

    `spread_by` is the column hashed for salting and must vary among the rows of a hot key. Hot
    keys are detected once, on the base table, and only if a dimension is too large to broadcast.
    """

    def __init__(self, table: DataFrame, key: str | Sequence[str], spread_by: str):
        self.table = table
        self._key = [key] if isinstance(key, str) else list(key)
        self._spread_by = spread_by

    def join(
        self, facts: DataFrame, dimension: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join facts derived from the base table; `how` is inner, left, left_semi or left_anti."""
        if sizes.is_broadcastable(dimension):
            return facts.join(F.broadcast(dimension), self._key, how)
        return self.join_shuffled(facts, dimension, how, sized_like=dimension)

    def join_shuffled(
        self, facts: DataFrame, dimension: DataFrame, how: str, sized_like: DataFrame
    ) -> DataFrame:
        """Join without broadcasting, for a dimension that is recomputed on every iteration.

        `sized_like` is a materialized table with the dimension's row count, used as a size proxy.
        """
        # A shuffled hash join avoids sorting the facts, but cannot spill its build side. Salting
        # adds at most a few rows to each dimension partition.
        num_splits = sizes.shuffle_partitions(facts) / TASKS_PER_EXECUTOR
        join_hint = (
            "shuffle_hash"
            if sizes.is_broadcastable(sized_like, num_splits)
            else "merge"
        )
        if not self._hot_keys:
            return facts.join(dimension.hint(join_hint), self._key, how)
        salted_facts, salted_dimension = self._with_salt(facts, dimension)
        return salted_facts.join(
            salted_dimension.hint(join_hint), [*self._key, "salt"], how
        ).drop("salt")

    def spread(self, facts: DataFrame) -> DataFrame:
        """Repartition facts by key, scaling the partition count with the size of their base table.

        AQE sizes partitions by compressed bytes, but a hash table of small groups can be twenty
        times larger. Subsequent groupings that include the key need no further shuffle, unless
        a hot key was salted.
        """
        if sizes.is_broadcastable(self.table):
            return facts
        num_partitions = sizes.compute_task_count(
            facts, self.table.count(), FACTS_PER_TASK
        )
        return facts.repartition(
            num_partitions, *self._key, *([self._salt] if self._hot_keys else [])
        )

    def _with_salt(
        self, facts: DataFrame, dimension: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Salt each fact row and replicate each dimension row across all salts for its key."""
        all_salts = F.explode(F.sequence(F.lit(0), self._salt_count - 1))
        return facts.withColumn("salt", self._salt), dimension.withColumn(
            "salt", all_salts
        )

    @property
    def _salt(self) -> Column:
        return F.pmod(F.hash(self._spread_by), self._salt_count)

    @cached_property
    def _salt_count(self) -> Column:
        # Both sides must hash the join key as the same data type.
        key_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self._key_schema
        ]
        when_clauses = " ".join(
            f"WHEN xxhash64({', '.join(key_exprs)}) IN ({', '.join(map(str, hashes))}) THEN {salt_count}"
            for salt_count, hashes in self._hot_keys.items()
        )
        return F.expr(f"CASE {when_clauses} ELSE 1 END")

    @cached_property
    def _key_schema(self) -> StructType:
        return self.table.select(*self._key).schema

    @cached_property
    def _hot_keys(self) -> dict[int, list[int]]:
        """Hashes of the keys that exceed one salt bucket, grouped by salt count.

        A key gets one salt per bucket it fills, rounded up to a power of two. The total number
        of salts is therefore at most twice the number of buckets.
        """
        num_buckets = PIECES_PER_PARTITION * sizes.shuffle_partitions(self.table)
        sample = sizes.sample_for_planning(
            self.table.select(F.xxhash64(*self._key).alias("key_hash"))
        )
        counts = sample.rollup("key_hash").count().orderBy(F.desc("count"))
        most_common = dict(counts.take(num_buckets + 1))
        sample_size = most_common.pop(None, 0)
        hot_keys = defaultdict(list)
        for key_hash, row_count in most_common.items():
            if extra_buckets := (row_count * num_buckets - 1) // sample_size:
                hot_keys[1 << extra_buckets.bit_length()].append(key_hash)
        return hot_keys


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Perform a one-off `DimensionLookup` join, for facts that are cheap to scan."""
    return DimensionLookup(facts, key, spread_by).join(facts, dimension, how)
