"""Merge-on-read state tables whose update cost is proportional to the micro-batch size.

Each batch appends one entry per changed key without rewriting existing data. Entries are merged
into one row per key on read, and the most recent entries are periodically compacted in place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.edits import union_tables
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.sources.store import Store, Update


@dataclass(frozen=True)
class StateTable:
    """A merge-on-read table of streaming state.

    `settle` merges entries into one row per key. Merging any subset of the entries first must
    not change the final result.
    """

    name: str
    schema: str
    settle: Callable[[DataFrame], DataFrame]
    partition_by: str | None = None

    def declare(self, store: Store) -> None:
        store.declare(self.name, self.schema, self.partition_by)

    def read(self, store: Store) -> DataFrame:
        """Return the current state, with one row per key."""
        return self.settle(store.read(self.name))

    def post(self, update: Update, entries: DataFrame) -> DataFrame:
        """Merge and append entries, allowing missing columns, and return the appended rows."""
        merged_df = self.settle(union_tables([update.read(self.name, []), entries]))
        appended_df = update.append(self.name, update.clustered(self.name, merged_df))
        update.consolidate(self.name, self.settle)
        return appended_df

    def entries_for(self, update: Update, ids_df: DataFrame) -> DataFrame:
        """Return entries matching a materialized batch's IDs, reading only their ID ranges."""
        (join_key,) = ids_df.columns
        min_id, max_id = ids_df.select(F.min(join_key), F.max(join_key)).first()
        candidates_df = update.read(self.name, update.partitions_of(self.name, ids_df))
        candidates_df = candidates_df.filter(F.col(join_key).between(min_id, max_id))
        return candidates_df.join(broadcast_if_small(ids_df), join_key, "left_semi")
