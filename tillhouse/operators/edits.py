"""Insert, update and delete as DataFrame transformations, with SQL null semantics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import DimensionLookup
from tillhouse.sources.literals import literal_table

MIN_ID, MAX_ID = -(2**63), 2**63 - 1


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def insert_rows(table: DataFrame, *rows: Mapping[str, object]) -> DataFrame:
    """Append literal rows, filling omitted columns with null."""
    unknown_columns = {name for row in rows for name in row} - set(table.columns)
    if unknown_columns:
        raise ValueError(f"no such columns: {sorted(unknown_columns)}")
    values = [[row.get(name) for name in table.columns] for row in rows]
    return table.union(literal_table(table.sparkSession, values, table.schema))


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where the condition is true; rows where it is null are kept."""
    return table.filter(~condition.eqNullSafe(True))


def update_where(table: DataFrame, condition: Column, **values) -> DataFrame:
    """Update the given columns simultaneously in rows where the condition is true."""
    return table.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def update_from(
    table: DataFrame, source: DataFrame, by: DimensionLookup, **values: Column
) -> DataFrame:
    """Update columns from the matching row in `source`, leaving unmatched rows unchanged.

    `source` must have one row per join key and share no other column names with `table`.
    """
    joined = by.join(table, source.withColumn("matched", F.lit(True)))
    return update_where(joined, F.col("matched"), **values).select(*table.columns)


def remap_values(
    table: DataFrame, column: str, mapping: DataFrame, spread_by: str
) -> DataFrame:
    """Remap a column in a single, non-transitive pass, leaving unmapped values unchanged.

    `mapping` has two columns: the old value, which must be unique, and the new value.
    """
    value_lookup = DimensionLookup(table, column, spread_by)
    changes = mapping.toDF(column, "new_value")
    return update_from(table, changes, value_lookup, **{column: F.col("new_value")})


def upsert(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Insert the rows of `updates`, replacing existing rows that have the same key."""
    return updates.unionByName(table.join(updates.select(key), key, "left_anti"))


def compute_id_offset(
    existing_ids: DataFrame, new_ids: DataFrame, negative: bool = False
) -> int:
    """Return an offset that shifts `new_ids` outside the range of `existing_ids`.

    Both inputs have one column. Ids are shifted above the existing range, or with `negative`
    below both that range and zero. If that would overflow, the other direction is tried.
    """
    ids = union_tables([existing_ids.toDF("used"), new_ids.toDF("wanted")])
    min_existing, max_existing, min_new, max_new = ids.selectExpr(
        "least(min(used), 0)", "greatest(max(used), 0)", "min(wanted)", "max(wanted)"
    ).first()
    if min_new is None:
        return 0
    offset_above = max_existing + 1 - min_new
    offset_below = min_existing - 1 - max_new
    for offset in (
        (offset_below, offset_above) if negative else (offset_above, offset_below)
    ):
        if MIN_ID <= min_new + offset and max_new + offset <= MAX_ID:
            return offset
    raise OverflowError("no free ids are left above or below those in use")


def get_latest_records(
    df: DataFrame, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key]
    latest = F.max_by(F.struct(*value_columns), F.struct(*version_columns)).alias(
        "newest"
    )
    return df.groupBy(*key).agg(latest).select(*key, "newest.*")
