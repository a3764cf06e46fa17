"""Running totals, ranks and top-N queries over data too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide
from tillhouse.sources.scratch import checkpoint


def with_exclusive_running_total(
    df: DataFrame, value_col: str, order: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add `total_before`: the sum of `value_col` over the preceding rows of the same group.

    `order` must have no ties within a group. A plain window would send each group to one task.
    Instead, the rows are range-partitioned into blocks of similar size, and each block's running
    total is computed independently, then offset by the group's total from preceding blocks.
    """
    # Range boundaries are sampled, so checkpoint to fix them before the data is read twice.
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "block", F.spark_partition_id()
    )
    blocks = checkpoint(partitioned)

    def sum_preceding(window):
        return F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    block_totals = blocks.groupBy(*by, "block").agg(F.sum(value_col).alias(value_col))
    offsets = block_totals.select(
        *by,
        "block",
        sum_preceding(Window.partitionBy(*by).orderBy("block")).alias("carried"),
    )
    # Only a block's first group can start in an earlier block, so at most one row per block remains.
    offsets = offsets.filter("carried IS NOT NULL").select(
        F.struct(*by, "block").alias("stretch"), "carried"
    )
    local_totals = blocks.withColumns(
        {
            "within": sum_preceding(Window.partitionBy(*by, "block").orderBy(*order)),
            "stretch": F.struct(*by, "block"),
        }
    )
    total = F.expr("coalesce(carried, 0) + coalesce(within, 0)").alias("total_before")
    return local_totals.join(F.broadcast(offsets), "stretch", "left").select(
        *df.columns, total
    )


def with_rank(
    df: DataFrame, order: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `rank` within each group. Scales to groups of any size."""
    counted = with_exclusive_running_total(
        df.withColumn("one", F.lit(1)), "one", order, by
    )
    return counted.select(*df.columns, (F.col("total_before") + 1).alias("rank"))


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their `rank`.

    Spark applies the limit in every task before the shuffle, so no task gets a whole group.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def share_of_total(amount: str, by: Sequence[str] = ()) -> Column:
    """Return each row's share of the total, or null if the total is 0. For small summaries only."""
    return safe_divide(amount, F.sum(amount).over(Window.partitionBy(*by)))


def top_with_shares(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    eligible: Column,
    n: int,
) -> DataFrame:
    """Return the top `n` groups of eligible rows, ranked by the first measure.

    Ties are broken by the keys, nulls first. Each measure gets a `<measure>_share` of its grand
    total, including ineligible rows. That total is an extra grouping set, so `df` is scanned once.
    """
    grain = ["eligible", *keys]
    sums = [F.sum(name).cast(df.schema[name].dataType).alias(name) for name in measures]
    groups = (
        df.withColumn("eligible", eligible)
        .groupingSets([grain, []], *grain)
        .agg((F.grouping("eligible") == 1).alias("is_total"), *sums)
    )
    sort_order = [F.desc_nulls_last(measures[0]), *keys]
    ranked = groups.filter("is_total OR eligible").orderBy(
        F.desc("is_total"), *sort_order
    )
    shares = {
        f"{name}_share": safe_divide(
            name, F.expr(f"max(if(is_total, {name}, NULL)) OVER ()")
        )
        for name in measures
    }
    top_groups = ranked.limit(n + 1).withColumns(shares).filter("NOT is_total")
    return top_groups.drop("eligible", "is_total").orderBy(*sort_order)
