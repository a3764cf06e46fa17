"""Window functions for time series with one row per day or month.

A series' length is bounded by its date range, so it fits in one task regardless of sales volume.
Offsets and frames are row-based: missing periods are skipped unless gaps are filled first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.numbers import (
    MONEY,
    money_or_zero,
    safe_divide,
    relative_change,
)


def time_window(period: str, by: Sequence[str | Column] = ()) -> WindowSpec:
    """Return a window over each series, ordered by period with nulls first."""
    return Window.partitionBy(*by).orderBy(period)


def dated_time_window(period: str, by: Sequence[str | Column] = ()) -> WindowSpec:
    """Like `time_window`, but partition null periods separately so they don't count as earliest."""
    return time_window(period, [*by, F.isnull(period)])


def lag_change(value_col: str, window: WindowSpec, offset: int) -> Column:
    """Return the relative change from `offset` rows earlier, to four decimal places."""
    return relative_change(value_col, F.lag(value_col, offset).over(window))


def moving_average(value_col: str, window: WindowSpec, window_size: int) -> Column:
    """Return the unrounded mean of the last `window_size` rows (fewer at the start of a series)."""
    frame = window.rowsBetween(1 - window_size, 0)
    return safe_divide(F.sum(value_col).over(frame), F.count(value_col).over(frame))


def trailing_sum(
    amount: str, window: WindowSpec, window_size: int | None = None
) -> Column:
    """Sum a money column over the last `window_size` rows, or cumulatively if no size is given."""
    start = Window.unboundedPreceding if window_size is None else 1 - window_size
    return F.sum(amount).over(window.rowsBetween(start, 0)).cast(MONEY)


def fill_gaps(
    df: DataFrame,
    by: Sequence[str],
    period: str,
    amount: str,
    first: Column,
    last: Column,
) -> DataFrame:
    """Fill each series' missing periods from `first` to `last` with an amount of 0.

    Periods must be dates or integers within that range. Each row is exploded to fill the gap after it.
    """
    window = time_window(period, by)
    start = F.when(F.row_number().over(window) == 1, first).otherwise(F.col(period))
    end = F.coalesce(F.lead(period).over(window) - 1, last)
    spans = df.withColumn("span", F.sequence(start, end)).withColumnRenamed(
        period, "own"
    )
    filled = spans.select(*by, amount, "own", F.explode("span").alias(period))
    original_amount = F.when(F.col("own") == F.col(period), F.col(amount))
    return filled.select(*by, period, money_or_zero(original_amount).alias(amount))
