"""Forecast daily sales per category as a smoothed level times store-wide weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money_or_zero
from tillhouse.sources.scratch import checkpoint

# Exponential decay half-lives, in days, for the level and the weekly seasonality.
LEVEL_HALF_LIFE = 21
PATTERN_HALF_LIFE = 180


def forecast_daily_sales(
    daily_sales: DataFrame, cutoff: date, horizon_days: int, outlier_factor: float
) -> DataFrame:
    """Return a `forecast` and the actual `sales` for the `horizon_days` after the cutoff.

    `daily_sales` has `sales` by `category_id` and `day`; only days up to the cutoff are used for
    fitting. A single category is too noisy to show weekly seasonality, so seasonality and holidays
    are estimated store-wide. Daily totals are capped at `outlier_factor` times the rolling median.
    """
    daily_sales = checkpoint(daily_sales)
    history = daily_sales.filter(F.col("day") <= cutoff)
    # Both are safe to broadcast: they have at most one row per calendar day.
    open_days = F.broadcast(
        checkpoint(_compute_open_day_stats(history, outlier_factor))
    )
    holidays = F.broadcast(_infer_holidays(open_days))

    weighted_baseline = open_days.selectExpr("sum(recency * pattern)").scalar()
    levels = (
        history.join(open_days, "day")
        .groupBy("category_id")
        .agg(F.expr("sum(recency * damping * sales) AS recent_sales"))
        .withColumn("level", F.try_divide("recent_sales", weighted_baseline))
    )
    horizon = F.sequence(
        F.lit(cutoff + timedelta(1)), F.lit(cutoff + timedelta(horizon_days))
    )
    forecast_inputs = (
        levels.withColumn("day", F.explode(horizon))
        .selectExpr(
            "*", "dayofweek(day) AS weekday", "date_format(day, 'MM-dd') AS date"
        )
        .join(
            F.broadcast(open_days.select("weekday", "pattern").distinct()),
            "weekday",
            "left",
        )
        .join(holidays, "date", "left")
    )
    forecast_expr = "if(is_holiday, 0D, greatest(level * pattern, 0D)) AS forecast"
    actuals = daily_sales.filter(F.col("day") > cutoff).toDF(
        "sold_category", "sold_day", "sales"
    )
    joined = forecast_inputs.join(
        actuals, F.expr("category_id <=> sold_category AND day = sold_day"), "left"
    )
    return joined.select(
        "category_id",
        "day",
        money_or_zero("sales").alias("sales"),
        F.expr(forecast_expr),
    )


def _compute_open_day_stats(history: DataFrame, outlier_factor: float) -> DataFrame:
    """Compute the recency weight, outlier `damping` and weekday baseline of each day with sales."""
    cap_expr = f"""{outlier_factor} * percentile(abs(store_sales), 0.5)
        OVER (ORDER BY day ROWS BETWEEN 14 PRECEDING AND 14 FOLLOWING)"""
    daily_totals = (
        history.groupBy("day")
        .agg(F.expr("double(sum(sales)) AS store_sales"))
        .selectExpr(
            "*",
            "dayofweek(day) AS weekday",
            "datediff(max(day) OVER (), day) AS age",
            f"least(1, try_divide({cap_expr}, abs(store_sales))) AS damping",
        )
    )
    weight = F.expr(f"pow(0.5, age / {PATTERN_HALF_LIFE})")
    weekday_window = Window.partitionBy("weekday")
    weighted_sales = F.sum(weight * F.col("damping") * F.col("store_sales")).over(
        weekday_window
    )
    seasonality = F.greatest(
        F.try_divide(weighted_sales, F.sum(weight).over(weekday_window)), F.lit(0.0)
    )
    recency = F.expr(f"pow(0.5, age / {LEVEL_HALF_LIFE}) AS recency")
    return daily_totals.select(
        "day", "weekday", "damping", recency, seasonality.alias("pattern")
    )


def _infer_holidays(open_days: DataFrame) -> DataFrame:
    """Flag calendar dates with a one-day closure in at least two years and no sales in any year."""
    gaps = open_days.selectExpr(
        "day", "datediff(lead(day) OVER (ORDER BY day), day) AS gap"
    )
    observations = gaps.selectExpr(
        "stack(2, day, true, if(gap = 2, day + 1, NULL), false) AS (seen, open)"
    )
    by_month_day = observations.dropna().groupBy(
        F.date_format("seen", "MM-dd").alias("date")
    )
    return by_month_day.agg(F.expr("count(*) > 1 AND NOT any(open) AS is_holiday"))
