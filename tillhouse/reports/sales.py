"""Time-series sales reports.

Orders with no date are grouped into a null period that sorts first. Months with no sales are not
gap-filled, so lags and moving averages skip over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_span, days_in_month, weekday_name
from tillhouse.functions.numbers import (
    MONEY,
    money_sum,
    pounds_sum,
    safe_divide,
    safe_integer_divide,
)
from tillhouse.operators.series import lag_change, moving_average, time_window
from tillhouse.plans.warehouse import Warehouse, sum_measures
from tillhouse.policy import RETAIL

DAYS_IN_YEAR = 365
TREND_MONTHS = 3


def annual_sales(warehouse: Warehouse) -> DataFrame:
    """Return a grand total row followed by one row per year.

    The grand total counts distinct customers and products across all years.
    """
    id_cols = ["customer_id", "product_id"]
    subtotals = warehouse.yearly_subtotals().selectExpr(
        "*", "explode(array(false, true)) is_total"
    )
    subtotals = subtotals.withColumn("year", F.expr("if(is_total, NULL, year)"))

    def get_customer_measure(measure: str) -> Column:
        return F.when(F.isnotnull("customer_id"), F.col(measure))

    return (
        sum_measures(subtotals, ["is_total", "year", *id_cols])
        .groupBy("is_total", "year")
        .agg(
            money_sum(get_customer_measure("sales")).alias("sales"),
            pounds_sum(get_customer_measure("pounds")).alias("pounds"),
            F.sum(get_customer_measure("orders")).alias("orders"),
            F.count("customer_id").alias("customers"),
            F.count("product_id").alias("products"),
            F.sum(get_customer_measure("lines")).alias("lines"),
        )
        .withColumn("aov", safe_divide("sales", "orders"))
        .orderBy(F.desc("is_total"), "year")
    )


def sales_per_sqft(warehouse: Warehouse) -> DataFrame:
    """Return annualized sales per square foot by location and year.

    Sales are annualized from the span between the location's first and last sale of the year.
    """
    yearly_totals = (
        warehouse.totals("location_id", "order_date")
        .groupBy("location_id", F.year("order_date").alias("year"))
        .agg(
            money_sum("sales").alias("sales"),
            day_span(F.min("order_date"), F.max("order_date")).alias("days"),
        )
        .withColumn("annualized_sales", safe_divide("sales", "days") * DAYS_IN_YEAR)
    )
    floor_areas = F.broadcast(warehouse.locations.select("location_id", "sqft"))
    return (
        yearly_totals.join(floor_areas, "location_id", "left")
        .withColumn("sales_per_sqft", safe_divide("annualized_sales", "sqft"))
        .orderBy("year", "location_id")
    )


def monthly_sales(warehouse: Warehouse) -> DataFrame:
    monthly_totals = _get_monthly_totals(warehouse, pounds=True)
    return monthly_totals.select(
        "month", "sales", "avg_daily_sales", "orders", "pounds"
    ).orderBy("month")


def top_months(warehouse: Warehouse, count: int = 5) -> DataFrame:
    monthly_totals = _get_monthly_totals(warehouse).select(
        "month", "sales", "avg_daily_sales"
    )
    return monthly_totals.orderBy(F.desc("sales"), "month").limit(count)


def sales_growth(warehouse: Warehouse) -> DataFrame:
    """Return month-over-month and year-over-year sales growth, using lags of 1 and 12 rows.

    Average daily sales are compared as reported, after rounding to whole cents.
    """
    month_window = time_window("month")
    return (
        _get_monthly_totals(warehouse)
        .select(
            "month",
            "sales",
            lag_change("sales", month_window, 1).alias("sales_mom"),
            lag_change("sales", month_window, 12).alias("sales_yoy"),
            "avg_daily_sales",
            lag_change("avg_daily_sales", month_window, 1).alias("avg_daily_mom"),
            lag_change("avg_daily_sales", month_window, 12).alias("avg_daily_yoy"),
        )
        .orderBy("month")
    )


def sales_moving_average(warehouse: Warehouse, months: int = TREND_MONTHS) -> DataFrame:
    moving_avg = moving_average("sales", time_window("month"), months).alias(
        "moving_avg_sales"
    )
    return (
        warehouse.totals("month").select("month", "sales", moving_avg).orderBy("month")
    )


def monthly_aov(warehouse: Warehouse, months: int = TREND_MONTHS) -> DataFrame:
    return _compute_order_value_trend(warehouse.totals("month"), months)


def retail_monthly_aov(warehouse: Warehouse, months: int = TREND_MONTHS) -> DataFrame:
    return _compute_order_value_trend(_get_retail_totals(warehouse, "month"), months)


def weekday_profile(warehouse: Warehouse) -> DataFrame:
    """Return retail totals by weekday, Sunday first. Daily averages exclude days with no sales."""
    weekday_totals = (
        _get_retail_totals(warehouse, "order_date")
        .groupBy(
            F.dayofweek("order_date").alias("weekday_number"),
            weekday_name("order_date").alias("weekday"),
        )
        .agg(
            F.expr("sum(orders) AS orders"),
            money_sum("sales").alias("sales"),
            F.expr("count(*) AS trading_days"),
        )
    )
    return weekday_totals.orderBy("weekday_number").select(
        "weekday",
        "orders",
        safe_integer_divide("orders", "trading_days").alias("avg_daily_orders"),
        "sales",
        safe_divide("sales", "trading_days").alias("avg_daily_sales"),
        safe_divide("sales", "orders").alias("aov"),
    )


def _get_monthly_totals(warehouse: Warehouse, pounds: bool = False) -> DataFrame:
    """Return monthly totals with average sales per calendar day, including closed days."""
    avg_daily_sales = (F.col("sales") / days_in_month("month")).cast(MONEY)
    return warehouse.totals("month", pounds=pounds).withColumn(
        "avg_daily_sales", avg_daily_sales
    )


def _get_retail_totals(warehouse: Warehouse, group_col: str) -> DataFrame:
    return warehouse.totals(group_col, "customer_type").filter(
        F.col("customer_type") == RETAIL
    )


def _compute_order_value_trend(totals: DataFrame, months: int) -> DataFrame:
    """Compute monthly average order value (AOV) and its unweighted moving average."""
    aov_by_month = totals.select(
        "month", "orders", "sales", safe_divide("sales", "orders").alias("aov")
    )
    moving_avg = moving_average("aov", time_window("month"), months)
    return aov_by_month.withColumn("moving_avg_aov", moving_avg).orderBy("month")
