"""Store traffic and sales analyses by time and location."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money_sum, sum_money, safe_divide
from tillhouse.operators.series import fill_gaps, time_window, trailing_sum
from tillhouse.plans.sales import Sales, is_known_customer
from tillhouse.plans.warehouse import Warehouse


def hourly_traffic(warehouse: Warehouse) -> DataFrame:
    """Compute orders, sales and orders per trading day by site, weekday (Sunday is 1) and hour."""
    hourly_totals = (
        warehouse.rung_up.where_order("order_datetime IS NOT NULL")
        .order_totals()
        .groupBy("location_id", "order_date", F.hour("order_datetime").alias("hour"))
        .agg(F.expr("count(*) AS orders"), F.expr("sum(sales) AS sales"))
        .withColumn("weekday_number", F.dayofweek("order_date"))
    )
    weekday_window = Window.partitionBy("location_id", "weekday_number")
    return (
        hourly_totals.withColumn(
            "day_number", F.dense_rank().over(weekday_window.orderBy("order_date"))
        )
        .withColumn("days", F.max("day_number").over(weekday_window))
        .groupBy("location_id", "weekday_number", "hour")
        .agg(
            F.expr("sum(orders) AS orders"),
            money_sum("sales").alias("sales"),
            F.expr("bigint(max(days)) AS trading_days"),
        )
        .withColumn("orders_per_day", safe_divide("orders", "trading_days"))
    )


def relocation_impact(warehouse: Warehouse, days: int = 90) -> DataFrame:
    """Segment customers as followed, lost or gained over equal periods around the latest move."""
    if len(warehouse.policy.sites) < 2:
        raise ValueError("the policy has only one site, so there is no move to measure")
    last_day_at_old_site = warehouse.policy.sites[-2].last_day
    is_in_period = F.col("order_date").between(
        last_day_at_old_site - timedelta(days - 1),
        last_day_at_old_site + timedelta(days),
    )
    is_before_move = F.col("order_date") <= last_day_at_old_site
    customer_totals = (
        warehouse.rung_up.where_order(is_in_period)
        .narrowed("customer_id", "order_date")
        .order_totals()
        .groupBy("customer_id")
        .agg(
            F.count_if(is_before_move).alias("orders_before"),
            F.count_if(~is_before_move).alias("orders_after"),
            sum_money("sales", where=is_before_move).alias("sales_before"),
            sum_money("sales", where=~is_before_move).alias("sales_after"),
        )
    )
    segment = (
        F.when(~is_known_customer(), "anonymous")
        .when(F.expr("orders_after = 0"), "lost")
        .when(F.expr("orders_before = 0"), "gained")
        .otherwise("followed")
    )
    return customer_totals.groupBy(segment.alias("segment")).agg(
        F.expr("count(*) AS customers"),
        *[F.sum(name).alias(name) for name in ("orders_before", "orders_after")],
        *[money_sum(name).alias(name) for name in ("sales_before", "sales_after")],
    )


def daily_category_sales(sales: Sales, categories: DataFrame) -> DataFrame:
    """Aggregate `sales` by `category_id` and `day`, omitting days with no sales in a category."""
    dated_sales = sales.where_order("order_date IS NOT NULL")
    lines = dated_sales.with_products(categories).counted("order_date")
    by_category_day = lines.groupBy("category_id", F.col("order_date").alias("day"))
    return by_category_day.agg(money_sum("sale_amount").alias("sales"))


def daily_sales_calendar(warehouse: Warehouse) -> DataFrame:
    """Gap-fill daily sales per category. The prior-year lag is 364 days, so weekdays align."""
    first_day = warehouse.policy.first_day
    last_day = warehouse.policy.last_day
    period_sales = warehouse.rung_up_by_date.where_order(
        F.col("order_date").between(first_day, last_day)
    )
    daily_sales = daily_category_sales(period_sales, warehouse.imported_categories)
    category_window = time_window("day", by=["category_id"])
    return fill_gaps(
        daily_sales, ["category_id"], "day", "sales", F.lit(first_day), F.lit(last_day)
    ).withColumns(
        {
            "sales_7d": trailing_sum("sales", category_window, 7),
            "sales_28d": trailing_sum("sales", category_window, 28),
            "year_to_date": trailing_sum(
                "sales", time_window("day", ["category_id", F.year("day")])
            ),
            "sales_year_ago": F.lag("sales", 364).over(category_window),
        }
    )
