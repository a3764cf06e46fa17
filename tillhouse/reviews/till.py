"""Anomaly checks for orders and lines, and point-of-sale (POS) usage metrics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import add_seconds, days_in_month, seconds_of_day
from tillhouse.functions.numbers import MONEY, money_sum, sum_money, safe_divide
from tillhouse.plans.sales import Sales, clean_lines
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.sources.raw import RawTables

QUARTER_HOUR_SECONDS = 900


def untimed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no date or no parseable time, which hourly reports exclude."""
    orders = (
        _sales(spark, data_dir).where_order(F.col("order_datetime").isNull()).orders
    )
    return orders.select("order_id", "order_date", "order_time")


def simultaneous_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps shared by multiple orders at one POS station, which suggest a stuck clock."""
    headers = RawTables(spark, data_dir)["pos_orders"]
    order_datetime = add_seconds("order_date", seconds_of_day("order_time")).alias(
        "order_datetime"
    )
    timestamped_orders = headers.select("order_id", "station", order_datetime).dropna()
    by_station_time = timestamped_orders.groupBy("station", "order_datetime")
    return by_station_time.agg(F.expr("count(DISTINCT order_id) AS orders")).filter(
        "orders > 1"
    )


def orders_without_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and sales by order ID for orphaned lines, which cleaning drops."""
    sales = _sales(spark, data_dir)
    totals = sales.lines.groupBy("order_id").agg(
        F.expr("count(*) AS lines"), money_sum("sale_amount").alias("sales")
    )
    return totals.join(sales.orders, "order_id", "left_anti")


def empty_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all orders and empty orders (those with no line that has an amount) by month."""
    sales = _sales(spark, data_dir)
    orders = sales.orders.join(
        sales.lines.groupBy("order_id").count(), "order_id", "left"
    )
    return orders.groupBy(F.last_day("order_date").alias("month")).agg(
        F.expr("count(*) AS orders"), F.expr("count_if(count IS NULL) AS empty_orders")
    )


def placeholder_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales attributed to the placeholder product and their share of all sales."""
    warehouse = open_warehouse(spark, data_dir)
    is_placeholder = F.col("product_id") == warehouse.policy.placeholder_product_id
    placeholder_sales = sum_money("sale_amount", where=is_placeholder).alias("unnamed")
    orders = warehouse.sales().order_totals(placeholder_sales)
    return orders.groupBy(F.last_day("order_date").alias("month")).agg(
        money_sum("unnamed").alias("placeholder_sales"),
        safe_divide(F.sum("unnamed"), F.sum("sales")).alias("share"),
    )


def largest_orders(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the top `count` orders by value, to help detect data entry errors."""
    orders = _sales(spark, data_dir).order_totals(F.expr("count(*) AS lines"))
    top_orders = orders.orderBy(F.desc("sales"), "order_id").limit(count)
    return top_orders.select("order_id", "order_date", "customer_id", "lines", "sales")


def line_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned line's gross margin, as an amount and as a fraction of its sale amount."""
    margin = F.col("sale_amount") - F.col("cost")
    return (
        _sales(spark, data_dir)
        .counted()
        .select(
            "line_id",
            margin.cast(MONEY).alias("margin"),
            safe_divide(margin, "sale_amount").alias("margin_rate"),
        )
    )


def sold_below_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products sold below cost, with the affected line count and total loss."""
    lines = (
        _sales(spark, data_dir)
        .where_line("sale_amount > 0 AND sale_amount < cost")
        .counted()
    )
    return lines.groupBy("product_id").agg(
        F.expr("count(*) AS lines"),
        money_sum(F.expr("cost - sale_amount")).alias("loss"),
    )


def estimated_line_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned line's cost, imputing null POS costs from the catalog unit cost."""
    raw = RawTables(spark, data_dir)
    unit_costs = raw["pos_products"].selectExpr("product_id", "cost AS unit_cost")
    lines = Sales.from_raw(raw).with_products(unit_costs).counted()
    cost = F.coalesce("cost", F.col("quantity") * F.col("unit_cost")).cast(MONEY)
    return lines.select(
        "line_id", cost.alias("cost"), F.isnotnull("cost").alias("recorded")
    )


def mis_keyed_prices(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    """Return lines with a unit price over `factor` or under 1/`factor` times the catalog price."""
    raw = RawTables(spark, data_dir)
    prices = (
        raw["pos_products"].filter("price_each > 0").select("product_id", "price_each")
    )
    catalog_price = F.col("price_each")
    is_in_range = (F.col("line_price_each") * factor).between(
        catalog_price, catalog_price * factor**2
    )
    lines = (
        Sales.from_raw(raw)
        .with_products(prices, "inner")
        .where_line(~is_in_range)
        .counted()
    )
    return lines.select("line_id", "product_id", "line_price_each", "price_each")


def amounts_off_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by product the lines that differ from quantity times unit price by over a cent."""
    discrepancy = F.round(F.col("quantity") * F.col("line_price_each"), 2) - F.col(
        "sale_amount"
    )
    lines = (
        _sales(spark, data_dir)
        .where_line(F.abs(discrepancy) > Decimal("0.01"))
        .counted()
    )
    return lines.groupBy("product_id").agg(
        F.expr("count(*) AS lines"), money_sum(discrepancy).alias("given_away")
    )


def refunds_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with refunds and sum the refunded amounts by year, with a grand total row."""
    refunds = _sales(spark, data_dir).where_line("sale_amount < 0").order_totals()
    yearly_rollup = refunds.withColumn("year", F.year("order_date")).rollup("year")
    return yearly_rollup.agg(
        F.expr("grouping(year) = 1 AS is_total"),
        F.expr("count(*) AS orders"),
        money_sum(-F.col("sales")).alias("refunded"),
    )


def sales_by_tender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and sales by lowercased payment type for bank reconciliation."""
    by_tender = _load_totals_with_raw_headers(spark, data_dir).groupBy(
        F.lower("payment_type").alias("tender")
    )
    return by_tender.agg(
        F.expr("count(*) AS orders"), money_sum("sales").alias("sales")
    )


def till_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each POS station's sales and its share of total sales."""
    by_station = _load_totals_with_raw_headers(spark, data_dir).groupBy("station")
    totals = by_station.agg(money_sum("sales").alias("sales"))
    return totals.withColumn(
        "sales_share", safe_divide("sales", totals.select(F.sum("sales")).scalar())
    )


def opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's first and last order times and the hours between them."""
    by_date = (
        _sales(spark, data_dir)
        .headers.filter("order_datetime IS NOT NULL")
        .groupBy("order_date")
    )
    times = by_date.agg(
        F.min("order_time").alias("opened"), F.max("order_time").alias("closed")
    )
    return times.withColumn(
        "hours", (seconds_of_day("closed") - seconds_of_day("opened")) / 3600
    )


def busiest_quarter_hours(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the `count` 15-minute intervals with the most orders, to show peak POS load."""
    orders = _sales(spark, data_dir).where_order("order_datetime IS NOT NULL").orders
    interval_start = add_seconds(
        "order_datetime", -(seconds_of_day("order_time") % QUARTER_HOUR_SECONDS)
    )
    interval_counts = orders.groupBy(interval_start.alias("start")).agg(
        F.expr("count(*) AS orders")
    )
    return interval_counts.orderBy(F.desc("orders"), "start").limit(count)


def closed_days_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with and without orders in each month that has orders.

    Days without orders indicate either store closures or missing source files.
    """
    dated_headers = _sales(spark, data_dir).headers.filter("order_date IS NOT NULL")
    by_month = dated_headers.groupBy(F.last_day("order_date").alias("month"))
    open_day_counts = by_month.agg(F.expr("count(DISTINCT order_date) AS open_days"))
    return open_day_counts.withColumn(
        "closed_days", days_in_month("month") - F.col("open_days")
    )


def _sales(spark: SparkSession, data_dir: str) -> Sales:
    return Sales.from_raw(RawTables(spark, data_dir))


def _load_totals_with_raw_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order totals with raw headers to keep payment type and station, which cleaning drops."""
    raw = RawTables(spark, data_dir)
    return Sales.of(clean_lines(raw["pos_lines"]), raw["pos_orders"]).order_totals()
