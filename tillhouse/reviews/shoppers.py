"""Customer profiling and customer card usage analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_span, weekday_name
from tillhouse.functions.numbers import money_sum, sum_money, safe_divide
from tillhouse.operators.series import dated_time_window, moving_average
from tillhouse.plans.sales import is_known_customer
from tillhouse.plans.warehouse import DerivedWarehouse, open_warehouse
from tillhouse.policy import WHOLESALE
from tillhouse.reports.sales import TREND_MONTHS
from tillhouse.sources.raw import RawTables


def customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per customer. Useful for identifying house accounts."""
    orders = open_warehouse(spark, data_dir).orders
    return orders.groupBy("customer_id").agg(F.expr("count(*) AS orders"))


def order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of known customers by order count."""
    known_customers = customer_order_counts(spark, data_dir).filter(is_known_customer())
    return known_customers.groupBy("orders").agg(F.expr("count(*) AS customers"))


def customer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days from each known customer's first to last order, inclusive."""
    by_customer = (
        _load_order_headers(spark, data_dir)
        .filter(is_known_customer())
        .groupBy("customer_id")
    )
    return by_customer.agg(
        day_span(F.min("order_date"), F.max("order_date")).alias("days")
    )


def new_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known customers by the month of their first order."""
    by_customer = (
        _load_order_headers(spark, data_dir)
        .filter(is_known_customer())
        .groupBy("customer_id")
    )
    first_order_months = by_customer.agg(F.last_day(F.min("order_date")).alias("month"))
    return first_order_months.groupBy("month").agg(F.expr("count(*) AS new_customers"))


def card_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with multiple customer IDs that differ only in padding, case or leading zeros."""
    customer_ids = _load_order_headers(spark, data_dir).select("customer_id").distinct()
    normalized_id = F.expr("trim(LEADING '0' FROM lower(trim(customer_id))) AS card")
    return (
        customer_ids.groupBy(normalized_id)
        .agg(F.expr("count(*) AS spellings"))
        .filter("spellings > 1")
    )


def card_use_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of orders placed with a customer card, and its moving average."""
    by_month = open_warehouse(spark, data_dir).orders.groupBy(
        F.last_day("order_date").alias("month")
    )
    rates = by_month.agg(
        safe_divide(F.count_if(is_known_customer()), F.count("*")).alias("card_rate")
    )
    moving_avg = moving_average("card_rate", dated_time_window("month"), TREND_MONTHS)
    return rates.withColumn("moving_avg_card_rate", moving_avg)


def anonymous_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly anonymous sales and their share of all sales; per-customer metrics omit them."""
    orders = open_warehouse(spark, data_dir).sales().order_totals()
    anonymous_sales = sum_money("sales", where=~is_known_customer())
    return orders.groupBy(F.year("order_date").alias("year")).agg(
        anonymous_sales.alias("anonymous_sales"),
        safe_divide(anonymous_sales, F.sum("sales")).alias("share"),
    )


def spend_per_customer_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's average spend per known customer with a purchase in that year."""
    customer_totals = (
        open_warehouse(spark, data_dir)
        .totals("year", "customer_id")
        .filter(is_known_customer())
    )
    return customer_totals.groupBy("year").agg(
        F.expr("count(*) AS customers"),
        safe_divide(F.sum("sales"), F.count("*")).alias("sales_per_customer"),
    )


def wholesale_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-product totals above the threshold for wholesale classification."""
    warehouse = DerivedWarehouse(RawTables(spark, data_dir))
    return warehouse.trade_spend.filter(
        F.col("sale_amount") > warehouse.policy.wholesale_threshold
    )


def wholesale_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wholesale orders and sales by weekday for inventory planning."""
    daily_totals = open_warehouse(spark, data_dir).totals("order_date", "customer_type")
    wholesale_totals = daily_totals.filter(F.col("customer_type") == WHOLESALE)
    return wholesale_totals.groupBy(weekday_name("order_date").alias("weekday")).agg(
        F.expr("sum(orders) AS orders"), money_sum("sales").alias("sales")
    )


def customer_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retail and wholesale sales with a moving average per customer type."""
    monthly_totals = open_warehouse(spark, data_dir).totals("customer_type", "month")
    moving_avg = moving_average(
        "sales", dated_time_window("month", by=["customer_type"]), TREND_MONTHS
    )
    return monthly_totals.select(
        "customer_type", "month", "sales", moving_avg.alias("moving_avg_sales")
    )


def _load_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order headers without deduplication, which is cheaper when duplicates don't matter."""
    return open_warehouse(spark, data_dir).sales().headers
