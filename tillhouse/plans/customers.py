"""The customer dimension: wholesale classification and first-order cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import quarter_label
from tillhouse.functions.numbers import money_sum
from tillhouse.operators.edits import insert_rows
from tillhouse.plans.sales import Sales, is_known_customer
from tillhouse.policy import NO_COHORT, RETAIL, UNKNOWN_CUSTOMER, WHOLESALE, Policy


def filter_trade_purchases(sales: Sales, trade_products: DataFrame) -> DataFrame:
    """Return the valid order lines on which a known customer bought a trade product."""
    trade_sales = sales.with_products(trade_products, "left_semi").where_order(
        is_known_customer()
    )
    lines = trade_sales.counted("customer_id")
    return lines.select("customer_id", "product_id", "line_id", "sale_amount")


def trade_spend(purchases: DataFrame) -> DataFrame:
    """Sum each customer's spend on each trade product, net of refunds."""
    grouped = purchases.groupBy("customer_id", "product_id")
    return grouped.agg(money_sum("sale_amount").alias("sale_amount"))


def wholesale_customers(spend: DataFrame, policy: Policy) -> DataFrame:
    """Return customers above the wholesale threshold, applied per product and not to total spend."""
    qualifying = spend.filter(F.col("sale_amount") > policy.wholesale_threshold)
    return (
        qualifying.select("customer_id")
        .distinct()
        .withColumn("customer_type", F.lit(WHOLESALE))
    )


def aggregate_card_spend(sales: Sales, trade_products: DataFrame) -> DataFrame:
    """Aggregate `sales` and `first_order` by customer and `trade_product_id` in a single pass.

    Non-trade lines and orders without lines are grouped under a null `trade_product_id`.
    """
    trade_lookup = trade_products.selectExpr(
        "product_id", "product_id AS trade_product_id"
    )
    grouped_lines = sales.with_products(trade_lookup).lines.groupBy(
        "order_id", "trade_product_id"
    )
    subtotals = grouped_lines.agg(F.expr("sum(sale_amount) AS sales"))
    orders = sales.narrowed("customer_id", "order_date").orders.join(
        subtotals, "order_id", "left"
    )
    return orders.groupBy("customer_id", "trade_product_id").agg(
        money_sum("sales").alias("sales"), F.expr("min(order_date) AS first_order")
    )


def aggregate_customer_spend(spend: DataFrame, *measures: Column) -> DataFrame:
    """Roll up the output of `aggregate_card_spend` by customer.

    `top_trade_spend` is the customer's highest spend on a single trade product.
    """
    return spend.groupBy("customer_id").agg(
        money_sum("sales").alias("sales"),
        F.expr("min(first_order) AS first_order"),
        F.expr("max(nvl2(trade_product_id, sales, NULL)) AS top_trade_spend"),
        *measures,
    )


def classify_buyers(totals: DataFrame, policy: Policy) -> DataFrame:
    """Filter `aggregate_customer_spend` output to customers with sales; add their type and cohort."""
    is_wholesale = F.col("top_trade_spend") > policy.wholesale_threshold
    return totals.filter("sales IS NOT NULL").withColumns(
        {
            "customer_type": F.when(is_wholesale, WHOLESALE).otherwise(RETAIL),
            "cohort_quarter": cohort_quarter("first_order"),
        }
    )


def cohort_quarter(first_order_col: str) -> Column:
    """Return the customer's cohort label, or null for anonymous customers."""
    return F.when(
        is_known_customer(),
        F.coalesce(quarter_label(first_order_col), F.lit(NO_COHORT)),
    )


def cohorts(headers: DataFrame) -> DataFrame:
    """Return each customer in `headers` with the month and quarter of their first order.

    The anonymous customer is always included. An order without lines can still be a first order.
    """
    known_customer_orders = headers.filter(is_known_customer())
    first_orders = known_customer_orders.groupBy("customer_id").agg(
        F.expr("min(order_date) AS first")
    )
    return insert_rows(first_orders, {"customer_id": UNKNOWN_CUSTOMER}).select(
        "customer_id",
        F.last_day("first").alias("cohort_month"),
        cohort_quarter("first").alias("cohort_quarter"),
    )


def build_customer_dimension(headers: DataFrame, wholesale: DataFrame) -> DataFrame:
    customers = cohorts(headers).join(wholesale, "customer_id", "left")
    customer_type = F.coalesce("customer_type", F.lit(RETAIL)).alias("customer_type")
    return customers.select(
        "customer_id", customer_type, "cohort_month", "cohort_quarter"
    )


def filter_valid_replacements(replacements: DataFrame) -> DataFrame:
    """Return the card replacements whose old and new customer ids are both known."""
    old_id = F.col("old_customer_id")
    new_id = F.col("new_customer_id")
    return replacements.filter(
        (old_id != UNKNOWN_CUSTOMER) & (new_id != UNKNOWN_CUSTOMER)
    )
