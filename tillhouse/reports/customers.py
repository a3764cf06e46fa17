"""Customer segment reports: retail vs. wholesale, and loyalty card holders vs. anonymous shoppers.

All anonymous orders are attributed to a single retail customer, who is counted like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY, money_sum, safe_divide
from tillhouse.operators.ranking import share_of_total
from tillhouse.plans.sales import is_known_customer
from tillhouse.plans.warehouse import Warehouse
from tillhouse.policy import RETAIL, WHOLESALE


def customer_type_summary(warehouse: Warehouse) -> DataFrame:
    return _compare_customer_groups(warehouse.customer_totals(), "customer_type")


def loyalty_summary(warehouse: Warehouse) -> DataFrame:
    """Summarise retail customers by loyalty type. Shares are relative to retail sales."""
    retail = warehouse.customer_totals().filter(F.col("customer_type") == RETAIL)
    loyalty_type = F.when(is_known_customer(), "CustomerIDs").otherwise("Anonymous")
    return _compare_customer_groups(
        retail.withColumn("loyalty_type", loyalty_type), "loyalty_type"
    )


def quarterly_type_mix(warehouse: Warehouse) -> DataFrame:
    """Return retail and wholesale sales and their shares by quarter.

    The total and shares are null for a quarter in which either customer type has no sales.
    """

    def sum_sales_for(customer_type: str):
        return money_sum(
            F.when(F.col("customer_type") == customer_type, F.col("sales"))
        )

    quarterly_sales = (
        warehouse.totals("month", "customer_type")
        .groupBy(F.year("month").alias("year"), F.quarter("month").alias("quarter"))
        .agg(
            sum_sales_for(RETAIL).alias("retail_sales"),
            sum_sales_for(WHOLESALE).alias("wholesale_sales"),
        )
        .withColumn("total_sales", F.expr("retail_sales + wholesale_sales").cast(MONEY))
    )
    return quarterly_sales.select(
        "year",
        "quarter",
        "retail_sales",
        safe_divide("retail_sales", "total_sales").alias("retail_share"),
        "wholesale_sales",
        safe_divide("wholesale_sales", "total_sales").alias("wholesale_share"),
        "total_sales",
    ).orderBy("year", "quarter")


def _compare_customer_groups(customers: DataFrame, group_col: str) -> DataFrame:
    """Aggregate per-customer totals by `group_col`, a column with two distinct values."""
    group_totals = customers.groupBy(group_col).agg(
        money_sum("sales").alias("sales"),
        F.expr("sum(orders) AS orders"),
        F.expr("count(*) AS customers"),
    )
    return group_totals.select(
        group_col,
        "sales",
        share_of_total("sales").alias("sales_share"),
        "orders",
        safe_divide("sales", "orders").alias("aov"),
        "customers",
    )
