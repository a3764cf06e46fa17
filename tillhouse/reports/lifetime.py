"""Lifetime revenue of known customers with at least one purchase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money_sum, safe_divide
from tillhouse.plans.sales import is_known_customer
from tillhouse.plans.warehouse import Warehouse
from tillhouse.policy import WHOLESALE


def compute_customer_revenue(
    warehouse: Warehouse, excluded_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return `sales`, customer type and cohort for each known customer with a purchase.

    `excluded_ids` lists retail outliers to filter out and defaults to the house accounts.
    Customers who qualify as wholesale are never excluded.
    """
    excluded_ids = (
        warehouse.policy.house_accounts if excluded_ids is None else excluded_ids
    )
    buyers = warehouse.known_buyers()
    return buyers.filter(
        (F.col("customer_type") == WHOLESALE) | is_known_customer(*excluded_ids)
    )


def compute_lifetime_revenue(
    customers: DataFrame, customer_type: str, *group_cols: str
) -> DataFrame:
    """Compute revenue per customer of one type, overall or grouped and sorted by `group_cols`."""
    grouped = customers.filter(F.col("customer_type") == customer_type).groupBy(
        *group_cols
    )
    totals = grouped.agg(
        F.expr("count(*) AS customers"), money_sum("sales").alias("revenue")
    )
    report = totals.withColumn(
        "revenue_per_customer", safe_divide("revenue", "customers")
    )
    return report.orderBy(*group_cols) if group_cols else report
