"""Sales reports by category, subcategory and product.

Lines are aggregated by product id before names are joined. Shares are relative to all valid
lines, including uncategorised ones, so the shares in a report may not sum to 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money_sum, pounds_sum, safe_divide
from tillhouse.functions.text import isin_ignore_case
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ranking import top_with_shares
from tillhouse.operators.series import moving_average, time_window
from tillhouse.plans.warehouse import Warehouse
from tillhouse.policy import BY_WEIGHT
from tillhouse.reports.sales import TREND_MONTHS

MEASURES = ("sales", "pounds")
METRIC_COLUMNS = ("sales", "sales_share", "pounds", "pounds_share")


def category_moving_average(
    warehouse: Warehouse, months: int = TREND_MONTHS
) -> DataFrame:
    """Return monthly sales and a moving average for each of the policy's trend categories."""
    trend_products = warehouse.hierarchy.filter(
        isin_ignore_case("category", warehouse.policy.trend_categories)
    )
    moving_avg = moving_average("sales", time_window("month", by=["category"]), months)
    monthly_sales = warehouse.monthly_sales_of(trend_products, by="category")
    return monthly_sales.withColumn("moving_avg_sales", moving_avg).orderBy(
        "category", "month"
    )


def category_sales(warehouse: Warehouse) -> DataFrame:
    """Return one row per category name plus a total row, sorted by sales descending."""
    category_rollup = _get_product_totals(warehouse).rollup("categorised", "category")
    totals = category_rollup.agg(
        F.expr("grouping(categorised) = 1 AS is_everything"),
        F.expr("grouping(category) = 1 AS is_total"),
        money_sum("sales").alias("sales"),
        pounds_sum("pounds").alias("pounds"),
    )
    shares = {
        f"{name}_share": safe_divide(
            name, F.expr(f"max(if(is_everything, {name}, NULL)) OVER ()")
        )
        for name in MEASURES
    }
    report = totals.withColumns(shares).filter("categorised")
    sort_cols = F.desc("sales"), F.desc("is_total"), "category"
    return report.select("is_total", "category", *METRIC_COLUMNS).orderBy(*sort_cols)


def top_subcategories(warehouse: Warehouse, count: int = 10) -> DataFrame:
    return _get_best_sellers(
        warehouse, ["subcategory", "category"], F.col("categorised"), count
    )


def top_products(warehouse: Warehouse, count: int = 20) -> DataFrame:
    """Return the top products by sales, including uncategorised ones.

    Products with the same name, subcategory and category are merged into one row.
    """
    group_cols = ["product_name", "subcategory", "category"]
    return _get_best_sellers(warehouse, group_cols, F.isnotnull("categorised"), count)


def top_products_by_weight(warehouse: Warehouse, count: int = 20) -> DataFrame:
    """Return the top categorised per-pound products by pounds sold, grouped by product id."""
    is_eligible = F.col("categorised") & (F.col("pricing_type") == BY_WEIGHT)
    product_cols = ["product_id", "product_name"]
    hierarchy_cols = ["subcategory", "category"]
    totals = _get_product_totals(warehouse).join(
        broadcast_if_small(warehouse.prices), "product_id"
    )
    top = top_with_shares(
        totals, product_cols + hierarchy_cols, ["pounds"], is_eligible, count
    )
    return top.select(*hierarchy_cols, *product_cols, "pounds", "pounds_share")


def _get_product_totals(warehouse: Warehouse) -> DataFrame:
    """Left join product totals to the hierarchy; ids missing from the catalog get nulls."""
    totals = warehouse.product_totals(pounds=True)
    return totals.join(broadcast_if_small(warehouse.hierarchy), "product_id", "left")


def _get_best_sellers(
    warehouse: Warehouse, group_cols: list[str], is_eligible: Column, count: int
) -> DataFrame:
    top = top_with_shares(
        _get_product_totals(warehouse), group_cols, MEASURES, is_eligible, count
    )
    return top.select(*group_cols, *METRIC_COLUMNS)
