"""Retention, customer value, assortment, basket and traffic analysis jobs.

`data_dir` contains either the raw tables or a built warehouse. The two identity resolution jobs
also require it to contain the raw `card_replacements` table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.insights import (
    affinity,
    assortment,
    customer_value,
    estimates,
    identities,
    retention,
    traffic,
)
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.sources.raw import RawTables
from tillhouse.sources.store import Store


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each quarterly cohort that orders again in each later quarter."""
    return retention.cohort_retention(open_warehouse(spark, data_dir))


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per customer by monthly cohort and age, to compare cohorts at equal age."""
    return retention.cohort_revenue_curve(open_warehouse(spark, data_dir))


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly sales changes by new, retained, returned and lapsed customers."""
    return retention.monthly_customer_flow(open_warehouse(spark, data_dir))


def second_visit_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to second visit by cohort, right-censoring customers who have not returned."""
    return retention.second_visit_survival(open_warehouse(spark, data_dir))


def first_basket_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90-day retention for each subcategory in a customer's first purchase."""
    return retention.first_basket_retention(open_warehouse(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repurchase intervals per product, for scheduling refill reminders."""
    return retention.repurchase_intervals(open_warehouse(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each known customer from 1 to 5 on recency, frequency and monetary value."""
    return customer_value.rfm_scores(open_warehouse(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retail and wholesale revenue by customer decile."""
    return customer_value.revenue_concentration(open_warehouse(spark, data_dir))


def win_back_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List regular customers with unusually long inactivity, and each one's favourite product."""
    return customer_value.win_back_list(open_warehouse(spark, data_dir))


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve loyalty cards to identities, so replacement cards do not count as new customers."""
    headers = open_warehouse(spark, data_dir).headers
    orders = headers.select("order_id", "customer_id", "order_date").distinct()
    return identities.resolve_identities(
        orders, RawTables(spark, data_dir)["card_replacements"]
    )


def lifetime_revenue_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohorts and lifetime revenue per resolved identity rather than per card."""
    replacements = RawTables(spark, data_dir)["card_replacements"]
    return identities.lifetime_revenue_by_identity(
        open_warehouse(spark, data_dir), replacements
    )


def wholesale_threshold_sensitivity(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = range(0, 501, 25)
) -> DataFrame:
    """Compute the wholesale customer count and share of sales at each threshold."""
    return customer_value.threshold_sensitivity(
        open_warehouse(spark, data_dir), thresholds
    )


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and gross margin by category and year, including all subtotals."""
    return assortment.category_margin(open_warehouse(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each category's yearly sales change to volume, price, new and dropped products."""
    return assortment.price_volume_bridge(open_warehouse(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every catalog product as A to C by sales contribution, or D if it has none."""
    return assortment.product_abc_classes(open_warehouse(spark, data_dir))


def category_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products per category and month, with their previous month's rank."""
    return assortment.category_best_sellers(open_warehouse(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild price periods from point-of-sale prices, since the catalog overwrites its history."""
    return assortment.product_price_history(open_warehouse(spark, data_dir))


def local_product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of sales and orders for locally made products."""
    return assortment.local_product_share(open_warehouse(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least five baskets, with confidence and lift."""
    return affinity.basket_pairs(open_warehouse(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets, as candidates for product bundles."""
    return affinity.frequent_baskets(open_warehouse(spark, data_dir))


def anchor_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's centrality in the co-purchase graph, to inform stocking decisions."""
    return affinity.anchor_products(open_warehouse(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and sales by site, weekday and hour, to plan staffing and opening hours."""
    return traffic.hourly_traffic(open_warehouse(spark, data_dir))


def relocation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customers and their spend in the 90 days before and after the latest relocation."""
    return traffic.relocation_impact(open_warehouse(spark, data_dir))


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily sales series per category, with trailing and year-to-date sums."""
    return traffic.daily_sales_calendar(open_warehouse(spark, data_dir))


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct orders, customers and products by period from stored monthly sketches."""
    warehouse = open_warehouse(spark, data_dir)
    store = Store(spark, output_dir)
    store.replace(monthly_sketches=estimates.monthly_sketches(warehouse.sales()))
    return estimates.distinct_rollup(store.read("monthly_sketches"))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and upper percentiles of order value, which the mean hides."""
    return estimates.order_value_percentiles(open_warehouse(spark, data_dir).rung_up)


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day and 90-day active customer counts for each day."""
    warehouse = open_warehouse(spark, data_dir)
    date_range = warehouse.policy.first_day, warehouse.policy.last_day
    return estimates.rolling_active_customers(warehouse.headers, *date_range)
