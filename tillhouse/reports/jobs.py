"""Standard report jobs. `data_dir` holds either the raw tables or a built warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.warehouse import open_warehouse
from tillhouse.policy import RETAIL, WHOLESALE
from tillhouse.reports import customers, products, sales
from tillhouse.reports.lifetime import (
    compute_customer_revenue,
    compute_lifetime_revenue,
)


def annual_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, weight, distinct counts and average order value by year, with a grand total."""
    return sales.annual_sales(open_warehouse(spark, data_dir))


def sales_per_sqft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report annualized sales per square foot for each site and year."""
    return sales.sales_per_sqft(open_warehouse(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, average daily sales, orders and weight for each month."""
    return sales.monthly_sales(open_warehouse(spark, data_dir))


def top_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five months by sales."""
    return sales.top_months(open_warehouse(spark, data_dir))


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year growth in sales and daily sales."""
    return sales.sales_growth(open_warehouse(spark, data_dir))


def sales_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales with their trailing three-month average."""
    return sales.sales_moving_average(open_warehouse(spark, data_dir))


def monthly_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average order value by month, with its trailing three-month average."""
    return sales.monthly_aov(open_warehouse(spark, data_dir))


def retail_monthly_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average retail order value by month, with its trailing three-month average."""
    return sales.retail_monthly_aov(open_warehouse(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retail orders, sales and order value for each day of the week."""
    return sales.weekday_profile(open_warehouse(spark, data_dir))


def category_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales of the trend categories, with their trailing three-month average."""
    return products.category_moving_average(open_warehouse(spark, data_dir))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's sales and weight and its share of both, with a total row."""
    return products.category_sales(open_warehouse(spark, data_dir))


def top_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten subcategories by sales, with their shares."""
    return products.top_subcategories(open_warehouse(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top twenty product names by sales, with their shares."""
    return products.top_products(open_warehouse(spark, data_dir))


def top_products_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top twenty products by pounds sold."""
    return products.top_products_by_weight(open_warehouse(spark, data_dir))


def customer_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, share, orders, order value and customers for retail and for wholesale."""
    return customers.customer_type_summary(open_warehouse(spark, data_dir))


def quarterly_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retail and wholesale sales for each quarter."""
    return customers.quarterly_type_mix(open_warehouse(spark, data_dir))


def loyalty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retail customers with and without a loyalty card."""
    return customers.loyalty_summary(open_warehouse(spark, data_dir))


def retail_lifetime_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue to date per known retail customer, excluding house accounts."""
    buyers = compute_customer_revenue(open_warehouse(spark, data_dir))
    return compute_lifetime_revenue(buyers, RETAIL)


def retail_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue to date per known retail customer, by the quarter of their first order."""
    buyers = compute_customer_revenue(open_warehouse(spark, data_dir))
    return compute_lifetime_revenue(buyers, RETAIL, "cohort_quarter")


def wholesale_lifetime_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue to date per wholesale customer."""
    buyers = compute_customer_revenue(open_warehouse(spark, data_dir))
    return compute_lifetime_revenue(buyers, WHOLESALE)


def wholesale_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue to date per wholesale customer, by the quarter of their first order."""
    buyers = compute_customer_revenue(open_warehouse(spark, data_dir))
    return compute_lifetime_revenue(buyers, WHOLESALE, "cohort_quarter")
