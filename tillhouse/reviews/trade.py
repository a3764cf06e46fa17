"""Additional sales breakdowns. `data_dir` contains either the raw tables or a built warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import quarter_label, weekday_name
from tillhouse.functions.numbers import (
    MONEY,
    money_sum,
    sum_money,
    safe_divide,
    safe_integer_divide,
)
from tillhouse.functions.text import contains_ignore_case
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.series import dated_time_window, lag_change, moving_average
from tillhouse.plans.warehouse import sum_measures, open_warehouse
from tillhouse.reports.sales import TREND_MONTHS

WEEKDAYS = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with total sales, pounds, orders and lines."""
    return (
        open_warehouse(spark, data_dir)
        .totals(pounds=True)
        .fillna(0, ["orders", "lines"])
    )


def sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, orders and lines by quarter, using the same quarter labels as cohorts."""
    monthly_totals = open_warehouse(spark, data_dir).totals("month")
    return sum_measures(
        monthly_totals.withColumn("quarter", quarter_label("month")), ["quarter"]
    )


def payday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average daily sales by year and day of month, excluding days with no sales."""
    daily_totals = open_warehouse(spark, data_dir).totals("order_date").dropna()
    date_parts = [
        F.year("order_date").alias("year"),
        F.dayofmonth("order_date").alias("day_of_month"),
    ]
    return daily_totals.groupBy(*date_parts).agg(
        safe_divide(F.sum("sales"), F.count("*")).alias("avg_sales")
    )


def weekend_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each month's sales made on Saturdays and Sundays."""
    by_month = (
        open_warehouse(spark, data_dir)
        .totals("month", "order_date")
        .dropna()
        .groupBy("month")
    )
    weekend_sales = sum_money("sales", where=F.dayofweek("order_date").isin(1, 7))
    return by_month.agg(
        safe_divide(weekend_sales, F.sum("sales")).alias("weekend_share")
    )


def weekday_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales pivoted to one column per weekday."""
    daily_totals = open_warehouse(spark, data_dir).totals("year", "order_date").dropna()
    by_year = daily_totals.withColumn(
        "weekday", F.lower(weekday_name("order_date"))
    ).groupBy("year")
    return by_year.pivot("weekday", [name.lower() for name in WEEKDAYS]).agg(
        money_sum("sales")
    )


def unusual_days(spark: SparkSession, data_dir: str, factor: int = 2) -> DataFrame:
    """Return outlier days with sales over `factor` or under 1/`factor` times their baseline.

    The baseline is the median of the other days with the same month and weekday. A leave-one-out
    median keeps a day out of its own baseline and stops outliers from skewing other baselines.
    """
    daily_totals = (
        open_warehouse(spark, data_dir).totals("month", "order_date").dropna()
    )
    weekday_window = Window.partitionBy("month", F.dayofweek("order_date"))
    sorted_sales = F.sort_array(
        F.collect_list(F.struct("sales", "order_date")).over(weekday_window)
    )
    with_baseline = (
        daily_totals.withColumn("alike", sorted_sales)
        .selectExpr(
            "*", "filter(alike, day -> day.order_date != order_date).sales AS others"
        )
        .selectExpr(
            "order_date",
            "sales",
            "(get(others, (size(others) - 1) >> 1) + get(others, size(others) >> 1)) / 2 AS usual",
        )
    )
    is_outlier = f"sales > {factor} * usual OR {factor} * sales < usual"
    outliers = with_baseline.filter("usual > 0").filter(is_outlier)
    return outliers.selectExpr("order_date", "sales", "double(usual) AS usual_sales")


def order_count_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year growth in order count.

    Uses lags of 1 and 12 rows, so months with no sales are skipped.
    """
    month_window = dated_time_window("month")
    return (
        open_warehouse(spark, data_dir)
        .totals("month")
        .withColumn("exact", F.col("orders").cast(MONEY))
        .select(
            "month",
            "orders",
            lag_change("exact", month_window, 1).alias("orders_mom"),
            lag_change("exact", month_window, 12).alias("orders_yoy"),
        )
    )


def weight_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pounds of unpackaged goods sold per month, with a moving average."""
    monthly_totals = open_warehouse(spark, data_dir).totals("month", pounds=True)
    moving_avg = moving_average("pounds", dated_time_window("month"), TREND_MONTHS)
    return monthly_totals.select(
        "month", "pounds", moving_avg.alias("moving_avg_pounds")
    )


def basket_size_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines per order (using integer division) and average sales per line by month."""
    return (
        open_warehouse(spark, data_dir)
        .totals("month")
        .select(
            "month",
            safe_integer_divide("lines", "orders").alias("lines_per_order"),
            safe_divide("sales", "lines").alias("sales_per_line"),
        )
    )


def order_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and sales by order value band."""
    order_value = F.col("sales")
    band = (
        F.when(order_value <= 0, "nothing or refund")
        .when(order_value < 10, "under 10")
        .when(order_value < 50, "10 to under 50")
        .when(order_value < 200, "50 to under 200")
        .otherwise("200 and over")
    )
    by_band = (
        open_warehouse(spark, data_dir)
        .sales()
        .order_totals()
        .groupBy(band.alias("band"))
    )
    return by_band.agg(F.expr("count(*) AS orders"), money_sum("sales").alias("sales"))


def site_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first and last order dates for each configured location, to verify relocation dates."""
    warehouse = open_warehouse(spark, data_dir)
    date_ranges = (
        warehouse.sales()
        .headers.groupBy("location_id")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    return warehouse.locations.join(date_ranges, "location_id", "left")


def site_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, orders and lines by location and month. A relocation month has two rows."""
    return open_warehouse(spark, data_dir).totals("location_id", "month")


def subcategory_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and pounds by subcategory (after catalog edits) and year."""
    warehouse = open_warehouse(spark, data_dir)
    product_totals = warehouse.product_totals("year", pounds=True)
    enriched_totals = product_totals.join(
        broadcast_if_small(warehouse.products), "product_id", "left"
    )
    return sum_measures(enriched_totals, ["subcategory_id", "year"])


def category_sales_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category and customer type (retail or wholesale)."""
    warehouse = open_warehouse(spark, data_dir)
    categories = warehouse.hierarchy.filter("categorised").select(
        "product_id", "category"
    )
    lines = warehouse.sales().with_products(categories, "inner").counted("customer_id")
    spend = lines.groupBy("customer_id", "category").agg(
        money_sum("sale_amount").alias("sales")
    )
    return sum_measures(
        spend.join(warehouse.customers, "customer_id"), ["category", "customer_type"]
    )


def category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct order, customer and product counts by category (after catalog edits)."""
    warehouse = open_warehouse(spark, data_dir)
    sales = warehouse.sales().with_products(
        warehouse.hierarchy.select("product_id", "category_id")
    )
    order_keys = ["category_id", "customer_id", "order_id"]
    product_keys = ["category_id", "product_id"]
    lines = sales.counted("customer_id")
    grouped_lines = lines.groupingSets(
        [order_keys, product_keys], *order_keys, "product_id"
    )
    by_entity = grouped_lines.count().groupBy(
        "category_id", "customer_id", "product_id"
    )
    by_category = by_entity.agg(F.expr("count(order_id) AS orders")).groupBy(
        "category_id"
    )
    return by_category.agg(
        F.expr("sum(orders) AS orders"),
        F.expr("count(customer_id) AS customers"),
        F.expr("count(product_id) AS products"),
    )


def product_selling_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last sale dates for each product."""
    by_product = (
        open_warehouse(spark, data_dir)
        .sales()
        .counted("order_date")
        .groupBy("product_id")
    )
    return by_product.agg(
        F.min("order_date").alias("first_sold"), F.max("order_date").alias("last_sold")
    )


def trade_size_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for each product whose name contains the trade-size marker."""
    warehouse = open_warehouse(spark, data_dir)
    trade_size_products = warehouse.products.filter(
        contains_ignore_case("product_name", warehouse.policy.trade_size_marker)
    )
    product_totals = warehouse.product_totals().join(
        broadcast_if_small(trade_size_products), "product_id"
    )
    return product_totals.select("product_id", "product_name", "sales")


def sales_by_pricing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by pricing type (piece or weight) using Spark SQL.

    The warehouse views created for the query remain registered after the call.
    """
    open_warehouse(spark, data_dir).create_views(prefix="warehouse_")
    return spark.sql("""SELECT pricing_type, CAST(sum(sales) AS decimal(18,2)) AS sales
        FROM (SELECT product_id, sum(sale_amount) AS sales FROM warehouse_lines GROUP BY product_id)
        LEFT JOIN warehouse_products USING (product_id)
        GROUP BY pricing_type""")
