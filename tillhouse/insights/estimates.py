"""Approximate metrics from sketches, which stay a few kilobytes in size regardless of row count."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY
from tillhouse.plans.sales import Sales, is_known_customer

# HyperLogLog with 2**14 registers has a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

DISTINCT_COUNTS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
}
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_sketches(sales: Sales) -> DataFrame:
    """Return monthly line counts and mergeable HLL sketches of order, customer and product IDs."""
    lines = sales.where_order("order_date IS NOT NULL").counted(
        "customer_id", "order_date"
    )
    return lines.groupBy(F.last_day("order_date").alias("month")).agg(
        F.expr("count(*) AS lines"),
        *[_hll_sketch(column).alias(name) for name, column in DISTINCT_COUNTS.items()],
    )


def distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into approximate distinct counts by month, year and overall ('All')."""
    labels_expr = (
        "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'All')"
    )
    by_period = sketches.selectExpr("*", f"explode({labels_expr}) AS period").groupBy(
        "period"
    )
    return by_period.agg(
        F.expr("sum(lines) AS lines"),
        *[_estimate_distinct(name).alias(name) for name in DISTINCT_COUNTS],
    )


def order_value_percentiles(sales: Sales) -> DataFrame:
    """Return the approximate median and upper percentiles of order value for each month."""
    percentiles = F.percentile_approx(
        "sales", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    monthly_stats = (
        sales.where_order("order_date IS NOT NULL")
        .order_totals()
        .groupBy(F.last_day("order_date").alias("month"))
        .agg(F.expr("count(*) AS orders"), percentiles.alias("found"))
    )
    columns = [
        F.get("found", i).cast(MONEY).alias(name) for i, name in enumerate(PERCENTILES)
    ]
    return monthly_stats.select("month", "orders", *columns).orderBy("month")


def rolling_active_customers(orders: DataFrame, start: date, end: date) -> DataFrame:
    """Estimate distinct known customers over the 30- and 90-day windows ending on each day.

    Orders are scanned once to build daily sketches. These are merged into 30-day sketches, and
    three 30-day sketches are merged into each 90-day sketch.
    """
    in_scope = is_known_customer() & F.col("order_date").between(
        start - timedelta(89), end
    )
    daily_sketches = (
        orders.filter(in_scope)
        .groupBy("order_date")
        .agg(_hll_sketch("customer_id").alias("seen"))
    )
    sketches_30d = (
        daily_sketches.selectExpr(
            "seen", "explode(sequence(order_date, order_date + 29)) AS ending"
        )
        .groupBy("ending")
        .agg(F.hll_union_agg("seen").alias("seen"))
    )
    active_counts = (
        sketches_30d.selectExpr(
            "*", "explode(array(ending, ending + 30, ending + 60)) AS day"
        )
        .groupBy("day")
        .agg(
            _estimate_distinct(F.expr("if(day = ending, seen, NULL)")).alias(
                "active_30d"
            ),
            _estimate_distinct("seen").alias("active_90d"),
        )
    )
    date_spine = orders.sparkSession.range((end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day")
    )
    return date_spine.join(active_counts, "day", "left").fillna(0)


def _hll_sketch(column: str) -> Column:
    # HLL sketches ignore empty strings, so hash every ID to a number first.
    return F.hll_sketch_agg(F.xxhash64(column), HLL_LG_CONFIG_K)


def _estimate_distinct(sketches: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))
