"""Retention and repeat purchase analyses for known customers.

Orders are reduced to days, months or quarters before they are collected or windowed, so the work
per customer is bounded by the number of periods regardless of order volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import months_apart, quarter_label, quarter_number
from tillhouse.functions.numbers import sum_money, safe_divide
from tillhouse.operators.joins import materialize_for_join
from tillhouse.operators.series import fill_gaps, time_window, trailing_sum
from tillhouse.plans.sales import is_known_customer, is_known_customer_order_through
from tillhouse.plans.warehouse import Warehouse


def cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Compute the share of each quarterly cohort that orders in each later quarter."""
    dated_orders = warehouse.headers.filter(
        is_known_customer() & F.isnotnull("order_date")
    )
    customer_quarters = _order_days_by_customer(
        dated_orders, F.trunc("order_date", "quarter")
    )
    active_counts = (
        customer_quarters.selectExpr("days[0] AS first", "explode(days) AS quarter")
        .groupBy(
            quarter_label("first").alias("cohort_quarter"),
            (quarter_number("quarter") - quarter_number("first")).alias(
                "quarters_since"
            ),
        )
        .agg(F.expr("count(*) AS active_customers"))
    )
    cohort_size = F.first("active_customers").over(
        time_window("quarters_since", by=["cohort_quarter"])
    )
    return (
        active_counts.withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
        .orderBy("cohort_quarter", "quarters_since")
    )


def cohort_revenue_curve(warehouse: Warehouse) -> DataFrame:
    """Compute total and per-customer revenue by monthly cohort and age in months."""
    policy = warehouse.policy
    sales = warehouse.rung_up.narrowed("customer_id", "order_date")
    sales = sales.where_order(
        is_known_customer_order_through(policy.last_day, *policy.house_accounts)
    )
    customer_months = (
        sales.orders_with_sales()
        .groupBy("customer_id", F.last_day("order_date").alias("month"))
        .agg(F.expr("sum(sales) AS revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    revenue_by_age = customer_months.groupBy(
        "cohort_month", months_apart("cohort_month", "month").alias("months_since")
    ).agg(F.expr("count(*) AS customers"), F.expr("sum(revenue) AS revenue"))
    cohort_window = time_window("months_since", by=["cohort_month"])
    curve = fill_gaps(
        revenue_by_age.withColumn(
            "cohort_size", F.first("customers").over(cohort_window)
        ),
        by=["cohort_month", "cohort_size"],
        period="months_since",
        amount="revenue",
        first=F.lit(0),
        last=months_apart("cohort_month", F.lit(policy.last_day)),
    )
    return (
        curve.select("cohort_month", "months_since", "cohort_size", "revenue")
        .withColumn("cumulative_revenue", trailing_sum("revenue", cohort_window))
        .withColumn(
            "revenue_per_customer", safe_divide("cumulative_revenue", "cohort_size")
        )
    )


def monthly_customer_flow(warehouse: Warehouse) -> DataFrame:
    """Count new, retained, returned and lapsed customers by month, with current and prior sales."""
    policy = warehouse.policy
    sales = warehouse.rung_up.narrowed("customer_id", "order_date")
    customer_months = (
        sales.where_order(is_known_customer_order_through(policy.last_day))
        .order_totals()
        .groupBy("customer_id", F.trunc("order_date", "month").alias("start"))
        .agg(F.expr("sum(sales) AS spent"))
    )
    customer_window = time_window("start", by=["customer_id"])
    with_adjacent_months = customer_months.withColumns(
        {
            "before": F.lag("start").over(customer_window),
            "spent_before": F.lag("spent").over(customer_window),
            "after": F.lead("start").over(customer_window),
        }
    ).selectExpr(
        "*",
        "before = add_months(start, -1) AS retained",
        "add_months(start, 1) AS following",
    )
    # Emit a status for each active month, and mark the next month as lapsed if it has no orders.
    statuses = with_adjacent_months.selectExpr("""stack(2,
            start, CASE WHEN before IS NULL THEN 'new' WHEN retained THEN 'retained'
                        ELSE 'returned' END, spent, if(retained, spent_before, NULL),
            following, if(after <=> following, NULL, 'lapsed'), NULL, spent
        ) AS (month, status, sales, previous_sales)""")
    return (
        statuses.filter(F.isnotnull("status") & (F.col("month") <= policy.last_day))
        .groupBy(F.last_day("month").alias("month"), "status")
        .agg(
            F.expr("count(*) AS customers"),
            sum_money("sales").alias("sales"),
            sum_money("previous_sales").alias("previous_sales"),
        )
        .orderBy("month", "status")
    )


def second_visit_survival(warehouse: Warehouse) -> DataFrame:
    """Compute a Kaplan-Meier curve of time to second visit for each quarterly cohort.

    Customers who have not returned are right-censored at the last day, not treated as churned.
    """
    policy = warehouse.policy
    visits = _order_days_by_customer(
        warehouse.headers.filter(is_known_customer_order_through(policy.last_day))
    )
    first_visit = F.get("days", 0)
    second_visit = F.get("days", 1)
    duration_counts = visits.groupBy(
        quarter_label(first_visit).alias("cohort_quarter"),
        F.datediff(F.coalesce(second_visit, F.lit(policy.last_day)), first_visit).alias(
            "wait_days"
        ),
    ).agg(F.expr("count(*) AS customers"), F.count(second_visit).alias("returned"))
    cohort_window = time_window("wait_days", by=["cohort_quarter"])
    at_risk = F.sum("customers").over(cohort_window.orderBy(F.desc("wait_days")))
    survival_probability = F.product(F.expr("(at_risk - returned) / at_risk")).over(
        cohort_window
    )
    return (
        duration_counts.select(
            "cohort_quarter", "wait_days", at_risk.alias("at_risk"), "returned"
        )
        .filter("returned > 0")
        .withColumn("still_away", survival_probability)
    )


def first_basket_retention(warehouse: Warehouse, within_days: int = 90) -> DataFrame:
    """Compute retention for each subcategory bought on a customer's first order date.

    Only customers who have had the full `within_days` to return are included.
    """
    sales = warehouse.rung_up.narrowed("customer_id", "order_date")
    sales = sales.where_order(is_known_customer() & F.isnotnull("order_date"))
    eligible_customers = materialize_for_join(
        _order_days_by_customer(sales.order_totals())
        .selectExpr(
            "customer_id",
            "days[0] AS first_day",
            f"coalesce(datediff(get(days, 1), days[0]) <= {within_days}, false) AS returned",
        )
        .filter(
            F.col("first_day") <= warehouse.policy.last_day - timedelta(within_days)
        )
    )
    categorized_products = warehouse.imported_products.dropna()
    first_baskets = (
        sales.with_customers(eligible_customers, "inner")
        .where_order("order_date = first_day")
        .pruned()
        .with_products(categorized_products, "inner")
        .counted("customer_id", "returned")
    )
    subcategory_rates = (
        first_baskets.select("subcategory_id", "customer_id", "returned")
        .distinct()
        .groupBy("subcategory_id")
        .agg(F.expr("count(*) AS customers"), F.expr("count_if(returned) AS came_back"))
        .withColumn("return_rate", safe_divide("came_back", "customers"))
    )
    overall_rate = eligible_customers.selectExpr("avg(int(returned))").scalar()
    return subcategory_rates.withColumn(
        "lift", safe_divide("return_rate", overall_rate)
    )


def repurchase_intervals(warehouse: Warehouse) -> DataFrame:
    """Summarize the days between a customer's consecutive purchases of each product."""
    purchases = (
        warehouse.rung_up.where_line("product_id IS NOT NULL AND sale_amount > 0")
        .where_order(is_known_customer() & F.isnotnull("order_date"))
        .counted("customer_id", "order_date")
    )
    purchase_dates = purchases.groupBy("product_id", "customer_id").agg(
        F.expr("sort_array(collect_set(order_date)) AS days")
    )
    gaps = purchase_dates.selectExpr(
        "*", "posexplode(days) AS (before, day)"
    ).selectExpr(
        "product_id",
        "before + 1 AS place",
        "datediff(day, get(days, before - 1)) AS gap",
    )
    # Compute the exact median from a histogram, which has at most one row per product and gap.
    histogram = gaps.groupBy("product_id", "gap").agg(
        F.expr("count(*) AS times"), F.expr("count_if(place = 2) AS second_purchases")
    )
    gap_count_sql = "sum(nvl2(gap, times, 0))"
    return histogram.groupBy("product_id").agg(
        F.expr("sum(nvl2(gap, 0, times)) AS buyers"),
        F.expr("sum(second_purchases) AS repeat_buyers"),
        F.expr(f"{gap_count_sql} AS gaps"),
        F.expr(f"try_divide(sum(gap * times), {gap_count_sql}) AS mean_gap_days"),
        F.expr("percentile(gap, 0.5, times) AS median_gap_days"),
    )


def _order_days_by_customer(
    orders: DataFrame, date_col: Column | str = "order_date"
) -> DataFrame:
    """Collect each customer's distinct dates into a sorted `days` array."""
    return orders.groupBy("customer_id").agg(
        F.sort_array(F.collect_set(date_col)).alias("days")
    )
