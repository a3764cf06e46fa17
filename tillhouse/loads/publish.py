"""Publishing sets of reports and analyses, each set from one version of the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.insights import affinity, assortment, customer_value, retention, traffic
from tillhouse.operators.edits import union_tables
from tillhouse.plans.warehouse import Warehouse
from tillhouse.policy import RETAIL, WHOLESALE
from tillhouse.reports import customers, products, sales
from tillhouse.reports.lifetime import (
    compute_customer_revenue,
    compute_lifetime_revenue,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.store import Store

Report = Callable[[Warehouse], DataFrame]

# Each report of the exploration set, with the column whose sum is its control total.
EXPLORATION_REPORTS = {
    sales.annual_sales: "sales",
    sales.sales_per_sqft: "sales",
    sales.monthly_sales: "sales",
    sales.top_months: "sales",
    sales.sales_growth: "sales",
    sales.sales_moving_average: "sales",
    sales.monthly_aov: "sales",
    sales.retail_monthly_aov: "sales",
    sales.weekday_profile: "sales",
    products.category_moving_average: "sales",
    products.category_sales: "sales",
    products.top_subcategories: "sales",
    products.top_products: "sales",
    products.top_products_by_weight: "pounds",
    customers.customer_type_summary: "sales",
    customers.quarterly_type_mix: "total_sales",
    customers.loyalty_summary: "sales",
}

# Each lifetime-revenue report, with its customer type and what it is grouped by.
LIFETIME_REPORTS = {
    "retail_lifetime_revenue": (RETAIL,),
    "retail_cohort_revenue": (RETAIL, "cohort_quarter"),
    "wholesale_lifetime_revenue": (WHOLESALE,),
    "wholesale_cohort_revenue": (WHOLESALE, "cohort_quarter"),
}

# The analyses of retention, customer value, range and traffic, likewise with their control column.
ANALYSES = {
    retention.cohort_retention: "active_customers",
    retention.cohort_revenue_curve: "cumulative_revenue",
    retention.monthly_customer_flow: "customers",
    retention.repurchase_intervals: "gaps",
    retention.second_visit_survival: "at_risk",
    retention.first_basket_retention: "came_back",
    customer_value.rfm_scores: "monetary_score",
    customer_value.win_back_list: "revenue",
    customer_value.revenue_concentration: "revenue",
    assortment.price_volume_bridge: "new_sales",
    assortment.category_margin: "margin",
    assortment.product_abc_classes: "sales",
    assortment.category_best_sellers: "sales",
    assortment.local_product_share: "local_sales",
    affinity.basket_pairs: "baskets",
    traffic.hourly_traffic: "orders",
    traffic.relocation_impact: "sales_after",
    traffic.daily_sales_calendar: "sales_28d",
}


def publish_reports(
    warehouse: Warehouse, store: Store, reports: Mapping[Report, str], total_type: str
) -> DataFrame:
    """Store each report under its name; returns their stored row counts and control totals."""
    with store.update() as update:

        def write(report: Report) -> DataFrame:
            return update.replace(report.__name__, report(warehouse)).selectExpr(
                f"'{report.__name__}' AS report",
                "count(*) AS row_count",
                f"CAST(sum({reports[report]}) AS {total_type}) AS control_total",
            )

        return union_tables(
            run_concurrently(
                store.spark, (partial(write, report) for report in reports)
            )
        )


def publish_lifetime_revenue(
    warehouse: Warehouse, store: Store, excluded: Sequence[str] | None = None
) -> DataFrame:
    """Store the four reports; returns them stacked, the overall rows under the cohort 'All'."""
    buyers = compute_customer_revenue(warehouse, excluded)
    buyers = checkpoint(buyers.select("customer_type", "cohort_quarter", "sales"))
    store.replace(
        **{
            name: compute_lifetime_revenue(buyers, *of)
            for name, of in LIFETIME_REPORTS.items()
        }
    )
    stacked = union_tables(
        store.read(name).withColumn("customer_type", F.lit(customer_type))
        for name, (customer_type, *_) in LIFETIME_REPORTS.items()
    )
    return stacked.fillna({"cohort_quarter": "All"}).select(
        "customer_type",
        "cohort_quarter",
        "customers",
        "revenue",
        "revenue_per_customer",
    )
