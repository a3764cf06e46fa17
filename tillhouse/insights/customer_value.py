"""Customer value segmentation and churn analysis.

To avoid ranking individual customers, they are first aggregated into counts per value, and the
distinct values are then ranked in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money_sum, sum_money, safe_divide
from tillhouse.operators.joins import materialize_for_join
from tillhouse.operators.ranking import share_of_total, with_exclusive_running_total
from tillhouse.operators.series import time_window, trailing_sum
from tillhouse.plans.customers import aggregate_card_spend, aggregate_customer_spend
from tillhouse.plans.sales import is_known_customer, is_known_customer_order_through
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.scratch import checkpoint

# Maps each score column to its metric expression, signed so that higher is better.
RFM_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "orders",
    "monetary_score": "CAST(revenue * 100 AS bigint)",
}


def rfm_scores(warehouse: Warehouse, levels: int = 5) -> DataFrame:
    """Assign RFM scores from 1 to `levels` by the share of customers with a strictly worse value."""
    policy = warehouse.policy
    sales = warehouse.rung_up.narrowed("customer_id", "order_date")
    in_scope = is_known_customer_order_through(policy.last_day, *policy.house_accounts)
    orders = sales.where_order(in_scope).order_totals()
    customers = checkpoint(
        orders.groupBy("customer_id").agg(
            F.datediff(F.lit(policy.last_day), F.max("order_date")).alias(
                "recency_days"
            ),
            F.expr("count(*) AS orders"),
            money_sum("sales").alias("revenue"),
        )
    )
    stack_args = ", ".join(
        f"'{score_name}', bigint({expr})" for score_name, expr in RFM_MEASURES.items()
    )
    unpivoted = customers.selectExpr(
        f"stack({len(RFM_MEASURES)}, {stack_args}) AS (score, value)"
    )
    value_counts = unpivoted.groupBy("score", "value").count()
    ranked = with_exclusive_running_total(value_counts, "count", ["value"], ["score"])
    # Collect the minimum value per score and level: at most 3 * `levels` rows.
    level = F.expr(
        f"int(1 + {levels} * total_before div {max(customers.count(), 1)}) AS level"
    )
    thresholds = (
        ranked.groupBy("score", level).agg(F.expr("min(value) AS floor")).collect()
    )

    def build_score_expr(score_name: str) -> str:
        level_exprs = [
            f"if({RFM_MEASURES[score_name]} >= {row.floor}, {row.level}, 1)"
            for row in thresholds
            if row.score == score_name
        ]
        return f"array_max(array({', '.join(['1', *level_exprs])})) AS {score_name}"

    return customers.selectExpr("*", *map(build_score_expr, RFM_MEASURES))


def revenue_concentration(warehouse: Warehouse) -> DataFrame:
    """Return revenue by decile for retail and wholesale customers, highest spenders first."""
    known_customers = warehouse.customer_totals().filter(
        is_known_customer(*warehouse.policy.house_accounts)
    )
    value_counts = checkpoint(
        known_customers.groupBy("customer_type", "sales").agg(
            F.expr("count(*) AS tied")
        )
    )
    # Safe to broadcast: one row for each of the two customer types.
    type_counts = F.broadcast(
        value_counts.groupBy("customer_type").agg(F.expr("sum(tied) AS size"))
    )
    ranked = with_exclusive_running_total(
        value_counts, "tied", [F.desc("sales")], ["customer_type"]
    )
    # Tied customers occupy consecutive ranks, which may span several deciles.
    rank_ranges = ranked.join(type_counts, "customer_type").selectExpr(
        "*",
        """explode(sequence(10 * total_before div size + 1,
                            10 * (total_before + tied - 1) div size + 1)) AS decile""",
    )
    overlap_expr = """least(total_before + tied, (decile * size + 9) div 10)
        - greatest(total_before, ((decile - 1) * size + 9) div 10)"""
    deciles = (
        rank_ranges.withColumn("inside", F.expr(overlap_expr))
        .filter("inside > 0")
        .groupBy("customer_type", F.expr("int(decile) AS decile"))
        .agg(
            F.expr("sum(inside) AS customers"),
            money_sum(F.expr("inside * sales")).alias("revenue"),
        )
    )
    cumulative_revenue = trailing_sum(
        "revenue", time_window("decile", by=["customer_type"])
    )
    shares = {
        "revenue_share": share_of_total("revenue", by=["customer_type"]),
        "cumulative_share": safe_divide(
            cumulative_revenue, F.expr("sum(revenue) OVER (PARTITION BY customer_type)")
        ),
    }
    return deciles.withColumns(shares).orderBy("customer_type", "decile")


def threshold_sensitivity(warehouse: Warehouse, thresholds: Sequence[int]) -> DataFrame:
    """Return the wholesale customer count and share of total sales for each candidate threshold."""

    def build_threshold_metrics(threshold: int) -> Column:
        is_wholesale = is_known_customer() & (F.col("top_trade_spend") > threshold)
        wholesale_sales = sum_money("sales", where=is_wholesale)
        return F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(is_wholesale).alias("wholesale_customers"),
            wholesale_sales.alias("wholesale_sales"),
            safe_divide(wholesale_sales, F.sum("sales")).alias("sales_share"),
        )

    customers = aggregate_customer_spend(
        aggregate_card_spend(warehouse.rung_up, warehouse.trade_products)
    )
    return customers.agg(
        F.array(*map(build_threshold_metrics, thresholds)).alias("rows")
    ).select(F.inline("rows"))


def win_back_list(
    warehouse: Warehouse,
    min_visits: int = 3,
    min_days_away: int = 90,
    gaps_missed: int = 3,
) -> DataFrame:
    """Return repeat customers inactive for over `gaps_missed` times their average visit interval."""
    as_of_date = warehouse.policy.last_day
    sales = warehouse.rung_up.where_order(is_known_customer_order_through(as_of_date))
    sales = sales.narrowed("customer_id", "order_date")
    orders = sales.order_totals()
    customers = orders.groupBy("customer_id").agg(
        F.expr("bigint(size(collect_set(order_date))) AS visit_days"),
        F.expr("max(order_date) AS last_visit"),
        F.datediff(F.lit(as_of_date), F.max("order_date")).alias("days_away"),
        money_sum("sales").alias("revenue"),
        F.expr("datediff(max(order_date), min(order_date)) AS days_active"),
    )
    is_lapsed = f"""visit_days >= {min_visits} AND days_away > {min_days_away}
        AND days_away * (visit_days - 1) > {gaps_missed} * days_active"""
    lapsed_customers = materialize_for_join(
        customers.filter(is_lapsed).drop("days_active")
    )

    # Filter to the lapsed customers' lines before aggregating by product.
    lapsed_sales = sales.with_customers(
        lapsed_customers.select("customer_id"), "left_semi"
    ).pruned()
    favourite_products = (
        lapsed_sales.where_line("product_id IS NOT NULL")
        .counted("customer_id")
        .groupBy("customer_id", "product_id")
        .agg(F.expr("sum(sale_amount) AS spent"))
        .groupBy("customer_id")
        .agg(
            F.expr(
                "min_by(product_id, struct(-spent, product_id)) AS favourite_product_id"
            )
        )
    )
    return lapsed_customers.join(favourite_products, "customer_id", "left")
