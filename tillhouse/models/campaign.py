"""Retention campaign targeting, with product offers and a randomized control group."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money_sum, money_or_zero
from tillhouse.models import outlook
from tillhouse.models.recommendations import get_purchase_history, recommend
from tillhouse.operators.ranking import with_rank
from tillhouse.plans.sales import is_known_customer_order_through
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Store


def publish_campaign(
    warehouse: Warehouse, store: Store, cutoff: date, share: float, seed: int
) -> None:
    """Publish the three models' outputs and the `campaign` table, using orders up to the cutoff.

    Customers are ranked by revenue at risk from churn, and the top `share` are paired by adjacent
    rank. One customer in each matched pair is randomly assigned the offer and the other is the
    control, so that the two arms are balanced on revenue at risk.
    """
    if not 0 <= share <= 1:
        raise ValueError("the targeted share must be from 0 to 1")
    sales = warehouse.rung_up
    policy = warehouse.policy

    def predict_churn_and_revenue() -> list[DataFrame]:
        snapshots = outlook.build_snapshots(sales, policy, cutoff)
        return [
            predict(snapshots, store)
            for predict in (outlook.churn_scores, outlook.predicted_revenue)
        ]

    def build_recommendations() -> DataFrame:
        return recommend(
            get_purchase_history(sales, warehouse.imported_products, policy, cutoff)
        )

    (churn, revenue), recommendations = run_concurrently(
        store.spark, [predict_churn_and_revenue, build_recommendations]
    )
    results = {
        "churn_scores": churn,
        "predicted_revenue": revenue,
        "suggestions": recommendations,
    }
    with store.update() as update:
        update.replace_all(**results)
        churn, revenue, recommendations = update.read_all(results).values()
        offers = recommendations.filter("suggestion_rank = 1").select(
            "customer_id", "product_id"
        )
        customers = (
            churn.join(revenue, "customer_id")
            .join(offers, "customer_id", "left")
            .join(_compute_recent_revenue(warehouse, cutoff), "customer_id", "left")
            .withColumn("recent_revenue", money_or_zero("recent_revenue"))
        )
        num_pairs = churn.count() * Fraction(str(share)) // 2
        update.replace("campaign", _assign_experiment_arms(customers, num_pairs, seed))


def _compute_recent_revenue(warehouse: Warehouse, cutoff: date) -> DataFrame:
    is_recent_order = is_known_customer_order_through(cutoff) & (
        F.col("order_date") > F.add_months(F.lit(cutoff), -12)
    )
    orders = (
        warehouse.rung_up.where_order(is_recent_order)
        .narrowed("customer_id")
        .order_totals()
    )
    return orders.groupBy("customer_id").agg(money_sum("sales").alias("recent_revenue"))


def _assign_experiment_arms(
    customers: DataFrame, num_pairs: int, seed: int
) -> DataFrame:
    base_columns = [
        "customer_id",
        "recent_revenue",
        "churn_probability",
        "predicted_revenue",
    ]
    at_risk = customers.selectExpr(
        *base_columns,
        "churn_probability * recent_revenue AS revenue_at_risk",
        "product_id",
    )
    ranked = with_rank(at_risk, [F.desc("revenue_at_risk"), "customer_id"])
    pair_expr = "(rank + 1) div 2"
    arm_expr = f"""CASE WHEN {pair_expr} > {num_pairs} THEN 'none'
        WHEN pmod(xxhash64({seed}L, {pair_expr}), 2) = rank % 2 THEN 'offer' ELSE 'control' END"""
    return ranked.selectExpr(
        *base_columns,
        "revenue_at_risk",
        "rank AS priority",
        f"{arm_expr} AS arm",
        "product_id",
    )
