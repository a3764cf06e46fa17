"""Customer identity resolution across replaced loyalty cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money_sum, safe_divide
from tillhouse.operators.edits import union_tables
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup, materialize_for_join
from tillhouse.plans.customers import (
    aggregate_card_spend,
    classify_buyers,
    aggregate_customer_spend,
    filter_valid_replacements,
)
from tillhouse.plans.sales import is_known_customer
from tillhouse.plans.warehouse import Warehouse
from tillhouse.policy import RETAIL, WHOLESALE
from tillhouse.sources.literals import literal_table
from tillhouse.sources.scratch import materialize


def resolve_identities(orders: DataFrame, replacements: DataFrame) -> DataFrame:
    """Map each card to its identity (the lowest linked card ID) and that identity's order summary."""
    edges = _replacement_edges(replacements)
    card_sources = [
        orders.filter(is_known_customer()).select(
            "customer_id", "order_id", "order_date"
        ),
        edges.filter("source = target").selectExpr("source AS customer_id"),
        connected_components(edges).toDF("customer_id", "component"),
    ]
    cards = materialize(
        union_tables(card_sources)
        .groupBy("customer_id")
        .agg(
            F.expr("coalesce(max(component), customer_id) AS component"),
            F.expr("count(order_id) AS orders"),
            F.expr("min(order_date) AS first_order"),
        )
    )
    identities = cards.groupBy("component").agg(
        F.expr("min(customer_id) AS identity_id"),
        F.expr("count(*) AS cards"),
        F.expr("sum(orders) AS orders"),
        F.expr("min(first_order) AS first_order"),
    )
    card_components = cards.select("customer_id", "component")
    return lookup(
        card_components, identities, "component", "customer_id", "inner"
    ).drop("component")


def lifetime_revenue_by_identity(
    warehouse: Warehouse, replacements: DataFrame
) -> DataFrame:
    """Return revenue per shopper by customer type and cohort, plus an 'All' cohort for each type.

    A shopper's type and cohort are derived from all their linked cards. Retail shoppers with a
    house account are excluded.
    """
    shoppers = classify_buyers(
        _spend_by_identity(warehouse, replacements), warehouse.policy
    )
    eligible_shoppers = shoppers.filter(
        (F.col("customer_type") == WHOLESALE) | F.isnull("house_cards")
    )
    cohort_rows = eligible_shoppers.selectExpr(
        "customer_type",
        "explode(array(cohort_quarter, 'All')) AS cohort_quarter",
        "cards",
        "sales",
    )
    total_keys = [(RETAIL, "All"), (WHOLESALE, "All")]
    placeholder_rows = literal_table(
        cohort_rows.sparkSession, total_keys, cohort_rows.schema[:2]
    )
    by_cohort = union_tables([cohort_rows, placeholder_rows]).groupBy(
        placeholder_rows.columns
    )
    return by_cohort.agg(
        F.expr("count(sales) AS shoppers"),
        F.expr("zeroifnull(sum(cards)) AS cards"),
        money_sum("sales").alias("revenue"),
    ).withColumn("revenue_per_shopper", safe_divide("revenue", "shoppers"))


def _spend_by_identity(warehouse: Warehouse, replacements: DataFrame) -> DataFrame:
    """Apply `aggregate_customer_spend` per identity, counting `cards` with sales and `house_cards`."""
    known_customer_sales = warehouse.rung_up.where_order(is_known_customer())
    card_spend = materialize(
        aggregate_card_spend(known_customer_sales, warehouse.trade_products)
    )
    cards_with_sales = (
        card_spend.filter("sales IS NOT NULL")
        .selectExpr("customer_id", "1 AS cards")
        .distinct()
    )
    house_cards = [(card, 1) for card in warehouse.policy.house_accounts]
    house_cards = literal_table(
        card_spend.sparkSession, house_cards, "customer_id string, house_cards int"
    )

    card_components = materialize_for_join(
        connected_components(_replacement_edges(replacements)).toDF(
            "customer_id", "component"
        )
    )
    cards = lookup(
        union_tables([card_spend, cards_with_sales, house_cards]),
        card_components,
        "customer_id",
        "trade_product_id",
    )
    identity_key = F.coalesce("component", "customer_id").alias("customer_id")
    count_aggs = [F.sum(name).alias(name) for name in ("cards", "house_cards")]
    identity_spend = cards.groupBy(identity_key, "trade_product_id").agg(
        F.expr("sum(sales) AS sales"),
        F.expr("min(first_order) AS first_order"),
        *count_aggs,
    )
    return aggregate_customer_spend(identity_spend, *count_aggs)


def _replacement_edges(replacements: DataFrame) -> DataFrame:
    valid_replacements = filter_valid_replacements(replacements)
    return valid_replacements.selectExpr(
        "old_customer_id AS source", "new_customer_id AS target"
    )
