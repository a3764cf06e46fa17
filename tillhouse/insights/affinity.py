"""Market basket analysis of products purchased together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.baskets import (
    PAIR_COLUMNS,
    find_frequent_pairs,
    find_frequent_products,
    find_frequent_itemsets,
)
from tillhouse.operators.graphs import page_rank
from tillhouse.operators.joins import DimensionLookup, materialize_for_join
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.scratch import materialize


def basket_items(warehouse: Warehouse) -> DataFrame:
    """Return each order's distinct products with a positive sale amount, materialized for reuse."""
    paid_sales = warehouse.rung_up.where_line(
        "product_id IS NOT NULL AND sale_amount > 0"
    )
    lines = paid_sales.by_order.spread(paid_sales.counted())
    return materialize(lines.select("order_id", "product_id").distinct())


def basket_pairs(warehouse: Warehouse, min_baskets: int = 5) -> DataFrame:
    """Return product pairs in at least `min_baskets` baskets, with lift and confidence both ways."""
    items = basket_items(warehouse)
    products = find_frequent_products(items, min_baskets)
    pairs = with_support = materialize_for_join(
        find_frequent_pairs(items, products, min_baskets)
    )
    for join_key, other_key in (PAIR_COLUMNS, PAIR_COLUMNS[::-1]):
        product_lookup = DimensionLookup(pairs, join_key, spread_by=other_key)
        with_support = product_lookup.join(
            with_support, products.toDF(join_key, f"with_{join_key}"), "inner"
        )
    return with_support.selectExpr(
        *PAIR_COLUMNS,
        "baskets",
        "baskets / with_product_a AS confidence_a",
        "baskets / with_product_b AS confidence_b",
        f"double(baskets) * {_count_baskets(items)} / with_product_a / with_product_b AS lift",
    )


def frequent_baskets(
    warehouse: Warehouse, min_baskets: int = 10, support_divisor: int = 1000
) -> DataFrame:
    """Return all itemsets in at least `min_baskets` baskets with support >= 1 / `support_divisor`."""
    items = basket_items(warehouse)
    basket_count = _count_baskets(items)
    itemsets = find_frequent_itemsets(
        items, max(min_baskets, -(-basket_count // support_divisor))
    )
    return itemsets.select(
        "product_ids",
        F.size("product_ids").alias("set_size"),
        "baskets",
        safe_divide("baskets", F.lit(basket_count)).alias("support"),
    )


def anchor_products(warehouse: Warehouse, min_baskets: int = 2) -> DataFrame:
    """Run PageRank on the product co-purchase graph, weighting edges by shared basket count."""
    items = basket_items(warehouse)
    pairs = find_frequent_pairs(
        items, find_frequent_products(items, min_baskets), min_baskets
    )
    ranked = page_rank(pairs.toDF("source", "target", "weight"))
    return ranked.withColumnRenamed("node", "product_id")


def _count_baskets(items: DataFrame) -> int:
    return items.select("order_id").distinct().count()
