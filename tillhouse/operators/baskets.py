"""Exact product co-occurrence counts and frequent itemsets for market basket analysis.

Baskets are passed as `items`: materialized, distinct (order_id, product_id) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.edits import union_tables
from tillhouse.operators.joins import DimensionLookup, lookup, materialize_for_join
from tillhouse.operators.ranking import top_per_group
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizes import compute_task_count

# Baskets with more items than this are split into blocks of about this size.
BLOCK_SIZE = 200
# Target number of items plus pairs per pair-generation task.
PAIRS_PER_TASK = 2_000_000

PAIR_COLUMNS = ["product_a", "product_b"]


def find_frequent_products(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the products in at least `min_baskets` baskets, with their count as `baskets`."""
    counts = items.groupBy("product_id").agg(F.expr("count(*) AS baskets"))
    return materialize_for_join(counts.filter(F.col("baskets") >= min_baskets))


def find_frequent_pairs(
    items: DataFrame,
    products: DataFrame,
    min_baskets: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return all pairs of frequent `products` that co-occur in at least `min_baskets` baskets.

    Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids enumerating all pairs in very large
    baskets. A frequent pair still co-occurs after excluding each product's `min_baskets - 1`
    largest baskets, so candidates come from the rest and excluded baskets are only probed for
    those candidates. A large basket's remaining items are self-joined in tiles across tasks.
    """
    frequent_items = lookup(
        items, products.select("product_id"), "product_id", "order_id", "left_semi"
    )
    basket_sizes = materialize_for_join(_compute_basket_sizes(items))
    large_baskets = materialize_for_join(
        basket_sizes.filter(F.col("size") > block_size)
    )
    pairing_cost = _estimate_pairing_cost(
        basket_sizes.filter(F.col("size") <= block_size)
    )
    if large_baskets.isEmpty():
        pairs = _count_pairs_by_tile(
            frequent_items.withColumn("blocks", F.lit(1)), pairing_cost
        )
        return pairs.filter(F.col("baskets") >= min_baskets)

    order_lookup = DimensionLookup(items, "order_id", spread_by="product_id")
    small_basket_items = order_lookup.join(
        frequent_items, large_baskets, "left_anti"
    ).withColumn("blocks", F.lit(1))
    large_basket_items = materialize(
        order_lookup.join(frequent_items, large_baskets, "inner")
    )
    excluded = top_per_group(
        large_basket_items,
        ["product_id"],
        [F.desc("size"), "order_id"],
        min_baskets - 1,
    )
    remaining = materialize(
        large_basket_items.drop("size").join(excluded, items.columns, "left_anti")
    )
    block_counts = _compute_basket_sizes(remaining).selectExpr(
        "order_id", f"ceil(size / {block_size}) AS blocks"
    )
    items_to_pair = union_tables(
        [small_basket_items, lookup(remaining, block_counts, "order_id", "product_id")]
    )
    counts = _count_pairs_by_tile(
        items_to_pair,
        pairing_cost + _estimate_pairing_cost(_compute_basket_sizes(remaining)),
    )

    upper_bound_expr = "baskets + least(size(product_a_aside), size(product_b_aside))"
    candidates = materialize(
        _add_excluded_basket_counts(counts, excluded, items).filter(
            f"{upper_bound_expr} >= {min_baskets}"
        )
    )
    pairs = _sum_basket_counts(
        union_tables(
            [
                candidates.select(counts.columns),
                _find_shared_excluded_baskets(candidates, large_basket_items),
            ]
        )
    )
    return pairs.filter(F.col("baskets") >= min_baskets)


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return all itemsets, as sorted `product_ids`, that occur in at least `min_baskets` baskets.

    Itemsets grow by one product per iteration. Each basket is represented by a prefix itemset and
    its candidate extensions (`later`); identical rows are aggregated into a count.
    """
    products = find_frequent_products(items, min_baskets)
    pairs = find_frequent_pairs(items, products, min_baskets, block_size)
    itemsets = materialize(
        pairs.select(F.array(*PAIR_COLUMNS).alias("product_ids"), "baskets")
    )
    results = [
        products.select(F.array("product_id").alias("product_ids"), "baskets"),
        itemsets,
    ]

    # At most items.count() / min_baskets products are frequent, which bounds the collected lists.
    paired_products = itemsets.select(
        F.explode("product_ids").alias("product_id")
    ).distinct()
    initial_baskets = (
        lookup(items, paired_products, "product_id", "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("product_id")).alias("later"))
        .selectExpr(
            "CAST(array() AS array<bigint>) AS product_ids", "later", "1L AS baskets"
        )
    )
    baskets = materialize_for_join(_extend_itemsets(initial_baskets))
    while not itemsets.isEmpty():
        baskets = materialize(
            _sum_basket_counts(
                _extend_itemsets(_prune_infrequent_extensions(baskets, itemsets))
            )
        )
        candidates = baskets.selectExpr("*", "explode(later) AS added").selectExpr(
            "array_append(product_ids, added) AS product_ids", "baskets"
        )
        itemsets = materialize(
            _sum_basket_counts(candidates).filter(F.col("baskets") >= min_baskets)
        )
        results.append(itemsets)
    return union_tables(results)


def _sum_basket_counts(df: DataFrame) -> DataFrame:
    """Sum `baskets`, grouping by all other columns."""
    group_columns = [name for name in df.columns if name != "baskets"]
    return df.groupBy(*group_columns).agg(F.expr("sum(baskets) AS baskets"))


def _compute_basket_sizes(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(F.expr("count(*) AS size"))


def _estimate_pairing_cost(basket_sizes: DataFrame) -> int:
    """Return the total number of items and pairs in baskets of the given sizes."""
    return basket_sizes.selectExpr("zeroifnull(sum(size * (size + 1) div 2))").first()[
        0
    ]


def _count_pairs_by_tile(items: DataFrame, pairing_cost: int) -> DataFrame:
    """Count pairs by hashing a basket's items into `blocks` and joining each block pair (tile).

    A tile contains at most two blocks, regardless of basket size. A task holds a count for every
    pair it generates, so the task count scales with `pairing_cost` rather than input size.
    """
    tiled_items = items.selectExpr(
        "order_id",
        "product_id",
        "pmod(xxhash64(product_id), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    ).selectExpr(
        "order_id",
        "least(own, other) AS low",
        "greatest(own, other) AS high",
        "own",
        "product_id",
    )
    tile_key = ["order_id", "low", "high"]
    tiled_items = tiled_items.repartition(
        compute_task_count(items, pairing_cost, PAIRS_PER_TASK), *tile_key
    )
    left, right = (
        tiled_items.toDF(*tile_key, f"block_{side}", f"product_{side}") for side in "ab"
    )
    pairs = left.join(right.hint("merge"), tile_key).filter(
        "product_a < product_b AND (block_a != block_b OR low = high)"
    )
    return pairs.groupBy(*PAIR_COLUMNS).agg(F.expr("count(*) AS baskets"))


def _add_excluded_basket_counts(
    pairs: DataFrame, excluded: DataFrame, items: DataFrame
) -> DataFrame:
    """Add an array of excluded order ids (fewer than `min_baskets`) for each product in a pair."""
    excluded_orders = excluded.groupBy("product_id").agg(F.collect_list("order_id"))
    for side, other_side in (PAIR_COLUMNS, PAIR_COLUMNS[::-1]):
        # Detect hot keys from `items`: products in the most baskets are also in the most pairs.
        product_lookup = DimensionLookup(
            items.withColumnRenamed("product_id", side), side, spread_by=other_side
        )
        pairs = product_lookup.join(pairs, excluded_orders.toDF(side, "found"))
        pairs = pairs.withColumn(
            f"{side}_aside", F.expr("coalesce(found, array())")
        ).drop("found")
    return pairs


def _find_shared_excluded_baskets(
    candidates: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return one row per pair and basket that contains both products but was excluded for either."""
    probes = candidates.selectExpr(
        "*", "explode(array_union(product_a_aside, product_b_aside)) AS order_id"
    ).selectExpr(
        *PAIR_COLUMNS,
        "order_id",
        "if(array_contains(product_a_aside, order_id), product_b, product_a) AS product_id",
    )
    shared_baskets = probes.join(
        large_basket_items, ["order_id", "product_id"], "left_semi"
    )
    return shared_baskets.selectExpr(*PAIR_COLUMNS, "1L AS baskets")


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Extend each itemset by each product in `later`, keeping subsequent products as candidates."""
    return (
        baskets.selectExpr("*", "posexplode(later) AS (place, added)")
        .filter("place < size(later) - 1")
        .selectExpr(
            "array_append(product_ids, added) AS product_ids",
            "slice(later, place + 2, size(later)) AS later",
            "baskets",
        )
    )


def _prune_infrequent_extensions(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Keep the products in `later` that extend a row's prefix to one of the frequent `itemsets`."""
    prefixes = itemsets.selectExpr(
        "element_at(product_ids, -1) AS added",
        "slice(product_ids, 1, size(product_ids) - 1) AS product_ids",
    )
    extensions = prefixes.groupBy("product_ids").agg(
        F.collect_list("added").alias("extensions")
    )
    joined = lookup(baskets, extensions, "product_ids", "later", "inner")
    pruned_expr = "array_intersect(later, extensions) AS later"
    return joined.selectExpr("product_ids", pruned_expr, "baskets")
