"""Product recommendations based on each customer's subcategory affinities.

A product's score is the probability that it is the customer's next new purchase: the probability
of choosing its subcategory, times its share of that subcategory's buyers. Customer affinities are
smoothed with a storewide prior, whose weight is learned from the purchase history.

Scoring every customer-product pair is infeasible and unnecessary. Within a subcategory, and
across all subcategories a customer has not bought from, scores follow product popularity. The
exact top recommendations can therefore be found near the top of a few best-seller lists.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.edits import union_tables
from tillhouse.operators.joins import DimensionLookup, lookup, materialize_for_join
from tillhouse.operators.ranking import top_per_group, with_rank
from tillhouse.plans.sales import Sales, is_known_customer_order_through
from tillhouse.policy import Policy
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

# Candidate weights for the storewide prior, expressed as pseudo-counts of purchases.
PRIOR_WEIGHTS = (1, 2, 4, 8, 16, 32, 64, 128, 256, 512)
# Name of the storewide best-seller list; the other lists are named after their subcategory.
STOREWIDE_LIST = "all"
# Nearly all searches need only a list's first page. Deeper searches are partitioned by page.
PAGE_SIZE = 1_000

LIST_RANK_KEY = ["list", "rank"]
SCORE_EXPR = "buyers * taste / all_tastes"


def get_purchase_history(
    sales: Sales, products: DataFrame, policy: Policy, cutoff: date
) -> DataFrame:
    """Return the distinct catalog products each customer paid for, with subcategory as `shelf`."""
    subcategories = products.selectExpr(
        "product_id", "coalesce(string(subcategory_id), '') AS shelf"
    )
    lines = (
        sales.where_line("sale_amount > 0")
        .where_order(is_known_customer_order_through(cutoff, *policy.house_accounts))
        .with_products(subcategories, "inner")
        .counted("customer_id")
    )
    return materialize(lines.select("customer_id", "product_id", "shelf").distinct())


def recommend(history: DataFrame, count: int = 10) -> DataFrame:
    """Return each customer's top `count` products by score, excluding past purchases."""
    products, affinities = run_concurrently(
        history.sparkSession,
        [
            lambda: materialize(_compute_popularity(history)),
            lambda: materialize(_compute_shelf_affinities(history)),
        ],
    )
    purchase_count = max(history.count(), 1)
    prior_weight = _select_prior_weight(affinities, purchase_count)

    list_entries = products.selectExpr(
        "*", f"explode(array(shelf, '{STOREWIDE_LIST}')) AS list"
    )
    ranked_lists = materialize(
        with_rank(list_entries, [F.desc("buyers"), "product_id"], by=["list"])
    )
    first_pages = materialize(ranked_lists.filter(F.col("rank") <= PAGE_SIZE))
    candidate_lists = _select_candidate_lists(
        affinities, count, prior_weight, purchase_count
    )
    candidate_lists = materialize(_add_score_lower_bound(candidate_lists, first_pages))
    candidates = union_tables(
        lookup(
            _explode_page_ranks(pages), entries, LIST_RANK_KEY, "customer_id", "inner"
        )
        for pages, entries in [
            (candidate_lists.selectExpr("*", "1L AS page"), first_pages),
            (_expand_remaining_pages(candidate_lists), ranked_lists),
        ]
    )
    unpurchased = (
        candidates.filter(f"floor IS NULL OR {SCORE_EXPR} >= floor")
        .groupBy("customer_id", "product_id")
        .agg(F.expr(f"max({SCORE_EXPR}) AS score"))
        .join(history.hint("merge"), ["customer_id", "product_id"], "left_anti")
    )
    top_products = top_per_group(
        unpurchased, ["customer_id"], [F.desc("score"), "product_id"], count
    )
    return top_products.selectExpr(
        "customer_id", "rank AS suggestion_rank", "product_id", "score"
    )


def _count_shelf_buyers(history: DataFrame) -> DataFrame:
    return history.groupBy("shelf").agg(F.expr("count(*) AS shelf_buyers"))


def _compute_popularity(history: DataFrame) -> DataFrame:
    products = history.groupBy("product_id", "shelf").agg(F.expr("count(*) AS buyers"))
    return DimensionLookup(history, "shelf", "product_id").join(
        products, materialize_for_join(_count_shelf_buyers(history))
    )


def _compute_shelf_affinities(history: DataFrame) -> DataFrame:
    """Count each customer's purchased products per shelf (`tried`) and overall (`all_tried`)."""
    shelf_counts = history.groupBy("customer_id", "shelf").agg(
        F.expr("count(*) AS tried")
    )
    affinities = shelf_counts.selectExpr(
        "*",
        "sum(tried) OVER (PARTITION BY customer_id) AS all_tried",
        "shelf = min(shelf) OVER (PARTITION BY customer_id) AS is_first",
    )
    return DimensionLookup(history, "shelf", "customer_id").join(
        affinities, materialize_for_join(_count_shelf_buyers(history))
    )


def _select_prior_weight(affinities: DataFrame, purchase_count: int) -> int:
    """Return the prior weight that maximizes the leave-one-out log-likelihood of the purchases."""

    def log_likelihood_expr(weight: int) -> str:
        smoothed_count = f"tried - 1 + {weight} * shelf_buyers / {purchase_count}"
        return f"zeroifnull(sum(tried * ln(({smoothed_count}) / (all_tried - 1 + {weight}))))"

    log_likelihoods = affinities.selectExpr(
        *map(log_likelihood_expr, PRIOR_WEIGHTS)
    ).first()
    return max(zip(log_likelihoods, PRIOR_WEIGHTS))[1]


def _select_candidate_lists(
    affinities: DataFrame, count: int, prior_weight: int, purchase_count: int
) -> DataFrame:
    """Select each customer's lists and the search `depth` needed for `count` unpurchased products.

    The storewide list underestimates scores on shelves the customer has bought from, but any such
    product that belongs in their top results is also found through that shelf's own list.
    """
    lists_expr = f"""stack(2,
        shelf, tried, tried / shelf_buyers,
        if(is_first, '{STOREWIDE_LIST}', NULL), all_tried, 0D) AS (list, bought, own_taste)"""
    return (
        affinities.selectExpr("customer_id", "all_tried", lists_expr)
        .filter("list IS NOT NULL")
        .selectExpr(
            "customer_id",
            "list",
            f"bought + {count} AS depth",
            f"own_taste + {prior_weight} / {purchase_count} AS taste",
            f"all_tried + {prior_weight} AS all_tastes",
        )
    )


def _add_score_lower_bound(
    candidate_lists: DataFrame, ranked_lists: DataFrame
) -> DataFrame:
    """Add `floor`, a lower bound on a customer's top scores: the maximum at any list's `depth`."""
    cutoff_ranks = candidate_lists.withColumn("rank", F.col("depth"))
    scored = lookup(
        cutoff_ranks,
        ranked_lists.select(*LIST_RANK_KEY, "buyers"),
        LIST_RANK_KEY,
        "customer_id",
    )
    lower_bound_expr = f"max({SCORE_EXPR}) OVER (PARTITION BY customer_id) AS floor"
    return scored.selectExpr(*candidate_lists.columns, lower_bound_expr)


def _expand_remaining_pages(candidate_lists: DataFrame) -> DataFrame:
    """Return one row per list `page` after the first, identified by its starting rank."""
    multi_page_lists = candidate_lists.filter(F.col("depth") > PAGE_SIZE)
    pages_expr = f"explode(sequence({PAGE_SIZE + 1}L, depth, {PAGE_SIZE})) AS page"
    return multi_page_lists.selectExpr("*", pages_expr).repartition(
        "customer_id", "page"
    )


def _explode_page_ranks(pages: DataFrame) -> DataFrame:
    ranks_expr = f"sequence(page, least(page + {PAGE_SIZE - 1}, depth))"
    return pages.selectExpr("*", f"explode({ranks_expr}) AS rank")
