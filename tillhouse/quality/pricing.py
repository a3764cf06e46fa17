"""Validate pricing rules against POS data: per-piece products should have integer quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money_sum
from tillhouse.operators.edits import compute_id_offset, union_tables
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ranking import with_rank
from tillhouse.plans.catalog import Catalog
from tillhouse.plans.sales import Sales
from tillhouse.policy import BY_PIECE, BY_WEIGHT
from tillhouse.sources.raw import RawTables


def doubtful_pricing(raw: RawTables, min_lines: int) -> DataFrame:
    """Find products whose inferred `till_type` differs from the rule-based `pricing_type`.

    A product is inferred to sell by the piece if most of its lines have integer quantities.
    Products with fewer than `min_lines` lines are skipped.
    """
    is_not_placeholder = F.col("product_id") != raw.policy.placeholder_product_id
    lines = (
        Sales.from_raw(raw)
        .where_line(is_not_placeholder & (F.col("quantity") > 0))
        .counted()
    )
    product_stats = lines.groupBy("product_id").agg(
        F.expr("count(*) AS lines"),
        F.expr("count_if(quantity = floor(quantity)) AS whole_lines"),
        money_sum("sale_amount").alias("sales"),
    )
    inferred_type = F.when(F.expr("2 * whole_lines > lines"), BY_PIECE).otherwise(
        BY_WEIGHT
    )
    return (
        product_stats.filter(F.col("lines") >= min_lines)
        .join(broadcast_if_small(Catalog(raw).prices), "product_id")
        .select(
            "product_id",
            "pricing_type",
            inferred_type.alias("till_type"),
            *product_stats.columns[1:],
        )
        .filter("till_type != pricing_type")
    )


def drafted_rules(mismatches: DataFrame, rules: DataFrame) -> DataFrame:
    """Draft a rule with an unused id for each mismatched product inferred to sell by the piece.

    Rules can only mark products as per-piece, so those inferred to sell by weight need manual
    review.
    """
    per_piece_products = mismatches.filter(F.col("till_type") == BY_PIECE).select(
        "product_id"
    )
    ranked = with_rank(per_piece_products, ["product_id"])
    id_offset = compute_id_offset(rules.select("rule_id"), ranked.select("rank"))
    drafts = ranked.selectExpr(
        f"bigint(rank + {id_offset}BD) AS rule_id",
        "'each' AS flag",
        "product_id AS first_product_id",
        "product_id AS last_product_id",
    )
    return union_tables([rules.limit(0), drafts])
