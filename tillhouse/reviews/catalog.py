"""Product catalog data quality checks, business rule impact analysis and previews of fixes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY, money_sum, relative_change
from tillhouse.functions.text import isin_ignore_case, contains_ignore_case
from tillhouse.operators.edits import (
    delete_where,
    get_latest_records,
    update_from,
    update_where,
)
from tillhouse.operators.integrity import cascade_update
from tillhouse.operators.joins import (
    DimensionLookup,
    broadcast_if_small,
    lookup,
    materialize_for_join,
)
from tillhouse.plans.catalog import Catalog
from tillhouse.plans.sales import Sales
from tillhouse.plans.warehouse import DerivedWarehouse
from tillhouse.policy import BY_PIECE, BY_WEIGHT
from tillhouse.quality.keys import RAW_KEYS
from tillhouse.sources.raw import RawTables


def product_listing(
    spark: SparkSession, data_dir: str, fragment: str = ""
) -> DataFrame:
    """Return categorised products with their hierarchy.

    If `fragment` is given, only products whose name contains it are returned.
    """
    return Catalog(RawTables(spark, data_dir)).listing(fragment)


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active products sorted by category, subcategory and descending price."""
    active_products = Catalog(RawTables(spark, data_dir)).imported.filter("active")
    hierarchy_cols = ["category", "subcategory"]
    sorted_products = active_products.orderBy(
        *hierarchy_cols, F.desc("price_each"), "product_id"
    )
    return sorted_products.select(*hierarchy_cols, "product_name", "price_each")


def catalog_markups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's unit margin and its markup as a fraction of cost."""
    return RawTables(spark, data_dir)["pos_products"].select(
        "product_id",
        (F.col("price_each") - F.col("cost")).cast(MONEY).alias("unit_margin"),
        relative_change("price_each", "cost").alias("markup"),
    )


def wholesale_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wholesale-category products, flagging those that can qualify a customer as wholesale."""
    raw = RawTables(spark, data_dir)
    products = Catalog(raw).imported.filter(
        isin_ignore_case("category", raw.policy.wholesale_categories)
    )
    qualifies = ~F.col("product_id").isin(*raw.policy.wholesale_exempt_products)
    return products.select(
        "product_id", "product_name", "category", qualifies.alias("qualifies")
    )


def incomplete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active products that have no name, have no positive price or are uncategorised."""
    products = Catalog(RawTables(spark, data_dir)).imported
    incomplete = products.filter(
        """active AND (product_name IS NULL OR price_each IS NULL OR price_each <= 0
                       OR NOT categorised)"""
    )
    return incomplete.select("product_id", "product_name", "price_each", "categorised")


def duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of products that differ only in ID, SKU and description, excluding null names."""
    products = RawTables(spark, data_dir)["pos_products"].filter(
        "product_name IS NOT NULL"
    )
    match_cols = products.drop("product_id", "sku", "product_description").columns
    groups = products.groupBy(*match_cols).agg(
        F.expr("count(*) AS products"), F.expr("min(product_id) AS first_product_id")
    )
    return groups.filter("products > 1")


def inactive_products_sold(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Return inactive products sold in the `days` days ending on the policy's `last_day`."""
    raw = RawTables(spark, data_dir)
    last_day = raw.policy.last_day
    is_recent = F.col("order_date").between(last_day - timedelta(days - 1), last_day)
    sold_ids = (
        Sales.from_raw(raw)
        .where_order(is_recent)
        .counted()
        .select("product_id")
        .distinct()
    )
    inactive_products = (
        raw["pos_products"].filter("NOT active").select("product_id", "product_name")
    )
    return inactive_products.join(sold_ids, "product_id", "left_semi")


def pricing_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by their rule-assigned pricing type (piece or weight) per imported category."""
    by_category = Catalog(RawTables(spark, data_dir)).priced.groupBy("category_id")
    return by_category.agg(
        F.count_if(F.col("pricing_type") == BY_PIECE).alias("by_piece"),
        F.count_if(F.col("pricing_type") == BY_WEIGHT).alias("by_weight"),
    )


def subcategory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products reassigned by catalog edits, by source and target subcategory."""
    catalog = Catalog(RawTables(spark, data_dir))
    remapped_products = catalog.moved(catalog.with_placeholder)
    transitions = remapped_products.groupBy("imported_subcategory_id", "subcategory_id")
    counts = transitions.agg(F.expr("count(*) AS products"))
    changes = counts.filter("NOT imported_subcategory_id <=> subcategory_id")
    enriched_changes = changes.join(catalog.subcategories, "subcategory_id", "left")
    return enriched_changes.select(*counts.columns, "subcategory", "category_id")


def trade_size_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade-size product's final subcategory, to find any that were not reassigned."""
    raw = RawTables(spark, data_dir)
    catalog = Catalog(raw)
    is_trade_size = contains_ignore_case("product_name", raw.policy.trade_size_marker)
    return catalog.moved(catalog.with_placeholder.filter(is_trade_size)).selectExpr(
        "product_id",
        "product_name",
        "subcategory_id",
        "NOT imported_subcategory_id <=> subcategory_id AS moved",
    )


def recategorised_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the sales reassigned by catalog edits, by source and target category."""
    raw = RawTables(spark, data_dir)
    warehouse = DerivedWarehouse(raw)
    catalog = warehouse.catalog
    remapped_products = broadcast_if_small(catalog.moved(catalog.with_placeholder))
    transitions = warehouse.product_totals().join(remapped_products, "product_id")
    transitions = transitions.groupBy("imported_subcategory_id", "subcategory_id")
    source_categories = raw["pos_subcategories"].selectExpr(
        "subcategory_id AS imported_subcategory_id", "category_id AS from_category_id"
    )
    target_categories = catalog.subcategories.selectExpr(
        "subcategory_id", "category_id AS to_category_id"
    )
    return (
        transitions.agg(F.expr("sum(sales) AS sales"))
        .join(source_categories, "imported_subcategory_id", "left")
        .join(target_categories, "subcategory_id", "left")
        .filter("NOT from_category_id <=> to_category_id")
        .groupBy("from_category_id", "to_category_id")
        .agg(money_sum("sales").alias("sales"))
    )


def catalog_with_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the catalog including the placeholder used for lines with no product."""
    products = Catalog(RawTables(spark, data_dir)).with_placeholder
    return products.select("product_id", "product_name", "subcategory_id", "price_each")


def catalog_without_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the catalog without inactive products. Rows where `active` is null are kept."""
    products = RawTables(spark, data_dir)["pos_products"]
    return delete_where(products, ~F.col("active")).drop("product_description")


def catalog_with_unpriced_withdrawn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the catalog with non-positive prices set to null and those products deactivated."""
    products = RawTables(spark, data_dir)["pos_products"].drop("product_description")
    return update_where(
        products, F.col("price_each") <= 0, active=False, price_each=None
    )


def catalog_with_till_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the catalog with each sold product updated to its latest positive POS price."""
    raw = RawTables(spark, data_dir)
    lines = Sales.from_raw(raw).where_line("line_price_each > 0").counted("order_date")
    price_history = lines.select(
        "product_id", "order_date", "line_id", "line_price_each"
    )
    latest_prices = get_latest_records(
        price_history, ["product_id"], ["order_date", "line_id"]
    )
    products = raw["pos_products"].select("product_id", "product_name", "price_each")
    product_lookup = DimensionLookup(products, "product_id", spread_by="product_id")
    return update_from(
        products, latest_prices, product_lookup, price_each=F.col("line_price_each")
    )


def lines_with_namesakes_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the lines whose product ID would change if products were deduplicated.

    Products with the same name and subcategory are merged into the one with the lowest ID.
    """
    raw = RawTables(spark, data_dir)
    dedup_keys = ["product_name", "subcategory_id"]
    products = raw["pos_products"].select("product_id", *dedup_keys)
    canonical_ids = products.groupBy(*dedup_keys).agg(
        F.expr("min(product_id) AS new_key")
    )
    id_mapping = lookup(products, canonical_ids, dedup_keys, "product_id").filter(
        "new_key < product_id"
    )
    lines = raw["pos_lines"].selectExpr(
        "line_id", "product_id AS previous_product_id", "product_id"
    )
    tables = {"pos_products": products, "pos_lines": lines}
    updated_tables = cascade_update(
        tables,
        RAW_KEYS,
        "pos_products",
        materialize_for_join(id_mapping.drop(*dedup_keys)),
    )
    return updated_tables["pos_lines"].filter("product_id != previous_product_id")
