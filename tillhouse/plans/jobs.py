"""Standalone jobs for inspecting each warehouse build step against a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.plans.catalog import Catalog
from tillhouse.plans.customers import cohorts
from tillhouse.plans.warehouse import DerivedWarehouse
from tillhouse.sources.raw import RawTables

WEIGHED_LINES_VIEW = "weighed_lines"


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that have an amount and a header, using the placeholder for null products."""
    return DerivedWarehouse(RawTables(spark, data_dir)).sales().counted()


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated orders with their customer, timestamp and the site open on that date."""
    warehouse = DerivedWarehouse(RawTables(spark, data_dir))
    enriched = warehouse.orders.join(
        F.broadcast(warehouse.locations), "location_id", "left"
    )
    return enriched.selectExpr(*warehouse.orders.columns, "sqft")


def classify_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every customer that appears on an order as Wholesale or Retail."""
    customers = DerivedWarehouse(RawTables(spark, data_dir)).customers
    return customers.select("customer_id", "customer_type")


def assign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer with the month and quarter of their first order."""
    return cohorts(DerivedWarehouse(RawTables(spark, data_dir)).headers)


def assign_pricing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as sold by the piece or by weight, according to the store's rules."""
    priced = Catalog(RawTables(spark, data_dir)).priced
    return priced.select("product_id", "product_name", "pricing_type")


def pounds_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's weight from the catalog price and register the `weighed_lines` temp view."""
    lines = DerivedWarehouse(RawTables(spark, data_dir)).sales(pounds=True).counted()
    weights = lines.select(
        "line_id", "product_id", "pricing_type", "sale_amount", "pounds_sold"
    )
    weights.createOrReplaceTempView(WEIGHED_LINES_VIEW)
    return spark.table(WEIGHED_LINES_VIEW)


def remap_product_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's subcategory before and after applying the moves by id and by name."""
    catalog = Catalog(RawTables(spark, data_dir))
    remapped = catalog.moved(catalog.with_placeholder)
    joined = lookup(remapped, catalog.subcategories, "subcategory_id", "product_id")
    return joined.select(
        "product_id", "imported_subcategory_id", "subcategory_id", "subcategory"
    )


def merge_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hierarchy after all edits, with the product count for each subcategory."""
    catalog = Catalog(RawTables(spark, data_dir))
    counts = catalog.moved(catalog.with_placeholder).groupBy("subcategory_id").count()
    hierarchy = catalog.subcategories.join(catalog.categories, "category_id", "left")
    return hierarchy.join(counts, "subcategory_id", "left").selectExpr(
        *catalog.subcategories.columns, "category", "coalesce(count, 0) AS products"
    )


def flag_local_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag locally made products, using the hierarchy before the local category is merged."""
    return Catalog(RawTables(spark, data_dir)).products.select(
        "product_id", "local_product"
    )


def wholesale_product_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trade-size products with their price and imported hierarchy, for review before a move."""
    raw = RawTables(spark, data_dir)
    return Catalog(raw).listing(raw.policy.trade_size_marker)
