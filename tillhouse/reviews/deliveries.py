"""Profile incoming source data and preview the effects of loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money_sum, sum_money
from tillhouse.functions.text import read_money, trim_to_null
from tillhouse.loads.build import open_non_warehouse_store
from tillhouse.loads.merges import PRICE_COLUMNS, VERSION_COLUMNS
from tillhouse.operators.edits import get_latest_records, union_tables
from tillhouse.operators.integrity import (
    KeyConstraints,
    find_invalid_keys,
    find_orphans,
)
from tillhouse.plans.sales import Sales, clean_headers, clean_lines
from tillhouse.sources import till_export
from tillhouse.sources.product_list import listed_products, split_product_list
from tillhouse.sources.raw import RawTables
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.store import partition_by_year


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each input table."""
    raw = RawTables(spark, data_dir)
    return union_tables(
        raw[name].selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name in SCHEMAS
    )


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and line row counts before and after cleaning."""
    raw = RawTables(spark, data_dir)
    sales = Sales.from_raw(raw)

    def compare_row_counts(name: str, cleaned: DataFrame) -> DataFrame:
        combined = union_tables(
            [
                raw[f"pos_{name}"].selectExpr("1 AS raw"),
                cleaned.selectExpr("1 AS clean"),
            ]
        )
        return combined.selectExpr(
            f"'{name}' AS table_name", "count(raw) AS delivered", "count(clean) AS kept"
        )

    return union_tables(
        [
            compare_row_counts("orders", sales.orders),
            compare_row_counts("lines", sales.counted()),
        ]
    )


def archive_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated orders to an archive partitioned by year.

    The archive keeps the payment type and station columns, which the warehouse omits.
    """
    headers = RawTables(spark, data_dir)["pos_orders"].filter("order_id IS NOT NULL")
    store = open_non_warehouse_store(spark, output_dir)
    with store.update() as update:
        update.replace("orders", headers.distinct(), partition_by_year("order_date"))
    return store.read("orders")


def export_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the POS export into headers and lines, then aggregate orders and sales by month."""
    raw = RawTables(spark, data_dir)
    records = till_export.accepted(till_export.parse_records(raw["sales_export"]))
    lines = clean_lines(records.withColumnRenamed("row_id", "line_id"))
    headers = clean_headers(till_export.extract_order_headers(records), raw.policy)
    orders = Sales.of(lines, headers, headers_repeat=False).order_totals()
    return orders.groupBy(F.last_day("order_date").alias("month")).agg(
        F.expr("count(*) AS orders"), money_sum("sales").alias("sales")
    )


def export_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products in the POS export that are missing from the catalog.

    Add these to the catalog before appending the export.
    """
    raw = RawTables(spark, data_dir)
    records = till_export.accepted(till_export.parse_records(raw["sales_export"]))
    tables = {"products": raw["pos_products"], "records": records}
    constraints = KeyConstraints({"products": "product_id", "records": "row_id"})
    orphans_by_product = find_orphans(
        tables, constraints, "records", "products"
    ).groupBy("product_id")
    return orphans_by_product.agg(
        F.expr("count(*) AS lines"), money_sum("total_price").alias("sales")
    )


def unreadable_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-blank prices in the product list that cannot be parsed as monetary amounts."""
    product_list = RawTables(spark, data_dir)["product_export"]
    cells = product_list.unpivot(
        ["row_id", "product_id"], list(PRICE_COLUMNS), "column_name", "cell"
    )
    return cells.filter(trim_to_null("cell").isNotNull() & read_money("cell").isNull())


def conflicting_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with multiple distinct prices in the product list, and their price counts."""
    product_list = RawTables(spark, data_dir)["product_export"]
    prices = product_list.select(
        "product_id", read_money("price_each").alias("price")
    ).dropna()
    return find_invalid_keys(prices.distinct(), "product_id").withColumnRenamed(
        "row_count", "prices"
    )


def listed_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the subcategories that a product list import would create, with product counts."""
    tables = split_product_list(
        listed_products(RawTables(spark, data_dir)["product_export"])
    )
    product_counts = (
        tables["products"].groupBy("subcategory_id").agg(F.expr("count(*) AS products"))
    )
    hierarchy = tables["subcategories"].join(
        tables["categories"], "category_id", "left"
    )
    return hierarchy.join(product_counts, "subcategory_id").select(
        "category", "subcategory", "products"
    )


def listed_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new products from the product list as active catalog rows with a null subcategory."""
    raw = RawTables(spark, data_dir)
    catalog = raw["pos_products"]
    new_products = listed_products(raw["product_export"]).join(
        catalog, "product_id", "left_anti"
    )
    defaults = {"active": F.lit(True), "subcategory_id": F.lit(None).cast("bigint")}
    return new_products.select(
        "product_id", "product_name", *PRICE_COLUMNS
    ).withColumns(defaults)


def correction_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected line counts, void counts and net sales change by month of correction."""
    raw = RawTables(spark, data_dir)
    latest_corrections = get_latest_records(
        raw["line_corrections"], ["line_id"], VERSION_COLUMNS
    )
    original_lines = raw["pos_lines"].withColumnsRenamed(
        {"total_price": "price_before"}
    )
    changes = latest_corrections.join(
        original_lines.select("line_id", "price_before"), "line_id", "left"
    )
    sales_delta = F.expr(
        "if(voided, 0, zeroifnull(total_price)) - zeroifnull(price_before)"
    )
    return changes.groupBy(F.last_day("changed_at").alias("month")).agg(
        F.expr("count(*) AS lines"),
        F.expr("count_if(voided) AS voids"),
        sum_money(sales_delta).alias("sales_change"),
    )
