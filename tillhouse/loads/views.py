"""Views over a stored warehouse, used to report the result of each load."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import weight_to_pounds, money_sum
from tillhouse.operators.edits import union_tables
from tillhouse.operators.integrity import count_keys
from tillhouse.operators.joins import materialize_for_join
from tillhouse.plans.warehouse import WAREHOUSE_KEYS, Warehouse
from tillhouse.sources.literals import literal_table
from tillhouse.sources.sizes import is_broadcastable

ORDER_COLUMNS = (
    "order_date",
    "location_id",
    "customer_id",
    "customer_type",
    "cohort_month",
)
PRODUCT_COLUMNS = ("subcategory_id", "pricing_type", "local_product")
FOREIGN_KEY_COLUMNS = (
    "order_id",
    "product_id",
    "customer_id",
    "location_id",
    "subcategory_id",
    "category_id",
)


def denormalize_sales(
    warehouse: Warehouse, levels: Sequence[str] = ("subcategory_id", "category_id")
) -> DataFrame:
    """Join each sales line to its order, customer and product hierarchy."""
    hierarchy = warehouse.hierarchy.select("product_id", *levels)
    sales = warehouse.sales(pounds=True).with_products(hierarchy)
    sales = sales.with_customers(warehouse.customers)
    return sales.counted(*ORDER_COLUMNS).select(
        "line_id",
        "order_id",
        *ORDER_COLUMNS,
        *hierarchy.columns,
        "sale_amount",
        "pounds_sold",
    )


def get_table_counts(warehouse: Warehouse) -> DataFrame:
    """Return row and distinct key counts per table, plus total line sales, to reconcile a build."""

    def count_by_block(name: str, table: DataFrame) -> DataFrame:
        sales_aggs = [F.expr("sum(sale_amount) AS sales")] if name == "lines" else []
        counts = count_keys(table, WAREHOUSE_KEYS.primary[name], *sales_aggs)
        return counts.drop("block").withColumn("table_name", F.lit(name))

    tables = warehouse.tables()
    table_names = literal_table(
        warehouse.lines.sparkSession, zip(tables), "table_name string"
    )
    return (
        union_tables([table_names, *starmap(count_by_block, tables.items())])
        .groupBy("table_name")
        .agg(
            F.expr("zeroifnull(sum(row_count)) AS row_count"),
            F.expr("zeroifnull(sum(key_count)) AS key_count"),
            money_sum("sales").alias("sales"),
        )
    )


def compare_customer_types(
    previous_customers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return each customer's type before and after a load, with their cohort and order count."""
    previous_types = previous_customers.selectExpr(
        "customer_id", "customer_type AS previous_type"
    )
    order_counts = warehouse.orders.groupBy("customer_id").agg(
        F.expr("count(*) AS orders")
    )
    return (
        warehouse.customers.join(previous_types, "customer_id", "left")
        .join(order_counts, "customer_id", "left")
        .select(
            "customer_id", "previous_type", "customer_type", "cohort_month", "orders"
        )
        .fillna({"orders": 0})
    )


def aggregate_order_items(warehouse: Warehouse) -> DataFrame:
    """Aggregate lines by order and product, adding one row for each unsold product."""
    products = materialize_for_join(
        warehouse.products.select("product_id", *PRODUCT_COLUMNS)
    )
    sales = warehouse.sales(pounds=True).with_customers(warehouse.customers)
    # Both branches shuffle the lines with as few columns as possible.
    if is_broadcastable(products):
        items = sales.subtotals(["product_id"], *ORDER_COLUMNS)
        items = items.join(F.broadcast(products), "product_id", "left")
    else:
        items = sales.with_products(products).subtotals(
            products.columns, *ORDER_COLUMNS
        )
    sold = items.withColumn("pounds", weight_to_pounds("weight"))
    keys = ["order_id", "product_id", *ORDER_COLUMNS, *PRODUCT_COLUMNS]
    sold_ids = warehouse.lines.select("product_id").distinct()
    unsold = products.join(sold_ids, "product_id", "left_anti").withColumn(
        "lines", F.lit(0)
    )
    return union_tables([sold, unsold]).select(*keys, "lines", "sales", "pounds")


def list_row_keys(warehouse: Warehouse) -> DataFrame:
    """List each row's primary and foreign keys across all tables, plus customer type and cohort."""
    derived_columns = ["customer_type", "cohort_month"]

    def select_keys(name: str, table: DataFrame) -> DataFrame:
        foreign_keys = [
            WAREHOUSE_KEYS.primary[parent] for parent in WAREHOUSE_KEYS.parents_of(name)
        ]
        key_expr = f"string({WAREHOUSE_KEYS.primary[name]}) AS row_key"
        extra_columns = derived_columns if name == "customers" else foreign_keys
        return table.selectExpr(f"'{name}' AS table_name", key_expr, *extra_columns)

    row_keys = union_tables(starmap(select_keys, warehouse.tables().items()))
    return row_keys.select(
        "table_name", "row_key", *FOREIGN_KEY_COLUMNS, *derived_columns
    )
