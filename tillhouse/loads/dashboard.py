"""The sales dashboard extract: sales aggregated by day, customer type and subcategory."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.integrity import IntegrityError
from tillhouse.plans.sales import Sales
from tillhouse.plans.warehouse import Warehouse, sum_measures
from tillhouse.session import run_concurrently
from tillhouse.sources.store import NULL_PARTITION, Update, partition_by_year

TABLE = "daily_sales"


def write_extract(
    warehouse: Warehouse, update: Update, years: list | None = None
) -> None:
    """Write the extract partitioned by year. If `years` is given, overwrite only those partitions.

    Raises `IntegrityError`, so nothing is published, if total sales do not reconcile with the
    warehouse.
    """
    sales, sales_with_pounds = warehouse.sales().narrowed(
        "order_date"
    ), warehouse.sales(pounds=True)
    if years is not None:
        year = F.coalesce(F.year("order_date").cast("string"), F.lit(NULL_PARTITION))
        sales, sales_with_pounds = (
            x.where_order(year.isin(*map(str, years)))
            for x in (sales, sales_with_pounds)
        )

    extract = _build_extract(warehouse, sales_with_pounds)
    if years is None or TABLE not in update.tables():
        write = partial(update.replace, TABLE, extract, partition_by_year("order_date"))
    else:
        write = partial(update.rewrite, TABLE, extract, years)
    written, expected = run_concurrently(
        update.spark, [write, partial(_sum_sales, sales.order_totals())]
    )
    if (actual := _sum_sales(written)) != expected:
        raise IntegrityError(
            f"the extract has sales of {actual}, the warehouse of {expected}"
        )


def _build_extract(warehouse: Warehouse, sales_with_pounds: Sales) -> DataFrame:
    levels = ["subcategory_id", "category_id"]
    categorized_sales = sales_with_pounds.with_products(
        warehouse.hierarchy.select("product_id", *levels)
    )
    subtotals = categorized_sales.subtotals(
        levels, "order_date", "customer_id"
    ).withColumn("orders", F.lit(1))
    group_keys = ["order_date", "customer_type", *levels]
    extract = sum_measures(warehouse.with_customer_type(subtotals), group_keys)
    return extract.select(*group_keys, "sales", "pounds", "lines", "orders")


def _sum_sales(rows: DataFrame) -> Decimal | None:
    return rows.select(F.sum("sales")).first()[0]
