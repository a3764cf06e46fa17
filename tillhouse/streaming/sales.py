"""Streaming jobs for order lines: ingestion, daily sales, product totals and corrections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.numbers import money_sum, pounds_sum, safe_divide
from tillhouse.loads.merges import (
    CORRECTABLE_LINES_SCHEMA,
    corrected_lines,
    settled_lines,
)
from tillhouse.operators.edits import union_tables
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.plans.catalog import Catalog, with_pounds
from tillhouse.plans.sales import clean_lines, fill_products
from tillhouse.plans.warehouse import sum_measures
from tillhouse.session import run_concurrently
from tillhouse.sources import till_export
from tillhouse.sources.raw import RawTables
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store, Update, partition_by_id_range
from tillhouse.streaming.ledger import StateTable
from tillhouse.streaming.runtime import LandingZone, build_exactly_once_writer


def _aggregate_by_order(entries: DataFrame) -> DataFrame:
    return entries.groupBy("order_id").agg(
        *[F.max(name).alias(name) for name in ("has_header", "order_date")],
        *[F.sum(name).alias(name) for name in ("sales", "lines")],
    )


def _by_day(entries: DataFrame) -> DataFrame:
    daily_df = sum_measures(entries, ["order_date"]).select(
        "order_date", "sales", "lines", "orders"
    )
    return daily_df.withColumn("aov", safe_divide("sales", "orders"))


def _by_product(entries: DataFrame) -> DataFrame:
    """Aggregate by product, using the catalog name from the latest batch in which it was sold."""
    return entries.groupBy("product_id").agg(
        F.expr("max_by(product_name, batch) AS product_name"),
        F.expr("sum(lines) AS lines"),
        money_sum("sales").alias("sales"),
        pounds_sum("pounds").alias("pounds"),
        F.expr("max(batch) AS batch"),
    )


ORDER_TOTALS = StateTable(
    "order_totals",
    "order_id bigint, has_header boolean, order_date date, sales decimal(18,2), lines bigint",
    _aggregate_by_order,
    partition_by_id_range("order_id"),
)
DAILY_SALES = StateTable(
    "daily_sales",
    "order_date date, sales decimal(18,2), lines bigint, orders bigint",
    _by_day,
)
PRODUCT_TOTALS = StateTable(
    "product_totals",
    """product_id bigint, product_name string, lines bigint, sales decimal(18,2),
    pounds decimal(20,4), batch bigint""",
    _by_product,
)
LINES = StateTable(
    "lines", CORRECTABLE_LINES_SCHEMA, settled_lines, partition_by_id_range("line_id")
)


def ingest_exports(landing: LandingZone, store: Store) -> DataStreamWriter:
    """Append valid export records to `records` and invalid ones, with raw text, to `quarantine`."""
    records_df = till_export.parse_records(landing.stream("sales_export"))
    filters_by_table = {
        "records": till_export.accepted,
        "quarantine": till_export.rejected,
    }
    for name, filter_fn in filters_by_table.items():
        store.declare(name, filter_fn(records_df).schema.toDDL())

    def apply_batch(batch_df: DataFrame, update: Update) -> None:
        batch_df.persist()
        try:
            update.append_all(
                **{
                    name: filter_fn(batch_df)
                    for name, filter_fn in filters_by_table.items()
                }
            )
        finally:
            batch_df.unpersist()

    return build_exactly_once_writer(records_df, store, apply_batch)


def ingest_summary(store: Store) -> DataFrame:
    """Summarize the records ingested so far by file and status."""
    ingested_df = union_tables(store.read_all(["records", "quarantine"]).values())
    return ingested_df.groupBy("file_name", "status").agg(
        F.expr("count(*) AS lines"),
        F.expr("max(row_id) AS last_row_id"),
        money_sum("total_price").alias("sales"),
    )


def daily_sales(landing: LandingZone, store: Store) -> DataStreamWriter:
    """Incrementally update `DAILY_SALES` from lines and headers that may arrive out of order.

    `ORDER_TOTALS` stores each order's totals and header, buffering the line totals until the
    header arrives. Each batch applies the net change in its orders to the daily totals.
    """
    ORDER_TOTALS.declare(store)
    DAILY_SALES.declare(store)
    lines_df = clean_lines(landing.stream("pos_lines"))
    headers_df = landing.stream("pos_orders").filter("order_id IS NOT NULL")
    entries = [
        lines_df.selectExpr("order_id", "sale_amount AS sales", "1L AS lines"),
        headers_df.selectExpr("order_id", "true AS has_header", "order_date"),
    ]

    def apply_batch(batch_df: DataFrame, update: Update) -> None:
        incoming_df = materialize(_aggregate_by_order(batch_df))
        before_df = _aggregate_by_order(
            ORDER_TOTALS.entries_for(update, incoming_df.select("order_id"))
        )
        after_df = _aggregate_by_order(union_tables([before_df, incoming_df]))
        deltas_df = union_tables(
            [
                _get_daily_sales_deltas(before_df, "-"),
                _get_daily_sales_deltas(after_df, "+"),
            ]
        )
        writes = {ORDER_TOTALS: incoming_df, DAILY_SALES: deltas_df}
        run_concurrently(
            store.spark,
            [partial(table.post, update, df) for table, df in writes.items()],
        )

    return build_exactly_once_writer(union_tables(entries), store, apply_batch)


def product_totals(
    landing: LandingZone, store: Store, raw: RawTables
) -> DataStreamWriter:
    """Update `PRODUCT_TOTALS` using the catalog from `raw`, without waiting for order headers."""
    PRODUCT_TOTALS.declare(store)
    price_columns = ["product_id", "pricing_type", "price_each"]
    products_df = materialize(
        Catalog(raw).priced.select(*price_columns, "product_name")
    )
    names_df = broadcast_if_small(products_df.select("product_id", "product_name"))

    def apply_batch(batch_df: DataFrame, update: Update) -> None:
        enriched_df = with_pounds(
            lookup(
                batch_df, products_df.select(*price_columns), "product_id", "line_id"
            )
        )
        measures_df = enriched_df.selectExpr(
            "product_id", "1 AS lines", "sale_amount AS sales", "weight"
        )
        totals_df = sum_measures(measures_df, ["product_id"]).join(
            names_df, "product_id", "left"
        )
        PRODUCT_TOTALS.post(
            update, totals_df.withColumn("batch", F.lit(update.mark("batch")))
        )

    lines_df = fill_products(clean_lines(landing.stream("pos_lines")), raw.policy)
    return build_exactly_once_writer(
        lines_df.select("line_id", "product_id", "sale_amount"), store, apply_batch
    )


def line_corrections(landing: LandingZone, store: Store) -> DataStreamWriter:
    """Merge corrections into the lines written by `store_correctable_lines`."""
    LINES.declare(store)
    corrections_df = landing.stream("line_corrections")
    return build_exactly_once_writer(
        corrections_df, store, lambda batch_df, update: LINES.post(update, batch_df)
    )


def corrected_order_totals(store: Store) -> DataFrame:
    """Return line counts and sales per order, including all corrections applied so far."""
    lines_by_order = (
        corrected_lines(LINES.read(store))
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
    )
    return lines_by_order.agg(
        F.expr("count(*) AS lines"),
        F.expr("count_if(outcome != 'untouched') AS corrected_lines"),
        money_sum("total_price").alias("sales"),
    )


def _get_daily_sales_deltas(order_totals_df: DataFrame, sign: str) -> DataFrame:
    """Return signed daily sales deltas for orders with a header and at least one line."""
    return order_totals_df.filter("has_header AND lines > 0").selectExpr(
        "order_date",
        f"{sign}sales AS sales",
        f"{sign}lines AS lines",
        f"{sign}1 AS orders",
    )
