"""Idempotently append till exports to the stored orders and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money_or_zero
from tillhouse.operators.edits import compute_id_offset
from tillhouse.operators.joins import lookup, materialize_for_join
from tillhouse.plans.sales import Sales, clean_headers, clean_lines
from tillhouse.policy import Policy
from tillhouse.sources import till_export
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store, Update


def store_sales(sales: Sales, store: Store) -> None:
    """Write cleaned orders and lines as the base tables that exports are appended to."""
    store.replace(
        orders=sales.orders.withColumn("origin", F.lit("stored")), lines=sales.counted()
    )


def append_export(export: DataFrame, store: Store, policy: Policy) -> None:
    """Append the export's new orders and their lines, and quarantine its rejected records.

    The three tables are committed atomically, so an order is stored with all of its lines or not
    at all. This makes it safe to skip orders that already exist.
    """
    records = materialize(till_export.parse_records(export))
    accepted = till_export.accepted(records)
    new_headers = till_export.extract_order_headers(accepted).join(
        store.read("orders"), "order_id", "left_anti"
    )
    orders = materialize_for_join(
        clean_headers(new_headers, policy).withColumn("origin", F.lit("export"))
    )
    with store.update() as update:
        quarantine_if_absent(till_export.rejected(records), update)
        update.append_all(
            orders=orders,
            lines=prepare_export_lines(accepted, orders, update.read("lines")),
        )


def prepare_export_lines(
    records: DataFrame, orders: DataFrame, stored_lines: DataFrame
) -> DataFrame:
    """Return the cleaned lines of the exported `orders`, with ids not used by any stored line.

    The ids are negative where possible, to also avoid collisions with future lines from the till.
    """
    id_offset = compute_id_offset(
        stored_lines.select("line_id"), records.select("row_id"), negative=True
    )
    lines = lookup(
        records, orders.select("order_id"), "order_id", "row_id", "left_semi"
    )
    return clean_lines(
        lines.selectExpr("*", f"bigint(row_id + {id_offset}BD) AS line_id")
    )


def quarantine_if_absent(rejected: DataFrame, update: Update) -> None:
    """Append rejected records to the `quarantine` table, skipping those already present."""
    if "quarantine" not in update.tables():
        update.create("quarantine", rejected.schema.toNullable().toDDL())
    join_keys = ["file_name", "row_id", "raw_line"]
    update.append(
        "quarantine", rejected.join(update.read("quarantine"), join_keys, "left_anti")
    )


def get_stored_order_totals(store: Store) -> DataFrame:
    """Return each stored order with its origin, line count and total sales."""
    lines = store.read("lines").groupBy("order_id")
    totals = lines.agg(F.expr("count(*) AS lines"), F.expr("sum(sale_amount) AS sales"))
    orders = store.read("orders").select("order_id", "origin", "order_date")
    return orders.join(totals, "order_id", "left").withColumns(
        {"lines": F.zeroifnull("lines"), "sales": money_or_zero("sales")}
    )
