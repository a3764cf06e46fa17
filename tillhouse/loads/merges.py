"""Upsert prices into the stored catalog and merge corrections into the stored lines."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.edits import get_latest_records, union_tables, update_where
from tillhouse.operators.joins import full_join
from tillhouse.sources.product_list import listed_products
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.store import Store, Update, partition_by_id_range

PRICE_COLUMNS = ("cost", "price_each")
# Columns that a correction overwrites, and columns that determine a line's latest correction.
CORRECTED_COLUMNS = ("order_id", "product_id", "quantity", "total_price")
VERSION_COLUMNS = ("changed_at", "correction_id")
CORRECTABLE_LINES_SCHEMA = f"""{SCHEMAS["pos_lines"]},
    imported boolean, voided boolean, changed_at timestamp_ntz, correction_id bigint"""


def upsert_prices(export: DataFrame, store: Store) -> DataFrame:
    """Upsert a product list into the stored `products`; return each product with its outcome.

    An existing product keeps its name, and keeps its cost or price if the new value is unparseable.
    """

    def merge_products(target: DataFrame, source: DataFrame) -> DataFrame:
        source = source.selectExpr(
            *[f"{name} AS listed_{name}" for name in source.columns]
        )
        merged_columns = {
            name: F.coalesce(f"listed_{name}", name)
            for name in ("product_id", *PRICE_COLUMNS)
        }
        merged_columns["product_name"] = F.nvl2(
            "product_id", "product_name", "listed_product_name"
        )
        joined = target.join(source, F.expr("product_id = listed_product_id"), "full")
        return joined.withColumns(merged_columns)

    with store.update() as update:
        before, after = update.merge(
            "products", listed_products(export), merge_products
        )
    price_struct = f"struct({', '.join(PRICE_COLUMNS)})"
    outcome = f"""CASE WHEN earlier IS NULL THEN 'inserted'
        WHEN earlier = {price_struct} THEN 'unchanged' ELSE 'updated' END AS outcome"""
    previous_prices = before.selectExpr("product_id", f"{price_struct} AS earlier")
    comparison = after.join(previous_prices, "product_id", "left")
    return comparison.selectExpr("product_id", "product_name", *PRICE_COLUMNS, outcome)


def store_correctable_lines(lines: DataFrame, store: Store) -> None:
    """Write raw lines partitioned by id range, so a merge rewrites only the affected partitions."""
    flagged_lines = lines.selectExpr("*", "true AS imported", "false AS voided")
    with store.update() as update:
        update.create(
            "lines", CORRECTABLE_LINES_SCHEMA, partition_by_id_range("line_id")
        )
        update.append("lines", union_tables([update.read("lines"), flagged_lines]))


def merge_corrections(corrections: DataFrame, update: Update) -> None:
    """Merge corrections into the stored lines, rewriting the affected id-range partitions."""

    def merge_lines(target: DataFrame, source: DataFrame) -> DataFrame:
        return settled_lines(
            union_tables([target, source]), partial(update.clustered, "lines")
        )

    update.merge("lines", corrections, merge_lines)


def settled_lines(
    rows: DataFrame, after_shuffle: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return the latest version of each line from a union of `imported` lines and corrections.

    Each line records its last applied correction, and voided lines are kept as tombstones. This
    makes the merge idempotent and independent of the order in which corrections arrive.
    """
    update_columns = (*CORRECTED_COLUMNS, *VERSION_COLUMNS, "voided")
    latest = get_latest_records(
        rows.filter("imported IS NULL"), ["line_id"], VERSION_COLUMNS
    )
    latest = latest.selectExpr(
        "line_id", *[f"{name} AS new_{name}" for name in update_columns]
    )
    is_newer = F.expr("""new_correction_id IS NOT NULL AND (correction_id IS NULL
        OR (new_changed_at, new_correction_id) > (changed_at, correction_id))""")
    assignments = {name: F.col(f"new_{name}") for name in update_columns}
    joined = full_join(rows.filter("imported"), latest, "line_id", after_shuffle)
    return update_where(joined, is_newer, **assignments).select(rows.columns)


def corrected_lines(merged_lines: DataFrame) -> DataFrame:
    """Return the non-voided lines, each with its merge outcome."""
    outcome = """CASE WHEN imported IS NULL THEN 'inserted'
        WHEN correction_id IS NOT NULL THEN 'updated' ELSE 'untouched' END AS outcome"""
    return merged_lines.filter("NOT voided").selectExpr(
        "line_id", *CORRECTED_COLUMNS, outcome
    )
