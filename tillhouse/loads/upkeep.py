"""Incremental warehouse loads for new sales, exports, prices and corrections.

Each load is idempotent and gives the same result as a full rebuild with the same source changes.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tillhouse.loads.appends import prepare_export_lines, quarantine_if_absent
from tillhouse.loads.build import CORRECTED_LINES
from tillhouse.loads.merges import CORRECTED_COLUMNS, PRICE_COLUMNS, VERSION_COLUMNS
from tillhouse.loads.revision import revising
from tillhouse.operators.edits import (
    get_latest_records,
    union_tables,
    update_where,
    upsert,
)
from tillhouse.operators.id_sets import filter_by_ids, build_id_set
from tillhouse.operators.joins import broadcast_if_small, materialize_for_join
from tillhouse.plans.catalog import Catalog
from tillhouse.plans.sales import clean_headers, clean_lines
from tillhouse.plans.warehouse import WAREHOUSE_KEYS
from tillhouse.sources import till_export
from tillhouse.sources.product_list import listed_products
from tillhouse.sources.raw import RawTables
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store


def merge_sales(raw: RawTables, store: Store) -> None:
    """Insert new raw orders and lines, including late-arriving ones, and upsert the catalog.

    Existing years are rewritten only if a price or rule change affects their line weights.
    """
    with revising(store, raw.policy) as revision:
        warehouse = revision.warehouse
        catalog = Catalog(raw.under(revision.policy))
        revision.replace_catalog(
            **{
                name: upsert(
                    getattr(warehouse, name),
                    materialize_for_join(getattr(catalog, name)),
                    key,
                )
                for name, key in WAREHOUSE_KEYS.primary.items()
                if name in ("products", "subcategories", "categories")
            }
        )
        revision.add_orders(clean_headers(raw["pos_orders"], revision.policy))

        # Compare IDs only, to avoid shuffling lines that are already loaded.
        lines = clean_lines(raw["pos_lines"])
        existing_tables = [warehouse.lines, revision.update.read(CORRECTED_LINES)]
        new_line_ids = build_id_set(lines, "line_id", without=existing_tables)
        revision.add_lines(
            filter_by_ids(lines, "line_id", new_line_ids), drawn_from=lines
        )


def merge_product_list(raw: RawTables, store: Store) -> None:
    """Update costs and prices from `product_export` and insert new products per the store's policy.

    Existing products keep their name, their subcategory and any amount whose new value is invalid.
    """
    raw = raw.with_optional("pos_subcategories", "pos_categories", "catalog_edits")
    with revising(store, raw.policy) as revision:
        is_not_placeholder = (
            F.col("product_id") != revision.policy.placeholder_product_id
        )
        incoming = materialize(
            listed_products(raw["product_export"]).filter(is_not_placeholder)
        )
        existing = revision.warehouse.products
        new_prices = incoming.selectExpr(
            "product_id", *[f"{name} AS new_{name}" for name in PRICE_COLUMNS]
        )
        repriced = existing.join(new_prices, "product_id", "left").withColumns(
            {name: F.coalesce(f"new_{name}", name) for name in PRICE_COLUMNS}
        )
        unmatched = incoming.join(existing, "product_id", "left_anti").drop(
            "subcategory", "category"
        )
        staged_raw = raw.replacing(
            pos_products=union_tables(
                [raw.empty("pos_products"), materialize_for_join(unmatched)]
            )
        )
        new_products = Catalog(staged_raw.under(revision.policy)).products.filter(
            is_not_placeholder
        )
        revision.replace_catalog(products=union_tables([repriced, new_products]))


def merge_sales_export(raw: RawTables, store: Store) -> None:
    """Insert new orders from `sales_export` and quarantine its invalid records."""
    records = till_export.parse_records(raw["sales_export"])
    # Only quarantined records need the raw text.
    records = materialize(update_where(records, F.expr("status = 'ok'"), raw_line=None))
    valid_records = till_export.accepted(records)
    with revising(store, raw.policy) as revision:
        quarantine_if_absent(till_export.rejected(records), revision.update)
        headers = clean_headers(
            till_export.extract_order_headers(valid_records), revision.policy
        )
        orders = revision.add_orders(headers)
        revision.add_lines(
            prepare_export_lines(valid_records, orders, revision.warehouse.lines)
        )


def merge_corrections(raw: RawTables, store: Store) -> None:
    """Apply each line's latest correction, unless that version or a newer one is already applied.

    Corrected lines are cleaned again and their weights recomputed, so a correction can delete or
    insert a line. A line previously dropped by cleaning gets its cost and unit price from
    `pos_lines`, if that table is available.
    """
    raw = raw.with_optional("pos_lines")
    with revising(store, raw.policy) as revision:
        correction_log = revision.update.read(CORRECTED_LINES)
        version = f"struct({', '.join(VERSION_COLUMNS)})"
        latest = get_latest_records(
            raw["line_corrections"], ["line_id"], VERSION_COLUMNS
        )
        joined = latest.join(
            correction_log.selectExpr("line_id", f"{version} AS last"),
            "line_id",
            "left",
        )
        changes = materialize(
            joined.filter(f"last IS NULL OR {version} > last").drop("last")
        )
        line_ids = changes.select("line_id")

        removed = revision.remove_lines(line_ids)
        price_sources = [
            raw["pos_lines"].join(broadcast_if_small(line_ids), "line_id", "left_semi"),
            removed.withColumnRenamed("line_price_each", "product_price"),
            correction_log,
        ]
        prices = union_tables(price_sources).groupBy("line_id")
        prices = prices.agg(
            *[F.max(name).alias(name) for name in ("cost", "product_price")]
        )
        corrected = materialize(changes.join(prices, "line_id", "left"))

        revision.add_lines(clean_lines(corrected.filter("NOT voided")))
        updated_log = upsert(
            correction_log, corrected.drop("voided", *CORRECTED_COLUMNS), "line_id"
        )
        revision.update.rewrite(CORRECTED_LINES, updated_log)
