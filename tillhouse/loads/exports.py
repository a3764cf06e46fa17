"""Build the warehouse directly from the yearly POS exports and the flat product list."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.loads import build
from tillhouse.operators.edits import union_tables
from tillhouse.operators.integrity import IntegrityError
from tillhouse.session import run_concurrently
from tillhouse.sources import product_list, till_export
from tillhouse.sources.raw import RawTables
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store


def build_from_exports(raw: RawTables, store: Store) -> None:
    """Publish the seven warehouse tables, plus `quarantine` and `set_aside` for rejected rows.

    A line's id is its row id in the export. Nothing is published if a primary key is violated or
    the stored sales do not reconcile with the accepted records.
    """
    records, products = run_concurrently(
        raw.spark,
        [
            lambda: materialize(till_export.parse_records(raw["sales_export"])),
            lambda: materialize(product_list.listed_products(raw["product_export"])),
        ],
    )
    accepted = till_export.accepted(records)
    tables = _to_pos_tables(raw, accepted, products)
    with store.update(**build.get_build_metadata(raw)) as update:
        update.set_mark("policy", tables.policy.to_json())
        build.write_tables(tables, update)
        update.replace_all(
            quarantine=till_export.rejected(records),
            set_aside=raw["product_export"].filter("product_id IS NULL"),
        )
        build.check_keys(update)
        amounts = union_tables(
            [accepted.select("total_price"), update.read("lines").select("sale_amount")]
        )
        export_total, stored_total = amounts.selectExpr(
            "sum(total_price)", "sum(sale_amount)"
        ).first()
        if export_total != stored_total:
            raise IntegrityError(
                f"the exports have sales of {export_total}, the lines of {stored_total}"
            )


def _to_pos_tables(
    raw: RawTables, accepted: DataFrame, products: DataFrame
) -> RawTables:
    """Convert the exports to the POS table schemas.

    The product list's hierarchy has its own ids, so edits, rules and policy settings that reference
    POS subcategories do not apply. A product with a category but no subcategory is assigned to an
    unnamed subcategory, so it is still included in that category's reports.
    """
    non_placeholders = products.filter(
        F.col("product_id") != raw.policy.placeholder_product_id
    )
    categorized = non_placeholders.withColumn(
        "subcategory", F.expr("nvl(subcategory, nvl2(category, '', NULL))")
    )
    catalog = product_list.split_product_list(categorized)
    tables = {
        "pos_categories": catalog["categories"],
        "pos_subcategories": catalog["subcategories"].replace("", None, "subcategory"),
        "pos_products": catalog["products"],
        "pos_orders": till_export.extract_order_headers(accepted),
    }

    def stage_table(name: str) -> DataFrame:
        return materialize(
            union_tables([raw.empty(name), tables[name]]).select(
                raw.empty(name).columns
            )
        )

    staged = run_concurrently(
        raw.spark, (partial(stage_table, name) for name in tables)
    )
    return RawTables(
        raw.spark,
        raw.folder,
        replace(raw.policy, placeholder_subcategory_id=None),
        pos_lines=accepted.withColumnRenamed("row_id", "line_id"),
        product_rules=raw["product_rules"].withColumn(
            "subcategory_id", F.expr("bigint(NULL)")
        ),
        catalog_edits=raw.empty("catalog_edits"),
        **dict(zip(tables, staged)),
    )
