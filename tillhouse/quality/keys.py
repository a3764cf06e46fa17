"""Primary and foreign key checks on the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.edits import union_tables
from tillhouse.operators.integrity import (
    KeyConstraints,
    find_invalid_keys,
    find_orphans,
)
from tillhouse.sources.raw import RawTables

RAW_KEYS = KeyConstraints(
    primary={
        "pos_categories": "category_id",
        "pos_subcategories": "subcategory_id",
        "pos_products": "product_id",
        "pos_orders": "order_id",
        "pos_lines": "line_id",
    },
    links=(
        ("pos_subcategories", "pos_categories"),
        ("pos_products", "pos_subcategories"),
        ("pos_lines", "pos_orders"),
        ("pos_lines", "pos_products"),
    ),
)


def find_primary_key_violations(raw: RawTables) -> DataFrame:
    """Find null or duplicate primary keys in the POS tables and the product export."""
    primary_keys = {**RAW_KEYS.primary, "product_export": "product_id"}
    return union_tables(
        find_invalid_keys(raw[table], key).selectExpr(
            f"'{table}' AS table_name",
            f"{key} AS key_value",
            f"nvl2({key}, 'repeated_key', 'null_key') AS problem",
            "row_count",
        )
        for table, key in primary_keys.items()
    )


def find_foreign_key_violations(raw: RawTables) -> DataFrame:
    """Find orphaned rows, each labelled with its relationship, such as 'lines_orders'."""
    return union_tables(
        find_orphans(raw, RAW_KEYS, child, parent).selectExpr(
            f"'{child.removeprefix('pos_')}_{parent.removeprefix('pos_')}' AS relationship",
            f"{RAW_KEYS.primary[child]} AS child_id",
            f"{RAW_KEYS.primary[parent]} AS missing_id",
        )
        for child, parent in RAW_KEYS.links
    )
