"""Parsing and normalisation of the flat, manually entered product list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import read_money, trim_to_null
from tillhouse.operators.edits import get_latest_records


def listed_products(export_df: DataFrame) -> DataFrame:
    """Return the latest parsed record for each product id. Unparseable amounts become null."""
    parsed_df = export_df.filter("product_id IS NOT NULL").select(
        "row_id",
        "product_id",
        trim_to_null("product_name").alias("product_name"),
        *[read_money(name).alias(name) for name in ("cost", "price_each")],
        *[trim_to_null(name).alias(name) for name in ("subcategory", "category")],
    )
    return get_latest_records(parsed_df, ["product_id"], ["row_id"]).drop("row_id")


def split_product_list(products: DataFrame) -> dict[str, DataFrame]:
    """Normalise the product list into product, subcategory and category tables.

    A subcategory is identified by its name and category. Surrogate keys are hashes of the names,
    so they are stable across exports. Products also keep their category id, since they can have
    a category but no subcategory.
    """
    keyed_df = products.withColumns(
        {
            "subcategory_id": F.expr(
                "nvl2(subcategory, xxhash64(category, subcategory), NULL)"
            ),
            "category_id": F.expr("nvl2(category, xxhash64(category), NULL)"),
        }
    )

    def build_dimension(key: str, *columns: str) -> DataFrame:
        return keyed_df.filter(F.isnotnull(key)).select(key, *columns).distinct()

    return {
        "categories": build_dimension("category_id", "category"),
        "subcategories": build_dimension(
            "subcategory_id", "subcategory", "category_id"
        ),
        "products": keyed_df.drop("subcategory", "category"),
    }
