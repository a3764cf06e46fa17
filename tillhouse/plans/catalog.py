"""The product hierarchy, as imported and after applying the store's `catalog_edits`.

Pricing type and trade status use the imported hierarchy, while the local flag uses the edited
hierarchy before category merges. Each is derived directly from the raw tables, so results do not
depend on execution order and no edit can be applied twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import QUANTITY, weight_to_pounds, weight_from_price
from tillhouse.functions.text import isin_ignore_case, contains_ignore_case
from tillhouse.operators.edits import insert_rows, remap_values, union_tables
from tillhouse.operators.joins import broadcast_if_small, lookup, materialize_for_join
from tillhouse.plans.rules import flag_products
from tillhouse.policy import BY_PIECE, BY_WEIGHT
from tillhouse.sources.raw import RawTables

# Required columns for each kind of edit. Edits with a null in any required column are ignored.
EDIT_COLUMNS = {
    "name_category": ("category_id", "new_name"),
    "name_subcategory": ("subcategory_id", "new_name"),
    "move_named": ("subcategory_id", "name_text", "to_subcategory_id"),
    "move_product": ("product_id", "to_subcategory_id"),
    "move_subcategory": ("subcategory_id", "to_category_id"),
    "merge_category": ("category_id", "to_category_id"),
}


def with_hierarchy(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add subcategory and category names, and a `categorised` flag for a matching category row."""
    category_lookup = broadcast_if_small(
        categories.selectExpr("*", "true AS categorised")
    )
    hierarchy = subcategories.join(category_lookup, "category_id", "left").selectExpr(
        "subcategory_id", "subcategory", "category_id", "category", "categorised"
    )
    return lookup(products, hierarchy, "subcategory_id", "product_id").fillna(
        {"categorised": False}
    )


def with_pounds(lines: DataFrame) -> DataFrame:
    """Compute the weight of lines that include their product's `pricing_type` and `price_each`.

    Adds `pounds_sold` and its integer representation, `weight`, which is cheaper to aggregate.
    """
    is_by_piece = F.col("pricing_type") == BY_PIECE
    weight = F.when(is_by_piece, 0).otherwise(
        weight_from_price("sale_amount", "price_each")
    )
    with_weight = lines.withColumn("weight", weight)
    return with_weight.withColumn("pounds_sold", weight_to_pounds("weight", QUANTITY))


class Catalog:
    """Product, subcategory and category tables, each planned lazily on first access."""

    def __init__(self, raw: RawTables):
        self._raw = raw
        self._policy = raw.policy

    @cached_property
    def imported(self) -> DataFrame:
        """The imported products with their imported hierarchy."""
        return self._with_imported_hierarchy(self._raw["pos_products"])

    @cached_property
    def imported_category_ids(self) -> DataFrame:
        """Each imported product with the `category_id` of its imported subcategory."""
        products = self._raw["pos_products"]
        subcategories = self._raw["pos_subcategories"]
        joined = lookup(products, subcategories, "subcategory_id", "product_id")
        return joined.select("product_id", "category_id")

    @cached_property
    def trade_products(self) -> DataFrame:
        """The ids of the products that can qualify a customer as wholesale."""
        return self.imported.filter(self._is_trade).select("product_id")

    def listing(self, substring: str) -> DataFrame:
        """List categorised products, as imported, whose name contains `substring`, by subcategory."""
        matches = self.imported.filter(
            contains_ignore_case("product_name", substring) & F.col("categorised")
        )
        hierarchy_columns = ["subcategory_id", "subcategory", "category_id", "category"]
        selected = matches.select(
            "product_id", "product_name", "price_each", *hierarchy_columns
        )
        return selected.orderBy("subcategory_id", "product_id")

    @cached_property
    def with_placeholder(self) -> DataFrame:
        """The imported products with the placeholder product upserted by id."""
        placeholder = {
            "product_id": self._policy.placeholder_product_id,
            "product_name": self._policy.placeholder_product_name,
            "subcategory_id": self._policy.placeholder_subcategory_id,
            "active": True,
        }
        products = self._raw["pos_products"].drop("sku").filter(~self._is_placeholder)
        return insert_rows(products, placeholder)

    @cached_property
    def priced(self) -> DataFrame:
        """All products, as imported, with their `pricing_type`."""
        products = self._with_imported_hierarchy(self.with_placeholder)
        flagged = flag_products(products, self._raw["product_rules"], "each")
        is_by_piece = F.col("matches_each") | self._is_placeholder
        return flagged.withColumn(
            "pricing_type", F.when(is_by_piece, BY_PIECE).otherwise(BY_WEIGHT)
        )

    @cached_property
    def prices(self) -> DataFrame:
        """The product pricing columns needed to compute a line's weight."""
        return self.priced.select("product_id", "pricing_type", "price_each")

    def moved(self, products: DataFrame) -> DataFrame:
        """Apply the product moves, keeping each product's `imported_subcategory_id`."""
        joined = products.join(broadcast_if_small(self._moves), "product_id", "left")
        updates = {
            "imported_subcategory_id": F.col("subcategory_id"),
            "subcategory_id": F.coalesce("to_subcategory_id", "subcategory_id"),
        }
        return joined.withColumns(updates).drop("to_subcategory_id")

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension, with the updated subcategory, flags and imported hierarchy ids."""
        flagged = flag_products(self.priced, self._raw["product_rules"], "local")
        local_subcategories = self._unmerged_subcategories.filter(
            F.col("category_id") == self._policy.local_category_id
        ).selectExpr("subcategory_id", "true AS filed_as_local")
        origin = F.struct(
            "subcategory_id", "category_id", self._is_trade.alias("trade")
        )
        origins = self.imported.select("product_id", origin.alias("origin"))
        enriched = lookup(
            self.moved(flagged), local_subcategories, "subcategory_id", "product_id"
        )
        return enriched.join(
            broadcast_if_small(origins), "product_id", "left"
        ).selectExpr(
            *self.with_placeholder.columns,
            "pricing_type",
            "matches_local OR filed_as_local IS NOT NULL AS local_product",
            "origin.trade <=> true AS trade_product",
            "origin IS NOT NULL AS imported",
            "origin.subcategory_id AS imported_subcategory_id",
            "origin.category_id AS imported_category_id",
        )

    @cached_property
    def subcategories(self) -> DataFrame:
        """The subcategory dimension after inserts, renames, moves, then non-transitive category merges."""
        merges = (
            self._edits("merge_category")
            .groupBy("category_id")
            .agg(_latest_edit_value("to_category_id"))
        )
        return remap_values(
            self._unmerged_subcategories, "category_id", merges, "subcategory_id"
        )

    @cached_property
    def categories(self) -> DataFrame:
        """The category dimension after inserts and renames. Categories left empty are retained."""
        imported = self._raw["pos_categories"].selectExpr(
            "category_id", "category AS new_name"
        )
        names = union_tables([imported, self._edits("name_category")])
        return names.groupBy("category_id").agg(
            _latest_edit_value("new_name", "category")
        )

    @cached_property
    def _unmerged_subcategories(self) -> DataFrame:
        imported = self._raw["pos_subcategories"].selectExpr(
            "subcategory_id", "subcategory AS new_name", "category_id AS to_category_id"
        )
        known = union_tables([imported, self._edits("name_subcategory")])
        return (
            union_tables(
                [
                    known.selectExpr("*", "true AS known"),
                    self._edits("move_subcategory"),
                ]
            )
            .groupBy("subcategory_id")
            .agg(
                _latest_edit_value("new_name", "subcategory"),
                _latest_edit_value("to_category_id", "category_id"),
                F.expr("any(known) AS known"),
            )
            .filter("known")
            .drop("known")
        )

    @cached_property
    def _moves(self) -> DataFrame:
        """The target subcategory of each moved product. Moves by id override moves by name."""
        moves_by_name = broadcast_if_small(self._edits("move_named"))
        name_matches = (
            self.with_placeholder.join(moves_by_name, "subcategory_id")
            .filter("contains(lower(product_name), lower(name_text))")
            .selectExpr("product_id", "edit_id", "to_subcategory_id AS by_name")
        )
        moves = union_tables([name_matches, self._edits("move_product")]).groupBy(
            "product_id"
        )
        return materialize_for_join(
            moves.agg(
                _latest_edit_value("to_subcategory_id", "by_id"),
                _latest_edit_value("by_name"),
            ).selectExpr("product_id", "coalesce(by_id, by_name) AS to_subcategory_id")
        )

    @cached_property
    def _is_trade(self) -> Column:
        is_exempt = F.col("product_id").isin(*self._policy.wholesale_exempt_products)
        return (
            isin_ignore_case("category", self._policy.wholesale_categories) & ~is_exempt
        )

    @cached_property
    def _is_placeholder(self) -> Column:
        return F.col("product_id") == self._policy.placeholder_product_id

    def _edits(self, kind: str) -> DataFrame:
        edits = self._raw["catalog_edits"].filter(f"kind = '{kind}'")
        return edits.selectExpr("edit_id", *EDIT_COLUMNS[kind]).dropna()

    def _with_imported_hierarchy(self, products: DataFrame) -> DataFrame:
        return with_hierarchy(
            products, self._raw["pos_subcategories"], self._raw["pos_categories"]
        )


def _latest_edit_value(column: str, alias: str | None = None) -> Column:
    """Return the latest non-null value by `edit_id`. Imported rows have no edit id and rank lowest."""
    sort_key = f"nvl2({column}, struct(edit_id), NULL)"
    return F.expr(f"max_by({column}, {sort_key}) AS {alias or column}")
