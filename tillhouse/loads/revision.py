"""Incrementally update a stored warehouse so that it matches a full rebuild.

A load specifies which orders, lines and catalog rows to add or remove. The revision propagates
those changes to all derived data: weights, customer types, cohorts and the dashboard extract, if
present. Only affected year partitions are rewritten, and all changes are published atomically.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.loads import build, dashboard
from tillhouse.operators.edits import union_tables, update_where
from tillhouse.operators.joins import (
    DimensionLookup,
    broadcast_if_small,
    lookup,
    materialize_for_join,
)
from tillhouse.plans.catalog import with_pounds
from tillhouse.plans.customers import filter_trade_purchases, trade_spend
from tillhouse.plans.sales import Sales
from tillhouse.plans.warehouse import StoredWarehouse, to_pos_lines, warehouse_lines
from tillhouse.policy import Policy
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store, Update


@contextmanager
def revising(store: Store, declared: Policy) -> Iterator[WarehouseRevision]:
    """Yield a revision, then atomically publish its changes and the refreshed derived data."""
    build.validate_build_metadata(store, declared_policy=declared.to_json())
    with store.update() as update:
        revision = WarehouseRevision(update)
        yield revision
        revision.settle()


class WarehouseRevision:
    def __init__(self, update: Update):
        self.update = update
        self._before = StoredWarehouse(update)
        self.policy = self._before.policy
        self._spend = update.read(build.TRADE_SPEND)
        self._new_orders: list[DataFrame] = []
        self._changed_years: set[str] = set()

    @property
    def warehouse(self) -> StoredWarehouse:
        """The warehouse with the changes applied so far. Customers are refreshed last, in `settle`."""
        return StoredWarehouse(self.update)

    def add_orders(self, headers: DataFrame) -> DataFrame:
        """Append and return the cleaned headers of orders that are not already stored."""
        # If the join shuffles, it already co-locates duplicate headers for `distinct`.
        new_headers = headers.join(
            self.update.read("orders"), "order_id", "left_anti"
        ).distinct()
        self._new_orders.append(self.update.append("orders", new_headers))
        return self._new_orders[-1]

    def add_lines(self, lines: DataFrame, drawn_from: DataFrame | None = None) -> None:
        """Append the cleaned lines that belong to a stored order. Their ids must not already exist.

        `drawn_from` is an optional source table for the lines that is cheap to scan. If given, it
        is used to detect skewed keys, and the lines are not materialized first.
        """
        warehouse = self.warehouse
        if drawn_from is None:
            lines = drawn_from = materialize_for_join(lines)
        sales = Sales.of(drawn_from, warehouse.orders, headers_repeat=False).with_lines(
            lines
        )
        new_lines = warehouse_lines(sales, warehouse.prices, self.policy)
        self._account_for(self.update.append("lines", new_lines), sign=1)

    def remove_lines(self, line_ids: DataFrame) -> DataFrame:
        """Delete the lines with the given ids and return them in the POS line schema."""
        line_ids = broadcast_if_small(materialize_for_join(line_ids))
        removed = materialize(
            self.update.read("lines").join(line_ids, "line_id", "left_semi")
        )
        years = self._account_for(removed, sign=-1)
        self.update.rewrite_each(
            "lines", years, lambda lines: lines.join(line_ids, "line_id", "left_anti")
        )
        return to_pos_lines(removed)

    def replace_catalog(self, **tables: DataFrame) -> None:
        """Overwrite the stored `products`, `subcategories` or `categories` tables."""
        before = self.warehouse
        self.update.rewrite_all(**tables)
        after = self.warehouse
        self._reweigh(materialize(after.prices.subtract(before.prices)))

        removed_trade_products = broadcast_if_small(
            before.trade_products.subtract(after.trade_products)
        )
        self._spend = self._spend.join(
            removed_trade_products, "product_id", "left_anti"
        )
        added_trade_products = materialize(
            after.trade_products.subtract(before.trade_products)
        )
        if not added_trade_products.isEmpty():
            self._spend = union_tables(
                [
                    self._spend,
                    filter_trade_purchases(after.rung_up, added_trade_products),
                ]
            )

    def settle(self) -> None:
        """Refresh the customer dimension, then the dashboard extract if present."""
        # The cohort month is a proxy for the first order date: both have the same month and quarter.
        first_orders = self._before.customers.selectExpr(
            "customer_id", "cohort_month AS order_date"
        )
        customer_orders = union_tables([first_orders, *self._new_orders])
        build.write_customers(
            self.update, customer_orders, trade_spend(self._spend), self.policy
        )
        if dashboard.TABLE in self.update.tables():
            years = sorted(self._changed_years | self._regrouped_years())
            dashboard.write_extract(
                StoredWarehouse(self.update, years), self.update, years
            )

    def _account_for(self, lines: DataFrame, sign: int) -> list[str]:
        """Record the trade spend delta and years of added or removed lines; return those years."""
        warehouse = self.warehouse
        sales = Sales.of(to_pos_lines(lines), warehouse.orders, headers_repeat=False)
        purchases = filter_trade_purchases(sales, warehouse.trade_products)
        spend_delta = purchases.withColumn(
            "sale_amount", sign * purchases["sale_amount"]
        )
        self._spend = union_tables([self._spend, spend_delta])
        years = self.update.partitions_of("lines", lines)
        self._changed_years.update(years)
        return years

    def _reweigh(self, new_prices: DataFrame) -> None:
        """Recompute `pounds_sold` in the year partitions where a new price changes it.

        Lines for other products keep their weight, so the rest of the catalog is not joined.
        """
        if new_prices.isEmpty():
            return
        lines = self.update.read("lines")
        product_lookup = DimensionLookup(lines, "product_id", spread_by="line_id")
        repriced_lines = product_lookup.join(
            lines.withColumnRenamed("pounds_sold", "was"), new_prices, "inner"
        )
        changed_lines = with_pounds(repriced_lines).filter("NOT pounds_sold <=> was")
        years = self.update.partitions_of("lines", changed_lines)

        def recompute_pounds(stored_lines: DataFrame) -> DataFrame:
            flagged_prices = new_prices.withColumn("repriced", F.lit(True))
            joined = product_lookup.join(
                stored_lines.withColumnRenamed("pounds_sold", "was"), flagged_prices
            )
            return update_where(
                with_pounds(joined), F.isnull("repriced"), pounds_sold=F.col("was")
            )

        self.update.rewrite_each("lines", years, recompute_pounds)
        self._changed_years.update(years)

    def _regrouped_years(self) -> set[str]:
        """Return the years with sales affected by a customer type or product hierarchy change."""

        def get_changed_keys(table: str, key: str, *columns: str) -> DataFrame:
            current, previous = (
                getattr(x, table).select(key, *columns) for x in (after, self._before)
            )
            return materialize_for_join(current.subtract(previous).select(key))

        after = self.warehouse
        changed_customers = get_changed_keys(
            "customers", "customer_id", "customer_type"
        )
        changed_products = get_changed_keys(
            "hierarchy", "product_id", "subcategory_id", "category_id"
        )
        orders = lookup(
            after.orders, changed_customers, "customer_id", "order_id", "left_semi"
        )
        lines = lookup(
            after.lines, changed_products, "product_id", "line_id", "left_semi"
        )
        return set(self.update.partitions_of("lines", union_tables([orders, lines])))
