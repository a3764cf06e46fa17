"""Cleaning logic and join strategies for order headers and lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import add_seconds, seconds_of_day
from tillhouse.operators.id_sets import filter_by_ids, build_id_set
from tillhouse.operators.joins import (
    DimensionLookup,
    join_copartitioned,
    materialize_for_join,
)
from tillhouse.policy import UNKNOWN_CUSTOMER, Policy
from tillhouse.sources.literals import literal_table
from tillhouse.sources.raw import RawTables
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizes import is_broadcastable, is_materialized

LINE_RENAMES = {"product_price": "line_price_each", "total_price": "sale_amount"}


def locations(spark: SparkSession, policy: Policy) -> DataFrame:
    sites = [(site.location_id, site.name, site.sqft) for site in policy.sites]
    return literal_table(
        spark, sites, "location_id smallint, location_name string, sqft int"
    )


def site_id_for_date(date_col: str, policy: Policy) -> Column:
    """Return the id of the site the store used on a date, or null if the date is null."""
    cases = " ".join(
        (
            f"WHEN {date_col} <= DATE '{site.last_day}' THEN {site.location_id}"
            if site.last_day
            else f"WHEN {date_col} IS NOT NULL THEN {site.location_id}"
        )
        for site in policy.sites
    )
    return F.expr(f"CAST(CASE {cases} END AS smallint)")


def clean_headers(headers: DataFrame, policy: Policy) -> DataFrame:
    """Drop headers without an id and populate customer, timestamp and site. Does not deduplicate."""
    return headers.filter("order_id IS NOT NULL").select(
        "order_id",
        F.coalesce("customer_id", F.lit(UNKNOWN_CUSTOMER)).alias("customer_id"),
        "order_date",
        "order_time",
        add_seconds("order_date", seconds_of_day("order_time")).alias("order_datetime"),
        site_id_for_date("order_date", policy).alias("location_id"),
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that have an order id and an amount, mapped to the warehouse schema."""
    valid = lines.filter("order_id IS NOT NULL AND total_price IS NOT NULL")
    selected = valid.selectExpr(
        "line_id", "order_id", "product_id", "quantity", "cost", *LINE_RENAMES
    )
    return selected.withColumnsRenamed(LINE_RENAMES)


def fill_products(lines: DataFrame, policy: Policy) -> DataFrame:
    """Replace null product ids with the placeholder product id."""
    return lines.withColumn(
        "product_id", F.coalesce("product_id", F.lit(policy.placeholder_product_id))
    )


def is_known_customer(*excluded_ids: str) -> Column:
    """Check whether an order was placed with a loyalty card that is not in `excluded_ids`."""
    return ~F.col("customer_id").isin(UNKNOWN_CUSTOMER, *excluded_ids)


def is_known_customer_order_through(end_date: date, *excluded_ids: str) -> Column:
    """Check whether an order was placed by a known customer on or before `end_date`."""
    return is_known_customer(*excluded_ids) & (F.col("order_date") <= end_date)


class HeaderCoverage(Enum):
    """How many lines have a matching header. Determines how unmatched lines are filtered out."""

    ALL = "all, as in a stored warehouse"
    MOST = "all but a few strays"
    SOME = "perhaps few, since the headers are a selection"


@dataclass(frozen=True)
class Sales:
    """Cleaned lines and headers that have not been joined yet.

    A line is valid only if its order has a header. Deferring that check to the join a report
    already needs avoids a shuffle of the largest table, and lets most reports aggregate lines by
    order before joining.
    """

    lines: DataFrame
    headers: DataFrame
    headers_repeat: bool
    matched: HeaderCoverage
    by_order: DimensionLookup
    by_product: DimensionLookup
    by_customer: DimensionLookup

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        headers: DataFrame,
        headers_repeat: bool = True,
        matched: HeaderCoverage = HeaderCoverage.SOME,
    ) -> Sales:
        return cls(
            lines,
            headers,
            headers_repeat,
            matched,
            by_order=DimensionLookup(lines, "order_id", spread_by="line_id"),
            by_product=DimensionLookup(lines, "product_id", spread_by="line_id"),
            by_customer=DimensionLookup(headers, "customer_id", spread_by="order_id"),
        )

    @classmethod
    def from_raw(cls, raw: RawTables) -> Sales:
        """Build sales from the raw POS tables, preserving null product ids."""
        lines = clean_lines(raw["pos_lines"])
        headers = clean_headers(raw["pos_orders"], raw.policy)
        coverage = (
            HeaderCoverage.MOST
            if is_materialized(raw["pos_orders"])
            else HeaderCoverage.SOME
        )
        return cls.of(lines, headers, matched=coverage)

    @property
    def orders(self) -> DataFrame:
        """Headers deduplicated by `order_id`. Duplicates are identical, so any one can be kept."""
        return (
            self.headers.dropDuplicates(["order_id"])
            if self.headers_repeat
            else self.headers
        )

    def narrowed(self, *order_columns: str) -> Sales:
        """Project headers to `order_id` and `order_columns`, deduplicating with a hash aggregate.

        Grouping by id alone leaves the orders partitioned for a join, but Spark falls back to a
        sort aggregate if there are string columns.
        """
        projected = replace(
            self, headers=self.headers.select("order_id", *order_columns)
        )
        has_strings = "string" in dict(projected.headers.dtypes).values()
        orders = (
            projected.headers.distinct()
            if self.headers_repeat and has_strings
            else projected.orders
        )
        return replace(self, headers=orders, headers_repeat=False)

    def filled(self, policy: Policy) -> Sales:
        """Return a copy with null product ids replaced by the placeholder product id."""
        by_product = DimensionLookup(
            fill_products(self.by_product.table, policy), "product_id", "line_id"
        )
        return replace(
            self, lines=fill_products(self.lines, policy), by_product=by_product
        )

    def where_order(self, condition: Column | str) -> Sales:
        return replace(
            self, headers=self.headers.filter(condition), matched=HeaderCoverage.SOME
        )

    def where_line(self, condition: Column | str) -> Sales:
        return self.with_lines(self.lines.filter(condition))

    def with_lines(self, lines: DataFrame) -> Sales:
        return replace(self, lines=lines)

    def with_products(self, products: DataFrame, how: str = "left") -> Sales:
        """Join the lines to `products`, which should contain only the required columns."""
        return self.with_lines(
            self.by_product.join(self.lines, materialize_for_join(products), how)
        )

    def with_customers(self, customers: DataFrame, how: str = "left") -> Sales:
        """Join the orders to `customers`."""
        orders = self.by_customer.join(self.orders, customers, how)
        return replace(
            self, headers=orders, headers_repeat=False, matched=HeaderCoverage.SOME
        )

    def pruned(self) -> Sales:
        """Pre-filter lines to a large subset of orders, so that a later join shuffles less data."""
        if self.matched is not HeaderCoverage.SOME or is_broadcastable(self.headers):
            return self
        ids = build_id_set(self.headers, "order_id")
        return (
            self.with_lines(filter_by_ids(self.lines, "order_id", ids))
            if is_broadcastable(ids)
            else self
        )

    def counted(self, *order_columns: str) -> DataFrame:
        """Return the lines that have a matching header, with `order_columns` from that header."""
        header_ids = self.headers.select("order_id")
        orders = self.narrowed(*order_columns).orders
        if order_columns:
            joined = self.by_order.join(self.lines, orders, "inner")
        elif self.matched is HeaderCoverage.ALL:
            joined = self.lines
        elif is_broadcastable(header_ids):
            joined = self.lines.join(F.broadcast(header_ids), "order_id", "left_semi")
        elif self.matched is HeaderCoverage.SOME:
            joined = self.by_order.join(
                self.lines, materialize_for_join(orders), "left_semi"
            )
        else:
            joined = self.by_order.join(
                self.lines, self._orders_without_header(), "left_anti"
            )
        return joined.selectExpr(*self.lines.columns, *order_columns)

    def order_totals(self, *measures: Column) -> DataFrame:
        """Return each order that has lines, with its `sales` and any additional line aggregates.

        Both sides are reduced to one row per order before the join, so there is no key skew.
        """
        totals = self.lines.groupBy("order_id").agg(
            F.expr("sum(sale_amount) AS sales"), *measures
        )
        return join_copartitioned(totals, self.orders, "order_id")

    def orders_with_sales(self) -> DataFrame:
        """Return every order with its `sales` total, which is null for orders without lines."""
        totals = self.lines.groupBy("order_id").agg(F.expr("sum(sale_amount) AS sales"))
        return self.orders.join(totals, "order_id", "left")

    def totalled(self) -> Sales:
        """Return a copy with order totals eagerly materialized, for repeated `order_totals` calls."""
        totals = materialize(self.orders_with_sales())
        return PreaggregatedSales.of(self.lines, totals, False, self.matched)

    def subtotals(self, keys: Sequence[str], *order_columns: str) -> DataFrame:
        """Aggregate `sales`, `weight` and `lines` by order and `keys`. Lines must include `weight`.

        There are nearly as many groups as lines, so the number of lines per task is bounded
        and `order_columns` are joined after aggregation.
        """
        groups = self.by_order.spread(self.lines).groupBy("order_id", *keys)
        totals = groups.agg(
            F.expr("sum(sale_amount) AS sales"),
            F.expr("sum(weight) AS weight"),
            F.expr("count(*) AS lines"),
            # The join salts on this column to distribute the groups of a very large order.
            F.expr("min(line_id) AS line_id"),
        )
        return self.with_lines(totals).counted(*order_columns).drop("line_id")

    def _orders_without_header(self) -> DataFrame:
        """Return orphaned order ids, usually few enough to broadcast and avoid shuffling the lines."""
        headers = self.headers.selectExpr("order_id", "true AS is_header")
        all_order_ids = headers.union(
            self.by_order.table.selectExpr("order_id", "false")
        )
        orders = all_order_ids.groupBy("order_id").agg(
            F.expr("any(is_header) AS has_header")
        )
        return materialize_for_join(orders.filter("NOT has_header").select("order_id"))


class DatedSales(Sales):
    """Sales with `order_date` denormalized onto the lines, so reading it needs no join.

    Orders can only be filtered by date.
    """

    def where_order(self, condition: Column | str) -> Sales:
        return replace(self, headers=self.headers.filter(condition)).where_line(
            condition
        )

    def counted(self, *order_columns: str) -> DataFrame:
        return super().counted(
            *[name for name in order_columns if name != "order_date"]
        )


class PreaggregatedSales(Sales):
    """Sales whose headers hold precomputed `sales` totals, which are dropped if the lines change."""

    def narrowed(self, *order_columns: str) -> Sales:
        return super().narrowed(*order_columns, "sales")

    def with_lines(self, lines: DataFrame) -> Sales:
        return replace(
            Sales(**vars(self)), lines=lines, headers=self.headers.drop("sales")
        )

    def order_totals(self, *measures: Column) -> DataFrame:
        if measures:
            return self.with_lines(self.lines).order_totals(*measures)
        return self.orders.filter("sales IS NOT NULL")

    def orders_with_sales(self) -> DataFrame:
        return self.orders
