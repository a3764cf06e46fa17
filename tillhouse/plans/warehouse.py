"""The seven-table sales warehouse and the aggregates that the reports are built on.

categories <- subcategories <- products <- lines -> orders -> customers
                                                           -> locations
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import (
    weight_to_pounds,
    money_sum,
    pounds_sum,
    weight_from_pounds,
)
from tillhouse.operators.integrity import KeyConstraints
from tillhouse.operators.joins import (
    broadcast_if_small,
    join_copartitioned,
    materialize_for_join,
)
from tillhouse.plans import customers
from tillhouse.plans.catalog import Catalog, with_hierarchy, with_pounds
from tillhouse.plans.sales import (
    DatedSales,
    HeaderCoverage,
    Sales,
    clean_headers,
    is_known_customer,
    locations,
)
from tillhouse.policy import RETAIL, WHOLESALE, Policy
from tillhouse.session import run_concurrently
from tillhouse.sources.raw import RawTables
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store, Version

WAREHOUSE_KEYS = KeyConstraints(
    primary={
        "locations": "location_id",
        "categories": "category_id",
        "subcategories": "subcategory_id",
        "products": "product_id",
        "customers": "customer_id",
        "orders": "order_id",
        "lines": "line_id",
    },
    links=(
        ("subcategories", "categories"),
        ("products", "subcategories"),
        ("orders", "customers"),
        ("orders", "locations"),
        ("lines", "orders"),
        ("lines", "products"),
    ),
)
TABLES = tuple(WAREHOUSE_KEYS.primary)
# Tables that are partitioned by the year of `order_date`.
YEARLY_TABLES = ("orders", "lines")

# A month is labelled by its last day.
PERIODS = {"year": "year(order_date)", "month": "last_day(order_date)"}
# Additive measures: input column -> (output column, aggregate function).
MEASURES = {
    "sales": ("sales", money_sum),
    "weight": ("pounds", lambda weight: weight_to_pounds(F.sum(weight))),
    "pounds": ("pounds", pounds_sum),
    "orders": ("orders", F.sum),
    "lines": ("lines", F.sum),
}


class Warehouse(ABC):
    """Common reporting interface for stored tables and tables derived on the fly."""

    policy: Policy
    locations: DataFrame
    categories: DataFrame
    subcategories: DataFrame
    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    lines: DataFrame
    weighed_lines: DataFrame
    wholesale_customers: DataFrame
    # Orders without deduplication; cheaper to use when duplicates do not affect the result.
    headers: DataFrame
    # Sales as recorded by the POS: null product ids are not replaced with the placeholder.
    rung_up: Sales
    # The unedited catalog, excluding the placeholder: products with their `subcategory_id`,
    # products with their `category_id`, and the product ids that count towards wholesale status.
    imported_products: DataFrame
    imported_categories: DataFrame
    trade_products: DataFrame

    @abstractmethod
    def sales(self, pounds: bool = False) -> Sales:
        """Return the lines and orders. Line weights are only guaranteed if `pounds` is set."""

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}

    def key_columns(self) -> dict[str, DataFrame]:
        """Return each table with at least its primary and foreign key columns."""
        return self.tables()

    def create_views(self, prefix: str = "") -> None:
        """Create or replace a temporary view of each table, for use in Spark SQL."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(prefix + name)

    @cached_property
    def hierarchy(self) -> DataFrame:
        """Each product's id and name, with its subcategory and category."""
        products = self._filed_products.select(
            "product_id", "product_name", "subcategory_id"
        )
        return with_hierarchy(products, self.subcategories, self.categories)

    @property
    def prices(self) -> DataFrame:
        return self.products.select("product_id", "pricing_type", "price_each")

    @property
    def rung_up_by_date(self) -> Sales:
        """Variant of `rung_up` for analyses that only need `order_date` from the orders."""
        return self.rung_up

    @property
    def _filed_products(self) -> DataFrame:
        return self.products

    @cached_property
    def trade_spend(self) -> DataFrame:
        return customers.trade_spend(
            customers.filter_trade_purchases(self.rung_up, self.trade_products)
        )

    def with_customer_type(self, df: DataFrame) -> DataFrame:
        """Add `customer_type` to rows that have an `order_id` and its `customer_id`."""
        joined = self.sales().by_customer.join(
            df, materialize_for_join(self.wholesale_customers)
        )
        return joined.fillna({"customer_type": RETAIL})

    def totals(self, *keys: str, pounds: bool = False) -> DataFrame:
        """Aggregate `sales`, `orders`, `lines` and optionally `pounds` by order attributes.

        Each key is an order column, `year`, `month` or `customer_type`. An order belongs to
        exactly one group, so all measures, including the order count, can be rolled up further.
        """
        weight_exprs = ["sum(weight) AS weight"] if pounds else []
        measures = map(F.expr, ["1 AS orders", "count(*) AS lines", *weight_exprs])
        source_cols = dict.fromkeys(PERIODS, "order_date") | {
            "customer_type": "customer_id"
        }
        order_cols = dict.fromkeys(source_cols.get(key, key) for key in keys)
        orders = self.sales(pounds).narrowed(*order_cols).order_totals(*measures)
        return sum_measures(
            self.with_customer_type(orders) if "customer_type" in keys else orders, keys
        )

    def customer_totals(self) -> DataFrame:
        """Return `totals` and `customer_type` for each customer with at least one purchase."""
        buyers = self.totals("customer_id")
        joined = join_copartitioned(
            buyers, self.wholesale_customers, "customer_id", "left"
        )
        return joined.fillna({"customer_type": RETAIL})

    def known_buyers(self) -> DataFrame:
        """Return `sales`, `customer_type` and `cohort_quarter` per known customer with lines."""
        buyers = self.totals("customer_id").filter(is_known_customer())
        return join_copartitioned(buyers, self.customers, "customer_id")

    def product_totals(self, *periods: str, pounds: bool = False) -> DataFrame:
        """Aggregate `sales` and optionally `pounds` by product, plus `year` or `month` if given."""
        if periods:
            lines = self._dated_lines(pounds)
        else:
            lines = self.weighed_lines if pounds else self.sales().counted()
        lines = lines.withColumnRenamed("sale_amount", "sales")
        return sum_measures(
            lines if pounds else lines.drop("weight"), ["product_id", *periods]
        )

    def monthly_sales_of(self, products: DataFrame, by: str) -> DataFrame:
        """Aggregate `sales` of the given products by `month` and the product column `by`."""
        product_sales = self.sales().with_products(
            products.select("product_id", by), "inner"
        )
        dated_lines = product_sales.counted("order_date").withColumnRenamed(
            "sale_amount", "sales"
        )
        return sum_measures(dated_lines, [by, "month"])

    def yearly_subtotals(self) -> DataFrame:
        """Return partial `totals` by `year` and `customer_id`, plus yearly rows per product sold.

        A row has a `customer_id` or a `product_id`, never both. The lines are scanned and joined
        to their order dates only once.
        """
        lines = self.sales(pounds=True).counted("order_date", "customer_id")
        order_keys = ["year", "customer_id", "order_id"]
        product_keys = ["year", "product_id"]
        lines_with_year = lines.withColumn("year", F.year("order_date"))
        return lines_with_year.groupingSets(
            [order_keys, product_keys], *order_keys, "product_id"
        ).agg(
            F.expr("sum(sale_amount) AS sales"),
            F.expr("sum(weight) AS weight"),
            F.expr("1 AS orders"),
            F.expr("count(*) AS lines"),
        )

    def _dated_lines(self, pounds: bool) -> DataFrame:
        return self.sales(pounds).counted("order_date")


class DerivedWarehouse(Warehouse):
    """A warehouse defined as lazy plans over the raw tables. A build persists these plans."""

    def __init__(self, raw: RawTables):
        self._raw = raw
        self.policy = raw.policy
        self.catalog = Catalog(raw)

    def sales(self, pounds: bool = False) -> Sales:
        return self._weighed_sales if pounds else self._filled_sales

    def key_columns(self) -> dict[str, DataFrame]:
        lines = self.sales().counted().select("line_id", "order_id", "product_id")
        return {
            "locations": self.locations,
            "categories": self.categories,
            "subcategories": self.subcategories,
            "products": self._filed_products,
            "customers": customers.cohorts(self.headers),
            "orders": self.rung_up.narrowed("customer_id", "location_id").orders,
            "lines": materialize(lines),
        }

    def known_buyers(self) -> DataFrame:
        spend = customers.aggregate_card_spend(
            self.rung_up.where_order(is_known_customer()), self.trade_products
        )
        return customers.classify_buyers(
            customers.aggregate_customer_spend(spend), self.policy
        )

    @property
    def locations(self) -> DataFrame:
        return locations(self._raw.spark, self.policy)

    @property
    def categories(self) -> DataFrame:
        return self.catalog.categories

    @property
    def subcategories(self) -> DataFrame:
        return self.catalog.subcategories

    @property
    def products(self) -> DataFrame:
        return self.catalog.products

    @property
    def prices(self) -> DataFrame:
        return self.catalog.prices

    @cached_property
    def customers(self) -> DataFrame:
        return customers.build_customer_dimension(
            self.headers, self.wholesale_customers
        )

    @cached_property
    def orders(self) -> DataFrame:
        return self.headers.distinct()

    @cached_property
    def lines(self) -> DataFrame:
        return warehouse_lines(self.rung_up.pruned(), self.prices, self.policy)

    @cached_property
    def weighed_lines(self) -> DataFrame:
        # Join prices last so that aggregations by product can reuse the join's partitioning.
        sales = self._filled_sales
        priced_sales = sales.with_lines(sales.counted()).with_products(self.prices)
        return with_pounds(priced_sales.lines).selectExpr(
            *sales.lines.columns, "pounds_sold", "weight"
        )

    @cached_property
    def headers(self) -> DataFrame:
        return clean_headers(self._raw["pos_orders"], self.policy)

    @cached_property
    def rung_up(self) -> Sales:
        return Sales.from_raw(self._raw)

    @property
    def imported_products(self) -> DataFrame:
        return self._raw["pos_products"].select("product_id", "subcategory_id")

    @property
    def imported_categories(self) -> DataFrame:
        return self.catalog.imported_category_ids

    @property
    def trade_products(self) -> DataFrame:
        return self.catalog.trade_products

    @cached_property
    def wholesale_customers(self) -> DataFrame:
        return customers.wholesale_customers(self.trade_spend, self.policy)

    @property
    def _filed_products(self) -> DataFrame:
        return self.catalog.moved(self.catalog.with_placeholder)

    @cached_property
    def _filled_sales(self) -> Sales:
        return self.rung_up.filled(self.policy)

    @cached_property
    def _weighed_sales(self) -> Sales:
        priced_sales = self._filled_sales.with_products(self.prices)
        return priced_sales.with_lines(with_pounds(priced_sales.lines))


class StoredWarehouse(Warehouse):
    """A warehouse published by a build, along with the policy used to build it.

    If `years` is given, only those partitions of the orders and lines are read.
    """

    def __init__(self, store: Store | Version, years: Iterable | None = None):
        version = store.current()
        missing = sorted(set(TABLES) - set(version.tables()))
        if missing:
            raise FileNotFoundError(
                f"the warehouse at {store.root} lacks {', '.join(missing)}"
            )
        self.policy = Policy.from_json(version.mark("policy"))
        for name in TABLES:
            setattr(
                self, name, version.read(name, years if name in YEARLY_TABLES else None)
            )

        self.headers = self.orders
        self.weighed_lines = self._dated_lines(pounds=True).drop("order_date")
        self._sales = Sales.of(
            self.weighed_lines, self.orders, False, HeaderCoverage.ALL
        )
        self.rung_up = Sales.of(
            to_pos_lines(self.lines), self.orders, False, HeaderCoverage.ALL
        )

        imported = self.products.filter("imported")
        self.imported_products, self.imported_categories = (
            imported.selectExpr("product_id", f"imported_{key} AS {key}")
            for key in ("subcategory_id", "category_id")
        )
        self.trade_products = self.products.filter("trade_product").select("product_id")

    def sales(self, pounds: bool = False) -> Sales:
        return self._sales

    @cached_property
    def rung_up_by_date(self) -> Sales:
        return DatedSales.of(
            to_pos_lines(self.lines, dated=True), self.orders, False, HeaderCoverage.ALL
        )

    def _dated_lines(self, pounds: bool) -> DataFrame:
        lines = self.lines.drop("has_product")
        return lines.withColumn("weight", weight_from_pounds("pounds_sold"))

    @cached_property
    def wholesale_customers(self) -> DataFrame:
        wholesale = self.customers.filter(F.col("customer_type") == WHOLESALE)
        return wholesale.select("customer_id", "customer_type")


class OrderTotalsWarehouse(StoredWarehouse):
    """A stored warehouse that computes order totals once and reuses them across analyses."""

    def __init__(self, store: Store):
        super().__init__(store)
        order_cols = ["customer_id", "order_date", "order_datetime", "location_id"]
        self.rung_up = self.rung_up.narrowed(*order_cols).totalled()


class SummarisedWarehouse(StoredWarehouse):
    """A stored warehouse that pre-aggregates the lines in two scans for reuse across reports."""

    def __init__(self, store: Store):
        super().__init__(store)
        order_keys = ["order_date", "location_id", "customer_type"]
        by_customer = super().totals("customer_id", *order_keys, pounds=True)
        by_product = super().product_totals(*PERIODS, pounds=True)
        self._by_customer, self._by_product = run_concurrently(
            store.spark,
            [lambda: materialize(by_customer), lambda: materialize(by_product)],
        )
        self._by_day = materialize(sum_measures(self._by_customer, order_keys))

    def totals(self, *keys: str, pounds: bool = False) -> DataFrame:
        for summary in (self._by_day, self._by_customer):
            if set(keys) <= {*summary.columns, *PERIODS}:
                return sum_measures(summary if pounds else summary.drop("pounds"), keys)
        return super().totals(*keys, pounds=pounds)

    def product_totals(self, *periods: str, pounds: bool = False) -> DataFrame:
        summary = self._by_product if pounds else self._by_product.drop("pounds")
        return sum_measures(summary, ["product_id", *periods])

    def monthly_sales_of(self, products: DataFrame, by: str) -> DataFrame:
        product_sales = self.product_totals("month").join(
            broadcast_if_small(products), "product_id"
        )
        return sum_measures(product_sales, [by, "month"])

    def yearly_subtotals(self) -> DataFrame:
        customer_totals = self.totals("year", "customer_id", pounds=True)
        return customer_totals.unionByName(
            self.product_totals("year"), allowMissingColumns=True
        )


def open_warehouse(
    spark: SparkSession, data_dir: str, years: Iterable | None = None
) -> Warehouse:
    """Open the warehouse stored in `data_dir`, or derive one from the raw tables there.

    Pass `years` to read only those partitions of a stored warehouse.
    """
    version = Store(spark, data_dir).current()
    if version.tables():
        return StoredWarehouse(version, years)
    return DerivedWarehouse(RawTables(spark, data_dir))


def warehouse_lines(pos_sales: Sales, prices: DataFrame, policy: Policy) -> DataFrame:
    """Prepare valid lines for storage: add order date and weight, and fill null product ids."""
    dated_lines = pos_sales.counted("order_date").withColumn(
        "has_product", F.isnotnull("product_id")
    )
    priced_sales = (
        pos_sales.with_lines(dated_lines).filled(policy).with_products(prices)
    )
    lines_with_weight = with_pounds(priced_sales.lines)
    return lines_with_weight.selectExpr(
        *pos_sales.lines.columns, "pounds_sold", "order_date", "has_product"
    )


def to_pos_lines(lines: DataFrame, dated: bool = False) -> DataFrame:
    """Convert `warehouse_lines` output back to POS lines, keeping `order_date` if `dated`."""
    with_nulls = lines.withColumn(
        "product_id", F.expr("if(has_product, product_id, NULL)")
    )
    pos_lines = with_nulls.drop("pounds_sold", "has_product")
    return pos_lines if dated else pos_lines.drop("order_date")


def sum_measures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the `MEASURES` present in `df`, grouped by the given columns or periods."""
    columns = df.columns
    group_cols = [
        key if key in columns else F.expr(PERIODS[key]).alias(key) for key in keys
    ]
    agg_exprs = [
        agg_fn(name).alias(alias)
        for name, (alias, agg_fn) in MEASURES.items()
        if name in columns
    ]
    return df.groupBy(*group_cols).agg(*agg_exprs)
