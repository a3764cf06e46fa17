"""Streaming jobs for customer cohorts, visit sessionization and wholesale threshold alerts."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.edits import union_tables
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ranking import with_exclusive_running_total
from tillhouse.plans.catalog import Catalog
from tillhouse.plans.customers import (
    cohort_quarter,
    filter_trade_purchases,
    trade_spend,
)
from tillhouse.plans.sales import Sales, clean_headers, clean_lines, is_known_customer
from tillhouse.policy import Policy
from tillhouse.session import run_concurrently
from tillhouse.sources.raw import RawTables
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store, Update, partition_by_id_range
from tillhouse.streaming.ledger import StateTable
from tillhouse.streaming.runtime import LandingZone, build_exactly_once_writer

ALERTS_SCHEMA = (
    "customer_id string, line_id bigint, product_id bigint, running_sales decimal(18,2)"
)
VISIT_GAP_SECONDS = 1800


def _by_customer(entries: DataFrame) -> DataFrame:
    customers = entries.groupBy("customer_id").agg(
        F.expr("sum(orders) AS orders"),
        F.expr("min(first_order) AS first_order"),
        F.expr("max(last_order) AS last_order"),
    )
    return customers.withColumn("cohort_quarter", cohort_quarter("first_order"))


CUSTOMERS_LEDGER = StateTable(
    "customers",
    "customer_id string, orders bigint, first_order date, last_order date",
    _by_customer,
)
TRADE_SPEND_LEDGER = StateTable(
    "trade_spend",
    "customer_id string, product_id bigint, sale_amount decimal(18,2)",
    trade_spend,
)
# Orders already processed, used to deduplicate redelivered headers.
SEEN_ORDERS = StateTable(
    "orders",
    "order_id bigint, customer_id string, order_date date, order_datetime timestamp_ntz",
    lambda orders: orders,
    partition_by_id_range("order_id"),
)


def build_sessions_table(gap_seconds: int = VISIT_GAP_SECONDS) -> StateTable:
    """Build the visits state table. Entries are intervals, so a late order can merge two visits."""
    schema = "customer_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, orders bigint"
    return StateTable(
        "visits",
        schema,
        partial(_merge_intervals, gap=f"INTERVAL {gap_seconds} SECONDS"),
    )


def customer_dimension(
    landing: LandingZone, store: Store, policy: Policy
) -> DataStreamWriter:
    """Upsert `CUSTOMERS_LEDGER` from order headers.

    A late order can move a customer to an earlier cohort.
    """
    CUSTOMERS_LEDGER.declare(store)

    def apply_batch(batch_df: DataFrame, update: Update) -> None:
        entries = _record_new_orders(batch_df, update).selectExpr(
            "customer_id",
            "1L AS orders",
            "order_date AS first_order",
            "order_date AS last_order",
        )
        CUSTOMERS_LEDGER.post(update, entries)

    return build_exactly_once_writer(
        _read_header_stream(landing, store, policy, "order_date"), store, apply_batch
    )


def customer_visits(
    landing: LandingZone,
    store: Store,
    policy: Policy,
    gap_seconds: int = VISIT_GAP_SECONDS,
) -> DataStreamWriter:
    """Sessionize known customers' order headers into the table from `build_sessions_table`."""
    visits = build_sessions_table(gap_seconds)
    visits.declare(store)
    headers = _read_header_stream(landing, store, policy, "order_datetime")

    def apply_batch(batch_df: DataFrame, update: Update) -> None:
        orders = _record_new_orders(batch_df, update)
        # Orders in the same gap-sized time bucket always share a visit. Pre-aggregating them
        # bounds each customer's row count by the time span rather than the order volume.
        offset_seconds = (
            "timestampdiff(SECOND, TIMESTAMP_NTZ '0001-01-01', order_datetime)"
        )
        buckets = orders.groupBy(
            "customer_id", F.expr(f"{offset_seconds} div {gap_seconds} AS slot")
        ).agg(
            F.expr("min(order_datetime) AS visit_start"),
            F.expr("max(order_datetime) AS visit_end"),
            F.expr("count(*) AS orders"),
        )
        visits.post(update, buckets)

    return build_exactly_once_writer(
        headers.filter(is_known_customer()).dropna(), store, apply_batch
    )


def wholesale_alerts(
    landing: LandingZone, store: Store, raw: RawTables
) -> DataStreamWriter:
    """Append to `alerts` the line at which each customer first exceeds the wholesale threshold.

    Batches must arrive in ascending line id order. `raw` supplies the headers and the catalog,
    and `TRADE_SPEND_LEDGER` persists the running totals between batches.
    """
    TRADE_SPEND_LEDGER.declare(store)
    store.declare("alerts", ALERTS_SCHEMA)
    trade_products = materialize(Catalog(raw).trade_products)
    headers = clean_headers(raw["pos_orders"], raw.policy)

    def apply_batch(lines: DataFrame, update: Update) -> None:
        # Filter on the batch's order id range so that the scan can skip most headers.
        min_order_id, max_order_id = lines.selectExpr(
            "min(order_id)", "max(order_id)"
        ).first()
        in_range = F.col("order_id").between(min_order_id, max_order_id)
        sales = Sales.of(lines, headers.filter(in_range))
        purchases = materialize(filter_trade_purchases(sales, trade_products))
        prior_spend = update.read(TRADE_SPEND_LEDGER.name)
        candidates = _get_first_lines_over_threshold(
            raw.policy.wholesale_threshold, purchases, prior_spend
        )
        alerts = candidates.join(update.read("alerts"), "customer_id", "left_anti")
        writes = [
            partial(update.append, "alerts", alerts),
            partial(TRADE_SPEND_LEDGER.post, update, purchases),
        ]
        run_concurrently(store.spark, writes)

    lines = clean_lines(landing.stream("pos_lines"))
    return build_exactly_once_writer(
        lines.drop("quantity", "cost", "line_price_each"), store, apply_batch
    )


def _get_first_lines_over_threshold(
    threshold: Decimal, purchases: DataFrame, prior_spend: DataFrame
) -> DataFrame:
    """Return each customer's first purchase whose per-product running total exceeds `threshold`."""
    keys = ["customer_id", "product_id"]
    # A stored total has a null line id, so it sorts first and seeds the running total.
    batch_keys = broadcast_if_small(purchases.select(*keys).distinct())
    prior_totals = trade_spend(prior_spend.join(batch_keys, keys, "left_semi"))
    totals = with_exclusive_running_total(
        union_tables([purchases, prior_totals]), "sale_amount", ["line_id"], keys
    )
    return (
        totals.withColumn("running_sales", F.expr("total_before + sale_amount"))
        .filter(F.isnotnull("line_id") & (F.col("running_sales") > threshold))
        .groupBy("customer_id")
        .agg(F.expr("min(struct(line_id, product_id, running_sales)) AS first"))
        .select("customer_id", "first.*")
    )


def _read_header_stream(
    landing: LandingZone, store: Store, policy: Policy, time_column: str
) -> DataFrame:
    SEEN_ORDERS.declare(store)
    headers = clean_headers(landing.stream("pos_orders"), policy)
    return headers.select("order_id", "customer_id", time_column)


def _record_new_orders(headers: DataFrame, update: Update) -> DataFrame:
    """Deduplicate orders against `SEEN_ORDERS`, then record and return the new ones."""
    orders = materialize(headers.distinct())
    seen_orders = SEEN_ORDERS.entries_for(update, orders.select("order_id"))
    return SEEN_ORDERS.post(update, orders.join(seen_orders, "order_id", "left_anti"))


def _merge_intervals(stretches: DataFrame, gap: str) -> DataFrame:
    """Merge each customer's time intervals that overlap or are within `gap` of each other."""
    window = Window.partitionBy("customer_id").orderBy("visit_start")
    max_previous_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stretches.withColumn(
            "opens", F.col("visit_start") > max_previous_end + F.expr(gap)
        )
        .withColumn("visit", F.count_if("opens").over(window))
        .groupBy("customer_id", "visit")
        .agg(
            F.expr("min(visit_start) AS visit_start"),
            F.expr("max(visit_end) AS visit_end"),
            F.expr("sum(orders) AS orders"),
        )
        .drop("visit")
    )
