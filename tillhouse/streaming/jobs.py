"""Entry points that run each streaming job on all available input and return its stored results.

With `landing`, a job processes the files that have arrived there since its last run with the
same `output_dir`, up to `max_files` per micro-batch. Otherwise, it is backfilled from the raw
tables, selecting only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.loads.build import open_non_warehouse_store
from tillhouse.loads.merges import store_correctable_lines
from tillhouse.sources.raw import RawTables
from tillhouse.sources.store import Store
from tillhouse.streaming import customers, sales
from tillhouse.streaming.backfill import backfill
from tillhouse.streaming.runtime import LandingZone, StreamJob, run_available_now

LINE_COLUMNS = ("line_id", "order_id", "product_id", "total_price")
HEADER_COLUMNS = ("order_id", "customer_id", "order_date", "order_time")
ALL_COLUMNS = ("*",)
MAX_FILES = 1000


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: str | None = None,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Ingest till exports incrementally, storing valid records and quarantining invalid ones."""
    raw = RawTables(spark, data_dir)
    store = open_non_warehouse_store(spark, output_dir)
    _run_stream_or_backfill(
        sales.ingest_exports, raw, store, landing, max_files, sales_export=ALL_COLUMNS
    )
    return sales.ingest_summary(store)


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: str | None = None,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Incrementally update daily sales from separate streams of order lines and headers."""
    raw = RawTables(spark, data_dir)
    store = open_non_warehouse_store(spark, output_dir)
    _run_stream_or_backfill(
        sales.daily_sales,
        raw,
        store,
        landing,
        max_files,
        pos_lines=LINE_COLUMNS,
        pos_orders=HEADER_COLUMNS,
    )
    return sales.DAILY_SALES.read(store)


def stream_product_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: str | None = None,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Incrementally update each product's total sales and weight from streamed order lines."""
    raw = RawTables(spark, data_dir)
    store = open_non_warehouse_store(spark, output_dir)
    job = partial(sales.product_totals, raw=raw)
    _run_stream_or_backfill(job, raw, store, landing, max_files, pos_lines=LINE_COLUMNS)
    return sales.PRODUCT_TOTALS.read(store).drop("batch")


def stream_line_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: str | None = None,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Apply out-of-order voids and corrections to the stored lines and return order totals."""
    raw = RawTables(spark, data_dir)
    store = open_non_warehouse_store(spark, output_dir)
    if not store.tables():
        store_correctable_lines(raw["pos_lines"], store)
    _run_stream_or_backfill(
        sales.line_corrections,
        raw,
        store,
        landing,
        max_files,
        line_corrections=ALL_COLUMNS,
    )
    return sales.corrected_order_totals(store)


def stream_customer_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: str | None = None,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Maintain the customer dimension and cohorts, handling late and duplicate order headers."""
    raw = RawTables(spark, data_dir)
    store = open_non_warehouse_store(spark, output_dir)
    job = partial(customers.customer_dimension, policy=raw.policy)
    _run_stream_or_backfill(
        job, raw, store, landing, max_files, pos_orders=HEADER_COLUMNS
    )
    return customers.CUSTOMERS_LEDGER.read(store)


def stream_customer_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: str | None = None,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Sessionize each customer's checkouts into visits, allowing gaps of up to 30 minutes."""
    raw = RawTables(spark, data_dir)
    store = open_non_warehouse_store(spark, output_dir)
    job = partial(customers.customer_visits, policy=raw.policy)
    _run_stream_or_backfill(
        job, raw, store, landing, max_files, pos_orders=HEADER_COLUMNS
    )
    return customers.build_sessions_table().read(store)


def stream_wholesale_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing: str | None = None,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Emit one alert per customer, on the order line where they cross the wholesale threshold."""
    raw = RawTables(spark, data_dir)
    store = open_non_warehouse_store(spark, output_dir)
    job = partial(customers.wholesale_alerts, raw=raw)
    _run_stream_or_backfill(job, raw, store, landing, max_files, pos_lines=LINE_COLUMNS)
    return store.read("alerts")


def _run_stream_or_backfill(
    job: StreamJob,
    raw: RawTables,
    store: Store,
    landing: str | None,
    max_files: int,
    **columns_by_table: Sequence[str],
) -> None:
    if landing:
        run_available_now(job(LandingZone(raw.spark, landing, max_files), store))
    else:
        backfill(
            job,
            store,
            {
                name: raw[name].select(*columns)
                for name, columns in columns_by_table.items()
            },
        )
