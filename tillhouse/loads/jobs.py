"""Jobs that publish tables to `output_dir`, by default a new directory under the shared directory.

Each job returns rows read back from its output. Jobs that modify a warehouse build it first if
`output_dir` is empty. Jobs that write standalone tables reject a warehouse directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.loads import (
    appends,
    build,
    cascades,
    dashboard,
    exports,
    imports,
    merges,
    publish,
    upkeep,
    views,
)
from tillhouse.operators.edits import delete_where
from tillhouse.plans.sales import Sales
from tillhouse.plans.warehouse import (
    TABLES,
    DerivedWarehouse,
    StoredWarehouse,
    SummarisedWarehouse,
    OrderTotalsWarehouse,
    open_warehouse,
)
from tillhouse.sources import files
from tillhouse.sources.raw import RawTables
from tillhouse.sources.schemas import POS_TABLES
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.store import Store

# Categories that are not physical goods.
NON_MERCHANDISE = ("Events", "Gift Card")
# Default maintenance changes per table: keys to delete, and (old, new) key pairs, where an old key
# of None means the minimum key.
DELETIONS = {"locations": [2], "customers": ["100000001"], "categories": [16]}
KEY_CHANGES = {
    "locations": [(1, 11)],
    "categories": [(3, 103)],
    "subcategories": [(1, 201)],
    "products": [(17, 0)],
    "orders": [(None, 0)],
}
RULE_TABLES = ("product_rules", "catalog_edits")


def load_flat_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five POS tables from CSV files into typed tables, and profile the result.

    Parquet inputs are first exported to CSV, which exercises the full round trip.
    """
    store = build.open_non_warehouse_store(spark, output_dir)
    csv_dir = data_dir
    if not all(files.exists(spark, f"{data_dir}/{name}.csv") for name in POS_TABLES):
        csv_dir = new_scratch_path(spark, "flat-files")
        imports.export_flat_files(RawTables(spark, data_dir), csv_dir)
    imports.load_flat_files(csv_dir, store)
    return imports.profile_tables(store.read_all(POS_TABLES))


def import_sales_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the yearly POS exports and split them into orders, lines and a quarantine table."""
    store = build.open_non_warehouse_store(spark, output_dir)
    imports.import_sales_exports(RawTables(spark, data_dir)["sales_export"], store)
    return imports.read_imported_records(store)


def split_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the header an import would assign to each order, and any conflicts among its lines."""
    return imports.find_header_conflicts(RawTables(spark, data_dir)["sales_export"])


def import_product_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the flat product list into product, subcategory and category dimensions."""
    store = build.open_non_warehouse_store(spark, output_dir)
    imports.import_product_list(RawTables(spark, data_dir)["product_export"], store)
    return imports.imported_products(store)


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, validate and publish the seven-table warehouse; return the denormalized sales."""
    store = Store(spark, output_dir)
    build.build_warehouse(RawTables(spark, data_dir), store)
    return views.denormalize_sales(StoredWarehouse(store))


def build_warehouse_from_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse from the yearly POS exports and the flat product list in a single job."""
    store = Store(spark, output_dir)
    exports.build_from_exports(RawTables(spark, data_dir), store)
    denormalized = views.denormalize_sales(
        StoredWarehouse(store), levels=["subcategory", "category"]
    )
    return denormalized.withColumnRenamed("line_id", "row_id")


def resume_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_before: str = "customers",
) -> DataFrame:
    """Build the warehouse in two runs, skipping tables that are already complete.

    The runs share no state except the output directory. Given the output of a build interrupted at
    any other point, the job also writes only the missing tables.
    """
    root = Store(spark, output_dir).root
    for tables in (TABLES[: TABLES.index(stop_before)], TABLES):
        build.resume_build(RawTables(spark, data_dir), Store(spark, root), tables)
    return views.get_table_counts(StoredWarehouse(Store(spark, root)))


def refresh_warehouse_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Merge a new year's orders into the warehouse, and compare customer types before and after.

    `year` defaults to the policy's last year. An empty `output_dir` is first backfilled with prior
    years. Late-arriving orders and lines from any year are also merged. The rule tables are
    optional unless the warehouse was built with them.
    """
    raw, store = RawTables(spark, data_dir), Store(spark, output_dir)
    missing_tables = [name for name in RULE_TABLES if not raw.has(name)]
    raw = raw.with_optional(*missing_tables)
    if not store.tables():
        is_new = F.year("order_date") >= (year or raw.policy.last_day.year)
        historical_raw = raw.replacing(
            pos_orders=delete_where(raw["pos_orders"], is_new)
        )
        with store.update(
            **build.get_build_metadata(raw), built_without=missing_tables
        ) as update:
            build.write_tables(historical_raw, update)
    if missing_required := set(missing_tables) - set(store.mark("built_without", [])):
        raise FileNotFoundError(
            f"{data_dir} lacks {', '.join(sorted(missing_required))}"
        )
    previous_customers = store.read("customers")
    upkeep.merge_sales(raw, store)
    return views.compare_customer_types(previous_customers, StoredWarehouse(store))


def merge_exports_into_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a new product list, a new POS export, or both into the warehouse."""
    raw = RawTables(spark, data_dir)
    store = Store(spark, output_dir)
    loaders = {
        "product_export": upkeep.merge_product_list,
        "sales_export": upkeep.merge_sales_export,
    }
    if not any(map(raw.has, loaders)):
        raise FileNotFoundError(f"{data_dir} has neither {' nor '.join(loaders)}")
    if not store.tables():
        build.build_warehouse(raw, store, check=False)
    for export_name in filter(raw.has, loaders):
        loaders[export_name](raw, store)
    return views.aggregate_order_items(StoredWarehouse(store))


def refresh_after_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate voids and corrections to line weights, customer types and the dashboard extract."""
    raw = RawTables(spark, data_dir)
    store = Store(spark, output_dir)
    if not store.tables():
        build.build_warehouse(raw, store, check=False)
    if dashboard.TABLE not in store.tables():
        with store.update() as update:
            dashboard.write_extract(StoredWarehouse(update), update)
    upkeep.merge_corrections(raw, store)
    return store.read(dashboard.TABLE)


def cascade_warehouse_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deletions: Mapping[str, Sequence] = DELETIONS,
    key_changes: Mapping[str, Sequence[Sequence]] = KEY_CHANGES,
) -> DataFrame:
    """Delete rows, merge replaced cards and update keys in the warehouse; return all its keys."""
    raw = RawTables(spark, data_dir)
    store = Store(spark, output_dir)
    if not store.tables():
        build.build_warehouse(raw, store, check=False)
    cascades.apply_warehouse_changes(
        store, deletions, raw["card_replacements"], key_changes
    )
    return views.list_row_keys(StoredWarehouse(store))


def append_sales_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the export's new orders, seeding an empty store from the POS tables."""
    raw = RawTables(spark, data_dir)
    store = build.open_non_warehouse_store(spark, output_dir)
    if not store.tables():
        appends.store_sales(Sales.from_raw(raw), store)
    appends.append_export(raw["sales_export"], store, raw.policy)
    return appends.get_stored_order_totals(store)


def upsert_product_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the newer product list into the catalog, seeding an empty store from `pos_products`."""
    raw = RawTables(spark, data_dir)
    store = build.open_non_warehouse_store(spark, output_dir)
    if not store.tables():
        store.replace(products=raw["pos_products"])
    return merges.upsert_prices(raw["product_export"], store)


def apply_line_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge voids, updates and inserts into `lines`, seeding an empty store from `pos_lines`."""
    raw = RawTables(spark, data_dir)
    store = build.open_non_warehouse_store(spark, output_dir)
    if not store.tables():
        merges.store_correctable_lines(raw["pos_lines"], store)
    with store.update() as update:
        merges.merge_corrections(raw["line_corrections"], update)
    return merges.corrected_lines(store.read("lines"))


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    categories: Sequence[str] = NON_MERCHANDISE,
    customers: Sequence[str] | None = None,
) -> DataFrame:
    """Write the raw tables without the given categories and customers; return the deleted keys.

    `customers` defaults to the house accounts.
    """
    raw = RawTables(spark, data_dir)
    store = build.open_non_warehouse_store(spark, output_dir)
    customers = raw.policy.house_accounts if customers is None else customers
    cascades.delete_dimension_members(raw, store, categories, customers)
    return store.read("deleted")


def cascade_update_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remap customer ids to their replacement card ids, and cascade the update to their orders."""
    raw = RawTables(spark, data_dir)
    store = build.open_non_warehouse_store(spark, output_dir)
    cascades.replace_cards(
        DerivedWarehouse(raw).orders, raw["card_replacements"], store
    )
    return store.read("orders").select(
        "order_id", "previous_customer_id", "customer_id"
    )


def publish_exploration_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 17 sales, product and customer reports from one stored warehouse.

    If `data_dir` holds raw tables, the warehouse is first built in `output_dir`.
    """
    store = Store(spark, output_dir)
    warehouse = SummarisedWarehouse(
        build.get_or_build_warehouse_store(spark, data_dir, store)
    )
    return publish.publish_reports(
        warehouse, store, publish.EXPLORATION_REPORTS, "decimal(20,4)"
    )


def publish_warehouse_analyses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 18 retention, value, assortment and traffic analyses from one stored warehouse.

    If `data_dir` holds raw tables, the warehouse is first built in `output_dir`.
    """
    store = Store(spark, output_dir)
    warehouse = OrderTotalsWarehouse(
        build.get_or_build_warehouse_store(spark, data_dir, store)
    )
    return publish.publish_reports(warehouse, store, publish.ANALYSES, "decimal(24,2)")


def publish_lifetime_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    excluded: Sequence[str] | None = None,
) -> DataFrame:
    """Publish revenue per customer for retail and wholesale, overall and by cohort.

    `excluded` lists the retail customers to omit and defaults to the house accounts.
    """
    warehouse = open_warehouse(spark, data_dir)
    store = Store(spark, output_dir)
    return publish.publish_lifetime_revenue(warehouse, store, excluded)


def publish_dashboard_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Publish the daily summary that feeds the sales dashboard, for all years or a single `year`."""
    store = Store(spark, output_dir)
    years = None if year is None else [year]
    with store.update() as update:
        dashboard.write_extract(open_warehouse(spark, data_dir, years), update, years)
    return store.read(dashboard.TABLE)
