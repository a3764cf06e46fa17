"""Ingest flat files and exports into typed tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tillhouse.functions.numbers import money_sum
from tillhouse.operators.edits import union_tables
from tillhouse.operators.integrity import KeyConstraints, validate_constraints
from tillhouse.operators.joins import DimensionLookup, materialize_for_join
from tillhouse.session import run_concurrently
from tillhouse.sources import product_list, till_export
from tillhouse.sources.flat_files import scan_csv, write_csv
from tillhouse.sources.raw import RawTables
from tillhouse.sources.schemas import POS_TABLES, SCHEMAS
from tillhouse.sources.store import Store, partition_by_year


def export_flat_files(raw: RawTables, csv_dir: str) -> None:
    """Write each of the five POS tables to `<csv_dir>/<table>.csv`, which must not already exist."""
    write_tasks = [
        partial(write_csv, raw[name], f"{csv_dir}/{name}.csv") for name in POS_TABLES
    ]
    run_concurrently(raw.spark, write_tasks)


def load_flat_files(csv_dir: str, store: Store) -> None:
    """Load the five POS tables from `<csv_dir>/<table>.csv`. Any bad record fails the whole load."""
    tables = {
        name: scan_csv(store.spark, f"{csv_dir}/{name}.csv", SCHEMAS[name])
        for name in POS_TABLES
    }
    store.replace(**tables)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts per column, plus total length for string columns."""
    return union_tables(_profile_table(name, df) for name, df in tables.items())


def import_sales_exports(export: DataFrame, store: Store) -> None:
    """Write the export as `orders`, `lines` and `quarantine`, overwriting any previous import.

    A line's id is its row id, so ids are stable across runs and exact duplicate lines remain
    distinct. Lines retain their original header fields, which can conflict within an order.
    """
    records = till_export.parse_records(export)
    with store.update() as update:

        def write_accepted() -> None:
            accepted = till_export.accepted(records).selectExpr(
                "row_id AS line_id", "*"
            )
            lines = update.replace("lines", accepted)
            update.replace(
                "orders",
                till_export.extract_order_headers(lines),
                partition_by_year("order_date"),
            )

        write_rejected = partial(
            update.replace, "quarantine", till_export.rejected(records)
        )
        run_concurrently(store.spark, [write_accepted, write_rejected])


def read_imported_records(store: Store) -> DataFrame:
    """Return all accepted and quarantined records of a stored import, with their status."""
    return union_tables(
        [store.read("lines").drop("line_id"), store.read("quarantine").drop("raw_line")]
    )


def find_header_conflicts(export: DataFrame) -> DataFrame:
    """Return each exported order's header with counts of its header variants and source files."""
    header_fields = till_export.HEADER_FIELDS
    variants = (
        till_export.accepted(till_export.parse_records(export))
        .groupBy("order_id", "file_name", *header_fields)
        .agg(
            F.expr("min(row_id) AS row_id"),
            F.expr("count(*) AS lines"),
            F.expr("sum(total_price) AS sales"),
        )
    )
    metrics = {
        "header_variants": F.count_distinct(F.struct(*header_fields)),
        "files": F.count_distinct("file_name"),
        "lines": F.sum("lines"),
        "sales": money_sum("sales"),
    }
    orders = variants.groupBy("order_id").agg(
        till_export.first_header(),
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    return orders.select("order_id", "header.*", *metrics)


def import_product_list(export: DataFrame, store: Store) -> None:
    """Write the product list as three dimensions, and rows without a product id as `set_aside`."""
    dimensions = product_list.split_product_list(
        materialize_for_join(product_list.listed_products(export))
    )
    with store.update() as update:
        update.replace_all(**dimensions, set_aside=export.filter("product_id IS NULL"))
        # A hash collision between two names would surface here as a duplicate key.
        constraints = KeyConstraints(
            {"categories": "category_id", "subcategories": "subcategory_id"}
        )
        validate_constraints(
            {name: update.read(name) for name in constraints.primary}, constraints
        )


def imported_products(store: Store) -> DataFrame:
    """Return the stored products joined to their subcategory and category names."""
    products = enriched = store.read("products")
    for table, level in (("subcategories", "subcategory"), ("categories", "category")):
        dimension = store.read(table).select(f"{level}_id", level)
        enriched = DimensionLookup(
            products, f"{level}_id", spread_by="product_id"
        ).join(enriched, dimension)
    levels = ["subcategory_id", "subcategory", "category_id", "category"]
    return enriched.select("product_id", "product_name", "cost", "price_each", *levels)


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    """Profile all columns with one scan and one shuffle, counting values in their native types."""
    columns = df.columns
    column_position = F.array_position(
        F.array(*map(F.grouping, columns)), F.lit(0).cast("tinyint")
    )
    value_counts = df.groupingSets([[column] for column in columns], *columns)
    value_counts = value_counts.agg(
        column_position.alias("place"), F.expr("count(*) AS times")
    )

    def build_stats_expr(position: int, field: StructField) -> str:
        row_count = f"zeroifnull(sum(times) FILTER (WHERE place = {position}))"
        is_string = isinstance(field.dataType, StringType)
        text_length = (
            f"zeroifnull(sum(times * length({field.name})))"
            if is_string
            else "bigint(NULL)"
        )
        return f"""struct('{field.name}' AS column_name, {row_count} AS row_count,
            {row_count} - zeroifnull(sum(nvl2({field.name}, times, 0))) AS null_count,
            count({field.name}) AS distinct_count, {text_length} AS text_length)"""

    stats_exprs = ", ".join(
        build_stats_expr(position, field) for position, field in enumerate(df.schema, 1)
    )
    stats = value_counts.selectExpr(f"array({stats_exprs}) AS found")
    return stats.selectExpr(f"'{name}' AS table_name", "inline(found)")
