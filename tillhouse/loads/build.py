"""Build the warehouse tables and resume interrupted builds."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.loads import dashboard
from tillhouse.operators.integrity import IntegrityError, count_violations
from tillhouse.plans import customers
from tillhouse.plans.warehouse import (
    TABLES,
    WAREHOUSE_KEYS,
    YEARLY_TABLES,
    DerivedWarehouse,
    StoredWarehouse,
)
from tillhouse.policy import Policy
from tillhouse.session import run_concurrently
from tillhouse.sources.raw import RawTables
from tillhouse.sources.store import Store, Update, partition_by_year

log = logging.getLogger(__name__)

# Stored alongside customers, so later loads can update customer types without historical lines.
TRADE_SPEND = "trade_spend"
CONSTRAINTS = "constraints"
# Tracks every corrected line with its last applied correction and the two amounts that corrections
# omit. This lets a voided line be fully restored, and prevents a refresh from reinserting it.
CORRECTED_LINES = "corrected_lines"
CORRECTED_LINES_SCHEMA = """
    line_id bigint, changed_at timestamp_ntz, correction_id bigint,
    cost decimal(8,2), product_price decimal(8,2)"""


def build_warehouse(raw: RawTables, store: Store, check: bool = True) -> None:
    """Write the seven warehouse tables and commit them atomically, replacing any previous build.

    With `check`, violation counts for every key are written to the `constraints` table. Ids missing
    from the catalog are only reported, since dropping their lines would lose sales. A primary key
    violation would duplicate sales in every join, so it raises and nothing is committed.
    """
    with store.update(**get_build_metadata(raw)) as update:
        write_tables(raw, update)
        if check:
            check_keys(update)


def resume_build(
    raw: RawTables, store: Store, tables: Sequence[str] = TABLES
) -> list[str]:
    """Build the `tables` that are missing from the store and return their names.

    Each table is committed once it and all earlier ones are complete, so it survives interruption.
    """
    validate_build_metadata(store, **get_build_metadata(raw))
    warehouse = DerivedWarehouse(raw)
    existing = store.tables()
    missing = [name for name in tables if name not in existing]
    store.replace_in_turn(
        (_make_table_writer(warehouse, name) for name in missing),
        **get_build_metadata(raw),
    )
    return missing


def get_or_build_warehouse_store(
    spark: SparkSession, data_dir: str, results: Store
) -> Store:
    """Return the warehouse in `data_dir`, or build one from its raw data under the results root."""
    source = Store(spark, data_dir)
    if not source.tables():
        source = Store(spark, f"{results.root}/warehouse")
        build_warehouse(RawTables(spark, data_dir), source, check=False)
    return source


def open_non_warehouse_store(spark: SparkSession, path: str | None) -> Store:
    """Open a store for a job with its own `orders`, `lines`, etc. Raise if it holds a warehouse."""
    store = Store(spark, path)
    if store.mark("policy") is not None:
        raise ValueError(
            f"{store.root} holds a warehouse, whose tables this job would damage"
        )
    return store


def write_tables(raw: RawTables, update: Update) -> None:
    """Write the seven warehouse tables and rebuild the dashboard extract if the store has one."""
    warehouse = DerivedWarehouse(raw)
    writers_largest_first = (
        partial(_make_table_writer(warehouse, name), update)
        for name in reversed(TABLES)
    )
    run_concurrently(raw.spark, writers_largest_first)
    if dashboard.TABLE in update.tables():
        dashboard.write_extract(StoredWarehouse(update), update)


def write_customers(
    update: Update, visits: DataFrame, spend: DataFrame, policy: Policy
) -> None:
    spend = update.replace(TRADE_SPEND, spend.filter("sale_amount != 0"))
    wholesale = customers.wholesale_customers(spend, policy)
    update.replace("customers", customers.build_customer_dimension(visits, wholesale))


def check_keys(update: Update) -> dict[str, int]:
    """Write and return violation counts per constraint. Raise on any primary key violation."""
    report = update.replace(
        CONSTRAINTS, count_violations(update.read_all(TABLES), WAREHOUSE_KEYS)
    )
    # Safe to collect: the report has one row per constraint.
    violations = dict(report.select("constraint_name", "violations").collect())
    for constraint, count in violations.items():
        if count and constraint.startswith("pk_"):
            raise IntegrityError(f"{count} rows break {constraint}")
        if count:
            log.warning("%d rows break %s", count, constraint)
    return violations


def get_build_metadata(raw: RawTables) -> dict[str, str]:
    """Return the build metadata.

    The effective `policy` starts as the declared policy and then tracks key changes.
    """
    policy = raw.policy.to_json()
    return {"source": raw.folder, "policy": policy, "declared_policy": policy}


def validate_build_metadata(store: Store, **marks: str) -> None:
    for name, value in marks.items():
        if store.mark(name, value) != value:
            setting = name.removeprefix("declared_")
            raise ValueError(
                f"the warehouse at {store.root} was begun with a different {setting}"
            )


def _make_table_writer(
    warehouse: DerivedWarehouse, name: str
) -> Callable[[Update], object]:
    """Build the query plan for a table and return a function that writes it."""
    if name == "customers":
        visits = warehouse.headers
        spend = warehouse.trade_spend
        return lambda update: write_customers(update, visits, spend, warehouse.policy)
    df = getattr(warehouse, name)

    def write(update: Update) -> None:
        update.replace(
            name, df, partition_by_year("order_date") if name in YEARLY_TABLES else None
        )
        if name == "lines":
            update.create(CORRECTED_LINES, CORRECTED_LINES_SCHEMA)

    return write
