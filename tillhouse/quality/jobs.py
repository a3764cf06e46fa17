"""Data quality checks on a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.integrity import count_violations
from tillhouse.plans.sales import Sales
from tillhouse.plans.warehouse import WAREHOUSE_KEYS, open_warehouse
from tillhouse.quality import audits, keys, pricing
from tillhouse.sources.raw import RawTables
from tillhouse.sources.store import Store


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and lines with a missing order id, amount or weight."""
    return audits.find_missing_values(RawTables(spark, data_dir))


def unattributed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and sales value of lines recorded without a product."""
    return audits.summarise_unattributed_sales(
        Sales.from_raw(RawTables(spark, data_dir))
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the raw tables."""
    return keys.find_primary_key_violations(RawTables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows whose foreign key references a missing parent."""
    return keys.find_foreign_key_violations(RawTables(spark, data_dir))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each of the warehouse's seven primary and six foreign keys."""
    return count_violations(
        open_warehouse(spark, data_dir).key_columns(), WAREHOUSE_KEYS
    )


def reconcile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw lines and sales by outcome: dropped, uncategorised or fully reported."""
    return audits.reconcile_sales(RawTables(spark, data_dir))


def repeated_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate scans and the excess sales they account for."""
    return audits.find_duplicate_scans(RawTables(spark, data_dir)["pos_lines"])


def weight_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose weight, derived from the catalog price, is over 5% off the POS weight."""
    return audits.detect_weight_drift(RawTables(spark, data_dir))


def propose_pricing_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_lines: int = 5,
) -> DataFrame:
    """Find products whose POS quantities contradict their pricing type, and draft missing rules."""
    raw = RawTables(spark, data_dir)
    store = Store(spark, output_dir)
    with store.update() as update:
        mismatches = update.replace(
            "doubtful_pricing", pricing.doubtful_pricing(raw, min_lines)
        )
        update.replace(
            "drafted_rules", pricing.drafted_rules(mismatches, raw["product_rules"])
        )
    return mismatches
