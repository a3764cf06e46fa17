"""Audits for missing values, sales reconciliation, duplicate scans and weight drift."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import (
    MONEY,
    weight_to_pounds,
    money_sum,
    sum_money,
    safe_divide,
    weight_from_pounds,
)
from tillhouse.operators.edits import union_tables
from tillhouse.plans.catalog import Catalog
from tillhouse.plans.sales import Sales
from tillhouse.plans.warehouse import DerivedWarehouse
from tillhouse.policy import BY_WEIGHT
from tillhouse.quality.keys import RAW_KEYS
from tillhouse.sources.literals import literal_table
from tillhouse.sources.raw import RawTables

# Maps each possible outcome of a raw line to its SQL condition. The first match applies.
LINE_OUTCOMES = {
    "no_order_id": "order_id IS NULL",
    "orphan": "has_header IS NULL",
    "no_amount": "total_price IS NULL",
    "no_product": "product_id IS NULL",
    "unknown_product": "categorised IS NULL",
    "uncategorised": "NOT categorised",
    "complete": "true",
}


def find_missing_values(raw: RawTables) -> DataFrame:
    """Return one row per missing-value finding on an order or line, with the line's raw values."""
    line_cols = ["line_id", "order_id", "product_id", "total_price"]
    # Lines without a product have weight 0, so null-weight lines still have their raw product id.
    missing_weight = (
        DerivedWarehouse(raw).sales(pounds=True).where_line("weight IS NULL").counted()
    )
    missing_weight = missing_weight.withColumnRenamed("sale_amount", "total_price")
    findings = {
        "line_without_order": raw["pos_lines"]
        .filter("order_id IS NULL")
        .select(*line_cols),
        "line_without_amount": raw["pos_lines"]
        .filter("total_price IS NULL")
        .select(*line_cols),
        "line_without_weight": missing_weight.select(*line_cols),
        "order_without_id": raw["pos_orders"]
        .filter("order_id IS NULL")
        .select("order_id"),
    }
    return union_tables(
        df.selectExpr(f"'{name}' AS finding", "*") for name, df in findings.items()
    )


def summarise_unattributed_sales(sales: Sales) -> DataFrame:
    """Return the count and value of valid lines without a product; empty if there are none."""
    unattributed = sales.where_line("product_id IS NULL").order_totals(
        F.expr("count(*) AS lines")
    )
    totals = unattributed.agg(
        F.expr("sum(lines) AS lines"), money_sum("sales").alias("sales")
    )
    return totals.filter("lines > 0")


def reconcile_sales(raw: RawTables) -> DataFrame:
    """Return one row per `LINE_OUTCOMES` entry. Lines and sales sum to the raw table's totals."""
    headers = (
        raw["pos_orders"]
        .select("order_id")
        .distinct()
        .withColumn("has_header", F.lit(True))
    )
    products = Catalog(raw).imported.select("product_id", "categorised")
    lines = RAW_KEYS.lookup(raw, "pos_lines", "pos_products").join(
        raw["pos_lines"], products
    )
    lines = RAW_KEYS.lookup(raw, "pos_lines", "pos_orders").join(lines, headers)
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, condition in LINE_OUTCOMES.items()
    )
    order_totals = lines.groupBy(
        F.expr(f"CASE {when_clauses} END AS outcome"), "order_id"
    ).agg(F.expr("count(*) AS lines"), F.expr("sum(total_price) AS sales"))
    all_outcomes = literal_table(raw.spark, zip(LINE_OUTCOMES), "outcome string")
    return (
        union_tables([order_totals, all_outcomes])
        .groupBy("outcome")
        .agg(
            F.expr("coalesce(sum(lines), 0) AS lines"),
            F.expr("count(order_id) AS orders"),
            sum_money("sales").alias("sales"),
        )
    )


def find_duplicate_scans(lines: DataFrame) -> DataFrame:
    """Find groups of raw lines with the same order, product, quantity and amount."""
    scan_counts = (
        lines.dropna(subset=["order_id", "total_price"])
        .groupBy("order_id", "product_id", "quantity", "total_price")
        .agg(F.expr("count(*) AS scans"), F.expr("min(line_id) AS first_line_id"))
    )
    excess_sales = F.expr("total_price * (scans - 1)").cast(MONEY)
    return scan_counts.filter("scans > 1").withColumn("excess_sales", excess_sales)


def detect_weight_drift(
    raw: RawTables, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Find products and years whose derived and POS weights differ by more than `tolerance`.

    `tolerance` is a fraction of the POS weight. Weight is derived from the current price, so it
    drifts wherever the price has changed since the sale.
    """
    sales = (
        DerivedWarehouse(raw).sales(pounds=True).where_order("order_date IS NOT NULL")
    )
    per_pound_sales = sales.where_line(
        f"pricing_type = '{BY_WEIGHT}' AND quantity > 0 AND weight IS NOT NULL"
    )
    by_product_year = per_pound_sales.counted("order_date").groupBy(
        "product_id", F.year("order_date").alias("year")
    )
    weights = by_product_year.agg(
        F.expr("count(*) AS lines"),
        weight_to_pounds(F.sum("weight")).alias("derived_pounds"),
        weight_to_pounds(F.sum(weight_from_pounds("quantity"))).alias("till_pounds"),
    )
    weight_diff = F.col("derived_pounds") - F.col("till_pounds")
    out_of_tolerance = weights.filter(
        F.abs(weight_diff) > F.col("till_pounds") * tolerance
    )
    return out_of_tolerance.withColumn("drift", safe_divide(weight_diff, "till_pounds"))
