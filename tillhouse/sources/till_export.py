"""Parsing of the yearly POS sales exports, which have one comma-separated line per item sold."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import PRICE, QUANTITY
from tillhouse.functions.text import read_date, read_decimal, read_id, trim_to_null
from tillhouse.operators.ranking import with_rank

HEADING_PREFIX = "order_date,"

# The parser for each record field, in file order.
FIELD_PARSERS = {
    "order_date": read_date,
    "order_time": F.col,
    "order_id": read_id,
    "customer_id": F.col,
    "product_id": read_id,
    "quantity": partial(read_decimal, decimal_type=QUANTITY),
    "product_price": partial(read_decimal, decimal_type=PRICE),
    "cost": partial(read_decimal, decimal_type=PRICE),
    "total_price": partial(read_decimal, decimal_type=PRICE),
}
HEADER_FIELDS = ("order_date", "order_time", "customer_id")


def scan_export_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read export files as a `sales_export` table, with row ids ordered by file name, then line."""
    lines = spark.read.text(paths).selectExpr(
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place_in_block",
        "value AS raw_line",
    )
    ranked_df = with_rank(lines, order=lines.columns[:-1])
    return ranked_df.selectExpr("rank AS row_id", "file_name", "raw_line")


def parse_records(export_df: DataFrame) -> DataFrame:
    """Parse lines into typed fields with a validation `status`, skipping nulls and header rows.

    The status is the first match among 'bad_shape' (not nine fields), 'bad_value' (a field is
    malformed or overflows), 'no_order' and 'ok'. For the first two, all parsed fields are null.
    """
    source_columns = ["row_id", "file_name", "raw_line"]
    split_df = export_df.filter(~F.col("raw_line").startswith(HEADING_PREFIX)).select(
        *source_columns, F.split("raw_line", ",", len(FIELD_PARSERS) + 1).alias("cells")
    )
    trimmed_df = split_df.select(
        *source_columns,
        F.size("cells").alias("width"),
        *[
            trim_to_null(F.get("cells", index)).alias(f"{name}_text")
            for index, name in enumerate(FIELD_PARSERS)
        ],
    )
    parsed_df = trimmed_df.withColumns(
        {name: parse(f"{name}_text") for name, parse in FIELD_PARSERS.items()}
    )
    has_parse_error = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in FIELD_PARSERS
    )
    status = F.expr(f"""CASE WHEN width != {len(FIELD_PARSERS)} THEN 'bad_shape'
                 WHEN {has_parse_error} THEN 'bad_value'
                 WHEN order_id IS NULL THEN 'no_order'
                 ELSE 'ok' END""")
    # The explode blocks predicate pushdown on the status. A filter pushed below the parsing
    # would split each line again for every field reference.
    validated_df = parsed_df.withColumn("status", F.explode(F.array(status)))
    field_exprs = [
        f"if(status IN ('ok', 'no_order'), {name}, NULL) AS {name}"
        for name in FIELD_PARSERS
    ]
    return validated_df.selectExpr(*source_columns, "status", *field_exprs)


def accepted(records: DataFrame) -> DataFrame:
    return records.filter("status = 'ok'").drop("raw_line")


def rejected(records: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their raw text and `status` as the reason."""
    return records.filter("status != 'ok'")


def first_header() -> Column:
    """Return an aggregate that takes the `header` struct from an order's earliest record."""
    return F.min_by(F.struct(*HEADER_FIELDS), "row_id").alias("header")


def extract_order_headers(records: DataFrame) -> DataFrame:
    return (
        records.groupBy("order_id").agg(first_header()).select("order_id", "header.*")
    )
