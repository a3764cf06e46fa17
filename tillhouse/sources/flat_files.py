"""Lossless CSV reading and writing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# RFC 4180 quoting. A fixed record separator preserves line breaks inside quoted fields.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Files with quoted line breaks are not splittable, so cap their size.
ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, with nulls as empty fields and empty strings as ""."""
    options = {"nullValue": "", "emptyValue": '""', "maxRecordsPerFile": ROWS_PER_FILE}
    rows.write.options(**CSV_OPTIONS, **options).csv(path)


def scan_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files into one DataFrame, failing if a header or record does not match the schema.

    If `line_end` is omitted, it is detected from the first header row and used for all records.
    Files remain splittable unless the data actually contains a multiline record.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    line_end = line_end or _detect_line_separator(spark, paths)
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    options = {
        "lineSep": line_end,
        "multiLine": has_strings
        and _has_unclosed_quote(spark.read.text(paths, lineSep=line_end)),
        "mode": "FAILFAST",
        "enforceSchema": False,
        # Spark reads any string equal to this as null, so use a sentinel that no file contains.
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**CSV_OPTIONS | options).csv(paths)


def _has_unclosed_quote(lines: DataFrame) -> bool:
    """Return whether any line ends inside a quoted field, i.e. has an odd number of quotes."""
    return not lines.filter(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()


def _detect_line_separator(spark: SparkSession, paths: str | list[str]) -> str:
    header = spark.read.text(paths, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"
