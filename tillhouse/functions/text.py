"""String matching and strict parsing of manually entered text.

Spark's casts accept exponents, plus signs, partial dates and more. These parsers validate the
format first and return null for values that are malformed or overflow the target type.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.functions.numbers import PRICE

DIGITS = r"\A[0-9]+\z"
DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def isin_ignore_case(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Check whether `text` equals any of `values`, ignoring case. Whitespace is significant."""
    return F.lower(text).isin([value.lower() for value in values])


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether `text` contains `substring`, ignoring case. '%' and '_' match literally."""
    return F.lower(text).contains(substring.lower())


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def read_id(text: ColumnOrName) -> Column:
    return _read(text, DIGITS, "bigint")


def read_date(text: ColumnOrName) -> Column:
    return _read(text, ISO_DATE, "date")


def read_decimal(text: ColumnOrName, decimal_type: str) -> Column:
    """Parse a plain decimal number, rounding half away from zero."""
    return _read(text, DECIMAL, decimal_type)


def read_money(text: ColumnOrName) -> Column:
    """Parse a spreadsheet-formatted price, such as ' $1,204.50 '."""
    return read_decimal(F.translate(F.trim(text), "$,", ""), PRICE)


def _read(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast(data_type))
