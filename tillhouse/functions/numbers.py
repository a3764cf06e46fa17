"""Arithmetic on money and weight. Amounts are exact; only ratios are reported as doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

PRICE = "decimal(8,2)"
QUANTITY = "decimal(10,4)"
MONEY = "decimal(18,2)"
POUNDS = "decimal(20,4)"

# Spark allocates heap objects to multiply decimals and to sum those with precision above eight.
# To avoid this, line weights are computed and summed as integer ten-thousandths of a pound.
WEIGHT_UNITS = 10_000

# A quotient of two prices is either an exact rounding tie or over 4e-13 (relative) away from one,
# while floating-point error is below 1e-15. A bias between these bounds affects only the ties.
ROUNDING_BIAS_FACTOR = 1 + 1e-14


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY)


def sum_money(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the amounts, optionally filtered by `where`, returning 0 if there are none."""
    return money_or_zero(
        F.sum(amount if where is None else F.when(where, as_column(amount)))
    )


def money_or_zero(amount: ColumnOrName) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def pounds_sum(pounds: ColumnOrName) -> Column:
    """Sum the non-null weights, returning null if there are none."""
    return F.sum(pounds).cast(POUNDS)


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount of up to 15 digits to integer cents."""
    return _to_fixed_point(amount, 100)


def cents_to_money(amount_cents: ColumnOrName) -> Column:
    return (as_column(amount_cents) * Decimal("0.01")).cast(MONEY)


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the unrounded quotient, or null if the divisor is zero."""
    return F.try_divide(as_column(dividend).cast("double"), divisor)


def safe_integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient truncated towards zero, or null if the divisor is zero."""
    return F.call_function("div", dividend, F.nullifzero(divisor))


def relative_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the relative change to four decimal places, or null if `previous` is zero."""
    return (F.try_divide(current, previous) - 1).cast("decimal(20,4)")


def weight_from_price(amount: ColumnOrName, price_per_pound: ColumnOrName) -> Column:
    """Derive the fixed-point weight, rounding half away from zero; null if undefined or too large."""
    weight = F.rint(
        safe_divide(amount, price_per_pound) * (WEIGHT_UNITS * ROUNDING_BIAS_FACTOR)
    )
    # More than ten digits would overflow the decimal type of a line's weight in pounds.
    return weight.cast("bigint").try_cast("decimal(10,0)").cast("bigint")


def weight_from_pounds(pounds: ColumnOrName) -> Column:
    return _to_fixed_point(pounds, WEIGHT_UNITS)


def weight_to_pounds(weight: ColumnOrName, data_type: str = POUNDS) -> Column:
    return (as_column(weight) * (Decimal(1) / WEIGHT_UNITS)).cast(data_type)


def _to_fixed_point(value: ColumnOrName, scale_factor: int) -> Column:
    """Scale a value to an integer. The intermediate cast to double is lossless up to 15 digits."""
    return F.rint(as_column(value).cast("double") * scale_factor).cast("bigint")
