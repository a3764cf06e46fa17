from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillhouse.functions import dates, numbers, text
from tillhouse.sources.literals import literal_table

CENTS = st.one_of(st.integers(-300, 300), st.integers(-99_999_999, 99_999_999))


def evaluate(spark, expression, schema: str, cases) -> list:
    df = literal_table(
        spark, [c if isinstance(c, tuple) else (c,) for c in cases], schema
    )
    return df.select(expression).toArrow().column(0).to_pylist()


def exact_weight(amount: int, price: int) -> Decimal | None:
    if not price:
        return None
    quotient = Fraction(amount * 10_000, price)
    rounded = int(abs(quotient) + Fraction(1, 2))
    return (
        Decimal(rounded if quotient > 0 else -rounded) / 10_000
        if rounded < 10**10
        else None
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=20, max_size=40))
@example(
    [
        (1, 800),
        (-1, 800),
        (1, -800),
        (5, 0),
        (1_000_000, 1),
        (999_999, 1),
        (4999, 99_980_001),
    ]
)
def test_weight_matches_exactly_rounded_quotient(spark, pairs):
    amounts = [(Decimal(amount) / 100, Decimal(price) / 100) for amount, price in pairs]
    weight = numbers.weight_to_pounds(
        numbers.weight_from_price("a", "b"), numbers.QUANTITY
    )
    actual = evaluate(spark, weight, "a decimal(8,2), b decimal(8,2)", amounts)
    assert actual == [exact_weight(*pair) for pair in pairs]


def test_weight_matches_decimal_rounding_at_and_near_ties(spark):
    # With a price of 20,000 * k cents, an odd multiple of k cents gives an exact rounding tie.
    pairs = spark.range(300_000).selectExpr(
        "1 + pmod(xxhash64(id), 4999) AS k",
        "2 * pmod(xxhash64(-id), 19998) - 19997 AS odd",
        "id % 3 - 1 AS miss",
    )
    amounts = pairs.select(
        F.expr("k * odd * 0.01").cast(numbers.PRICE).alias("a"),
        F.expr("(k * 20000 + miss) * 0.01").cast(numbers.PRICE).alias("b"),
    )
    expected = F.expr("round(CAST(a AS decimal(22,16)) / b, 4)")
    actual = numbers.weight_to_pounds(numbers.weight_from_price("a", "b"))
    assert amounts.filter(~actual.eqNullSafe(expected)).isEmpty()


def test_integer_units_round_trip_through_doubles_without_precision_loss(spark):
    weights = spark.range(-(10**10) + 1, 10**10, 9_973).toDF("weight")
    round_trip = numbers.weight_from_pounds(
        numbers.weight_to_pounds("weight", numbers.QUANTITY)
    )
    assert weights.filter(round_trip != F.col("weight")).isEmpty()
    amounts = spark.range(-(10**15) + 1, 10**15, 999_999_937)
    assert amounts.filter(numbers.cents(F.expr("id * 0.01")) != F.col("id")).isEmpty()


def test_relative_change_rounds_half_away_from_zero_after_subtracting_one(spark):
    cases = [(19_999, 20_000), (20_001, 20_000), (5, 0), (5, None), (-5, 10)]
    change = numbers.relative_change("a", "b")
    actual = evaluate(spark, change, "a decimal(18,2), b decimal(18,2)", cases)
    assert actual == [
        Decimal("-0.0001"),
        Decimal("0.0001"),
        None,
        None,
        Decimal("-1.5"),
    ]


# The malformed inputs below are synthetic.
@pytest.mark.parametrize(
    "reader, good, bad",
    [
        (
            dates.seconds_of_day,
            {"00:00:00": 0, "23:59:59": 86_399},
            [
                "24:00:00",
                "09:15",
                "9:15:00",
                "09:15:60",
                "09:15:00\n",
                " 09:15:00",
                "٠٩:١٥:٠٠",
            ],
        ),
        (
            text.read_id,
            {"007": 7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "-1", "+1", "1.0", "1\n", "\t1", "٣"],
        ),
        (
            text.read_date,
            {"2020-02-29": date(2020, 2, 29), "0001-01-01": date.min},
            ["2021-02-29", "2021-2-3", "2021-02", "2021-02-03T10", "0000-01-01"],
        ),
        (
            text.read_money,
            {
                " $1,204.505 ": Decimal("1204.51"),
                "-0.005": Decimal("-0.01"),
                "4,5$": 45,
            },
            ["999999.995", "1e2", ".5", "5.", "$ 4", "+4", "NaN"],
        ),
    ],
)
def test_parsers_accept_only_valid_formats(spark, reader, good, bad):
    actual = evaluate(spark, reader("cell"), "cell string", [*good, *bad, "", None])
    assert actual == [*good.values(), *[None] * (len(bad) + 2)]


def test_add_seconds_preserves_time_in_session_timezone_dst_gap(spark):
    timestamp = dates.add_seconds("day", F.lit(9000))
    assert evaluate(spark, timestamp, "day date", [date(2021, 9, 26)]) == [
        datetime(2021, 9, 26, 2, 30)
    ]


def test_contains_ignore_case_matches_literal_substrings(spark):
    names = ["100% RYE", "100x rye", None]
    assert evaluate(
        spark, text.contains_ignore_case("n", "0% Rye"), "n string", names
    ) == [True, False, None]


def test_quarter_labels(spark):
    days = [date(2020, 3, 31), date(2020, 10, 1), None]
    assert evaluate(spark, dates.quarter_label("d"), "d date", days) == [
        "2020-Q1",
        "2020-Q4",
        None,
    ]
