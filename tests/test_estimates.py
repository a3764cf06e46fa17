"""Test sketch-based estimates against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support import query, rows
from tillhouse.insights import estimates, jobs
from tillhouse.registry import shared_relations
from tillhouse.sources.store import Store

DISTINCT_COUNTS_SQL = """
    SELECT period, count(*), count(DISTINCT order_id), count(DISTINCT customer_id),
           count(DISTINCT coalesce(product_id, 2000))
    FROM (SELECT *, unnest([strftime(month, '%Y-%m'), year::TEXT, 'All']) AS period
          FROM counted_lines WHERE order_date IS NOT NULL)
    GROUP BY period"""
ORDER_VALUES_SQL = """
    SELECT month, list(amount ORDER BY amount)
    FROM (SELECT month, sum(total_price) AS amount FROM counted_lines GROUP BY month, order_id)
    WHERE month IS NOT NULL
    GROUP BY month"""
ACTIVE_CUSTOMERS_SQL = """
    SELECT day, count(DISTINCT customer_id) FILTER (order_date > day - 30),
        count(DISTINCT customer_id)
    FROM (SELECT DATE '2019-01-01' + range::INT AS day FROM range(1096))
    LEFT JOIN (FROM sale_orders WHERE customer_id <> 'Unknown')
        ON order_date BETWEEN day - 89 AND day
    GROUP BY day"""


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, samples, awkward_dir, empty_dir):
    data_dirs = {
        "sample": str(samples / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def exact(data_dir: str, sql: str) -> list[tuple]:
    return rows(query(data_dir, shared_relations() + sql))


def test_approx_distinct_counts_match_exact_counts_and_stored_sketches(
    spark, folder, tmp_path
):
    actual = rows(jobs.approx_distinct_rollup(spark, folder, str(tmp_path)))
    for estimate, expected in zip(
        actual, exact(folder, DISTINCT_COUNTS_SQL), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
    sketches = Store(spark, tmp_path).read("monthly_sketches")
    assert rows(estimates.distinct_rollup(sketches)) == actual


def test_approx_percentiles_are_order_values_within_rank_tolerance(spark, folder):
    actual = rows(jobs.approx_order_value_percentiles(spark, folder))
    for row, (month, values) in zip(
        actual, exact(folder, ORDER_VALUES_SQL), strict=True
    ):
        assert row[:2] == (month, len(values))
        assert list(row[2:]) == sorted(row[2:])
        for value, quantile in zip(row[2:], (0.5, 0.9, 0.99)):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(r - quantile * len(values)) for r in ranks)
                <= 0.005 * len(values) + 1
            )


def test_approx_active_customers_are_within_tolerance_and_zero_for_empty_windows(
    spark, folder
):
    actual = rows(jobs.approx_rolling_active_customers(spark, folder))
    for estimate, expected in zip(
        actual, exact(folder, ACTIVE_CUSTOMERS_SQL), strict=True
    ):
        assert estimate[0] == expected[0]
        assert estimate[1:] == pytest.approx(expected[1:], rel=0.05, abs=2)
        assert list(map(bool, estimate)) == list(map(bool, expected))
