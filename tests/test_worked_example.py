"""End-to-end tests on a synthetic 14-line-item dataset with a custom policy and hand-computed results."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, rows, write_tables
from tillhouse.plans import jobs as plans
from tillhouse.reports import jobs as reports

POLICY = {
    "sites": [
        {"location_id": 1, "name": "Arcade", "sqft": 500, "last_day": "2021-08-15"},
        {"location_id": 2, "name": "High Street", "sqft": 1000},
    ],
    "wholesale_categories": ["trade"],
    "wholesale_exempt_products": [5],
    "placeholder_product_id": -1,
    "placeholder_subcategory_id": 11,
    "local_category_id": 4,
    "trend_categories": ["Pantry", "Deli"],
    "house_accounts": [],
}
TABLES = {
    "pos_categories": [(1, "Pantry"), (2, "Trade"), (3, "Deli"), (4, "Local")],
    "pos_subcategories": [
        (10, "Flour", 1),
        (11, "Misc", 1),
        (20, "Cases", 2),
        (30, "Lunch", 3),
        (40, "Makers", 4),
    ],
    "pos_products": [
        (1, "Rye flour", None, 10, 2),
        (2, "Rye sack", None, 10, 40),
        (3, "Oat case", None, 20, 50),
        (4, "Bean case", None, 20, 25),
        (5, "Rice case", None, 20, 10),
        (6, "Wrap", None, 30, 6),
        (7, "Honey", None, 40, None),
        (8, "Soap", None, 40, 8),
    ],
    "product_rules": [(1, "each", "Deli"), (2, "each", None, None, "SACK")],
    "catalog_edits": [
        (1, "name_subcategory", None, 21, None, None, "Flour"),
        (2, "move_subcategory", None, 21, None, None, None, None, 2),
        (3, "move_named", None, 10, None, "SACK", None, 21),
        (4, "merge_category", None, None, 3, None, None, None, 1),
        (5, "merge_category", None, None, 4, None, None, None, 1),
    ],
    "pos_orders": [
        (1, "A", "2019-01-31", "09:00:00"),
        (2, "A", "2019-02-04", "10:30:15"),
        (3, None, "2019-02-04", "23:59:59"),
        (4, "B", "2019-02-11", "12:00:00"),
        (5, "C", "2020-02-29", "00:00:00"),
        (6, "D", "2021-08-15", "17:00:00"),
        (7, "A", "2021-08-16", "08:00:00"),
        (8, "D", "2021-06-30", "11:00:00"),
        (None, "A", "2018-12-01", "11:00:00"),
    ],
    "pos_lines": [
        {
            "line_id": line_id,
            "order_id": order_id,
            "product_id": product_id,
            "total_price": amount,
        }
        for line_id, order_id, product_id, amount in [
            (1, 1, 1, "5.00"),
            (2, 2, 6, "6.00"),
            (3, 3, None, "4.00"),
            (4, 4, 3, "75.00"),
            (5, 4, 4, "50.00"),
            (6, 5, 3, "40.00"),
            (7, 5, 3, "35.01"),
            (8, 6, 5, "100.00"),
            (9, 6, 2, "80.00"),
            (10, 7, 7, "12.00"),
            (11, 7, 8, "0.01"),
            (12, 8, 1, None),
            (13, 99, 1, "9.00"),
            (14, None, 1, "9.00"),
        ]
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a helper that runs a job on the example data and collects selected columns in row order."""
    data_dir = tmp_path_factory.mktemp("example")
    write_tables(data_dir, **TABLES)
    (data_dir / "policy.json").write_text(json.dumps(POLICY))
    return lambda job, *columns: rows(
        job(spark, str(data_dir)).select(*columns or "*"), ordered=True
    )


def parse_decimal_rows(text: str) -> list[tuple]:
    return [(None if token == "-" else Decimal(token),) for token in text.split()]


def test_wholesale_requires_spend_above_threshold_on_one_imported_trade_product(run):
    # B equals the threshold on one product and exceeds it only across products. D bought an exempt
    # product and one that is moved into the trade category only by a later catalog edit.
    assert dict(run(plans.classify_customers)) == {
        "A": "Retail",
        "B": "Retail",
        "C": "Wholesale",
        "D": "Retail",
        "Unknown": "Retail",
    }


def test_cohorts_include_orders_without_lines_and_exclude_null_order_ids(run):
    assert sorted(run(plans.assign_cohorts)) == [
        ("A", date(2019, 1, 31), "2019-Q1"),
        ("B", date(2019, 2, 28), "2019-Q1"),
        ("C", date(2020, 2, 29), "2020-Q1"),
        ("D", date(2021, 6, 30), "2021-Q2"),
        ("Unknown", None, None),
    ]


def test_orders_on_relocation_date_are_assigned_to_old_site(run):
    orders = run(plans.enrich_orders, "order_datetime", "sqft")
    assert {(datetime(2021, 8, 15, 17), 500), (datetime(2021, 8, 16, 8), 1000)} < set(
        orders
    )


def test_flags_are_set_before_categories_are_merged(run):
    pricing = run(plans.assign_pricing_type, "product_id", "pricing_type")
    assert {
        product_id for product_id, pricing_type in pricing if pricing_type == "Each"
    } == {-1, 2, 6}
    assert {
        product_id
        for product_id, is_local in run(plans.flag_local_products)
        if is_local
    } == {7, 8}
    assert {name for (name,) in run(reports.category_moving_average, "category")} == {
        "Pantry"
    }


def test_weight_is_derived_from_catalog_price(run):
    weights = [
        row[1:] for row in sorted(run(plans.pounds_sold, "line_id", "pounds_sold"))
    ]
    assert weights == parse_decimal_rows("2.5 0 0 1.5 2 0.8 0.7002 10 0 - 0.0013")


def test_grand_total_counts_distinct_customers_and_products_across_years(run):
    expected = [
        (True, None, Decimal("407.02"), Decimal("17.5015"), 7, 5, 9, 11, 407.02 / 7),
        (False, 2019, Decimal("140.00"), Decimal("6.0000"), 4, 3, 5, 5, 35.0),
        (False, 2020, Decimal("75.01"), Decimal("1.5002"), 1, 1, 1, 2, 75.01),
        (False, 2021, Decimal("192.01"), Decimal("10.0013"), 2, 2, 4, 4, 96.005),
    ]
    assert_rows_equal(run(reports.annual_sales), expected)


def test_partial_year_is_annualized(run):
    annualized = 140 / 12 * 365
    assert_rows_equal(
        run(reports.sales_per_sqft)[:1],
        [(1, 2019, 140, 12, annualized, 500, annualized / 500)],
    )


def test_monthly_metrics_skip_missing_months(run):
    assert run(reports.monthly_sales, "avg_daily_sales") == parse_decimal_rows(
        "0.16 4.82 2.59 6.19"
    )
    assert run(reports.sales_growth, "sales_mom") == parse_decimal_rows(
        "- 26 -0.4444 1.5598"
    )
    assert run(reports.sales_growth, "sales_yoy") == parse_decimal_rows("- - - -")
    moving_averages = run(reports.sales_moving_average, "moving_avg_sales")
    assert_rows_equal(moving_averages, [(5.0,), (70.0,), (71.67,), (402.02 / 3,)])


def test_quarter_with_one_customer_type_has_null_total(run):
    assert set(run(reports.quarterly_type_mix, "total_sales", "retail_share")) == {
        (None, None)
    }


def test_average_daily_orders_is_truncated(run):
    assert ("Monday", 4, 1) in run(
        reports.weekday_profile, "weekday", "orders", "avg_daily_orders"
    )


def test_retail_lifetime_revenue_excludes_anonymous_and_wholesale_sales(run):
    assert_rows_equal(
        run(reports.retail_lifetime_revenue), [(3, Decimal("328.01"), 328.01 / 3)]
    )


def test_lifetime_revenue_by_cohort_and_for_wholesale(run):
    expected_cohorts = [
        ("2019-Q1", 2, Decimal("148.01"), 74.005),
        ("2021-Q2", 1, 180, 180),
    ]
    assert_rows_equal(run(reports.retail_cohort_revenue), expected_cohorts)
    assert_rows_equal(
        run(reports.wholesale_lifetime_revenue), [(1, Decimal("75.01"), 75.01)]
    )
    assert_rows_equal(
        run(reports.wholesale_cohort_revenue), [("2020-Q1", 1, Decimal("75.01"), 75.01)]
    )


def test_rankings_use_edited_hierarchy_and_distinguish_same_name_subcategories(run):
    assert run(reports.top_months, "sales") == parse_decimal_rows("192.01 135 75.01 5")
    assert run(reports.category_sales, "category") == [(None,), ("Trade",), ("Pantry",)]
    assert run(reports.category_sales, "sales") == parse_decimal_rows(
        "407.02 380.01 27.01"
    )
    assert run(reports.top_subcategories, "sales") == parse_decimal_rows(
        "300.01 80 12.01 6 5 4"
    )
    names = run(reports.top_subcategories, "subcategory", "category")
    assert (names[1], names[4]) == (("Flour", "Trade"), ("Flour", "Pantry"))


def test_weight_ranking_includes_only_products_sold_by_weight(run):
    assert run(reports.top_products_by_weight, "product_id") == parse_decimal_rows(
        "5 3 1 4 8 7"
    )
    assert_rows_equal(
        run(reports.top_products_by_weight, "pounds_share")[:1], [(10 / 17.5015,)]
    )


def test_aov_moving_average_weights_months_equally(run):
    expected_all = [(5, 5), (45, 25), (75.01, 125.01 / 3), (96.005, 216.015 / 3)]
    assert_rows_equal(run(reports.monthly_aov, "aov", "moving_avg_aov"), expected_all)
    expected_retail = [(5, 5), (45, 25), (96.005, 146.005 / 3)]
    assert_rows_equal(
        run(reports.retail_monthly_aov, "aov", "moving_avg_aov"), expected_retail
    )


def test_customer_type_shares_use_total_sales_and_loyalty_shares_use_retail_sales(run):
    metrics = "sales_share", "orders", "customers"
    by_type = [("Retail", 332.01 / 407.02, 6, 4), ("Wholesale", 75.01 / 407.02, 1, 1)]
    assert_rows_equal(
        sorted(run(reports.customer_type_summary, "customer_type", *metrics)), by_type
    )
    by_loyalty = [
        ("Anonymous", 4 / 332.01, 1, 1),
        ("CustomerIDs", 328.01 / 332.01, 5, 3),
    ]
    assert_rows_equal(
        sorted(run(reports.loyalty_summary, "loyalty_type", *metrics)), by_loyalty
    )
