"""Check analyses against hand-computed results on a synthetic dataset with total sales of 100."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import assert_rows_equal, rows, write_tables
from tillhouse.insights import jobs as insights
from tillhouse.reports import jobs as reports

TABLES = {
    "pos_categories": [(1, "Pantry"), (8, "Local")],
    "pos_subcategories": [(10, "Grain", 1), (80, "Makers", 8)],
    "pos_products": [
        (1, "Oats", None, 10, 2),
        (2, "Oats", None, 10, 4),
        (3, "Honey", None, 80, 10),
        (4, "Salt", None, None, 1),
        (5, "Unsold", None, 10, 1),
    ],
    "pos_orders": [
        (1, "A", "2020-12-01", "09:00:00"),
        (2, "A", "2020-12-11", "09:30:00"),
        (3, "A", "2021-01-10", "10:00:00"),
        (4, "B", "2020-12-01", "09:45:00"),
        (5, "B", "2021-09-19", "12:00:00"),
        (6, "B", "2021-09-20", "12:00:00"),
        (7, "C", "2021-12-21", "12:00:00"),
    ],
    # Columns: line ID, order ID, product ID, quantity, cost, unit price, total price.
    "pos_lines": [
        (1, 1, 1, 5, 6, 2, 10),
        (2, 2, 1, 5, 6, 2, 10),
        (3, 2, 3, 1, None, 10, 10),
        (4, 3, 1, 10, 12, 3, 30),
        (5, 4, 4, 4, 1, 1, 4),
        (6, 5, 2, 5, 10, 4, 20),
        (7, 6, 3, 1, 5, 10, 10),
        (8, 7, 999, 1, None, 6, 6),
    ],
    "card_replacements": [(1, "A", "lost"), (2, "lost", "C")],
}
DEC_20 = date(2020, 12, 31)
JAN = date(2021, 1, 31)
FEB = date(2021, 2, 28)
SEP = date(2021, 9, 30)
OCT = date(2021, 10, 31)
DEC = date(2021, 12, 31)
ALL = "true"

# Job -> (SQL predicate selecting the rows to compare, expected rows).
EXPECTED = {
    reports.top_products: (
        ALL,
        [
            ("Honey", "Makers", "Local", 20, 0.2, 2, 2 / 36),
            ("Oats", "Grain", "Pantry", 70, 0.7, 30, 30 / 36),
            ("Salt", None, None, 4, 0.04, 4, 4 / 36),
        ],
    ),
    reports.category_sales: ("is_total", [(True, None, 90, 0.9, 32, 32 / 36)]),
    insights.cohort_retention: (
        ALL,
        [
            ("2020-Q4", 0, 2, 2, 1),
            ("2020-Q4", 1, 1, 2, 0.5),
            ("2020-Q4", 3, 1, 2, 0.5),
            ("2021-Q4", 0, 1, 1, 1),
        ],
    ),
    insights.cohort_revenue_curve: (
        "months_since IN (0, 2, 12, 13)",
        [
            (DEC_20, 0, 2, 34, 34, 17),
            (DEC_20, 2, 2, 0, 64, 32),
            (DEC_20, 12, 2, 0, 94, 47),
            (DEC, 0, 1, 6, 6, 6),
        ],
    ),
    insights.monthly_customer_flow: (
        ALL,
        [
            (DEC_20, "new", 2, 34, 0),
            (JAN, "lapsed", 1, 0, 4),
            (JAN, "retained", 1, 30, 30),
            (FEB, "lapsed", 1, 0, 30),
            (SEP, "returned", 1, 30, 0),
            (OCT, "lapsed", 1, 0, 30),
            (DEC, "new", 1, 6, 0),
        ],
    ),
    insights.second_visit_survival: (
        ALL,
        [("2020-Q4", 10, 2, 1, 0.5), ("2020-Q4", 292, 1, 1, 0)],
    ),
    insights.first_basket_retention: (ALL, [(10, 1, 1, 1, 2)]),
    insights.repurchase_intervals: (
        "product_id IN (1, 3)",
        [
            (1, 1, 1, 2, 20, 20),
            (3, 2, 0, 0, None, None),
        ],
    ),
    insights.rfm_scores: (
        ALL,
        [
            ("A", 355, 3, 60, 1, 2, 4),
            ("B", 102, 3, 34, 2, 2, 2),
            ("C", 10, 1, 6, 4, 1, 1),
        ],
    ),
    insights.revenue_concentration: (
        ALL,
        [
            ("Retail", 1, 1, 60, 0.6, 0.6),
            ("Retail", 4, 1, 34, 0.34, 0.94),
            ("Retail", 7, 1, 6, 0.06, 1),
        ],
    ),
    insights.win_back_list: (ALL, [("A", 3, date(2021, 1, 10), 355, 60, 1)]),
    insights.lifetime_revenue_by_identity: (
        ALL,
        [
            ("Retail", "2020-Q4", 2, 3, 100, 50),
            ("Retail", "All", 2, 3, 100, 50),
            ("Wholesale", "All", 0, 0, None, None),
        ],
    ),
    insights.category_margin: (
        "level IN ('category', 'total')",
        [
            ("category", None, None, 10, 4, 3, 0.75),
            ("category", 1, None, 70, 70, 36, 36 / 70),
            ("category", 8, None, 20, 10, 5, 0.5),
            ("total", None, None, 100, 84, 44, 44 / 84),
        ],
    ),
    insights.price_volume_bridge: (
        "year = 2021",
        [
            (None, 2021, 4, 6, 6, 4, None, None),
            (1, 2021, 20, 50, 20, 0, 1, 1.5),
            (8, 2021, 10, 10, 0, 0, 1, 1),
        ],
    ),
    insights.product_abc_classes: (
        "product_id > 2",
        [
            (3, 20, date(2021, 9, 20), "A"),
            (4, 4, date(2020, 12, 1), "C"),
            (5, 0, None, "D"),
        ],
    ),
    insights.category_best_sellers: (
        "category_id = 1",
        [
            (1, DEC_20, 1, 1, 20, None),
            (1, JAN, 1, 1, 30, 1),
            (1, SEP, 1, 2, 20, None),
        ],
    ),
    insights.product_price_history: (
        "product_id = 1",
        [
            (1, date(2020, 12, 1), date(2021, 1, 9), 2, 2),
            (1, date(2021, 1, 10), None, 3, 1),
        ],
    ),
    insights.local_product_share: (
        "local_orders > 0",
        [
            (DEC_20, 3, 1, 34, 10, 10 / 34),
            (SEP, 2, 1, 30, 10, 1 / 3),
        ],
    ),
    insights.hourly_traffic: (
        "weekday_number IN (1, 3)",
        [
            (1, 1, 10, 1, 30, 2, 0.5),
            (1, 1, 12, 1, 20, 2, 0.5),
            (1, 3, 9, 2, 14, 1, 2),
            (2, 3, 12, 1, 6, 1, 1),
        ],
    ),
    insights.relocation_impact: (ALL, [("followed", 1, 1, 1, 20, 10)]),
    insights.daily_sales_calendar: (
        "category_id = 1 AND day IN ('2020-12-11', '2021-11-30')",
        [
            (1, date(2020, 12, 11), 10, 10, 20, 20, 0),
            (1, date(2021, 11, 30), 0, 0, 0, 50, 10),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("hundred"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_analysis_matches_hand_computed_result(spark, folder, job):
    predicate, expected = EXPECTED[job]
    assert_rows_equal(rows(job(spark, folder).filter(predicate)), expected)
