"""Edge-case tests for the review jobs, using synthetic data and hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import assert_rows_equal, rows, write_store_from_orders, write_tables
from tillhouse.plans.catalog import Catalog
from tillhouse.quality import jobs as quality
from tillhouse.reviews import catalog, shoppers, trade
from tillhouse.sources.raw import RawTables
from tillhouse.sources.store import Store

MONDAYS = [date(2021, 2, day) for day in (1, 8, 15, 22)]
FEBRUARY = date(2019, 2, 28)
MARCH = date(2019, 3, 31)


@pytest.mark.parametrize("last, factor", [(290, 2), (900_000, 4), (49, 2)])
def test_unusual_days_excludes_current_day_from_baseline(spark, tmp_path, last, factor):
    sales = [(None, day, amount) for day, amount in zip(MONDAYS, [100, 100, 100, last])]
    input_dir = write_store_from_orders(tmp_path, [*sales, (None, "2021-02-02", 5)])
    assert rows(trade.unusual_days(spark, input_dir, factor)) == [
        (MONDAYS[3], last, 100)
    ]


@pytest.mark.parametrize(
    "job, expected",
    [
        (trade.order_count_growth, [(FEBRUARY, 1, None, None), (MARCH, 2, 1, None)]),
        (trade.weight_trend, [(FEBRUARY, 30, 30), (MARCH, 60, 45)]),
        (shoppers.card_use_trend, [(FEBRUARY, 1, 1), (MARCH, 0.5, 0.75)]),
        (
            shoppers.customer_type_trend,
            [("Retail", FEBRUARY, 30, 30), ("Retail", MARCH, 60, 45)],
        ),
    ],
)
def test_undated_orders_do_not_affect_monthly_trends(spark, tmp_path, job, expected):
    orders = [
        (None, None, 900),
        ("A", FEBRUARY, 30),
        ("A", MARCH, 30),
        (None, MARCH, 30),
    ]
    input_dir = write_store_from_orders(
        tmp_path, orders, pos_products=[(1, "Oats", None, None, 1)]
    )
    undated_row, *monthly_rows = rows(job(spark, input_dir))
    assert None in undated_row[:2]
    assert_rows_equal(monthly_rows, expected)


def test_recent_sales_exclude_future_dated_orders(spark, tmp_path):
    days = ["2021-10-02", "2021-10-03", "2021-12-31", "2030-01-01"]
    input_dir = write_tables(
        tmp_path,
        pos_products=[
            (key, day, None, None, 1, 1, False) for key, day in enumerate(days)
        ],
        pos_orders=[(key, None, day) for key, day in enumerate(days)],
        pos_lines=[(key, key, key, 1, 1, 1, 1) for key in range(4)],
    )
    assert rows(catalog.inactive_products_sold(spark, input_dir)) == [
        (1, days[1]),
        (2, days[2]),
    ]


def test_sales_are_recategorised_only_when_final_category_differs(spark, tmp_path):
    # The placeholder product's subcategory (26) changes category; product 1 leaves it, 3 joins it.
    input_dir = write_tables(
        tmp_path,
        pos_subcategories=[(26, "Moving", 1), (11, "Staying", 1), (12, "Apart", 3)],
        pos_products=[(1, None, None, 26), (2, None, None, 26), (3, None, None, 12)],
        catalog_edits=[
            {
                "edit_id": 1,
                "kind": "move_subcategory",
                "subcategory_id": 26,
                "to_category_id": 2,
            },
            {
                "edit_id": 2,
                "kind": "move_product",
                "product_id": 1,
                "to_subcategory_id": 11,
            },
            {
                "edit_id": 3,
                "kind": "move_product",
                "product_id": 3,
                "to_subcategory_id": 26,
            },
        ],
        pos_orders=[(1,)],
        pos_lines=[(key, 1, key or None, 1, 1, 1, 10**key) for key in range(4)],
    )
    assert rows(catalog.recategorised_sales(spark, input_dir)) == [
        (1, 2, 101),
        (3, 2, 1000),
    ]


def test_drafted_rules_change_only_products_sold_per_unit(spark, tmp_path):
    quantities = {
        1: [1, 2, 3, 0.5, 0.5],
        2: [1] * 4,
        3: [1, 0.5] * 3,
        4: [0.5] * 5,
        5: [2] * 5,
    }
    sales = [
        (product, quantity)
        for product in quantities
        for quantity in quantities[product]
    ]
    input_dir = write_tables(
        tmp_path,
        pos_products=[(product,) for product in quantities],
        product_rules=[(7, "each", None, None, None, 4, 5)],
        pos_orders=[(1,)],
        pos_lines=[(key, 1, *line, None, None, 1) for key, line in enumerate(sales)],
    )
    raw = RawTables(spark, input_dir)
    store = Store(spark)
    actual = rows(quality.propose_pricing_rules(spark, input_dir, store.root))
    assert actual == [
        (1, "PerPound", "Each", 5, 3, 5),
        (4, "Each", "PerPound", 5, 0, 5),
    ]

    rules = raw["product_rules"].unionByName(store.read("drafted_rules"))
    assert rows(rules.select("rule_id")) == [(7,), (8,)]
    per_unit_df = Catalog(raw.replacing(product_rules=rules)).prices.filter(
        "pricing_type = 'Each'"
    )
    assert rows(per_unit_df.select("product_id")) == [(1,), (4,), (5,), (2000,)]
