"""Check that warehouse loads and analyses avoid unnecessary shuffles, sorts and memory use."""

from __future__ import annotations

import re
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, get_physical_plan, rows, write_tables
from tillhouse.insights import jobs as insights
from tillhouse.loads import build, jobs
from tillhouse.loads.revision import revising
from tillhouse.operators.edits import MAX_ID, MIN_ID
from tillhouse.operators.id_sets import filter_by_ids, build_id_set
from tillhouse.plans.sales import Sales
from tillhouse.sources.literals import literal_table
from tillhouse.sources.raw import RawTables
from tillhouse.sources.store import Store

LINES, ORDERS, PRODUCTS = 24_000, 12_000, 6_000


def build_test_store(raw: RawTables) -> Store:
    store = Store(raw.spark)
    build.build_warehouse(raw, store, check=False)
    return store


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write in the block, published or only staged."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


@pytest.fixture(scope="module")
def busy(spark_at_mid_scale, tmp_path_factory) -> RawTables:
    """Return raw tables whose orders, products and lines all exceed the broadcast threshold."""
    folder = write_tables(
        tmp_path_factory.mktemp("busy"),
        pos_products=[
            (key, f"Item {key}", None, key % 5, 1 + key % 9) for key in range(PRODUCTS)
        ],
        pos_orders=[
            (key, f"C{key % 50}", f"{2020 + key % 2}-05-01") for key in range(ORDERS)
        ],
        pos_lines=[
            (key, key // 2, key % PRODUCTS, 1, None, None, 9) for key in range(LINES)
        ],
    )
    return RawTables(spark_at_mid_scale, folder)


def test_date_based_analyses_do_not_depend_on_orders_table(spark, awkward_dir):
    store = build_test_store(RawTables(spark, awkward_dir))
    store.replace(orders=store.read("orders").limit(0))
    for job in (
        insights.category_margin,
        insights.price_volume_bridge,
        insights.product_abc_classes,
        insights.category_best_sellers,
        insights.product_price_history,
        insights.daily_sales_calendar,
    ):
        assert_matches_sql(job(spark, store.root), job, awkward_dir)


def test_repurchase_intervals_shuffles_purchases_once(spark, awkward_dir):
    plan_lines = get_physical_plan(
        insights.repurchase_intervals(spark, awkward_dir)
    ).splitlines()
    shuffles = [line for line in plan_lines if "Exchange hashpartitioning" in line]
    assert sum("customer_id" in line and "product_id" in line for line in shuffles) == 1


def test_order_totals_are_reused_until_lines_change(spark, awkward_dir):
    baseline = Sales.from_raw(RawTables(spark, awkward_dir)).narrowed("order_date")
    preaggregated = baseline.totalled()
    columns = ["order_id", "order_date", "sales"]
    assert "Join" not in get_physical_plan(preaggregated.order_totals())
    for transform in (
        lambda sales: sales,
        lambda sales: sales.where_line("line_id % 2 = 0"),
    ):
        actual, expected = (
            transform(sales).order_totals() for sales in (preaggregated, baseline)
        )
        assert rows(actual.select(columns)) == rows(expected.select(columns))


@pytest.mark.parametrize("scale", ["spark", "spark_at_scale"])
def test_id_set_is_exact_for_boundary_ids(request, scale):
    def make_ids_df(ids):
        return literal_table(request.getfixturevalue(scale), zip(ids), "id bigint")

    included = [MIN_ID, -65, -1, 0, 63, 63, 64, MAX_ID]
    excluded = [MIN_ID + 1, -64, 1, 127, None]
    all_ids_df = make_ids_df(included + excluded)
    id_set = build_id_set(
        all_ids_df, "id", without=[make_ids_df(excluded), make_ids_df([2, 1, 10**12])]
    )
    assert rows(filter_by_ids(all_ids_df, "id", id_set)) == list(zip(included))


def test_year_refresh_does_not_shuffle_by_line_id(busy):
    with written_plans() as plans:
        customers = jobs.refresh_warehouse_year(busy.spark, busy.folder)
    assert_matches_sql(customers, jobs.refresh_warehouse_year, busy.folder)
    assert not any(re.search(r"hashpartitioning\(.*line_id", plan) for plan in plans)
    load_plans = [plan for plan in plans if "AS pounds_sold" in plan]
    assert len(load_plans) == 2
    assert all(re.search("BroadcastHashJoin.*LeftSemi", plan) for plan in load_plans)


def test_dashboard_extract_limits_lines_aggregated_per_task(busy):
    with (
        written_plans() as plans,
        patch("tillhouse.operators.joins.FACTS_PER_TASK", 500),
    ):
        extract = jobs.publish_dashboard_extract(busy.spark, busy.folder)
    assert_matches_sql(extract, jobs.publish_dashboard_extract, busy.folder)
    partition_match = re.search(
        r"hashpartitioning\(order_id\S+ (\d+)\), REPARTITION_BY_NUM", plans[-1]
    )
    assert int(partition_match[1]) >= LINES / 500


def test_removing_lines_does_not_sort_remaining_lines_by_year(busy):
    store = build_test_store(busy)
    delete_condition = "line_id % 4 != 0"
    expected = rows(store.read("lines").filter(f"NOT {delete_condition}"))
    with (
        revising(store, busy.policy) as revision,
        patch.object(
            DataFrameWriter, "partitionBy", side_effect=AssertionError("sorted by year")
        ),
    ):
        revision.remove_lines(
            store.read("lines").filter(delete_condition).select("line_id")
        )
    assert expected and rows(store.read("lines", [2020])) == expected
    assert store.read("lines", [2021]).isEmpty()


def test_small_price_update_in_large_catalog_does_not_shuffle_lines(busy):
    price = F.expr("CASE product_id WHEN 1 THEN 3 WHEN 2 THEN NULL ELSE price_each END")
    store = build_test_store(busy)
    before = rows(store.read("lines"))
    with revising(store, busy.policy) as revision, written_plans() as plans:
        revision.replace_catalog(
            products=store.read("products").withColumn("price_each", price)
        )
    rewrite_plans = [plan for plan in plans if "AS pounds_sold" in plan]
    assert rewrite_plans and not any(
        "hashpartitioning" in plan for plan in rewrite_plans
    )
    rebuilt_store = build_test_store(
        busy.replacing(
            pos_products=busy["pos_products"].withColumn("price_each", price)
        )
    )
    assert rows(store.read("lines")) == rows(rebuilt_store.read("lines")) != before
