"""Test the physical plan properties that drive the cost of recurring reports on a large cluster."""

from __future__ import annotations

import re

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tillhouse.insights import jobs as insights
from tillhouse.loads import jobs as loads
from tillhouse.plans import jobs as plans
from tillhouse.quality import jobs as quality
from tillhouse.reports import jobs as reports
from tillhouse.reviews import catalog


@pytest.fixture
def plan(spark_at_scale, awkward_dir):
    spark_at_scale.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda job: get_physical_plan(job(spark_at_scale, awkward_dir))


def test_monthly_aov_prunes_columns_and_aggregates_before_shuffle(plan):
    plan_text = plan(reports.monthly_aov)
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan_text)) == [
        "order_id:bigint,order_date:date",
        "order_id:bigint,total_price:decimal(8,2)",
    ]
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(order_id.*\n\W*(\w+)", plan_text
    )
    assert shuffle_inputs == ["HashAggregate", "HashAggregate"]


def test_date_filter_is_pushed_down_to_scan(plan):
    assert "GreaterThanOrEqual(order_date,2021-06-22)" in plan(
        insights.relocation_impact
    )


def test_top_products_scans_lines_once_and_avoids_full_sort(plan):
    plan_text = plan(reports.top_products)
    assert plan_text.count("pos_lines.parquet") == 1
    assert "TakeOrderedAndProject(limit=21" in plan_text


@pytest.mark.parametrize(
    "job",
    [
        reports.annual_sales,
        reports.retail_cohort_revenue,
        insights.wholesale_threshold_sensitivity,
    ],
)
def test_lines_and_orders_are_scanned_once_without_sort_aggregate(plan, job):
    plan_text = plan(job)
    assert (
        plan_text.count("pos_lines.parquet"),
        plan_text.count("pos_orders.parquet"),
    ) == (1, 1)
    assert "SortAggregate" not in plan_text


def test_lines_are_filtered_by_semi_join_on_order_id(plan):
    plan_text = plan(catalog.inactive_products_sold)
    assert "LeftAnti" not in plan_text and re.search(
        r"Join \[order_id.*LeftSemi", plan_text
    )


@pytest.mark.parametrize(
    "job", [reports.annual_sales, reports.top_products, reports.loyalty_summary]
)
def test_unbounded_tables_are_not_broadcast_above_threshold(plan, job):
    assert "Broadcast" not in plan(job)


@pytest.mark.parametrize(
    "job, expected, avoided",
    [
        (plans.clean_order_lines, "BroadcastHashJoin.*LeftAnti", "hashpartitioning"),
        (insights.product_price_history, "ShuffledHashJoin", "SortMergeJoin"),
        (
            quality.check_primary_keys,
            r"BroadcastHashJoin.*line_id.*LeftSemi",
            "SortMergeJoin",
        ),
    ],
)
def test_join_strategy_avoids_shuffle_or_sort_when_size_allows(
    spark_at_mid_scale, samples, job, expected, avoided
):
    data_dir = str(samples / "sf0.01")
    result_df = job(spark_at_mid_scale, data_dir)
    assert re.search(expected, get_physical_plan(result_df))
    assert avoided not in get_physical_plan(result_df)
    assert_matches_sql(result_df, job, data_dir)


def test_export_line_is_split_once(plan):
    assert plan(loads.split_export_headers).count("split(raw_line") == 1
