"""Tests for building, resuming, refreshing and publishing from the warehouse."""

from __future__ import annotations

from decimal import Decimal
from unittest.mock import patch

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, crash_after_writing, query, rows, stored
from tillhouse.loads import build, dashboard, jobs, publish, upkeep
from tillhouse.operators.integrity import IntegrityError
from tillhouse.plans.warehouse import TABLES, DerivedWarehouse, StoredWarehouse
from tillhouse.policy import Policy
from tillhouse.registry import discover_jobs, load_expected_sql
from tillhouse.sources.raw import RawTables
from tillhouse.sources.store import Store

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    return RawTables(spark, awkward_dir)


@pytest.fixture(scope="module")
def built(spark, raw):
    store = Store(spark)
    build.build_warehouse(raw, store)
    return store


@pytest.fixture(scope="module")
def whole(built):
    """Return each table's rows from an uninterrupted build, excluding the constraint report."""
    return {
        name: table
        for name, table in stored(built).items()
        if name != build.CONSTRAINTS
    }


def test_build_persists_constraint_report(built, awkward_dir):
    report = built.read(build.CONSTRAINTS)
    assert_matches_sql(report, JOBS["constraint_report"], awkward_dir)
    assert report.filter("violations > 0").count() == 3


def test_rebuild_overwrites_tables_with_identical_data(raw, built):
    before = stored(built)
    old_dirs = built.folders("lines")
    build.build_warehouse(raw, built)
    assert built.folders("lines") != old_dirs
    assert stored(built) == before


def test_duplicate_product_fails_build_and_preserves_previous_version(raw, built):
    old_dirs = built.folders("lines")
    products = raw["pos_products"]
    with pytest.raises(IntegrityError):
        build.build_warehouse(
            raw.replacing(pos_products=products.union(products)), built
        )
    assert built.folders("lines") == old_dirs


def test_build_resumes_after_crash_at_each_table(spark, raw, whole):
    store, committed_dirs = Store(spark), {}
    for index, table in enumerate(TABLES):
        with crash_after_writing(table):
            build.resume_build(raw, store)
        assert set(store.tables()) - {build.TRADE_SPEND} == set(TABLES[:index])
        committed_dirs = {
            name: store.folders(name) for name in store.tables()
        } | committed_dirs
    with pytest.raises(FileNotFoundError, match="lacks lines"):
        StoredWarehouse(store)
    assert build.resume_build(raw, store) == ["lines"]
    assert {name: store.folders(name) for name in committed_dirs} == committed_dirs
    assert stored(store) == whole


def test_resume_and_refresh_reject_policy_mismatch(spark, built, awkward_dir):
    mismatched_raw = RawTables(
        spark, awkward_dir, Policy(wholesale_threshold=Decimal(1))
    )
    for load in (build.resume_build, upkeep.merge_sales):
        with pytest.raises(ValueError, match="different policy"):
            load(mismatched_raw, built)


def test_refresh_matches_full_build_preserves_files_and_is_idempotent(
    spark, raw, whole
):
    store = Store(spark)
    initial_raw = raw.replacing(
        pos_orders=raw["pos_orders"].filter("year(order_date) = 2020")
    )
    build.build_warehouse(initial_raw, store, check=False)
    old_dirs = {*store.folders("orders"), *store.folders("lines")}
    for _ in range(2):
        upkeep.merge_sales(raw, store)
        assert stored(store) == whole
    assert old_dirs < {*store.folders("orders"), *store.folders("lines")}


def test_warehouse_analyses_match_raw_table_analyses(spark, built, awkward_dir):
    store = Store(spark)
    summary = rows(jobs.publish_warehouse_analyses(spark, built.root, store.root))
    control_columns = {
        analysis.__name__: column for analysis, column in publish.ANALYSES.items()
    }
    assert [row[0] for row in summary] == sorted(control_columns) and len(summary) == 18
    for name, row_count, control_total in summary:
        assert_matches_sql(store.read(name), JOBS[name], awkward_dir)
        control_values = query(awkward_dir, load_expected_sql(JOBS[name]))[
            control_columns[name]
        ]
        assert (row_count, control_total) == (
            len(control_values),
            pc.sum(control_values).as_py(),
        )


def test_empty_reports_are_published(spark, empty_dir):
    summary = rows(jobs.publish_exploration_reports(spark, empty_dir))
    assert [row[1:] for row in summary] == [(0, None)] * 17


def test_dashboard_extract_overwrites_only_selected_year_partition(
    spark, raw, built, awkward_dir
):
    store = Store(spark)
    extract = jobs.publish_dashboard_extract(spark, built.root, store.root)
    assert_matches_sql(extract, jobs.publish_dashboard_extract, awkward_dir)

    target_year_dirs = set(store.folders(dashboard.TABLE, [2020]))
    other_year_dirs = set(store.folders(dashboard.TABLE)) - target_year_dirs
    warehouse_without_sales = DerivedWarehouse(
        raw.replacing(pos_lines=raw["pos_lines"].limit(0))
    )
    with store.update() as update:
        dashboard.write_extract(warehouse_without_sales, update, [2020])
    assert set(store.folders(dashboard.TABLE)) == other_year_dirs
    restored = jobs.publish_dashboard_extract(spark, built.root, store.root, 2020)
    assert rows(restored) == rows(extract)


def test_extract_is_not_published_when_sales_do_not_reconcile(spark, built):
    def drop_one_order(warehouse, orders):
        return orders.filter("order_id != 5").withColumn(
            "customer_type", F.lit("Retail")
        )

    store = Store(spark)
    with patch.object(StoredWarehouse, "with_customer_type", drop_one_order):
        with pytest.raises(IntegrityError):
            jobs.publish_dashboard_extract(spark, built.root, store.root)
    assert store.tables() == []
