"""An incrementally updated warehouse must match a full rebuild from equivalent raw tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests import awkward
from tests.support import (
    assert_matches_sql,
    crash_after_writing,
    rows,
    stored,
    write_table,
    write_tables,
)
from tillhouse.loads import build, dashboard, jobs, merges, upkeep
from tillhouse.plans.warehouse import TABLES, StoredWarehouse
from tillhouse.quality import jobs as quality
from tillhouse.reports import jobs as reports
from tillhouse.reviews import deliveries
from tillhouse.sources.raw import RawTables
from tillhouse.sources.schemas import POS_TABLES
from tillhouse.sources.store import Store
from tillhouse.streaming import jobs as streams

BUILD_INPUTS = (*POS_TABLES, *jobs.RULE_TABLES)


def build_store_with_extract(raw: RawTables) -> Store:
    store = Store(raw.spark)
    build.build_warehouse(raw, store, check=False)
    jobs.publish_dashboard_extract(raw.spark, store.root, store.root)
    return store


def read_derived_tables(store: Store) -> dict[str, list]:
    table_names = (*TABLES, build.TRADE_SPEND, dashboard.TABLE)
    return {name: rows(df) for name, df in store.read_all(table_names).items()}


def write_table_subset(path: Path, *table_names: str) -> str:
    """Write the named tables from the edge-case dataset and return their directory."""
    tables = awkward.tables()
    for name in table_names:
        write_table(path / f"{name}.parquet", name, tables[name])
    return str(path)


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    return RawTables(spark, awkward_dir)


@pytest.fixture(scope="module")
def fresh(raw):
    return build_store_with_extract(raw)


def test_refresh_applies_late_arriving_facts_and_catalog_changes(
    spark, raw, fresh, tmp_path
):
    initial = awkward.tables()
    initial["pos_lines"] = initial["pos_lines"][::2]
    initial["pos_orders"] = initial["pos_orders"][::2]
    unchanged = initial["pos_products"][::3]
    changed = initial["pos_products"][1::3]
    initial["pos_products"] = unchanged + [
        (row[0], "Was trade", None, 6, 1) for row in changed
    ]
    store = build_store_with_extract(
        RawTables(spark, write_tables(tmp_path, **initial))
    )

    before = stored(store)
    with crash_after_writing("customers"):
        upkeep.merge_sales(raw, store)
    assert stored(store) == before
    jobs.refresh_warehouse_year(spark, raw.folder, store.root)
    assert read_derived_tables(store) == read_derived_tables(fresh)


def test_jobs_require_only_relevant_rule_tables(spark, raw, fresh, tmp_path):
    input_dir = write_table_subset(tmp_path, *POS_TABLES)
    refreshed = jobs.refresh_warehouse_year(spark, input_dir)
    assert_matches_sql(refreshed, jobs.refresh_warehouse_year, raw.folder)
    with pytest.raises(FileNotFoundError, match="catalog_edits, product_rules"):
        jobs.refresh_warehouse_year(spark, input_dir, fresh.root)

    report = quality.constraint_report(
        spark, write_table_subset(tmp_path, "catalog_edits")
    )
    assert_matches_sql(report, quality.constraint_report, raw.folder)


def test_corrections_match_full_rebuild_regardless_of_batching(spark, raw):
    standalone_store = Store(spark)
    jobs.apply_line_corrections(spark, raw.folder, standalone_store.root)
    corrected = merges.settled_lines(standalone_store.read("lines")).filter(
        "NOT voided"
    )
    expected = read_derived_tables(
        build_store_with_extract(raw.replacing(pos_lines=corrected))
    )

    store = build_store_with_extract(raw)
    corrections = raw["line_corrections"]
    for predicate in ("voided", "NOT voided"):
        upkeep.merge_corrections(
            raw.replacing(line_corrections=corrections.filter(predicate)), store
        )
    assert read_derived_tables(store) == expected
    upkeep.merge_corrections(raw, store)
    upkeep.merge_sales(raw, store)
    assert read_derived_tables(store) == expected


def test_correction_rewrites_only_affected_year_partitions(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        pos_categories=[(6, "Whls_Grocery")],
        pos_subcategories=[(1, "Sacks", 6)],
        pos_products=[(1, "Oats", None, 1, 2)],
        pos_orders=[
            (1, "A", "2019-05-01"),
            (2, "B", "2020-05-01"),
            (3, "A", "2021-05-01"),
        ],
        pos_lines=[(key, key, 1, None, None, None, 10) for key in (1, 2, 3)],
        line_corrections=[(1, 3, "2021-06-01 10:00", False, 3, 1, None, 70)],
    )
    store = build_store_with_extract(RawTables(spark, input_dir))
    old_dirs = store.folders("lines", [2019, 2020]), store.folders(
        dashboard.TABLE, [2020]
    )
    extract = jobs.refresh_after_corrections(spark, input_dir, store.root).orderBy(
        "order_date"
    )
    actual = rows(extract.select("customer_type", "sales", "pounds"), ordered=True)
    assert actual == [("Wholesale", 10, 5), ("Retail", 10, 5), ("Wholesale", 70, 35)]
    assert old_dirs == (
        store.folders("lines", [2019, 2020]),
        store.folders("daily_sales", [2020]),
    )


def test_export_merge_is_incremental_and_idempotent(spark, raw, fresh, tmp_path):
    job = jobs.merge_exports_into_warehouse
    store = Store(spark)
    job(
        spark,
        write_table_subset(tmp_path / "sales", *BUILD_INPUTS, "sales_export"),
        store.root,
    )
    merged = job(
        spark,
        write_table_subset(tmp_path / "list", *BUILD_INPUTS, "product_export"),
        store.root,
    )
    assert_matches_sql(merged, job, raw.folder)
    assert all(store.read(name).schema == fresh.read(name).schema for name in TABLES)
    assert store.read("lines").groupBy("line_id").count().filter("count > 1").isEmpty()

    before = stored(store)
    job(spark, raw.folder, store.root)
    assert stored(store) == before and before["quarantine"]


def test_warehouse_built_from_exports_supports_reports_and_incremental_loads(
    spark, raw, tmp_path
):
    input_dir = write_table_subset(
        tmp_path, "sales_export", "product_export", "product_rules"
    )
    store = Store(spark)
    jobs.build_warehouse_from_exports(spark, input_dir, store.root)
    records = jobs.import_sales_exports(spark, raw.folder)
    total = reports.annual_sales(spark, store.root).filter("is_total").select("sales")
    assert rows(total) == rows(
        records.filter("status = 'ok'").groupBy().sum("total_price")
    )
    assert store.read("quarantine").count() == records.filter("status != 'ok'").count()
    assert rows(store.read("set_aside")) == rows(
        raw["product_export"].filter("product_id IS NULL")
    )
    violations = dict(
        rows(store.read(build.CONSTRAINTS).select("constraint_name", "violations"))
    )
    assert violations["fk_lines_orders"] == 0

    write_table(
        tmp_path / "sales_export.parquet",
        "sales_export",
        [(1, "n", ",,555,N,777,,,,80")],
    )
    product_rows = [(1, 777, None, None, "Lentils", "1", "$4")]
    write_table(tmp_path / "product_export.parquet", "product_export", product_rows)
    merged = jobs.merge_exports_into_warehouse(spark, input_dir, store.root).filter(
        "order_id = 555"
    )
    assert rows(merged.select("customer_id", "product_id", "pounds")) == [
        ("N", 777, 20)
    ]


def test_changes_cascade_through_all_foreign_keys_to_reports(spark, fresh, tmp_path):
    order_items = [(1, 1), (2, 1), (2, 2), (3, 1)]
    input_dir = write_tables(
        tmp_path,
        pos_categories=[(6, "Whls_Grocery"), (9, "Events")],
        pos_subcategories=[(1, "Sacks", 6), (2, "Classes", 9)],
        pos_products=[(1, "Oats", None, 1, 2), (2, "Class", None, 2, 30)],
        pos_orders=[
            (1, "A", "2019-05-01"),
            (2, "B", "2020-05-01"),
            (3, "C", "2021-12-01"),
        ],
        pos_lines=[
            (key, *line, None, None, None, 40) for key, line in enumerate(order_items)
        ],
        card_replacements=[(1, "A", "B")],
    )
    store = Store(spark)
    deletions = {"categories": [9], "locations": [2]}
    key_updates = {
        "customers": [["B", "Z"], ["C", "Unknown"]],
        "locations": [[None, 7]],
    }
    jobs.cascade_warehouse_changes(spark, input_dir, store.root, deletions, key_updates)

    assert all(store.read(name).schema == fresh.read(name).schema for name in TABLES)
    assert rows(store.read("customers").drop("cohort_month")) == [
        ("C", "Retail", "AssignCohort"),
        ("Unknown", "Retail", None),
        ("Z", "Wholesale", "2019-Q2"),
    ]
    assert rows(store.read(build.TRADE_SPEND)) == [("Z", 1, 80)]
    site_sales = reports.sales_per_sqft(spark, store.root).select(
        "location_id", "sales", "sqft"
    )
    assert rows(site_sales) == [(7, 40, 800)] * 2
    assert StoredWarehouse(store).policy.sites[0].location_id == 7
    with pytest.raises(ValueError, match="no table shelves"):
        jobs.cascade_warehouse_changes(spark, input_dir, store.root, {"shelves": [1]})


@pytest.mark.parametrize(
    "job",
    [
        jobs.append_sales_export,
        jobs.upsert_product_prices,
        jobs.apply_line_corrections,
        jobs.cascade_update_customers,
        jobs.import_sales_exports,
        jobs.import_product_list,
        deliveries.archive_orders,
        streams.stream_customer_dimension,
    ],
)
def test_standalone_load_rejects_warehouse_as_output(spark, raw, fresh, job):
    with pytest.raises(ValueError, match="holds a warehouse"):
        job(spark, raw.folder, fresh.root)
