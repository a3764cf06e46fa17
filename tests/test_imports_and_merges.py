"""Test the tables written by imports, merges and cascades, including after failures and reruns."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from tests.support import crash_after_writing, query, rows, stored, write_tables
from tillhouse.loads import jobs
from tillhouse.quality.keys import find_foreign_key_violations
from tillhouse.registry import shared_relations
from tillhouse.sources.raw import RawTables
from tillhouse.sources.schemas import POS_TABLES
from tillhouse.sources.store import Store


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def run(spark, awkward_dir, store):
    return lambda job: job(spark, awkward_dir, store.root)


@pytest.mark.parametrize(
    "job",
    [
        jobs.import_sales_exports,
        jobs.import_product_list,
        jobs.append_sales_export,
        jobs.upsert_product_prices,
        jobs.apply_line_corrections,
    ],
)
def test_job_is_idempotent(run, store, job):
    run(job)
    before = stored(store)
    run(job)
    assert stored(store) == before


def test_load_flat_files_preserves_types_and_values(spark, run, store, awkward_dir):
    run(jobs.load_flat_files)
    for name in POS_TABLES:
        loaded_df = store.read(name)
        source_df = RawTables(spark, awkward_dir)[name]
        assert loaded_df.dtypes == source_df.dtypes
        assert repr(rows(loaded_df)) == repr(rows(source_df))


def test_import_writes_no_duplicates_and_quarantines_raw_text(
    spark, run, store, awkward_dir
):
    run(jobs.import_sales_exports)
    orders, lines, quarantine = store.read_all(
        ["orders", "lines", "quarantine"]
    ).values()
    assert rows(orders) == rows(
        jobs.split_export_headers(spark, awkward_dir).select(orders.columns)
    )
    assert (
        lines.select("line_id").distinct().count()
        == lines.filter("status = 'ok'").count()
    )
    export = RawTables(spark, awkward_dir)["sales_export"]
    assert set(rows(quarantine.select(export.columns))) < set(rows(export))
    assert rows(quarantine.select("status").distinct()) == [
        ("bad_shape",),
        ("bad_value",),
        ("no_order",),
    ]


def test_product_import_assigns_one_id_per_name(spark, samples, awkward_dir):
    for data_dir in (awkward_dir, str(samples / "sf0.01")):
        products = jobs.import_product_list(spark, data_dir)
        expected = query(data_dir, f"{shared_relations()} FROM listed_products")
        assert rows(products.select(expected.column_names)) == rows(expected)
        for level, parent_cols in (("category", []), ("subcategory", ["category"])):
            members = rows(
                products.select(f"{level}_id", level, *parent_cols).distinct()
            )
            assert all((key is None) == (name is None) for key, name, *_ in members)
            members = [member for member in members if member[0] is not None]
            assert (
                len(members)
                == len({m[0] for m in members})
                == len({m[1:] for m in members})
            )


@pytest.mark.parametrize(
    "job, step, table",
    [
        (jobs.append_sales_export, "tillhouse.loads.appends.append_export", "lines"),
        (
            jobs.apply_line_corrections,
            "tillhouse.loads.merges.merge_corrections",
            "lines",
        ),
        (
            jobs.upsert_product_prices,
            "tillhouse.loads.merges.upsert_prices",
            "products",
        ),
    ],
)
def test_interrupted_merge_preserves_existing_tables_and_can_be_retried(
    spark, run, store, awkward_dir, job, step, table
):
    with patch(step):
        run(job)
    before = stored(store)
    with crash_after_writing(table):
        run(job)
    assert {
        name: contents for name, contents in stored(store).items() if contents
    } == before
    assert rows(run(job)) == rows(job(spark, awkward_dir))


@pytest.mark.parametrize("stored_ids", [[1, 2, 4], [2**63 - 2]])
def test_appended_lines_get_unused_ids(spark, store, tmp_path, stored_ids):
    data_dir = write_tables(
        tmp_path,
        pos_orders=[(1,)],
        pos_lines=[
            {"line_id": key, "order_id": 1, "total_price": 1} for key in stored_ids
        ],
        sales_export=[(row_id, "2021.csv", ",,2,,,,,,1.00") for row_id in range(1, 5)],
    )
    jobs.append_sales_export(spark, data_dir, store.root)
    assert len(set(rows(store.read("lines").select("line_id")))) == len(stored_ids) + 4


def test_cascade_delete_preserves_other_rows_and_creates_no_orphans(
    spark, run, store, awkward_dir
):
    deleted = set(rows(run(jobs.cascade_delete)))
    raw = RawTables(spark, awkward_dir)
    assert {table for table, _ in deleted} == set(POS_TABLES)
    for name in POS_TABLES:
        expected = [row for row in rows(raw[name]) if (name, row[0]) not in deleted]
        assert repr(rows(store.read(name))) == repr(expected)
    after = raw.replacing(**store.read_all(POS_TABLES))
    assert set(rows(find_foreign_key_violations(after))) <= set(
        rows(find_foreign_key_violations(raw))
    )


def test_cascade_update_stores_one_customer_per_referenced_id(run, store):
    orders = run(jobs.cascade_update_customers)
    assert rows(store.read("customers")) == rows(
        orders.select("customer_id").distinct()
    )
