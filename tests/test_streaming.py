"""Batch boundaries, arrival order, crashes and replayed batches must not change a result."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.support import (
    assert_matches_sql,
    crash_after_writing,
    rows,
    write_table,
    write_tables,
)
from tillhouse.loads.merges import store_correctable_lines
from tillhouse.policy import Policy
from tillhouse.sources import scratch
from tillhouse.sources.raw import RawTables
from tillhouse.sources.store import Store
from tillhouse.streaming import customers, jobs, sales
from tillhouse.streaming.runtime import LandingZone, run_available_now


class Till:
    """Test harness that lands input files and restarts the streaming job on every run."""

    def __init__(self, spark, base_dir: Path, job):
        self.store = Store(spark, base_dir / "store")
        self._folder = base_dir / "landing"
        self._job = partial(job, LandingZone(spark, str(self._folder)), self.store)
        self._files = 0

    def land(self, **tables) -> None:
        self._files += 1
        for name, table_rows in tables.items():
            write_table(
                self._folder / name / f"{self._files}.parquet", name, table_rows
            )

    def run(self, **tables) -> None:
        self.land(**tables)
        run_available_now(self._job())

    def crash_before_spark_notes_the_batch(self) -> None:
        writer = self._job()
        original_publish = Store._publish

        def publish_and_crash(store, state):
            original_publish(store, state)
            raise RuntimeError("power cut")

        with patch.object(Store, "_publish", publish_and_crash):
            with pytest.raises(Exception, match="power cut"):
                run_available_now(writer)


VISITS = customers.build_sessions_table()

# Job -> (stream factory, input tables, one of its output tables, result reader).
STREAMS = {
    jobs.stream_export_ingest: (
        lambda raw: sales.ingest_exports,
        ["sales_export"],
        "quarantine",
        sales.ingest_summary,
    ),
    jobs.stream_daily_sales: (
        lambda raw: sales.daily_sales,
        ["pos_lines", "pos_orders"],
        "daily_sales",
        sales.DAILY_SALES.read,
    ),
    jobs.stream_product_totals: (
        lambda raw: partial(sales.product_totals, raw=raw),
        ["pos_lines"],
        "product_totals",
        lambda store: sales.PRODUCT_TOTALS.read(store).drop("batch"),
    ),
    jobs.stream_line_corrections: (
        lambda raw: sales.line_corrections,
        ["line_corrections"],
        "lines",
        sales.corrected_order_totals,
    ),
    jobs.stream_customer_dimension: (
        lambda raw: partial(customers.customer_dimension, policy=raw.policy),
        ["pos_orders"],
        "customers",
        customers.CUSTOMERS_LEDGER.read,
    ),
    jobs.stream_customer_visits: (
        lambda raw: partial(customers.customer_visits, policy=raw.policy),
        ["pos_orders"],
        "visits",
        VISITS.read,
    ),
    jobs.stream_wholesale_alerts: (
        lambda raw: partial(customers.wholesale_alerts, raw=raw),
        ["pos_lines"],
        "trade_spend",
        lambda store: store.read("alerts"),
    ),
}


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_despite_reordering_and_crashes(
    spark, awkward_dir, tmp_path, job
):
    make_stream, input_tables, output_table, read_result = STREAMS[job]
    raw = RawTables(spark, awkward_dir)
    shuffled = awkward.tables()
    if job is jobs.stream_wholesale_alerts:
        shuffled["pos_lines"].sort(key=lambda line: line[0])
    harness = Till(spark, tmp_path, make_stream(raw))
    if job is jobs.stream_line_corrections:
        store_correctable_lines(raw["pos_lines"], harness.store)

    def get_batch(index: int) -> dict[str, list]:
        sizes = {name: len(shuffled[name]) // 3 + 1 for name in input_tables}
        return {
            name: shuffled[name][index * size :][:size] for name, size in sizes.items()
        }

    harness.land(**get_batch(0))
    harness.crash_before_spark_notes_the_batch()
    harness.run()
    with crash_after_writing(output_table):
        harness.run(**get_batch(1))
    harness.run(**get_batch(2))
    assert_matches_sql(read_result(harness.store), job, awkward_dir)


def deliveries(keys: range) -> dict[str, list]:
    """Generate an order, line and correction per key, using the key as customer and product ID."""
    return {
        "pos_orders": [
            (key, key, date.fromordinal(737_000 + key), "10:00:00") for key in keys
        ],
        "pos_lines": [(key, key, key, 1, 1, 1, 80) for key in keys],
        "line_corrections": [
            (key, key * 7 % 50, "2021-01-01 10:00", True) for key in keys
        ],
    }


@pytest.mark.parametrize(
    "job", [job for job in STREAMS if job is not jobs.stream_export_ingest]
)
def test_rows_written_per_batch_do_not_grow_with_history(spark, tmp_path, job):
    make_stream, input_tables, _, _ = STREAMS[job]
    catalog = {
        "pos_categories": [(6, "Whls_Grocery")],
        "pos_subcategories": [(1, "Sacks", 6)],
        "pos_products": [(key, "Oats", None, 1, 2) for key in range(600)],
    }
    raw = RawTables(
        spark, write_tables(tmp_path / "raw", **catalog, **deliveries(range(600)))
    )
    harness = Till(spark, tmp_path, make_stream(raw))
    row_counts = []
    if job is jobs.stream_line_corrections:
        store_correctable_lines(raw["pos_lines"], harness.store)
    for keys in (range(50), range(50, 55), range(55, 550), range(550, 555)):
        harness.run(**{name: deliveries(keys)[name] for name in input_tables})
        files = Path(harness.store.root).rglob("*.parquet")
        row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
    assert row_counts[3] - row_counts[2] == row_counts[1] - row_counts[0] in (5, 10)


def test_backlog_respects_max_files_and_cleans_up_staging(spark, empty_dir, tmp_path):
    staging_dir = Path(
        scratch.get_scratch_dir(spark).removeprefix("file:"), "tillhouse", "staged"
    )
    before = set(staging_dir.glob("*"))
    store = Store(spark, tmp_path / "store")
    for key in range(3):
        write_table(
            tmp_path / "pos_orders" / f"{key}.parquet", "pos_orders", [(key, "A")]
        )
    df = jobs.stream_customer_dimension(
        spark, empty_dir, store.root, str(tmp_path), max_files=1
    )
    assert (rows(df)[0][1], store.mark("batch")) == (3, 2)
    assert set(staging_dir.glob("*")) == before


def test_line_is_buffered_until_order_header_arrives(spark, tmp_path):
    harness = Till(spark, tmp_path, sales.daily_sales)
    harness.run(pos_lines=[{"line_id": 1, "order_id": 5, "total_price": 3}])
    assert rows(sales.DAILY_SALES.read(harness.store)) == []
    harness.run(pos_orders=[(5, None, "2021-01-01")] * 2)
    assert rows(sales.DAILY_SALES.read(harness.store)) == [
        (date(2021, 1, 1), 3, 1, 1, 3.0)
    ]


def test_late_order_merges_sessions_across_year_boundary(spark, tmp_path):
    harness = Till(spark, tmp_path, partial(customers.customer_visits, policy=Policy()))
    times = [
        ("2020-12-31", "23:40:00"),
        ("2021-01-01", "00:40:00"),
        ("2021-01-01", "01:10:01"),
    ]
    harness.run(
        pos_orders=[(key, "A", *event_time) for key, event_time in enumerate(times)]
    )
    assert VISITS.read(harness.store).count() == 3
    harness.run(pos_orders=[(9, "A", "2021-01-01", "00:10:00")])
    assert rows(VISITS.read(harness.store)) == [
        ("A", datetime(2020, 12, 31, 23, 40), datetime(2021, 1, 1, 0, 40), 3),
        ("A", datetime(2021, 1, 1, 1, 10, 1), datetime(2021, 1, 1, 1, 10, 1), 1),
    ]


def test_alert_uses_spend_across_batches_and_is_not_retracted_or_duplicated(
    spark, tmp_path
):
    raw_dir = write_tables(
        tmp_path / "raw",
        pos_categories=[(6, "Whls_Grocery")],
        pos_subcategories=[(1, "Sacks", 6)],
        pos_products=[(1, "Oats", None, 1)],
        pos_orders=[(1, "A")],
    )
    harness = Till(
        spark,
        tmp_path,
        partial(customers.wholesale_alerts, raw=RawTables(spark, raw_dir)),
    )
    for amounts in ({1: 75}, {2: 1, 3: -70}, {4: 500}):
        harness.run(
            pos_lines=[(key, 1, 1, None, None, None, amounts[key]) for key in amounts]
        )
    assert rows(harness.store.read("alerts")) == [("A", 2, 1, 76)]


def test_backfill_resumes_after_crash_and_is_idempotent(spark, awkward_dir, tmp_path):
    job = jobs.stream_export_ingest
    with crash_after_writing("quarantine"):
        job(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), job, awkward_dir)


def test_job_streams_from_landing_dir_then_rejects_backfill(spark, empty_dir, tmp_path):
    output_dir = str(tmp_path / "store")
    landing_dir = tmp_path / "landing"
    for day in (1, 2):
        line = {"line_id": day, "order_id": 1, "total_price": 3}
        write_table(
            landing_dir / "pos_lines" / f"day-{day}" / "till.parquet",
            "pos_lines",
            [line],
        )
        totals = jobs.stream_product_totals(
            spark, empty_dir, output_dir, str(landing_dir)
        )
        assert rows(totals) == [(2000, "No Product", day, 3 * day, 0)]
    with pytest.raises(ValueError, match="twice"):
        jobs.stream_product_totals(spark, empty_dir, output_dir)


def test_job_streams_from_landing_dir_after_backfill(spark, tmp_path):
    history_dir = write_tables(tmp_path / "raw", pos_orders=[(1, "A", "2021-05-01")])
    output_dir = str(tmp_path / "store")
    landing_dir = tmp_path / "landing"
    jobs.stream_customer_dimension(spark, history_dir, output_dir)
    duplicate_and_late_rows = [(1, "A", "2021-05-01"), (2, "A", "2020-01-01")]
    write_table(
        landing_dir / "pos_orders" / "till.parquet",
        "pos_orders",
        duplicate_and_late_rows,
    )
    df = jobs.stream_customer_dimension(
        spark, history_dir, output_dir, str(landing_dir)
    )
    assert rows(df) == [("A", 2, date(2020, 1, 1), date(2021, 5, 1), "2020-Q1")]
