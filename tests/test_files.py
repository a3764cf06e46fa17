"""Test CSV and text file I/O. The malformed inputs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_matches_sql, rows
from tillhouse.loads import jobs
from tillhouse.sources.flat_files import scan_csv, write_csv
from tillhouse.sources.literals import literal_table
from tillhouse.sources.raw import RawTables
from tillhouse.sources.schemas import POS_TABLES, SCHEMAS
from tillhouse.sources.store import Store
from tillhouse.sources.till_export import scan_export_files

TEXTS = [
    *[None, "", " ", " 007 ", "\t", "null", "\\N", "#note", "a,b", "x" * 100_000],
    *['"', '""', '"a"', 'a"', ' "a" ', '",', "\\", '\\"', "a\\,b"],
    *["\n", "\r", "\r\n", "a\r", "a\n\nb", "﻿a", "a\x00b", "\x00", "é 🌾"],
]


@pytest.mark.parametrize("line_feeds", [True, False])
def test_csv_round_trip_preserves_strings(spark, tmp_path, line_feeds):
    texts = [text for text in TEXTS if line_feeds or "\n" not in (text or "")]
    values = [(text, text) for text in texts] + [(None, None), (None, ""), ("", None)]
    df = literal_table(spark, values, "first string, last string")
    write_csv(df, str(tmp_path / "texts"))
    assert rows(scan_csv(spark, str(tmp_path / "texts"), df.schema)) == rows(df)


@pytest.mark.parametrize(
    "content", ["id,name\nx,a\n", "id,name\n1\n", "id,name\n1,a,b\n", "name,id\n1,2\n"]
)
def test_scan_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_csv(spark, str(tmp_path), "id bigint, name string").collect()


@pytest.mark.parametrize("name, tasks", [("1", 9), ('"a ""b"", c"', 9), ('"a\nb"', 1)])
def test_csv_is_split_into_partitions_unless_multiline(spark, tmp_path, name, tasks):
    records = "".join(f"{key},{name}\n" for key in range(900))
    file_size = (tmp_path / "one.csv").write_text(f"id,name\n{records}")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", file_size // 9 + 1)
    df = scan_csv(session, str(tmp_path), "id bigint, name string")
    assert df.rdd.getNumPartitions() == tasks
    assert rows(df) == [(key, name.strip('"').replace('""', '"')) for key in range(900)]


def test_scan_csv_reads_crlf_line_endings(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes(b'id,name\r\n1,a\r\n2,"b\r\nc"\r\n')
    df = scan_csv(spark, str(tmp_path), "id bigint, name string", line_end="\r\n")
    assert rows(df) == [(1, "a"), (2, "b\r\nc")]


def test_export_row_ids_follow_file_order_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    lines = [f"line {number % 40}" for number in range(100, 0, -1)]
    for name in ("2020.csv", "2019.csv"):
        (tmp_path / name).write_text("\r\n".join(lines))
    expected = [(name, line) for name in ("2019.csv", "2020.csv") for line in lines]
    actual = rows(scan_export_files(session, str(tmp_path)))
    assert actual == [(row_id, *line) for row_id, line in enumerate(expected, 1)]


def test_warehouse_builds_directly_from_csv_files(spark, awkward_dir, tmp_path):
    for name in (*POS_TABLES, "product_rules", "catalog_edits"):
        write_csv(RawTables(spark, awkward_dir)[name], f"{tmp_path}/{name}.csv")
    assert_matches_sql(
        jobs.build_warehouse(spark, str(tmp_path)), jobs.build_warehouse, awkward_dir
    )


def test_loads_spreadsheet_csv_with_bom_and_crlf(spark, tmp_path):
    for name in POS_TABLES:
        header = ",".join(StructType.fromDDL(SCHEMAS[name]).names)
        records = '1,"Nuts,\r\nseeds"\r\n2,\r\n' if name == "pos_categories" else ""
        (tmp_path / f"{name}.csv").write_bytes(
            f"{header}\r\n{records}".encode("utf-8-sig")
        )
    output_dir = str(tmp_path / "typed")
    jobs.load_flat_files(spark, str(tmp_path), output_dir)
    assert rows(Store(spark, output_dir).read("pos_categories")) == [
        (1, "Nuts,\r\nseeds"),
        (2, None),
    ]


def test_imports_sales_exports_directly_from_raw_pos_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sales_export.parquet"):
        jobs.import_sales_exports(spark, str(tmp_path))
    (tmp_path / "sales_export").mkdir()
    (tmp_path / "sales_export" / "2021.csv").write_text(
        "order_date,...\n,,5,,,,,,1\ncut\n"
    )
    imported_df = jobs.import_sales_exports(spark, str(tmp_path))
    assert rows(imported_df.select("row_id", "status")) == [(2, "ok"), (3, "bad_shape")]
