"""Tests for WARC I/O. All archives, including the nested and corrupt ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
from itertools import accumulate

import pytest

from tests.llm.support import add_conflicting_columns, table
from tests.support import assert_matches_sql, rows
from tillhouse.llm import jobs
from tillhouse.llm.warc_reader import read_archives
from tillhouse.llm.warc_writer import write_archives

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(payload: bytes, extra_headers: bytes = b"") -> bytes:
    header_template = b"WARC/1.0\r\nWARC-Type: resource\r\n%scontent-length: %d\r\n\r\n"
    return header_template % (extra_headers, len(payload)) + payload + b"\r\n\r\n"


def stored_member(content: bytes) -> bytes:
    """Return an uncompressed gzip member, so that nested members appear verbatim in its bytes."""
    return gzip.compress(content, compresslevel=0, mtime=0)


@pytest.mark.parametrize(
    "pack, range_bytes", [(bytes, 97), (bytes, 1 << 20), (stored_member, 700)]
)
def test_records_nested_in_payloads_are_not_parsed(spark, tmp_path, pack, range_bytes):
    nested = b"".join(pack(make_warc_record(b"inner %d" % i)) for i in range(12))
    # In the third payload, the last nested record ends at the same offset as the outer record.
    payloads = [b"", nested, nested[:-4], b"WARC/1.1\r\nContent-Length: 99999\r\n\r\n"]
    payloads.append(bytes(range(256)))
    records = [pack(make_warc_record(payload)) for payload in payloads]
    records.append(
        pack(
            make_warc_record(b"last", b"Note: " + b"long " * 1200 + b"\r\n folded\r\n")
        )
    )
    folder = tmp_path / "a folder 100%"
    folder.mkdir()
    (folder / "nested.warc").write_bytes(b"".join(records))

    records_df = read_archives(spark, str(folder), range_bytes).select(
        "offset", "length", "payload"
    )
    sizes = list(map(len, records))
    assert rows(records_df) == list(
        zip(accumulate([0, *sizes]), sizes, [*payloads, b"last"])
    )


def test_remainder_of_corrupt_file_is_reported_as_unreadable(spark, tmp_path):
    valid_record = make_warc_record(b"x" * 45)
    files = {
        "cut": valid_record + valid_record[:-9],
        "garbled": valid_record + b"junk" + valid_record * 3,
        "wrong": b"?" + valid_record,
        "zipped whole": stored_member(valid_record * 99),
        "empty": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_archives(spark, str(tmp_path), range_bytes=len(valid_record))
    assert [
        (row[0].rpartition("/")[2], *row[1:4])
        for row in rows(records_df.drop("headers"))
    ] == [
        ("cut", 0, len(valid_record), "resource"),
        ("cut", len(valid_record), len(valid_record) - 9, "unreadable"),
        ("garbled", 0, len(valid_record), "resource"),
        ("garbled", len(valid_record), 3 * len(valid_record) + 4, "unreadable"),
        ("wrong", 0, len(valid_record) + 1, "unreadable"),
        ("zipped whole", 0, len(files["zipped whole"]), "unreadable"),
    ]


def test_round_trip_handles_edge_case_pages(spark_at_scale, tmp_path):
    nested_record = make_warc_record(b"\r\n\r\n").decode()
    long_html = "é🌾\0" * 500_000
    values = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/\r\nWARC-Type: x", nested_record),
    ]
    values += [
        (4, "u", long_html),
        (-5, "v", long_html),
        (4, "u", long_html),
        (None, "w", "lost"),
    ]
    folder = str(tmp_path / "archives")
    write_archives(
        add_conflicting_columns(table(spark_at_scale, values, PAGE_SCHEMA)),
        folder,
        min_revisit_bytes=1,
    )

    records = read_archives(spark_at_scale, folder, range_bytes=1 << 20).collect()
    pages = {int(row.headers["page-id"]): row for row in records}
    assert len(records) == 5
    assert {
        key: (x.record_type, x.target_uri, x.payload.decode())
        for key, x in pages.items()
    } == {
        -5: ("revisit", "v", ""),
        1: ("response", "urn:page:1", ""),
        2: ("response", "urn:page:2", ""),
        3: ("response", "http://a/%0D%0AWARC-Type:%20x", nested_record),
        4: ("response", "u", long_html),
    }
    digest = base64.b32encode(hashlib.sha1(long_html.encode()).digest()).decode()
    assert pages[-5].refers_to == pages[4].record_id
    assert pages[-5].headers["warc-payload-digest"] == f"sha1:{digest}"


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path / "archives"))
    assert rows(read_archives(spark, str(tmp_path / "archives"))) == []


def test_job_matches_reference_sql(spark, samples):
    job = jobs.archive_round_trip
    folder = str(samples / "sf0.01")
    assert_matches_sql(job(spark, folder), job, folder)


def test_revisits_of_hot_payload_report_original_length(spark_at_scale, tmp_path):
    pages = [(key, "u", "same" if key % 2 else None) for key in range(100)]
    table(spark_at_scale, pages, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = rows(
        jobs.archive_round_trip(spark_at_scale, str(tmp_path)).drop("payload_digest")
    )
    revisits = [(key, 4 * (key % 2), "revisit", 98 + key % 2) for key in range(98)]
    assert actual == [*revisits, (98, 0, "response", None), (99, 4, "response", None)]
