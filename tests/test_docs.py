"""Check that the job and table reference docs stay in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from tests.support import query
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.registry import discover_jobs, load_expected_sql, get_job_summary

DOCS = Path(__file__).parents[1] / "docs"


def parse_markdown_table(text: str) -> list[tuple[str, str, str]]:
    return re.findall(r"^\| `(\w+)` \| (.*?) \| (.*?) ?\|$", text, re.MULTILINE)


def test_every_job_is_documented_with_its_summary_and_columns(empty_dir):
    jobs = discover_jobs()
    documented = parse_markdown_table((DOCS / "jobs.md").read_text())
    assert [row[:2] for row in documented] == [
        (name, get_job_summary(job)) for name, job in jobs.items()
    ]
    for name, _, columns in documented:
        if sql := load_expected_sql(jobs[name]):
            result_schema = query(empty_dir, f"DESCRIBE {sql}")
            assert columns.split(", ") == result_schema["column_name"].to_pylist()


def test_every_warehouse_column_is_documented_with_its_type(spark, empty_dir):
    sections = (DOCS / "warehouse.md").read_text().split("\n### ")[1:]
    documented = {
        text.split()[0]: [row[:2] for row in parse_markdown_table(text)]
        for text in sections
    }
    tables = open_warehouse(spark, empty_dir).tables()
    assert documented == {name: table.dtypes for name, table in tables.items()}
