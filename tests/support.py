"""Test helpers for writing small input datasets and comparing results."""

from __future__ import annotations

import math
import re
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillhouse.registry import load_expected_sql
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.store import Update

ARROW_TYPES = {
    "bigint": (pa.int64(), int),
    "string": (pa.string(), str),
    "double": (pa.float64(), float),
    "boolean": (pa.bool_(), bool),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    "decimal(8,2)": (pa.decimal128(8, 2), lambda value: Decimal(str(value))),
    "decimal(10,4)": (pa.decimal128(10, 4), lambda value: Decimal(str(value))),
}


def write_table(path: Path, name: str, table_rows) -> None:
    """Write rows (dicts, or tuples of the leading columns) to Parquet using the table's schema."""
    columns = re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", SCHEMAS[name])
    names = [column for column, _ in columns]
    records = [
        row if isinstance(row, dict) else dict(zip(names, row)) for row in table_rows
    ]
    arrays = {}
    for column, data_type in columns:
        arrow_type, convert = ARROW_TYPES[data_type]
        values = [record.get(column) for record in records]
        arrays[column] = pa.array(
            [None if v is None else convert(v) for v in values], arrow_type
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def write_tables(folder: Path, **tables) -> str:
    """Write all raw tables to `folder` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_store_from_orders(folder, orders: list[tuple], **tables) -> str:
    """Write raw tables with one line item per order, from (customer, date, amount) tuples."""
    headers = [(key, customer, day) for key, (customer, day, _) in enumerate(orders)]
    lines = [(key, key, 1, 1, None, None, order[2]) for key, order in enumerate(orders)]
    return write_tables(folder, pos_orders=headers, pos_lines=lines, **tables)


def query(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def rows(result, ordered: bool = False) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, sorted with nulls first unless `ordered`."""
    records = list(zip(*(column.to_pylist() for column in _as_table(result).columns)))
    return records if ordered else sorted(records, key=_sort_key)


def assert_rows_equal(found: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, comparing floats within a tolerance and other values exactly."""
    assert len(found) == len(expected)
    for found_row, expected_row in zip(found, expected):
        if not all(map(_equal, found_row, expected_row)) or len(found_row) != len(
            expected_row
        ):
            raise AssertionError(f"found {found_row}, expected {expected_row}")


def assert_matches_sql(result, job, folder: str) -> None:
    """Assert that schema and rows match the reference SQL, including row order if it sorts."""
    sql = load_expected_sql(job)
    actual = _as_table(result)
    expected = query(folder, sql)
    assert _columns(actual) == _columns(expected)
    ordered = bool(re.search(r"^ORDER BY", sql, re.MULTILINE))
    assert_rows_equal(rows(actual, ordered), rows(expected, ordered))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def stored(store) -> dict[str, list[tuple]]:
    """Return the rows of every table in a store, with NaN as a string so that it compares equal."""
    return {
        name: [tuple(v if v == v else "NaN" for v in row) for row in rows(table)]
        for name, table in store.read_all(store.tables()).items()
    }


@contextmanager
def crash_after_writing(table: str):
    """Inject and expect a failure after a table's files are written but before they are published."""
    original_write = Update._write

    def write_and_crash(update, name, df):
        written = original_write(update, name, df)
        if name == table:
            raise RuntimeError("power cut")
        return written

    with (
        patch.object(Update, "_write", write_and_crash),
        pytest.raises(Exception, match="power cut"),
    ):
        yield


def _as_table(result) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(f.name, re.sub(r"\w+: | not null", "", str(f.type))) for f in table.schema]


def _sort_key(row: tuple) -> list:
    values = [round(value, 6) if isinstance(value, float) else value for value in row]
    return [(value is not None, value) for value in values]


def _equal(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, (float, int)):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
