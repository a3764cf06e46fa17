from __future__ import annotations

import pytest

from tests.support import query, rows
from tillhouse.cli import main
from tillhouse.registry import discover_jobs
from tillhouse.sources.store import Store


def test_list_prints_every_job_with_summary(capsys):
    main(["list"])
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed) == list(discover_jobs())


def test_run_passes_output_folder_and_settings_to_job(
    spark, awkward_dir, tmp_path, capsys
):
    settings = ["--set", 'categories=["Body Care"]', "--set", "customers=[]"]
    main(["run", "cascade_delete", awkward_dir, "--output", str(tmp_path), *settings])
    assert "deleted_id" in capsys.readouterr().out
    deleted_df = Store(spark, tmp_path).read("deleted")
    filtered_df = deleted_df.filter("table_name IN ('pos_categories', 'pos_orders')")
    assert rows(filtered_df) == [("pos_categories", 5)]


def test_sql_command_queries_warehouse_tables(spark, awkward_dir, tmp_path):
    main(
        [
            "sql",
            awkward_dir,
            "SELECT order_id FROM orders",
            "--parquet",
            str(tmp_path / "ids"),
        ]
    )
    expected = query(
        awkward_dir, "SELECT DISTINCT order_id FROM pos_orders WHERE order_id NOT NULL"
    )
    assert rows(spark.read.parquet(str(tmp_path / "ids"))) == rows(expected)


def test_compact_prints_replaced_folders(spark, tmp_path, capsys):
    store = Store(spark, tmp_path)
    with store.update() as update:
        update.replace("numbers", spark.range(2))
        update.append("numbers", spark.range(2))
    folders = store.folders("numbers")
    main(["compact", str(tmp_path)])
    assert capsys.readouterr().out.split() == sorted(folders)


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "."], ["top_months", ".", "--output", "."]]
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
