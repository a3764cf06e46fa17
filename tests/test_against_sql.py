"""Verify that every job with reference SQL returns exactly what DuckDB computes for that SQL."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, get_physical_plan
from tillhouse.registry import JOB_MODULES, discover_jobs, load_expected_sql

JOBS = {name: job for name, job in discover_jobs().items() if load_expected_sql(job)}
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


def check(job, session, folder: str) -> None:
    result_df = job(session, folder)
    assert_matches_sql(result_df, job, folder)
    assert not UNSCALABLE_OPERATORS.findall(get_physical_plan(result_df))


@pytest.fixture(scope="module")
def checks(request, spark, spark_at_scale, samples, awkward_dir, empty_dir):
    """Submit the selected checks and yield their futures, keyed by job name and dataset.

    Checks run concurrently because a single small job leaves most cores idle. Each dataset uses
    its own Spark session because some jobs register temp views with fixed names.
    """
    datasets = {
        "sample": (spark.newSession(), str(samples / "sf0.01")),
        "awkward": (spark_at_scale, awkward_dir),
        "empty": (spark.newSession(), empty_dir),
    }
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["store"])
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    with ThreadPoolExecutor(5) as batch_pool, ThreadPoolExecutor(1) as streaming_pool:
        futures = {}
        for name, store in selected_cases:
            pool = streaming_pool if name.startswith("stream_") else batch_pool
            futures[name, store] = pool.submit(check, JOBS[name], *datasets[store])
        yield futures
        for future in futures.values():
            future.cancel()


@pytest.mark.parametrize("store", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_sql(checks, name, store):
    checks[name, store].result()


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.withColumn("aov", F.col("aov") * 1.000001),
        lambda df: df.withColumn("orders", F.col("orders").cast("int")),
        lambda df: df.orderBy(F.desc("month")),
        lambda df: df.filter("month IS NOT NULL"),
    ],
    ids=["value", "type", "order", "row"],
)
def test_comparison_detects_incorrect_result(spark, awkward_dir, spoil):
    job = JOBS["monthly_aov"]
    with pytest.raises(AssertionError):
        assert_matches_sql(spoil(job(spark, awkward_dir)), job, awkward_dir)


def test_every_sql_file_belongs_to_a_job():
    packages = {
        resources.files(f"tillhouse.{name.partition('.')[0]}") for name in JOB_MODULES
    }
    sql_file_stems = {
        path.stem for package in packages for path in package.glob("sql/*.sql")
    }
    assert sql_file_stems == {*JOBS, "shared_relations"}
