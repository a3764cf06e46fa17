"""Discover jobs and load the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

# Every public function in these modules is a job that takes a SparkSession and a data directory.
JOB_MODULES = (
    "loads.jobs",
    "plans.jobs",
    "quality.jobs",
    "reports.jobs",
    "insights.jobs",
    "streaming.jobs",
    "models.jobs",
    "reviews.deliveries",
    "reviews.catalog",
    "reviews.till",
    "reviews.shoppers",
    "reviews.trade",
)


def discover_jobs() -> dict[str, Job]:
    modules = [import_module(f"tillhouse.{name}") for name in JOB_MODULES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def load_expected_sql(job: Job) -> str | None:
    """Load the job's reference DuckDB query over the raw tables, or return None if it has none.

    The query is read from `sql/<job>.sql` next to the job's module and may use the
    `shared_relations` CTEs. A query that first modifies the raw tables can redefine those CTEs
    with the `$shared_relations` placeholder. Tests compare its result with the job's output;
    no job runs it.
    """
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not sql_path.is_file():
        return None
    query = sql_path.read_text().replace("$shared_relations", shared_relations())
    return f"{shared_relations()}SELECT * FROM (\n{query})"


def shared_relations() -> str:
    """Return the WITH clause of shared CTEs, such as the valid lines and the revised catalog."""
    return (
        resources.files("tillhouse.plans") / "sql" / "shared_relations.sql"
    ).read_text()
