"""Backfill a streaming job by replaying historical data as a few POS deliveries."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.sizes import sample_for_planning
from tillhouse.sources.store import Store
from tillhouse.streaming.runtime import LandingZone, StreamJob, run_available_now

NUM_DELIVERIES = 3


def backfill(job: StreamJob, store: Store, history: Mapping[str, DataFrame]) -> None:
    """Replay each `history` table into `<store>/landing` in ascending ranges of its first column.

    The job stops after each delivery and resumes from its checkpoint for the next. The history
    is split only once per store, so a rerun processes only the remaining deliveries.
    """
    spark = store.spark
    if store.mark("backfill") is None:
        if store.mark("batch") is not None:
            raise ValueError(
                f"{store.root} has been fed already; rows would count twice"
            )
        staging_dir = f"{store.root}/_backfill/{uuid.uuid4().hex}"
        with store.update(backfill=staging_dir):
            run_concurrently(spark, _plan_delivery_writes(history, staging_dir))

    landing = LandingZone(spark, f"{store.root}/landing")
    writer = job(landing, store)
    for delivery in range(NUM_DELIVERIES):
        for table_name in history:
            staged_path = f"{store.mark('backfill')}/{table_name}/{delivery}"
            if files.exists(spark, staged_path):
                landing.deliver(table_name, staged_path)
        run_available_now(writer)


def _plan_delivery_writes(history: Mapping[str, DataFrame], staging_dir: str):
    for table_name, df in history.items():
        for delivery, predicate in enumerate(
            _build_range_predicates(df, df.columns[0], NUM_DELIVERIES)
        ):
            yield partial(
                df.filter(predicate).write.parquet,
                f"{staging_dir}/{table_name}/{delivery}",
            )


def _build_range_predicates(
    df: DataFrame, column: str, num_ranges: int
) -> list[Column]:
    """Return predicates for ascending ranges of roughly equal size, with nulls in the first."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    sample_df = sample_for_planning(df.select(column))
    upper_bounds = sample_df.select(
        F.percentile_approx(column, quantiles, 100)
    ).first()[0]
    cumulative = [
        F.isnull(column) | (F.col(column) <= bound)
        for bound in upper_bounds or [0] * (num_ranges - 1)
    ]
    predicate_pairs = zip([F.lit(False), *cumulative], [*cumulative, F.lit(True)])
    return [~previous & current for previous, current in predicate_pairs]
