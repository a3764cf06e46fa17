"""DataFrame input size estimates, derived from file listings without running a Spark job.

PySpark does not expose these statistics, so they are read from the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SAMPLE_BYTES = 8 << 20
MIN_SAMPLE_FRACTION = 1e-6


def get_input_bytes(df: DataFrame) -> int:
    leaves = _get_analyzed_plan(df).collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_broadcastable(dimension: DataFrame, num_splits: float = 1) -> bool:
    """Return whether a dimension, or each of its equal splits, fits the broadcast threshold.

    Either of two estimates is sufficient. The optimizer's estimate accounts for column pruning,
    but overestimates joined dimensions because it multiplies the sizes of the join inputs. The
    total input size is also an upper bound, provided that no transformation fans out rows.
    """
    limit = _get_sql_conf(dimension).autoBroadcastJoinThreshold() * num_splits
    return limit >= 0 and (
        get_input_bytes(dimension) <= limit or _estimate_size_bytes(dimension) <= limit
    )


def is_materialized(df: DataFrame) -> bool:
    """Return whether the plan is a leaf node, so that the input size is the DataFrame's size."""
    return _get_analyzed_plan(df).children().isEmpty()


def shuffle_partitions(df: DataFrame) -> int:
    return _get_sql_conf(df).numShufflePartitions()


def compute_task_count(df: DataFrame, total_work: int, max_per_task: int) -> int:
    """Return the number of tasks needed to stay within `max_per_task` and use every core."""
    return max(
        -(-total_work // max_per_task), df.sparkSession.sparkContext.defaultParallelism
    )


def sample_for_planning(df: DataFrame) -> DataFrame:
    """Sample a few megabytes to plan partitioning. Results must not depend on the sample."""
    fraction = SAMPLE_BYTES / max(get_input_bytes(df), SAMPLE_BYTES)
    return df.sample(max(fraction, MIN_SAMPLE_FRACTION), seed=0)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_analyzed_plan(df: DataFrame):
    return df._jdf.queryExecution().analyzed()


def _get_sql_conf(df: DataFrame):
    """Return the session's SQLConf, which resolves byte sizes and fallback settings."""
    return df.sparkSession._jsparkSession.sessionState().conf()
