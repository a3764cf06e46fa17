from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, rows
from tillhouse.operators.joins import (
    DimensionLookup,
    full_join,
    join_copartitioned,
    lookup,
    materialize_for_join,
)
from tillhouse.sources.sizes import is_broadcastable

FACT_ROW_COUNT = 6000


def make_skewed_facts(spark, hot_key: str = "7"):
    """Build a fact table where two thirds of the rows share one join key."""
    key_expr = f"if(id % 3 > 0, {hot_key}, nullifzero(id % 500)) AS key"
    return spark.range(FACT_ROW_COUNT).selectExpr("id", key_expr)


def make_dimension(spark):
    return spark.range(400).selectExpr("int(id) AS key", "id * 2 AS value")


@pytest.mark.parametrize(
    "hot_key", ["7", "450", "NULL"], ids=["known", "unknown", "null"]
)
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_at_scale, how, hot_key):
    left = make_skewed_facts(spark_at_scale, hot_key)
    right = make_dimension(spark_at_scale)
    salted_df = lookup(left, right, "key", "id", how)
    assert "salt" in get_physical_plan(salted_df)
    assert rows(salted_df) == rows(left.join(right, "key", how))


def test_lookup_distributes_hot_key_across_partitions(spark_at_scale):
    def get_max_partition_rows(df) -> int:
        return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    left = make_skewed_facts(spark_at_scale)
    right = make_dimension(spark_at_scale).distinct()
    assert get_max_partition_rows(left.join(right, "key")) > FACT_ROW_COUNT * 2 / 3
    assert (
        get_max_partition_rows(lookup(left, right, "key", "id", "inner"))
        < FACT_ROW_COUNT / 2
    )


def test_repartitioning_splits_only_hot_keys(spark_at_scale):
    facts_df = make_skewed_facts(spark_at_scale)
    with patch("tillhouse.operators.joins.FACTS_PER_TASK", 100):
        repartitioned_df = DimensionLookup(facts_df, "key", "id").spread(facts_df)
    partition_ids_df = repartitioned_df.withColumn("task", F.spark_partition_id())
    assert (
        rows(repartitioned_df) == rows(facts_df)
        and repartitioned_df.rdd.getNumPartitions() >= FACT_ROW_COUNT / 100
    )
    split_keys_df = (
        partition_ids_df.select("key", "task")
        .distinct()
        .groupBy("key")
        .count()
        .filter("count > 1")
    )
    assert rows(split_keys_df.select("key")) == [(7,)]


def test_salt_count_scales_with_key_frequency_on_large_cluster(spark, samples):
    session = spark.newSession()
    num_partitions = 20_000
    lines = session.read.parquet(f"{samples}/sf0.01/pos_lines.parquet")
    products = session.read.parquet(f"{samples}/sf0.01/pos_products.parquet")
    with patch(
        "tillhouse.sources.sizes.shuffle_partitions", return_value=num_partitions
    ):
        _, salted_products = DimensionLookup(lines, "product_id", "line_id")._with_salt(
            lines, products
        )
    salt_counts = dict(rows(salted_products.groupBy("product_id").count()))
    assert sum(salt_counts.values()) <= len(salt_counts) + 8 * num_partitions
    # Product 17 (the jar deposit) is a hot key with 10% of the order lines.
    assert salt_counts[17] >= num_partitions / 10


def test_dimension_is_broadcast_only_within_threshold(spark):
    small_df = make_dimension(spark)
    large_df = spark.range(10**9).toDF("key")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(make_skewed_facts(spark), small_df.join(small_df, "key"), "key", "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup(make_skewed_facts(spark), large_df, "key", "id")
    )


def test_small_filter_result_is_broadcastable_after_materialization(spark):
    filtered_df = spark.range(5_000_000).filter("id < 3")
    assert not is_broadcastable(filtered_df)
    assert is_broadcastable(materialize_for_join(filtered_df))
    assert rows(materialize_for_join(filtered_df)) == [(0,), (1,), (2,)]


def test_copartitioned_join_adds_no_shuffle(spark):
    left = make_skewed_facts(spark).groupBy("key").count()
    right = make_skewed_facts(spark).groupBy("key").max("id")
    joined_df = join_copartitioned(left, right, "key")
    assert get_physical_plan(joined_df).count("Exchange") == 2
    assert rows(joined_df) == rows(left.join(right, "key"))


def test_full_join_with_small_change_set_does_not_shuffle_target(spark):
    target_df = make_dimension(spark)
    changes_df = spark.range(390, 410).selectExpr("int(id) AS key", "id")
    joined_df = full_join(target_df, changes_df, "key")
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert rows(joined_df) == rows(target_df.join(changes_df, "key", "full"))
