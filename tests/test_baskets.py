from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest

from tests.support import get_physical_plan, rows
from tillhouse.operators.baskets import (
    find_frequent_pairs,
    find_frequent_products,
    find_frequent_itemsets,
)
from tillhouse.sources.scratch import materialize


def random_baskets(sizes: list[int], products: int) -> list[list[int]]:
    rng = random.Random(1)
    return [sorted(rng.sample(range(-3, products - 3), size)) for size in sizes]


def make_items_df(spark, baskets):
    items = [
        {"order_id": key, "product_id": p}
        for key, basket in enumerate(baskets)
        for p in basket
    ]
    return materialize(spark.createDataFrame(pa.Table.from_pylist(items)))


def brute_force_itemset_counts(baskets, sizes, min_baskets: int) -> dict[tuple, int]:
    counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(basket, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_baskets}


@pytest.mark.parametrize(
    "min_baskets, block_size", [(1, 4), (2, 4), (5, 4), (3, 1), (3, 100)]
)
def test_pair_counts_are_exact_for_any_block_size(
    spark_at_scale, min_baskets, block_size
):
    baskets = random_baskets(
        [1, 2, 3, 4] * 25 + [5, 9, 9, 14, 20, 20, 25, 30], products=30
    )
    items = make_items_df(spark_at_scale, baskets)
    pairs = find_frequent_pairs(
        items, find_frequent_products(items, min_baskets), min_baskets, block_size
    )
    expected = brute_force_itemset_counts(baskets, [2], min_baskets)
    assert rows(pairs) == sorted((*pair, count) for pair, count in expected.items())


def test_large_basket_is_counted_without_enumerating_its_pairs(spark):
    # Basket -1 contains every product (five billion pairs). The rest have two consecutive IDs each.
    num_products = 100_000
    items = materialize(
        spark.range(num_products).selectExpr(
            "explode(array(-1, id div 2)) AS order_id", "id AS product_id"
        )
    )
    pairs = find_frequent_pairs(items, find_frequent_products(items, 2), 2)
    assert rows(pairs) == [(key, key + 1, 2) for key in range(0, num_products, 2)]


def test_partition_count_scales_with_pair_count(spark):
    # A ten-item basket yields 10 items + 45 pairs = 55, which fills exactly one task.
    for num_baskets in (
        spark.sparkContext.defaultParallelism * factor for factor in (2, 5)
    ):
        items = make_items_df(spark, [range(10)] * num_baskets)
        with patch("tillhouse.operators.baskets.PAIRS_PER_TASK", 55):
            pairs = find_frequent_pairs(items, find_frequent_products(items, 2), 2)
        partition_counts = re.findall(
            r"hashpartitioning\(order_id\S+ low\S+ high\S+ (\d+)\)",
            get_physical_plan(pairs),
        )
        assert set(partition_counts) == {str(num_baskets)}
        assert rows(pairs) == [
            (*pair, num_baskets) for pair in combinations(range(10), 2)
        ]


def test_finds_frequent_itemsets_of_every_size(spark_at_scale):
    baskets = (
        random_baskets([1, 2, 3, 5, 7] * 12 + [12], products=12)
        + [[0, 1, 2, 3, 4, 5]] * 3
    )
    itemsets_df = find_frequent_itemsets(
        make_items_df(spark_at_scale, baskets), 4, block_size=6
    )
    expected = brute_force_itemset_counts(baskets, range(1, 13), 4)
    assert max(map(len, expected)) == 6
    assert rows(itemsets_df) == sorted(
        (list(itemset), count) for itemset, count in expected.items()
    )
