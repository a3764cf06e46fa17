from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.support import get_physical_plan, rows
from tillhouse.operators.ranking import (
    top_per_group,
    top_with_shares,
    with_rank,
    with_exclusive_running_total,
)
from tillhouse.operators.series import fill_gaps
from tillhouse.sources.literals import literal_table


def make_skewed_entries(spark):
    """Build a DataFrame whose null group holds most rows and so spans every range partition."""
    return spark.range(900).selectExpr(
        "if(id % 10 = 0, id % 7, NULL) AS team",
        "xxhash64(id) AS place",
        "id % 11 - 5 AS amount",
    )


def test_running_totals_accumulate_across_range_partitions(spark_at_scale):
    df = make_skewed_entries(spark_at_scale)
    totals = Counter()
    expected = []
    for team, place, amount in rows(df):
        expected.append((team, place, amount, totals[team]))
        totals[team] += amount
    result_df = with_exclusive_running_total(df, "amount", ["place"], by=["team"])
    assert rows(result_df) == expected
    assert "SinglePartition" not in get_physical_plan(result_df)


def test_ranks_are_global_and_start_at_one(spark_at_scale):
    ranked_df = with_rank(make_skewed_entries(spark_at_scale), [F.desc("place")])
    assert [rank for _, rank in rows(ranked_df.select("place", "rank"))] == list(
        range(900, 0, -1)
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(make_skewed_entries(spark), ["team"], ["place"], 2)
    assert top_df.count() == 16
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_share_denominator_includes_ineligible_rows_and_ties_sort_nulls_first(spark):
    sales = [
        ("b", 2, True),
        ("a", 1, True),
        ("a", 1, True),
        (None, 2, True),
        ("c", 10, None),
    ]
    df = literal_table(spark, sales, "name string, sales bigint, listed boolean")
    top_df = top_with_shares(df, ["name"], ["sales"], F.col("listed"), 2)
    assert rows(top_df, ordered=True) == [(None, 2, 0.125), ("a", 2, 0.125)]


def test_fills_leading_interior_and_trailing_gaps(spark):
    df = literal_table(
        spark, [(None, 2, 5), (None, 4, 7)], "team int, period int, sales int"
    )
    filled_df = fill_gaps(df, ["team"], "period", "sales", F.lit(1), F.lit(5))
    assert [sales for _, _, sales in rows(filled_df)] == [0, 5, 0, 7, 0]
