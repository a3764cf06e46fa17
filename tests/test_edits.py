from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, rows
from tillhouse.operators import edits
from tillhouse.operators.integrity import (
    IntegrityError,
    KeyConstraints,
    find_invalid_keys,
    cascade_delete,
    cascade_update,
    count_keys,
    count_violations,
    validate_constraints,
)
from tillhouse.operators.joins import DimensionLookup
from tillhouse.sources.literals import literal_table

KEYS = KeyConstraints(
    {"shelves": "shelf", "jars": "jar", "labels": "label"},
    (("jars", "shelves"), ("labels", "shelves"), ("labels", "jars")),
)


@pytest.fixture
def pairs(spark):
    return literal_table(spark, [(1, 2), (3, 4), (None, 5)], "a int, b int")


@pytest.fixture
def tables(spark):
    jars = [(10, 1), (11, 2), (12, 9), (13, 9), (14, None)]
    labels = [(20, 1, 10), (21, 2, 10), (22, 2, 11), (23, None, 99)]
    return {
        "shelves": literal_table(spark, [(1,), (2,), (2,), (None,)], "shelf int"),
        "jars": literal_table(spark, jars, "jar int, shelf int"),
        "labels": literal_table(spark, labels, "label int, shelf int, jar int"),
    }


def test_delete_where_keeps_rows_with_null_condition(pairs):
    assert rows(edits.delete_where(pairs, F.col("a") > 1)) == [(None, 5), (1, 2)]


def test_update_where_applies_assignments_simultaneously(pairs):
    swapped = edits.update_where(pairs, F.col("a") > 1, a=F.col("b"), b=F.col("a"))
    assert rows(swapped) == [(None, 5), (1, 2), (4, 3)]


def test_update_from_can_set_null_and_preserves_unmatched_rows(spark, pairs):
    source = literal_table(spark, [(1, None), (7, 7)], "a int, new_b int")
    updated = edits.update_from(
        pairs, source, DimensionLookup(pairs, "a", "b"), b=F.col("new_b")
    )
    assert rows(updated) == [(None, 5), (1, None), (3, 4)]


def test_insert_rows_null_fills_missing_columns_and_rejects_unknown_ones(pairs):
    assert (9, None) in rows(edits.insert_rows(pairs, {"a": 9}))
    with pytest.raises(ValueError, match="no such columns"):
        edits.insert_rows(pairs, {"c": 9})


def test_counts_violating_rows_per_constraint(tables):
    assert rows(count_violations(tables, KEYS)) == [
        ("fk_jars_shelves", "jars", 5, 2),
        ("fk_labels_jars", "labels", 4, 1),
        ("fk_labels_shelves", "labels", 4, 0),
        ("pk_jars", "jars", 5, 0),
        ("pk_labels", "labels", 4, 0),
        ("pk_shelves", "shelves", 4, 3),
    ]
    with pytest.raises(IntegrityError, match="pk_shelves: 3"):
        validate_constraints(tables, KEYS)


def test_delete_cascades_only_from_existing_parent_rows(tables):
    remaining, deleted = cascade_delete(
        tables, KEYS, {"shelves": F.expr("shelf IN (1, 9)")}
    )
    assert [rows(keys) for keys in deleted.values()] == [
        [(1,)],
        [(10,)],
        [(20,), (21,)],
    ]
    assert rows(remaining["shelves"]) == [(None,), (2,), (2,)]
    assert rows(remaining["labels"]) == [(22, 2, 11), (23, None, 99)]


def test_finds_invalid_keys_in_large_table_without_counting_every_key(spark):
    edge_case_keys = [
        (None,),
        (63,),
        (63,),
        (-64,),
        (-(2**63),),
        (2**63 - 1,),
        (2**63 - 1,),
    ]
    df = spark.range(-100, 2_000_000).union(
        literal_table(spark, edge_case_keys, "id bigint")
    )
    invalid_keys = find_invalid_keys(df, "id")
    assert "LeftSemi" in get_physical_plan(invalid_keys)
    assert rows(invalid_keys) == [(None, 1), (-64, 2), (63, 3), (2**63 - 1, 2)]
    totals = count_keys(df, "id").selectExpr("sum(row_count)", "sum(key_count)")
    assert rows(totals) == [(2_000_107, 2_000_102)]


def test_remap_is_not_transitive_and_preserves_unmapped_values(spark):
    df = literal_table(
        spark, [(1, "a"), (2, "b"), (3, "z"), (4, None)], "id int, code string"
    )
    mapping = literal_table(spark, [("a", "b"), ("b", "c")], "old string, new string")
    remapped = edits.remap_values(df, "code", mapping, spread_by="id")
    assert rows(remapped) == [(1, "b"), (2, "c"), (3, "z"), (4, None)]


def test_cascade_update_can_swap_keys(spark, tables):
    changes = literal_table(spark, [(1, 2), (2, 1)], "shelf int, new_key int")
    updated = cascade_update(tables, KEYS, "shelves", changes)
    assert rows(updated["jars"]) == [(10, 2), (11, 1), (12, 9), (13, 9), (14, None)]
    assert [shelf for _, shelf, _ in rows(updated["labels"])] == [2, 1, 1, None]
