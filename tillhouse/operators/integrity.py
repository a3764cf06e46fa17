"""Primary keys, foreign keys and cascades for tables whose format cannot enforce them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.operators.edits import remap_values, union_tables
from tillhouse.operators.joins import DimensionLookup, materialize_for_join
from tillhouse.sources.sizes import is_broadcastable

Tables = Mapping[str, DataFrame]


class IntegrityError(RuntimeError):
    """Raised when tables violate an integrity constraint and are therefore not published."""


@dataclass(frozen=True)
class KeyConstraints:
    """Primary keys by table, listed parents first, and (child, parent) foreign key relationships.

    A foreign key column has the same name as the primary key it references.
    """

    primary: Mapping[str, str]
    links: tuple[tuple[str, str], ...] = ()

    def children_of(self, table_name: str) -> list[str]:
        return [child for child, parent in self.links if parent == table_name]

    def parents_of(self, table_name: str) -> list[str]:
        return [parent for child, parent in self.links if child == table_name]

    def lookup(self, tables: Tables, child: str, parent: str) -> DimensionLookup:
        return DimensionLookup(
            tables[child], self.primary[parent], spread_by=self.primary[child]
        )


def count_keys(table: DataFrame, key: str, *measures: Column) -> DataFrame:
    """Return the exact `row_count` and `key_count` (distinct, non-null) per `block` of keys.

    Integral keys are packed into bitmaps of 64 consecutive values, so sequential ids shrink
    64-fold before the shuffle. For other types, each key is its own block.
    """
    if _is_integral_key(table, key):
        distinct_count_expr = (
            f"zeroifnull(bit_count(bit_or(shiftleft(1L, int({key} & 63)))))"
        )
    else:
        distinct_count_expr = f"int(count({key}) > 0)"
    count_exprs = F.expr("count(*) AS row_count"), F.expr(
        f"{distinct_count_expr} AS key_count"
    )
    return table.groupBy(_key_block_expr(table, key).alias("block")).agg(
        *count_exprs, *measures
    )


def find_invalid_keys(table: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate key values, each with its `row_count`.

    For large tables, individual keys are counted only in blocks with more rows than distinct keys.
    """
    candidates = table.select(key)
    if _is_integral_key(table, key) and not is_broadcastable(candidates):
        invalid_blocks = materialize_for_join(
            count_keys(table, key).filter("row_count > key_count").select("block")
        )
        if is_broadcastable(invalid_blocks):
            join_condition = _key_block_expr(table, key).eqNullSafe(
                invalid_blocks["block"]
            )
            candidates = candidates.join(
                F.broadcast(invalid_blocks), join_condition, "left_semi"
            )
    counts = candidates.groupBy(key).agg(F.expr("count(*) AS row_count"))
    return counts.filter(f"{key} IS NULL OR row_count > 1")


def find_orphans(
    tables: Tables, constraints: KeyConstraints, child: str, parent: str
) -> DataFrame:
    """Return child rows that reference a missing parent. Null foreign keys are ignored."""
    key = constraints.primary[parent]
    parent_keys = tables[parent].select(key).distinct()
    referencing_rows = tables[child].filter(F.isnotnull(key))
    return constraints.lookup(tables, child, parent).join(
        referencing_rows, parent_keys, "left_anti"
    )


def count_violations(tables: Tables, constraints: KeyConstraints) -> DataFrame:
    """Return one row per constraint, with counts of checked and violating rows.

    Avoids joining children to parents: for each key, a single aggregation counts the occurrences
    of every value in the parent table and in each referencing table.
    """
    return union_tables(
        (
            _check_referenced_key(tables, constraints, name)
            if constraints.children_of(name)
            else _check_unreferenced_key(tables[name], name, key)
        )
        for name, key in constraints.primary.items()
    )


def validate_constraints(tables: Tables, constraints: KeyConstraints) -> None:
    """Raise `IntegrityError` if any constraint is violated."""
    violations = (
        count_violations(tables, constraints).filter("violations > 0").collect()
    )
    if violations:
        messages = [f"{row.constraint_name}: {row.violations}" for row in violations]
        raise IntegrityError(", ".join(messages))


def cascade_delete(
    tables: Tables, constraints: KeyConstraints, conditions: Mapping[str, Column]
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Delete rows that match their table's condition and cascade to all their descendants.

    Returns each table's remaining rows and its distinct deleted keys. Deletes never cascade
    to parents, and rows with a null primary key are never deleted.
    """
    remaining, deleted_keys = {}, {}
    for name, key in constraints.primary.items():
        should_delete = conditions.get(name, F.lit(False))
        df = tables[name]
        for parent in constraints.parents_of(name):
            deleted_parents = deleted_keys[parent].withColumn(
                f"lost_{parent}", F.lit(True)
            )
            df = constraints.lookup(tables, name, parent).join(df, deleted_parents)
            should_delete = should_delete | F.col(f"lost_{parent}")
        should_delete = should_delete.eqNullSafe(True) & F.isnotnull(key)
        remaining[name] = df.filter(~should_delete).select(*tables[name].columns)
        deleted_keys[name] = materialize_for_join(
            df.filter(should_delete).select(key).distinct()
        )
    return remaining, deleted_keys


def cascade_update(
    tables: Tables, constraints: KeyConstraints, parent: str, key_mapping: DataFrame
) -> dict:
    """Remap the primary keys of `parent` and their foreign keys in a single, non-transitive pass.

    `key_mapping` has two columns: the old key, which must be unique, and the new key. Returns the
    updated tables. Parent rows that become identical are deduplicated.
    """
    updated = {
        name: remap_values(
            tables[name],
            constraints.primary[parent],
            key_mapping,
            constraints.primary[name],
        )
        for name in (parent, *constraints.children_of(parent))
    }
    return updated | {parent: updated[parent].distinct()}


def _is_integral_key(table: DataFrame, key: str) -> bool:
    return isinstance(table.schema[key].dataType, IntegralType)


def _key_block_expr(table: DataFrame, key: str) -> Column:
    return F.shiftright(key, 6) if _is_integral_key(table, key) else F.col(key)


def _check_unreferenced_key(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Count violations of a primary key that no foreign key references."""
    counts = union_tables(
        [table.selectExpr("count(*) AS checked"), find_invalid_keys(table, key)]
    )
    return counts.selectExpr(
        f"'pk_{table_name}' AS constraint_name",
        f"'{table_name}' AS table_name",
        "max(checked) AS checked_rows",
        "zeroifnull(sum(row_count)) AS violations",
    )


def _check_referenced_key(
    tables: Tables, constraints: KeyConstraints, parent: str
) -> DataFrame:
    """Count violations of a table's primary key and of the foreign keys that reference it."""
    key = constraints.primary[parent]
    checks = [(f"pk_{parent}", parent, "value IS NULL OR in_0 > 1")]
    checks += [
        (f"fk_{child}_{parent}", child, "value IS NOT NULL AND in_0 = 0")
        for child in constraints.children_of(parent)
    ]
    tagged_keys = []
    count_exprs = []
    result_exprs = []
    for index, (constraint_name, table_name, is_violation) in enumerate(checks):
        tagged_keys.append(
            tables[table_name].selectExpr(f"{key} AS value", f"{index} AS slot")
        )
        count_exprs.append(F.expr(f"count_if(slot = {index}) AS in_{index}"))
        result_exprs.append(
            f"""struct('{constraint_name}' AS constraint_name, '{table_name}' AS table_name,
            zeroifnull(sum(in_{index})) AS checked_rows,
            zeroifnull(sum(in_{index}) FILTER (WHERE {is_violation})) AS violations)"""
        )
    value_counts = union_tables(tagged_keys).groupBy("value").agg(*count_exprs)
    return value_counts.selectExpr(
        f"array({', '.join(result_exprs)}) AS found"
    ).selectExpr("inline(found)")
