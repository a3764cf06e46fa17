"""Exact id sets stored as bitmaps, with up to 64 consecutive ids per row.

Dense ids pack well, so much larger sets fit within the broadcast limit and can filter rows
without a shuffle. Sparse ids take one row each, as in a plain list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.edits import union_tables
from tillhouse.operators.joins import broadcast_if_small, materialize_for_join


def build_id_set(
    df: DataFrame, key: str, without: Sequence[DataFrame] = ()
) -> DataFrame:
    """Build a bitmap of the non-null ids in column `key`, excluding ids in any `without` table."""
    block_expr = f"shiftright({key}, 6) AS id_block"
    mask_expr = f"shiftleft(1L, int({key} & 63))"
    masks = [df.selectExpr(block_expr, f"{mask_expr} AS wanted", "0L AS barred")]
    masks += [
        table.selectExpr(block_expr, "0L AS wanted", f"{mask_expr} AS barred")
        for table in without
    ]
    bitmap = F.expr("bit_or(wanted) & ~bit_or(barred) AS id_bits")
    return materialize_for_join(
        union_tables(masks).groupBy("id_block").agg(bitmap).filter("id_bits != 0")
    )


def filter_by_ids(df: DataFrame, key: str, id_set: DataFrame) -> DataFrame:
    """Return the rows whose `key` is in `id_set`, a bitmap created by `build_id_set`."""
    is_member = (
        f"shiftright({key}, 6) = id_block AND bit_get(id_bits, int({key} & 63)) = 1"
    )
    return df.join(broadcast_if_small(id_set), F.expr(is_member), "left_semi")
