"""Small DataFrames built from literal configuration values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame with the given schema from literal rows.

    Unlike `createDataFrame`, this starts no Python workers and gives Spark size statistics.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_structs = [F.struct(*map(F.lit, row)) for row in rows]
    typed_array = F.array(*row_structs).cast(f"array<{struct_type.simpleString()}>")
    df = spark.range(1, numPartitions=1).select(F.inline(typed_array))
    return df if row_structs else df.limit(0)
