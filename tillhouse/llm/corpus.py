"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    normalized = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a row's `doc_id` hashes to `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bind(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns in order, evaluating each exactly once per row.

    The optimizer inlines a plain alias into the filters and array lambdas that reference it,
    where it would be re-evaluated for every element. Generator output cannot be inlined.
    """
    for name, expr in columns.items():
        rows = rows.withColumn(name, F.explode(F.array(expr)))
    return rows


def staged(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files.

    A materialized table survives executor loss and has a known size. When two are joined, both
    sides read directly from a shuffle, which lets adaptive query execution split skewed keys.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Deduplicate rows by id, for operators whose results reference other rows by id.

    Rows with a null id are dropped. Among duplicates, the row with the greatest `content_col`
    is kept. If the ids are already unique, the usual case, the only cost is one id column scan.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    row_struct = F.struct("*")
    ranked = rows.select(
        key,
        row_struct.alias("row"),
        F.struct(content_col, F.to_json(row_struct)).alias("rank"),
    )
    return staged(
        ranked.groupBy(key).agg(F.max_by("row", "rank").alias("row")).select("row.*")
    )


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a hash-based sample of at most `max_rows` ids and labels, with a broadcast hint.

    Null ids and labels other than 0 or 1 are ignored, and an id with both labels resolves to 1.
    The row limit makes the broadcast safe, which avoids shuffling document text in the join.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    deduplicated = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    return F.broadcast(
        staged(deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    )


def select_texts_with_unique_ids(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, then apply `deduplicate_by_id`."""
    return deduplicate_by_id(texts(docs))


def texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, to avoid name collisions with intermediate columns.

    Invalid UTF-8 bytes, which occur in crawled pages, become Unicode replacement characters.
    """
    text = F.make_valid_utf8(F.col("text").cast("string"))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"))
