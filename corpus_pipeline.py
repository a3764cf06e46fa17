"""Turn raw documents into training batches: filter, deduplicate, decontaminate and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the previous stage's output and checkpoints its result as Parquet, so at most one
stage is recomputed after an executor failure or a restart.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jobs import select_trusted_documents
from tillhouse.llm.line_dedup import strip_repeated_chunks
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.packing import plan_batches
from tillhouse.llm.quality_rules import fit_log_ratios, filter_by_quality
from tillhouse.session import get_session
from tillhouse.sources.scratch import released_afterwards
from tillhouse.sources.store import Store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too dissimilar to the trusted set."""
    return filter_by_quality(
        docs, fit_log_ratios(docs, select_trusted_documents(docs, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents left empty."""
    deduplicated_df = strip_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, even with substituted numbers or names."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document sequence to a batch in its length bucket."""
    return plan_batches(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the batch plan.

    Each stage's output is committed as a table in the `Store` at `output_dir`, which defaults to a
    new store in the cluster's shared directory. Rerunning with the same store resumes after the
    last completed stage.

    The first stage drops null and empty texts. The second drops rows with a null ID and
    deduplicates by ID. Extra columns pass through to the last stage, and an empty input produces
    an empty plan.
    """
    docs = read_table(spark, sf_dir, "documents")
    store = Store(spark, output_dir)
    if store.mark("source", str(sf_dir)) != str(sf_dir):
        raise ValueError(f"{store.root} holds the results for {store.mark('source')}")
    for name, stage in STAGES:
        if name not in store.tables():
            with released_afterwards(), store.update(source=str(sf_dir)) as update:
                update.replace(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("sf_dir", metavar="DATA_DIR")
    parser.add_argument("output_dir", metavar="OUTPUT_DIR")
    run(get_session(), **vars(parser.parse_args()))
