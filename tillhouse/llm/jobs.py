"""Corpus jobs, each of which applies one operator to the tables in a folder.

The folder contains `documents` (doc_id, text), `labels` (doc_id, quality, toxic) for a subset of
them, `benchmark` (item_id, text) and `pages` (page_id, url, html), each as `<name>.parquet`. Jobs
that train a model hold out one fold of the ids for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import bind, sample_labels, in_fold, read_table, staged
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language_model import fit_language_model, score_texts
from tillhouse.llm.line_dedup import remove_repeated_chunks
from tillhouse.llm.near_dedup import SimilaritySettings, near_duplicate_groups
from tillhouse.llm.packing import plan_batches
from tillhouse.llm.quality_classifier import fit_quality, score_quality
from tillhouse.llm.quality_rules import assess_quality, fit_log_ratios
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.llm.warc_reader import read_archives
from tillhouse.llm.warc_writer import base32, write_archives
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import new_scratch_path


def archive_round_trip(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, read them back, and return each payload's size, digest and location."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_dir)
    records = bind(read_archives(spark, archive_dir), sha1=F.sha1("payload")).select(
        F.col("headers")["page-id"].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        F.coalesce("refers_to", "record_id").alias("stored_in"),
    )
    records = staged(records)
    responses = records.filter("record_type != 'revisit'")
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    payloads = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    resolved_revisits = lookup(revisits, payloads, "stored_in", spread_by="page_id")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "stored_in"
    )


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Predict each document's toxicity probability and return the contributing passages."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold(3, 1)
    model = fit_toxicity(
        docs, _read_labels(spark, folder, "toxic").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns(is_held_out, threshold), "passages"
    )


def length_bucket_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a training batch and padded length to each document sequence."""
    return plan_batches(read_table(spark, folder, "documents"))


def repeated_passage_removal(
    spark: SparkSession, folder: str, min_words: int = 20
) -> DataFrame:
    """Remove repeated passages and return word counts and a digest of the remaining words."""
    docs = read_table(spark, folder, "documents")
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(docs, min_words).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under neural and unigram models of the corpus."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold(5, 1)
    model = fit_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove chunks of lines that already appeared earlier in the corpus."""
    return remove_repeated_chunks(read_table(spark, folder, "documents"))


def near_duplicates(
    spark: SparkSession, folder: str, shingle_words: int = 4
) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilaritySettings(shingle_words)
    )


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Predict the probability that each document is rated high quality."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold(5, 0)
    model = fit_quality(
        docs, _read_labels(spark, folder, "quality").filter(~is_held_out)
    )
    return score_quality(docs, model).select(
        *_prediction_columns(is_held_out, threshold)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with substituted values."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute junk counts and flag documents similar enough to the high-quality ones to keep."""
    docs = read_table(spark, folder, "documents")
    return assess_quality(
        docs, fit_log_ratios(docs, select_trusted_documents(docs, folder))
    )


JOBS = (
    archive_round_trip,
    toxicity_scores,
    length_bucket_batches,
    repeated_passage_removal,
    language_model_scores,
    deduplicated_lines,
    near_duplicates,
    quality_scores,
    benchmark_contamination,
    quality_verdicts,
)


def select_trusted_documents(
    docs: DataFrame, folder: str, max_examples: int = 200_000
) -> DataFrame:
    """Select up to `max_examples` documents rated high quality in the folder's `labels` table."""
    positive_labels = _read_labels(docs.sparkSession, folder, "quality").filter(
        "label = 1"
    )
    return docs.join(
        sample_labels(positive_labels, max_examples), "doc_id", "left_semi"
    )


def _read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    return read_table(spark, folder, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _prediction_columns(is_held_out: Column, threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), is_held_out.alias("held_out"), F.col("score"), predicted]
