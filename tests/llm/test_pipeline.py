from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    add_conflicting_columns,
    random_words,
    random_sentence,
    table,
)
from tests.support import crash_after_writing, rows
from tillhouse.llm import jobs
from tillhouse.llm.__main__ import main
from tillhouse.llm.corpus import in_fold, read_table, staged
from tillhouse.sources.store import Store

SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
FOOTER = "\n".join(random_sentence(8, seed) for seed in range(500, 520))
QUESTION = random_sentence(15, 600)
CLEAN_DOCS = {doc_id: random_sentence(1500, doc_id) for doc_id in range(40)}
BAD_DOCS = {
    100: "$$$ ".join(random_words(3000, 100)),
    101: "too short",
    102: None,
    103: f"{random_sentence(300, 103)}\n{FOOTER}",
    104: f"{random_sentence(300, 104)}\n{FOOTER}",
    105: CLEAN_DOCS[5] + " and one more thing",
    106: f"{random_sentence(100, 106)} {QUESTION}",
    107: random_sentence(5000, 107),
}


def write_corpus(spark, sf_dir, data) -> str:
    docs = add_conflicting_columns(table(spark, data)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    tables = {
        "documents": docs,
        "labels": table(
            spark, [(doc_id, 1) for doc_id in CLEAN_DOCS], SCHEMAS["labels"]
        ),
        "benchmark": table(spark, [(1, QUESTION)], SCHEMAS["benchmark"]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{sf_dir}/{name}.parquet")
    return str(sf_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    sf_dir = write_corpus(
        spark,
        tmp_path,
        [*(CLEAN_DOCS | BAD_DOCS).items(), (0, CLEAN_DOCS[0]), (None, CLEAN_DOCS[1])],
    )
    docs = input_df = read_table(spark, sf_dir, "documents")
    ids = {row[0] for row in rows(docs)}
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        assert docs.filter("n_chars != length(text) OR score != 'score'").isEmpty()
        docs = staged(stage(spark, docs, sf_dir))
        dropped_ids.append(ids - (ids := {row[0] for row in rows(docs)}))

    assert dropped_ids == [{100, 101, 102}, {None}, {105}, {106}, set()]
    token_counts = dict(rows(docs.groupBy("doc_id").sum("n_tokens")))
    assert (token_counts[0], token_counts[103], token_counts[107]) == (1500, 460, 5000)
    assert 300 <= token_counts[104] < 400


def test_empty_corpus_returns_empty_plan_after_restart(spark, tmp_path):
    sf_dir = write_corpus(spark, tmp_path, [])
    store = Store(spark)
    with crash_after_writing("near_dedup"):
        corpus_pipeline.run(spark, sf_dir, store.root)
    committed_dirs = store.folders("line_dedup")
    assert rows(corpus_pipeline.run(spark, sf_dir, store.root)) == []
    assert store.folders("line_dedup") == committed_dirs
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path / "other", []), store.root
        )


@pytest.mark.parametrize("job", jobs.JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    for name, schema in SCHEMAS.items():
        pq.write_table(table(spark, [], schema).toArrow(), tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).isEmpty()


def test_cli_writes_job_output(spark, samples, tmp_path):
    sf_dir = str(samples / "sf0.001")
    output_dir = str(tmp_path / "plan")
    main(["length_bucket_batches", sf_dir, output_dir])
    assert rows(spark.read.parquet(output_dir)) == rows(
        jobs.length_bucket_batches(spark, sf_dir)
    )


@pytest.mark.parametrize(
    "job, fold", [(jobs.toxicity_scores, (3, 1)), (jobs.quality_scores, (5, 0))]
)
def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, samples, tmp_path, job, fold
):
    sf_dir = str(samples / "sf0.001")
    labels, docs = (read_table(spark, sf_dir, name) for name in ("labels", "documents"))
    flipped_labels = {
        x: F.col(x).bitwiseXOR(in_fold(*fold).cast("int")) for x in ("toxic", "quality")
    }
    labels.withColumns(flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        rows(job(spark, x).select("doc_id", "score")) for x in (sf_dir, str(tmp_path))
    )
    assert dict(after) == pytest.approx(dict(before))
