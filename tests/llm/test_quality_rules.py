from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    add_conflicting_columns,
    random_words,
    random_sentence,
    table,
    words_of,
)
from tests.support import get_physical_plan, rows
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table
from tillhouse.llm.quality_rules import (
    QualityRules,
    assess_quality,
    fit_log_ratios,
    filter_by_quality,
)


def brute_force(text: str | None) -> tuple:
    words = words_of(text)
    lines = [x for x in (text or "").split("\n") if words_of(x)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, x in enumerate(trigrams)
        if counts[x] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_quality_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(5)
    fragments = ["a ", "b\n", "A\t", "ab ", "🌾<", "|\n", " \n", "\r\n", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(150)]
    half_repeated = (
        f"{random_sentence(25, 1)} {random_sentence(50, 2)} {random_sentence(25, 1)}"
    )
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        random_sentence(49, 1),
        random_sentence(50, 1),
        half_repeated,
    ]
    texts += [f"{random_sentence(100_000, 3)}\n" * 2]
    values = [*enumerate(texts), (0, texts[0]), (None, "a b")]
    actual = rows(assess_quality(add_conflicting_columns(table(spark, values)), [0.0]))
    assert Counter(row[:7] for row in actual) == Counter(
        (k, *brute_force(x)) for k, x in values
    )
    assert all(
        kept != failed and log_ratio == 0 for *_, failed, kept, log_ratio in actual
    )


def test_repeats_are_counted_once_regardless_of_offset_or_duplicate_rows(spark):
    texts = [
        f"{random_sentence(offset, 1)} a b c d e {random_sentence(53, 2)} a b c d e"
        for offset in range(130)
    ]
    values = [(None, text) for text in texts * 3] + [
        (None, None),
        (None, ""),
        (None, None),
    ]
    actual = rows(assess_quality(table(spark, values).coalesce(1), [0.5]))
    assert Counter(row[1:7] for row in actual) == Counter(
        brute_force(x) for _, x in values
    )
    assert {row[-1] for row in actual if row[1]} == {0.5}


def test_filter_matches_quality_report(spark):
    rng = random.Random(7)
    fragments = ["a ", "b\n", "c ", "dé ", "e$ "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)]
    docs = table(spark, enumerate([*texts, None]))
    ratios = [rng.gauss(0, 1) for _ in range(50)]
    median = sorted(row[-1] for row in rows(assess_quality(docs, ratios)))[
        len(texts) // 2
    ]
    rules = QualityRules(min_words=5, max_repeat_percent=80, min_log_ratio=median)
    report = assess_quality(docs, ratios, rules)
    accepted_ids = rows(report.where("kept").select("doc_id"))
    assert 30 < len(accepted_ids) < 120
    assert rows(filter_by_quality(docs, ratios, rules).select("doc_id")) == accepted_ids
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report))


def test_filter_drops_out_of_distribution_text_of_any_length(spark):
    clean_texts = [random_sentence(60 + 10 * seed, seed) for seed in range(100)]
    noisy_texts = [
        "$$$ ".join(random_words(length, 200 + length)) for length in (60, 300, 3000)
    ]
    docs = add_conflicting_columns(table(spark, enumerate(clean_texts + noisy_texts)))
    target_df = docs.where("doc_id < 100 AND doc_id % 2 = 0")
    filtered_df = filter_by_quality(docs, fit_log_ratios(docs, target_df, 1024))
    assert filtered_df.columns == docs.columns
    assert [row[1] for row in rows(filtered_df)] == clean_texts
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(filtered_df))


def test_score_is_ngram_mean_and_threshold_is_inclusive(spark):
    docs = table(spark, [(1, random_sentence(64, 1)), (2, random_sentence(4096, 2))])
    for threshold, should_keep in ((-0.25, True), (-0.24, False)):
        report = assess_quality(
            docs, [-0.25] * 8, QualityRules(min_log_ratio=threshold)
        )
        assert rows(report.select("kept", "log_ratio")) == [(should_keep, -0.25)] * 2


def test_empty_target_or_corpus_rejects_nothing(spark):
    docs = table(spark, [(1, random_sentence(60, 1)), (2, None)])
    assert fit_log_ratios(docs, docs.limit(0), 64) == pytest.approx([0] * 64)
    assert (
        rows(assess_quality(docs.limit(0), fit_log_ratios(docs.limit(0), docs, 64)))
        == []
    )


def test_job_keeps_high_quality_and_drops_most_low_quality_documents(spark, samples):
    folder = str(samples / "sf0.01")
    labelled_df = jobs.quality_verdicts(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    by_label = labelled_df.where("NOT base_failed").groupBy("quality")
    (_, low_quality_pass_rate), (_, high_quality_pass_rate) = rows(
        by_label.agg(F.expr("avg(int(kept))"))
    )
    assert low_quality_pass_rate < 0.1 and high_quality_pass_rate > 0.99
