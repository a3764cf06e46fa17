"""Tests for toxicity scoring. Made-up nonsense words stand in for real insults."""

from __future__ import annotations

from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import add_conflicting_columns, get_fold, random_sentence, table
from tests.support import rows
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table
from tillhouse.llm.learning import sample_labelled_examples
from tillhouse.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity

LABEL_SCHEMA = "doc_id long, label int"
TOXIC_TEXT = "Zorblax, you utter quuxling"


def reference_maximal_segments(
    scores: list[int], start: int, stop: int
) -> list[tuple[int, int]]:
    """Pick the highest-scoring positive segment (shortest on ties), then recurse on both sides."""
    spans = [
        (first, last) for first in range(start, stop) for last in range(first, stop)
    ]
    candidates = [
        (sum(scores[a : b + 1]), a - b, a, b)
        for a, b in spans
        if sum(scores[a : b + 1]) > 0
    ]
    if not candidates:
        return []
    *_, first, last = max(candidates)
    return [
        *reference_maximal_segments(scores, start, first),
        (first, last),
        *reference_maximal_segments(scores, last + 1, stop),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    actual = maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    segments = [
        (positive_indices[first], positive_indices[last]) for first, last in actual
    ]
    assert segments == reference_maximal_segments(scores, 0, len(scores))


@pytest.fixture(scope="module")
def model(spark):
    labels = [(key, int(key % 5 == 0)) for key in range(400)]
    docs = [
        (
            key,
            f"{random_sentence(50, key)} {TOXIC_TEXT * toxic} {random_sentence(50, 1000 + key)}",
        )
        for key, toxic in labels
    ]
    return fit_toxicity(table(spark, docs), table(spark, labels, LABEL_SCHEMA))


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"{random_sentence(100_000, 1)} {TOXIC_TEXT.upper()}! {random_sentence(100_000, 2)} {TOXIC_TEXT}"
    ((_, score, n_tokens, passages),) = rows(
        score_toxicity(table(spark, [(1, text)]), model)
    )
    assert score > 0.9 and n_tokens == 200_008
    assert [(x["start"], x["length"], x["text"]) for x in passages] == [
        (100_000, 4, TOXIC_TEXT.lower()),
        (200_004, 4, TOXIC_TEXT.lower()),
    ]


def test_flags_inflected_forms_but_not_long_clean_text(spark, model):
    texts = [
        f"{random_sentence(40, 1)} zorblaxes quuxlings utterly",
        random_sentence(100_000, 3),
    ]
    inflected, clean = rows(score_toxicity(table(spark, enumerate(texts)), model))
    assert inflected[1] > 0.7 and clean[1] < 0.1 and clean[3] == []


def test_repeated_word_does_not_increase_score(spark, model):
    single, repeated = rows(
        score_toxicity(table(spark, enumerate(["utter", "utter " * 50])), model)
    )
    assert repeated[1] <= single[1]


def test_handles_null_empty_and_duplicate_documents(spark, model):
    docs = add_conflicting_columns(
        table(
            spark,
            [(None, TOXIC_TEXT), (1, None), (2, ""), (3, TOXIC_TEXT), (3, TOXIC_TEXT)],
        )
    )
    scores = [row[1] for row in rows(score_toxicity(docs, model).drop("passages"))]
    assert (
        0 <= scores[1] == scores[2] < 0.1
        and 1 >= scores[0] == scores[3] == scores[4] > 0.9
    )
    assert rows(score_toxicity(docs.limit(0), model)) == []


def test_tolerates_invalid_utf8(spark, model):
    # The invalid UTF-8 bytes are synthetic test data.
    docs = spark.range(1).selectExpr(
        "id AS doc_id", f"string(X'FFC3') || ' {TOXIC_TEXT}' AS text"
    )
    assert rows(score_toxicity(docs, model))[0][1] > 0.9


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([(1, 0), (2, None), (None, 1)], 1 / 3)]
)
def test_insufficient_labels_produce_constant_score(spark, labels, expected):
    docs = add_conflicting_columns(
        table(spark, [(1, "a b"), (2, TOXIC_TEXT), (3, None)])
    )
    model = fit_toxicity(docs, table(spark, labels, LABEL_SCHEMA))
    assert [row[1] for row in rows(score_toxicity(docs, model))] == pytest.approx(
        [expected] * 3
    )


def test_sampled_examples_are_capped_and_deduplicated(spark):
    docs = table(spark, [(key, random_sentence(30, min(key, 10))) for key in range(50)])
    labels = docs.selectExpr("doc_id", "1 AS label")
    assert [
        row[0] for row in rows(sample_labelled_examples(docs, labels, 100))
    ] == list(range(11))
    assert sample_labelled_examples(docs, labels.where("doc_id < 10"), 4).count() == 4


def test_job_is_accurate_on_held_out_fold(spark, samples):
    folder = str(samples / "sf0.1")
    scored = jobs.toxicity_scores(spark, folder).drop("passages")
    scored = scored.join(
        read_table(spark, folder, "labels"), "doc_id", "left"
    ).toPandas()
    assert list(scored.held_out) == [get_fold(key, 3) == 1 for key in scored.doc_id]
    assert (scored.predicted == (scored.score >= 0.7)).all()
    positive_rates = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.8
