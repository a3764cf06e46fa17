from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import (
    LOWER_ASCII,
    add_conflicting_columns,
    get_fold,
    table,
    words_of,
)
from tests.support import assert_rows_equal, rows
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table
from tillhouse.llm.language_model import ModelSettings, fit_language_model, score_texts
from tillhouse.llm.log_bilinear import LogBilinear, Trigrams

CYCLE = "spring summer autumn winter été".split()
SMALL_SETTINGS = ModelSettings(
    word_symbols=3, ending_symbols=2, dimensions=8, averagings=2, head_words=2
)


def tokenize(text: str | None) -> list[str | None]:
    return [*words_of((text or "").translate(LOWER_ASCII)), None]


def unigram_scores(training: list[str | None], docs: list[tuple]) -> list[tuple]:
    counts = Counter(token for text in training for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    result = []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        log_prob = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        result.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), log_prob)
        )
    return result


def random_network(n_symbols: int) -> LogBilinear:
    rng = np.random.default_rng(1)
    network = LogBilinear.untrained(rng.dirichlet(np.ones(n_symbols)), dimensions=2)
    return replace(network, weights=rng.normal(size=len(network.weights)))


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [" ".join((CYCLE * 20)[: rng.randrange(100)]) for _ in range(200)] + [
        None,
        "Rare É",
    ]


@pytest.fixture(scope="module")
def model(spark_at_scale, training):
    return fit_language_model(
        add_conflicting_columns(table(spark_at_scale, enumerate(training))),
        SMALL_SETTINGS,
    )


def test_probabilities_sum_to_one_in_every_context():
    trigrams = Trigrams(*np.indices((6, 6, 6)).reshape(3, -1))
    probabilities = 10 ** random_network(6).normalised().log10_probabilities(trigrams)
    assert probabilities.reshape(36, 6).sum(axis=1) == pytest.approx(1)


def test_symbol_probability_is_split_across_known_words_and_one_oov_word(spark, model):
    # The untrained model ignores context, so P(word) = P(one-word text) / P(empty text).
    untrained = replace(model, network=LogBilinear.untrained(model.network.noise, 8))
    oov_words = [
        f"unseen-{suffix}" for suffix in [*model.vocabulary.endings.to_pylist(), "zz"]
    ]
    session = model.vocabulary.counts.sparkSession
    docs = table(session, enumerate(["", *CYCLE, "rare", "É", *oov_words]))
    eos_prob, *text_probs = (
        10 ** row[-1] for row in rows(score_texts(docs, untrained))
    )
    assert eos_prob + sum(text_probs) / eos_prob == pytest.approx(1)


def test_contrastive_loss_gradient_matches_finite_differences():
    network = random_network(4)
    rng = np.random.default_rng(2)
    prev2, prev1, target, *negatives = rng.integers(4, size=(6, 30))

    def compute_loss(delta: np.ndarray) -> float:
        prev2_scores, prev1_scores = replace(
            network, weights=network.weights + delta
        ).pair_scores()
        target_logits, *noise_logits = (
            prev2_scores[prev2, x] + prev1_scores[prev1, x] - np.log(3)
            for x in (target, *negatives)
        )
        return (
            np.logaddexp(0, -target_logits) + np.logaddexp(0, noise_logits).sum(axis=0)
        ).mean()

    expected = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    actual = network.gradient(Trigrams(prev2, prev1, target), np.array(negatives))
    assert actual == pytest.approx(expected, abs=1e-5)


def test_model_learns_word_order(spark_at_scale, model):
    docs = table(
        spark_at_scale, enumerate(" ".join(x * 10) for x in (CYCLE, CYCLE[::-1]))
    )
    (*_, baseline, forward_score), (*_, reversed_baseline, reversed_score) = rows(
        score_texts(docs, model)
    )
    assert baseline == pytest.approx(reversed_baseline)
    assert reversed_score < baseline < 3 * forward_score < 0


def test_edge_case_rows_get_exact_counts_for_head_and_tail_words(
    spark_at_scale, model, training
):
    data = [(None, "RARE é É"), (1, None), (2, " "), *[(3, "Winter\tnew")] * 2]
    data.append((4, "été x " * 100_000))
    docs = add_conflicting_columns(table(spark_at_scale, data))
    actual = rows(score_texts(docs, model))
    assert_rows_equal([row[:4] for row in actual], unigram_scores(training, data))
    assert all(-math.inf < row[4] < 0 for row in actual)
    assert rows(score_texts(docs.limit(0), model)) == []


def test_model_fit_on_empty_corpus_is_uniform(spark):
    actual = rows(
        score_texts(table(spark, [(1, "a b")]), fit_language_model(table(spark, [])))
    )
    assert_rows_equal(actual, [(1, 3, 0, 0.0, 3 * math.log10(0.5))])


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_fold(
    spark, samples
):
    sf_dir = str(samples / "sf0.01")
    docs = rows(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    held_out_mask = [get_fold(doc_id, 5) == 1 for doc_id, _ in docs]
    training = [
        text for (_, text), is_held_out in zip(docs, held_out_mask) if not is_held_out
    ]

    actual = rows(jobs.language_model_scores(spark, sf_dir))
    assert [row[1] for row in actual] == held_out_mask
    assert {row[4] for row in actual} == {sum(len(tokenize(text)) for text in training)}
    assert_rows_equal(
        [(row[0], *row[2:4], row[5]) for row in actual], unigram_scores(training, docs)
    )
    assert (
        np.mean(
            [
                score > baseline
                for _, is_held_out, *_, baseline, score in actual
                if is_held_out
            ]
        )
        > 0.95
    )
