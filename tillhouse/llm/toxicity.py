"""Detect toxic passages as maximal scoring segments and use them to score documents.

Each token is scored by its log-odds between toxic and clean documents under a Dirichlet prior
(Monroe, Colaresi and Quinn, 2008), so ordinary text has a negative expected score. A linear scan
finds all maximal scoring segments (Ruzzo and Tompa, 1999). In clean text the top segment score
follows an extreme value distribution (Karlin and Altschul, 1990), which gives a length-adjusted
p-value. This detects a short toxic passage in a long page, which a page-level mean would hide.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    Batches,
    to_list_array,
    positions_within_runs,
    sigmoid,
    slice_batches,
)
from tillhouse.llm.corpus import staged, texts
from tillhouse.llm.learning import sample_labelled_examples
from tillhouse.llm.words import Words, alphanumeric

# Tokens are also counted under prefix stems of these lengths, so that inflected forms share
# counts. A token takes the highest score among its forms.
STEM_LENGTHS = (4, 6)
# Dirichlet pseudocount per token, split between the classes in proportion to their total counts.
PRIOR_COUNT = 1.0
# A token is significant if its log-odds are `MIN_DEVIATIONS` standard deviations above zero. Its
# score is the log-odds minus `CAUTION` standard deviations, to correct for selection bias.
MIN_DEVIATIONS, CAUTION = 2.0, 1.5
# Upper bound on the background score: the log-odds of the pooled counts of all other tokens.
MAX_BACKGROUND = -0.01
# Maximum p-value of a significant passage, relative to clean text of the same length.
SIGNIFICANCE = 0.05

SCORE_SCHEMA = (
    "doc_id long, score double, n_tokens long, passages "
    "array<struct<start: long, length: long, score: double, p_value: double, text: string>>"
)


class Segments(NamedTuple):
    """Token spans as parallel arrays: row index, first and last token in the batch, and score."""

    rows: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model: clean text has `rate * exp(-decay * x)` segments per token with score >= `x`."""

    rate: float
    decay: float

    def p_values(self, scores: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Return the Gumbel p-value of each segment score in a clean text of `n_tokens` tokens."""
        return -np.expm1(-self.rate * n_tokens * np.exp(-self.decay * scores))

    def evidence(
        self, rows: np.ndarray, scores: np.ndarray, n_tokens: np.ndarray
    ) -> np.ndarray:
        """Return log1p of the total surprisal of each text's significant segments.

        A text with no significant segment falls back to its highest-scoring one.
        """
        p_values = self.p_values(scores, n_tokens[rows])
        surprisal = -np.log(np.maximum(p_values, np.finfo(float).tiny))
        total = np.zeros(len(n_tokens))
        np.add.at(total, rows, surprisal * (p_values <= SIGNIFICANCE))
        np.maximum.at(total, rows, surprisal)
        return np.log1p(total)


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the null distribution of segment scores, and the logistic calibration."""

    tokens: pa.Array
    token_scores: np.ndarray
    background: float
    law: ExtremeValueDistribution
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_tokens: int = 100_000,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents with a `label`; see `sample_labelled_examples`.

    The model keeps the `max_tokens` highest-scoring tokens and is calibrated on the same documents
    using leave-one-out scores. Unless both classes have examples, it predicts the smoothed
    fraction of toxic labels for every text, or 0.5 if there are no labels at all.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    lexicon, background = _build_lexicon(examples, max_tokens)
    vocabulary = lexicon["token"].combine_chunks()
    loo_scores = [lexicon[name].to_numpy() for name in ("if_toxic", "if_clean")]

    def score_segments(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = _tokenize(batch["text"])
            label = batch["label"].to_numpy()
            log_odds = np.where(
                label[words.rows()],
                *_lookup_token_scores(words, vocabulary, *loo_scores),
            )
            segments = _find_segments(words, log_odds, background)
            scores = to_list_array(
                segments.scores, np.bincount(segments.rows, minlength=len(batch))
            )
            yield pa.record_batch(
                {"label": label, "n_tokens": words.counts, "scores": scores}
            )

    scored_examples = staged(
        examples.mapInArrow(
            score_segments, "label int, n_tokens long, scores array<double>"
        )
    )
    distribution = _fit_extreme_value_distribution(scored_examples.filter("label = 0"))

    def compute_evidence(batches: Batches) -> Batches:
        for batch in batches:
            rows, scores = (
                batch["scores"].value_parent_indices(),
                batch["scores"].flatten(),
            )
            evidence = distribution.evidence(
                *(x.to_numpy() for x in (rows, scores, batch["n_tokens"]))
            )
            yield pa.record_batch({"evidence": evidence, "label": batch["label"]})

    calibration_data = scored_examples.mapInArrow(
        compute_evidence, "evidence double, label int"
    ).toArrow()
    coefficients = _fit_logistic(
        calibration_data["evidence"].to_numpy(), calibration_data["label"].to_numpy()
    )
    return ToxicityModel(
        vocabulary, lexicon["score"].to_numpy(), background, distribution, *coefficients
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score`, `n_tokens` and the toxic `passages` for each row of `docs`.

    The score is the probability that the document is toxic, and depends only on its text. Each
    significant passage has a zero-based `start` and a `length` in tokens, a `score`, a `p_value`
    and its lowercased `text`. Tokens are runs of letters and digits.

    A null or empty text has no passages and the lowest score. Rows with a null or duplicate id are
    scored like any other, identical texts get the same score, and other columns are ignored. Texts
    are scanned in linear time without truncation. No shuffle is required.
    """

    def score_batches(batches: Batches) -> Batches:
        return (_score_batch(batch, model) for batch in slice_batches(batches))

    return texts(docs).mapInArrow(score_batches, SCORE_SCHEMA)


def maximal_segments(
    sum_before: list[float], sum_after: list[float]
) -> list[tuple[int, int]]:
    """Return the first and last index of every maximal scoring segment of a sequence.

    A segment starts and ends on a positive score, so the inputs hold only the cumulative sums
    before and after each positive score. Each candidate points to the nearest earlier candidate
    with a lower starting sum; following these back pointers keeps the scan linear.
    """
    firsts, lasts, back_pointers = [], [], []
    for last in range(len(sum_before)):
        first, prev = last, len(firsts) - 1
        while True:
            while prev >= 0 and sum_before[firsts[prev]] >= sum_before[first]:
                prev = back_pointers[prev]
            if prev < 0 or sum_after[lasts[prev]] >= sum_after[last]:
                break
            first = firsts[prev]
            merge_from = prev
            prev = back_pointers[prev]
            del firsts[merge_from:], lasts[merge_from:], back_pointers[merge_from:]
        firsts.append(first)
        lasts.append(last)
        back_pointers.append(prev)
    return list(zip(firsts, lasts))


def _tokenize(text: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(text), alphanumeric)


def _token_forms(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return all forms (full tokens and stems) and indices into them, shaped (form type, token)."""
    encoded = words.strings().dictionary_encode()
    unique_tokens = encoded.dictionary
    stems = [
        pc.utf8_slice_codeunits(unique_tokens, 0, length) for length in STEM_LENGTHS
    ]
    forms = [
        unique_tokens,
        *(pc.binary_join_element_wise(stem, "-", "") for stem in stems),
    ]
    form_offsets = np.arange(len(forms))[:, None] * len(unique_tokens)
    return pa.concat_arrays(forms), form_offsets + encoded.indices.to_numpy()


def _lookup_token_scores(
    words: Words, vocabulary: pa.Array, *score_tables: np.ndarray
) -> list[np.ndarray]:
    """For each score table, return the highest score among each token's forms.

    Tables are aligned with `vocabulary`, and out-of-vocabulary forms score zero. A token that
    repeats the previous one adds no evidence, so it also scores zero.
    """
    forms, form_indices = _token_forms(words)
    is_new = (form_indices[0] != np.roll(form_indices[0], 1)) | (
        positions_within_runs(words.counts) == 0
    )
    vocab_indices = pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()
    return [
        np.append(table, 0)[vocab_indices][form_indices].max(axis=0) * is_new
        for table in score_tables
    ]


def _find_segments(words: Words, log_odds: np.ndarray, background: float) -> Segments:
    """Find each text's maximal segments. Tokens without positive log-odds score `background`."""
    hits = np.flatnonzero(log_odds > 0)
    rows, segments = words.rows()[hits], []
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(rows, prepend=-1)), len(rows)]
    ):
        positions = hits[start:stop]
        scores = log_odds[hits[start:stop]]
        sum_after = np.cumsum(scores - background) + background * (
            positions - positions[0] + 1
        )
        sum_before = (sum_after - scores).tolist()
        sum_after = sum_after.tolist()
        for first, last in maximal_segments(sum_before, sum_after):
            segments.append(
                (
                    rows[start],
                    positions[first],
                    positions[last],
                    sum_after[last] - sum_before[first],
                )
            )
    *index_columns, totals = (
        np.array(segments, float).reshape(-1, len(Segments._fields)).T
    )
    return Segments(*(column.astype(np.int64) for column in index_columns), totals)


def _score_batch(batch: pa.RecordBatch, model: ToxicityModel) -> pa.RecordBatch:
    words = _tokenize(batch["text"])
    (log_odds,) = _lookup_token_scores(words, model.tokens, model.token_scores)
    segments = _find_segments(words, log_odds, model.background)
    evidence = model.law.evidence(segments.rows, segments.scores, words.counts)

    p_values = model.law.p_values(segments.scores, words.counts[segments.rows])
    rows, firsts, lasts, scores = (
        column[p_values <= SIGNIFICANCE] for column in segments
    )
    passages = {
        "start": firsts - words.offsets[rows],
        "length": lasts - firsts + 1,
        "score": scores,
        "p_value": p_values[p_values <= SIGNIFICANCE],
        "text": pa.array(map(words.passage, firsts, lasts), pa.string()),
    }
    passage_counts = np.bincount(rows, minlength=len(batch))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "score": sigmoid(model.slope * evidence + model.intercept),
            "n_tokens": words.counts,
            "passages": to_list_array(
                pa.record_batch(passages).to_struct_array(), passage_counts
            ),
        }
    )


def _build_lexicon(examples: DataFrame, max_tokens: int) -> tuple[pa.Table, float]:
    """Return the tokens associated with toxic text, and the background score for all others.

    Each token has a `score`, plus leave-one-out scores that exclude one clean or toxic document.
    """
    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "token string, clean long, toxic long"
    )
    sums = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    counts = staged(partial_counts.groupBy("token").agg(*sums))
    total_clean, total_toxic = ((total or 0) + 1 for total in counts.agg(*sums).first())
    toxic_share = total_toxic / (total_clean + total_toxic)

    def log_odds(clean: Column, toxic: Column) -> Column:
        clean = F.greatest(clean, F.lit(0)) + PRIOR_COUNT * (1 - toxic_share)
        toxic = F.greatest(toxic, F.lit(0)) + PRIOR_COUNT * toxic_share
        log_odds_ratio = F.log(toxic / (total_toxic - toxic)) - F.log(
            clean / (total_clean - clean)
        )
        stddev = F.sqrt(1 / toxic + 1 / clean)
        is_significant = log_odds_ratio > MIN_DEVIATIONS * stddev
        return F.when(is_significant, log_odds_ratio - CAUTION * stddev).otherwise(0.0)

    clean, toxic = F.col("clean"), F.col("toxic")
    scores = {
        "score": log_odds(clean, toxic),
        "if_clean": log_odds(clean - 1, toxic),
        "if_toxic": log_odds(clean, toxic - 1),
    }
    ranked_tokens = (
        counts.withColumns(scores)
        .filter("if_clean > 0")
        .orderBy(F.desc("score"), "token")
    )
    lexicon = ranked_tokens.limit(max_tokens).toArrow()
    positive_tokens = lexicon.filter(pc.field("score") > 0)
    background_toxic = 1 - positive_tokens["toxic"].to_numpy().sum() / total_toxic
    background_clean = 1 - positive_tokens["clean"].to_numpy().sum() / total_clean
    return lexicon, min(
        float(np.log(background_toxic / background_clean)), MAX_BACKGROUND
    )


def _count_document_frequencies(batches: Batches) -> Batches:
    """Count the clean and toxic documents that contain each token, per batch slice."""
    for batch in slice_batches(batches):
        words = _tokenize(batch["text"])
        forms, form_indices = _token_forms(words)
        encoded = forms.dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)[form_indices]
        pairs = np.sort(codes * len(batch) + words.rows(), axis=None)
        token_ids, rows = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(batch))
        bins = 2 * token_ids + batch["label"].to_numpy()[rows]
        clean, toxic = (
            np.bincount(bins, minlength=2 * len(encoded.dictionary)).reshape(-1, 2).T
        )
        yield pa.record_batch(
            {"token": encoded.dictionary, "clean": clean, "toxic": toxic}
        )


def _fit_extreme_value_distribution(
    clean_examples: DataFrame,
) -> ExtremeValueDistribution:
    """Fit by maximum likelihood, smoothed with one segment of score 1 (the theoretical mean)."""
    total_score = F.aggregate("scores", F.lit(0.0), lambda acc, score: acc + score)
    sums = clean_examples.agg(
        F.sum("n_tokens"), F.sum(F.size("scores")), F.sum(total_score)
    ).first()
    n_tokens, n_segments, score_sum = ((total or 0) + 1 for total in sums)
    return ExtremeValueDistribution(
        rate=n_segments / n_tokens, decay=n_segments / score_sum
    )


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, using label smoothing to keep them finite.

    Each step uses an upper bound on the curvature of the loss, so it cannot overshoot.
    """
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    smoothed_labels = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2)
    )
    bins, bin_indices, weights = np.unique(
        evidence.round(2), return_inverse=True, return_counts=True
    )
    targets = np.bincount(bin_indices, smoothed_labels, len(bins))
    design = np.stack([bins, np.ones(len(bins))], axis=1)
    step = np.linalg.pinv(design.T * weights @ design / 4)
    coefficients = np.zeros(2)
    for _ in range(2000):
        coefficients += (
            step @ design.T @ (targets - weights * sigmoid(design @ coefficients))
        )
    return max(float(coefficients[0]), 0.0), float(coefficients[1])
