from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    add_conflicting_columns,
    random_words,
    random_sentence,
    table,
)
from tests.support import rows
from tillhouse.llm.packing import (
    BatchSettings,
    assemble_batches,
    optimal_buckets,
    plan_batches,
)

SMALL_BATCHING = BatchSettings(max_length=40, buckets=4, token_budget=100)
HISTOGRAMS = st.dictionaries(
    st.integers(1, 30), st.integers(1, 10**12), min_size=1, max_size=9
)


def total_padding(histogram: dict[int, int], boundaries) -> int:
    return sum(
        n * (min(x for x in boundaries if x >= size) - size)
        for size, n in histogram.items()
    )


@given(HISTOGRAMS, st.integers(1, 5))
def test_optimal_buckets_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    actual = optimal_buckets(histogram, n_buckets)
    assert len(actual) <= n_buckets
    assert total_padding(histogram, actual) == min(
        total_padding(histogram, [*x, max_length]) for x in candidates
    )


def test_batches_are_full_within_budget_and_independent_of_partitioning(
    spark, spark_at_scale
):
    rng = random.Random(2)
    lengths = [rng.randrange(1, 130) for _ in range(200)] + [7] * 100
    data = [
        (doc_id, random_sentence(length, doc_id))
        for doc_id, length in enumerate(lengths)
    ]
    actual = rows(plan_batches(table(spark, data), SMALL_BATCHING))
    assert actual == rows(
        plan_batches(table(spark_at_scale, data[::-1]), SMALL_BATCHING)
    )

    expected_sequences = [
        (doc_id, start // 40, start, min(40, length - start))
        for doc_id, length in enumerate(lengths)
        for start in range(0, length, 40)
    ]
    assert [row[:4] for row in actual] == expected_sequences
    histogram = Counter(sequence[3] for sequence in expected_sequences)
    assert sum(row[5] for row in actual) == total_padding(
        histogram, optimal_buckets(histogram, 4)
    )

    batches = defaultdict(list)
    for *_, bucket_length, _, batch_id, slot in actual:
        batches[bucket_length, batch_id].append(slot)
    assert len({batch_id for _, batch_id in batches}) == len(batches)
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(length * len(slots) <= 100 for (length, _), slots in batches.items())
    partial_batch_buckets = [
        length for (length, _), slots in batches.items() if len(slots) < 100 // length
    ]
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))


def test_assembles_edge_case_rows_without_token_loss(spark):
    data = [
        (1, None),
        (2, " "),
        (3, "a b"),
        (3, "a b"),
        (None, "c"),
        (4, random_sentence(50_000, 1)),
    ]
    docs = add_conflicting_columns(table(spark, data))
    plan = plan_batches(docs, SMALL_BATCHING)
    batches = {
        batch_id: sequences
        for batch_id, _, sequences in rows(assemble_batches(docs, plan))
    }
    tokens_by_doc = defaultdict(list)
    for doc_id, *_, batch_id, slot in rows(plan):
        tokens_by_doc[doc_id] += batches[batch_id][slot]
    assert tokens_by_doc == {3: ["a", "b"], 4: random_words(50_000, 1)}
    assert rows(plan_batches(docs.limit(0))) == []


def test_supports_custom_token_expression(spark):
    plan = plan_batches(
        table(spark, [(1, "x" * 50)]), SMALL_BATCHING, tokens=F.split("text", "")
    )
    assert rows(plan.select("piece", "n_tokens")) == [(0, 40), (1, 10)]


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError, match="longest"):
        BatchSettings(max_length=10, token_budget=9)
