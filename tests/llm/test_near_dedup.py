from __future__ import annotations

import random
from itertools import chain, combinations, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from tests.llm.support import (
    LOWER_ASCII,
    add_conflicting_columns,
    random_words,
    random_sentence,
    table,
    words_of,
)
from tests.support import assert_matches_sql, rows
from tillhouse.llm import jobs, near_dedup
from tillhouse.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillhouse.llm.sketches import EMPTY_BIN, ShingleSets


def brute_force(texts: dict[int, str | None], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of((text or "").translate(LOWER_ASCII))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return [
        (k, len(shingles[k]), min(groups[k]), k == min(groups[k]))
        for k in sorted(texts)
    ]


def replace_random_words(words: list[str], n_edits: int, rng: random.Random) -> str:
    edit_indices = set(rng.sample(range(len(words)), n_edits))
    return " ".join(
        str(rng.random()) if i in edit_indices else word for i, word in enumerate(words)
    )


def test_single_shingle_fills_all_sketch_bins():
    sketches = ShingleSets.of(
        pa.array(["one", None, random_sentence(3000, 1)]), 5
    ).sketches(200)
    assert (sketches == EMPTY_BIN).sum(axis=1).tolist() == [0, 200, 0]


def test_sketches_estimate_jaccard_with_no_more_variance_than_independent_hashes():
    for size in (10, 1000):
        word_sets = [[f"{trial}-{i}" for i in range(size)] for trial in range(300)]
        texts = [
            " ".join(words[:count])
            for count in (size, size * 8 // 10)
            for words in word_sets
        ]
        full_sketches, subset_sketches = np.split(
            ShingleSets.of(pa.array(texts), 1).sketches(200), 2
        )
        jaccard_estimates = (full_sketches == subset_sketches).mean(axis=1)
        assert abs(jaccard_estimates.mean() - 0.8) < 0.01
        assert jaccard_estimates.std() < 1.1 * (0.8 * 0.2 / 200) ** 0.5


def test_transitive_chains_and_dense_clusters_near_threshold_match_brute_force(
    spark_at_scale,
):
    rng = random.Random(7)
    words = random_words(400, 1)
    texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        replace_random_words(random_words(120, 2), rng.randrange(1, 6), rng)
        for _ in range(80)
    ]
    texts += [
        f"{random_sentence(80, 3)} {random_sentence(rng.randrange(25), seed)}"
        for seed in range(10, 70)
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = brute_force(texts, 4)
    assert 10 < sum(row[3] for row in expected) < 100
    docs = table(spark_at_scale, texts.items())
    assert rows(near_duplicate_groups(docs, SimilaritySettings(4))) == expected


def components_and_comparisons(spark, texts: list[str]) -> tuple[list[int], int]:
    pair_counts = []

    def count_and_confirm(pairs, *args, confirm=near_dedup._confirmed):
        pair_counts.append(pairs.count())
        return confirm(pairs, *args)

    with patch.object(near_dedup, "_confirmed", count_and_confirm):
        result = rows(near_duplicate_groups(table(spark, enumerate(texts))))
    return [row[2] for row in result], sum(pair_counts)


def test_comparisons_scale_linearly_for_large_groups_and_shared_passages(spark):
    rng = random.Random(1)
    original = random_words(200, 0)
    texts = [replace_random_words(original, 3, rng) for _ in range(400)] + [
        " ".join(original)
    ]
    texts += [
        f"{random_sentence(150, 1)} {random_sentence(50, seed)}"
        for seed in range(2, 402)
    ]
    components, comparisons = components_and_comparisons(spark, texts)
    assert components == [0] * 401 + list(range(401, 801))
    assert comparisons < 10 * len(texts)


def test_large_group_without_common_pivot_avoids_all_pairs_comparison(spark):
    # Each text fills ten slots with one of two words. Texts differing in at most two slots match.
    template = [random_sentence(9, seed) for seed in range(11)]
    variants = product(["this", "that"], repeat=10)
    texts = [
        " ".join(chain(*zip(template, slot_values), template[-1:]))
        for slot_values in variants
    ]
    components, comparisons = components_and_comparisons(spark, texts)
    assert components == [0] * 1024
    assert comparisons < 100 * len(texts)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    texts = [None, "", " ", "Short one", "SHORT\tone", "short one more", "É", "é"]
    texts += [
        "a b c d e f g h i",
        "a b c d e f g h",
        "k l m n o p q r",
        "k l m n o p q",
    ]
    texts += [random_sentence(100_000, 1), random_sentence(100_000, 1) + " end"]
    docs = add_conflicting_columns(
        table(spark, [*enumerate(texts), (3, "Short one"), (None, "short one")])
    )
    assert rows(near_duplicate_groups(docs)) == brute_force(dict(enumerate(texts)), 5)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in rows(deduplicated_df)] == [
        0,
        1,
        2,
        3,
        5,
        6,
        7,
        8,
        10,
        11,
        12,
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows(near_duplicate_groups(table(spark, []))) == []


def test_job_matches_reference_sql(spark, samples):
    job = jobs.near_duplicates
    sf_dir = str(samples / "sf0.01")
    assert_matches_sql(job(spark, sf_dir), job, sf_dir)
