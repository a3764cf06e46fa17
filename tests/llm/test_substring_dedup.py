from __future__ import annotations

import random
from unittest.mock import patch

import pytest

from tests.llm.support import add_conflicting_columns, random_sentence, table, words_of
from tests.support import assert_matches_sql, get_physical_plan, rows
from tillhouse.llm import jobs, substring_dedup
from tillhouse.llm.substring_dedup import remove_repeated_passages


def brute_force(texts: dict[int, str | None], width: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, removed = words_of(texts[doc_id]), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed
        ]
    return deduplicated


@pytest.mark.parametrize(
    "width, block_words, fan_out", [(6, 4, 4096), (9, 128, 2), (1, 1, 3)]
)
def test_deduplication_matches_brute_force(spark, width, block_words, fan_out):
    rng = random.Random(width)
    ids = rng.sample(range(-(2**40), 2**40), 60)
    texts = {
        key: " ".join(rng.choices(["a", "b", "A"], k=rng.randrange(90))) for key in ids
    }
    with patch.object(substring_dedup, "MAX_FAN_OUT", fan_out):
        actual = rows(
            remove_repeated_passages(table(spark, texts.items()), width, block_words)
        )

    assert {row[0]: words_of(row[1]) for row in actual} == brute_force(texts, width)
    for doc_id, text, n_words, n_removed, factors in actual:
        assert (
            n_words == len(words_of(texts[doc_id])) == n_removed + len(words_of(text))
        )
        for start, length, source_id, source_start in (
            factor.values() for factor in factors
        ):
            source = words_of(texts[source_id])[source_start:][:length]
            assert words_of(texts[doc_id])[start:][:length] == source
            assert len(source) >= width and (source_id, source_start) < (doc_id, start)


def test_detects_window_spanning_factor_boundary(spark):
    docs = table(spark, [(1, "a b c d e"), (2, "d e f"), (3, "x\na b c d e f\ny")])
    _, text, _, _, factors = rows(remove_repeated_passages(docs, min_words=3))[2]
    assert text == "x\ny"
    assert [tuple(factor.values()) for factor in factors] == [
        (1, 5, 1, 0),
        (4, 3, 2, 0),
    ]


def test_shared_passage_is_kept_only_in_first_document(spark_at_scale):
    texts = {
        key: f"own{key} {random_sentence(60, 0)} end{key}" for key in range(300, 0, -1)
    }
    result = remove_repeated_passages(table(spark_at_scale, texts.items()))
    assert [row[3] for row in rows(result)] == [0] + [60] * 299
    assert "salt" in get_physical_plan(result)


def test_handles_null_empty_duplicate_and_long_documents(spark):
    values = [
        (1, None),
        (2, ""),
        (3, "a b c"),
        (3, "a b c"),
        (None, "x y z"),
        (4, "x y z"),
    ]
    docs = add_conflicting_columns(table(spark, [*values, (5, "la " * 200_000)]))
    assert [row[:4] for row in rows(remove_repeated_passages(docs, min_words=3))] == [
        (1, "", 0, 0),
        (2, "", 0, 0),
        (3, "a b c", 3, 0),
        (4, "x y z", 3, 0),
        (5, "la ", 200_000, 199_999),
    ]
    assert rows(remove_repeated_passages(docs.limit(0))) == []


def test_job_matches_reference_sql(spark, samples):
    job = jobs.repeated_passage_removal
    folder = str(samples / "sf0.01")
    assert_matches_sql(job(spark, folder), job, folder)
