"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from __future__ import annotations

import re

import pytest

from tests.llm.support import add_conflicting_columns, random_sentence, table
from tests.support import rows
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import drop_contaminated, find_contamination

ITEM_SCHEMA = "item_id long, text string"
ITEMS = [
    (1, "Tom lends Ann 12 dollars, and later Ann pays Tom back"),
    (2, "A train covers 120 km in 2 hours. What is its speed?"),
    (3, "Why do owls hunt at night?"),
    (4, "3; 1; 4; 1; 5; 9; 2; 6; 5; 3"),
    (5, "Too short"),
    (6, None),
    (7, "Why do owls hunt at night?"),
    (None, "the item that has no id at all"),
]
REWORDED = "Émile lends Mary Lou 1,250.75 euros and later Mary Lou pays Émile back"
SPELLED_OUT_NUMBERS = "a train covers ninety-five miles in 7 minutes; what is its speed"
NO_MATCH = [], [], 0
# Each case is (text, matched item IDs, window offsets, count of windows with substituted values).
# The text is inserted after 30 filler tokens.
# The first item's first window has too few literals to match as a template.
CASES = {
    "verbatim": (ITEMS[0][1], [1], [30, 31], 0),
    "shouted": (
        "TOM LENDS ANN 12 DOLLARS!!\nAND LATER ANN PAYS TOM BACK",
        [1],
        [30, 31],
        0,
    ),
    "other values": (REWORDED, [1], [31], 1),
    "written numbers": (SPELLED_OUT_NUMBERS, [2], [30, 31, 32], 3),
    "roles mixed up": (
        "Tom lends Ann 12 dollars, and later Tom pays Ann back",
        *NO_MATCH,
    ),
    "one name for two": (
        "Joe lends Joe 12 dollars, and later Joe pays Joe back",
        *NO_MATCH,
    ),
    "a name for a number": (
        "Tom lends Ann, Bob, Eve, and later Ann pays Tom back",
        *NO_MATCH,
    ),
    "other wording": (
        "A train covers 120 km after 2 hours. What was its speed?",
        *NO_MATCH,
    ),
    "short item": ("why do owls hunt at night", [3], [30], 0),
    "the same figures": ("3, 1, 4, 1, 5, 9, 2, 6, 5, 3", [4], [30], 0),
    "other figures": ("7, 2, 8, 2, 6, 1, 3, 9, 6, 7", *NO_MATCH),
    "too short": ("Too short", *NO_MATCH),
}


@pytest.fixture(scope="module")
def found(spark_at_scale):
    texts = [
        f"{random_sentence(30, 1)}. {case[0]}. {random_sentence(30, 2)}"
        for case in CASES.values()
    ]
    docs = table(spark_at_scale, enumerate(texts))
    benchmark = table(spark_at_scale, ITEMS, ITEM_SCHEMA)
    return dict(zip(CASES, rows(find_contamination(docs, benchmark))))


@pytest.mark.parametrize("case", CASES)
def test_detects_item_only_when_template_and_slots_match(found, case):
    _, contaminated, *match_details = found[case]
    assert tuple(match_details) == CASES[case][1:]
    assert contaminated == (tuple(match_details) != NO_MATCH)


def test_handles_edge_case_rows(spark):
    data = [
        (1, None),
        (2, ""),
        (3, "why do owls"),
        (4, "hunt at night"),
        (5, ITEMS[-1][1]),
    ]
    data += [
        (6, f"{random_sentence(200_000, 1)} {ITEMS[2][1]}"),
        (2, ""),
        (None, ITEMS[0][1]),
    ]
    docs = add_conflicting_columns(table(spark, data)).coalesce(1)
    benchmark = add_conflicting_columns(table(spark, ITEMS, ITEM_SCHEMA))
    assert [row[:3] for row in rows(find_contamination(docs, benchmark))] == [
        *[(doc_id, False, []) for doc_id in (1, 2, 3, 4)],
        (5, True, []),
        (6, True, [3]),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and [row[0] for row in rows(clean_df)] == [
        1,
        2,
        3,
        4,
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 6
    assert rows(find_contamination(docs.limit(0), benchmark)) == []


def test_job_matches_brute_force_10_gram_search(spark, samples):
    def extract_ngrams(text: str) -> set[tuple]:
        tokens = re.findall(r"[^\W_]+", text.lower())
        return {tuple(tokens[start : start + 10]) for start in range(len(tokens) - 9)}

    sf_dir = str(samples / "sf0.01")
    benchmark = rows(read_table(spark, sf_dir, "benchmark"))
    benchmark_ngrams = set().union(*(extract_ngrams(text) for _, text in benchmark))
    docs = rows(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams)) for doc_id, text in docs
    ]
    assert any(contaminated for _, contaminated in expected)
    assert [
        row[:2] for row in rows(jobs.benchmark_contamination(spark, sf_dir))
    ] == expected
