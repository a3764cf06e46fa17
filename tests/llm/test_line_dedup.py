from __future__ import annotations

import random
import re
from itertools import pairwise

import pytest
import xxhash

from tests.llm.support import add_conflicting_columns, random_sentence, table
from tests.support import get_physical_plan, rows
from tillhouse.llm.line_dedup import (
    ChunkSettings,
    remove_repeated_chunks,
    strip_repeated_chunks,
)

BLOCK = [random_sentence(6, seed) for seed in range(40)]


def reference_chunks(text: str, min_lines: int = 2) -> list[list[str]]:
    """Split text into content-defined chunks using the default window and Spark's xxhash64 seed."""
    lines = text.split("\n")
    nonblank_line_nums = [
        line_num for line_num, line in enumerate(lines, 1) if line.strip()
    ]
    hashes = [
        xxhash.xxh64_intdigest(lines[line_num - 1].encode(), seed=42)
        for line_num in nonblank_line_nums
    ]
    unsigned_hashes = [
        curr ^ (prev << 1 | prev >> 63) % 2**64 for prev, curr in pairwise([0, *hashes])
    ]
    rolling_hashes = [value - (value >> 63 << 64) for value in unsigned_hashes]
    boundaries = [
        nonblank_line_nums[i]
        for i in range(min_lines - 1, len(nonblank_line_nums) - min_lines)
        if all(
            rolling_hashes[i]
            > max(rolling_hashes[i - offset], rolling_hashes[i + offset])
            for offset in range(1, min_lines)
        )
    ]
    return [lines[start:stop] for start, stop in pairwise([0, *boundaries, len(lines)])]


def brute_force(texts: dict[int, str], min_lines: int = 2) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(texts.items()):
        chunks, retained_chunks = reference_chunks(text, min_lines), []
        for chunk in chunks:
            if (
                sum(bool(line.strip()) for line in chunk) < min_lines
                or tuple(chunk) not in seen
            ):
                retained_chunks.append(chunk)
            seen.add(tuple(chunk))
        lines = [line for chunk in retained_chunks for line in chunk]
        n_lines = text.count("\n") + 1
        removed_counts = n_lines - len(lines), len(chunks) - len(retained_chunks)
        result.append((doc_id, "\n".join(lines), n_lines, len(chunks), *removed_counts))
    return result


def test_chunk_dedup_matches_brute_force_without_python_udfs(spark_at_scale):
    rng = random.Random(3)
    lines = ["", " ", "é", "é\r", "É", *BLOCK[:4]]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randrange(40)))
        for doc_id in range(-50, 50)
    }
    result_df = remove_repeated_chunks(table(spark_at_scale, reversed(texts.items())))
    assert rows(result_df) == brute_force(texts)
    assert sum(row[5] for row in brute_force(texts)) > 50
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_detects_duplicate_block_at_any_offset(spark):
    texts = [[f"own {key} {line}" for line in range(key)] + BLOCK for key in range(12)]
    actual = rows(
        remove_repeated_chunks(table(spark, enumerate(map("\n".join, texts))))
    )
    assert actual[0][1] == "\n".join(BLOCK)
    for key, text, _, _, n_removed_lines, _ in actual[1:]:
        assert text.count("own") == key and n_removed_lines >= 30


@pytest.mark.parametrize("min_lines", [1, 2, 4])
def test_removes_exact_duplicate_fully_and_embedded_block_contiguously(
    spark, min_lines
):
    texts = dict(enumerate(map("\n\n".join, [BLOCK, BLOCK, ["head", *BLOCK, "foot"]])))
    actual = rows(
        remove_repeated_chunks(
            table(spark, texts.items()), ChunkSettings(min_lines=min_lines)
        )
    )
    assert actual == brute_force(texts, min_lines)
    assert actual[1][1] == ""
    removed_indices = [i for i, line in enumerate(BLOCK) if line not in actual[2][1]]
    assert removed_indices == list(range(removed_indices[0], removed_indices[-1] + 1))


def test_keeps_single_repeated_line(spark):
    texts = [
        f"{random_sentence(5, seed)}\nRead more\n{random_sentence(5, -seed - 100)}"
        for seed in range(20)
    ]
    texts += ["\nRead more\n"] * 2
    actual = rows(remove_repeated_chunks(table(spark, enumerate(texts))))
    assert [row[1] for row in actual] == texts


def test_handles_edge_case_rows(spark):
    short_text = "\n".join(BLOCK[:2])
    long_text = "\n".join(BLOCK[2:5] * 20_000)
    data = [
        (1, None),
        (2, ""),
        (3, short_text),
        (3, short_text),
        (None, short_text),
        (4, short_text),
        (5, long_text),
    ]
    docs = add_conflicting_columns(table(spark, data))
    expected = brute_force({2: "", 3: short_text, 4: short_text, 5: long_text})
    assert rows(remove_repeated_chunks(docs)) == [(1, None, 0, 0, 0, 0), *expected]

    deduplicated_df = strip_repeated_chunks(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df.select("doc_id", "lines")) == [
        (doc_id, "lines") for doc_id in (1, 2, 3, 5)
    ]
    assert rows(remove_repeated_chunks(docs.limit(0))) == []
