from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import add_conflicting_columns, table, words_of
from tests.support import rows
from tillhouse.llm.arrays import slice_batches, sum_over_partitions
from tillhouse.llm.corpus import SHUFFLE_CLEANUP, deduplicate_by_id, staged, words
from tillhouse.llm.words import Words, alphanumeric

TEXTS = st.lists(
    st.none() | st.text("ab é🌾\0\t\n\x0b\x0c\r\x1c\x85\xa0", max_size=40), min_size=1
)


@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    tokens = Words.of(pa.array(["left out", *texts]).slice(1))
    expected = [word for text in texts for word in words_of(text)]
    assert tokens.counts.tolist() == [len(words_of(text)) for text in texts]
    assert tokens.strings().to_pylist() == expected
    pairs = set(zip(expected, tokens.hashes()))
    assert len(pairs) == len(set(expected)) == len(set(tokens.hashes()))


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["x" * i + "y" + "x" * (100_000 - i) for i in (0, 8, 16, 100_000)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 4


def test_removing_words_preserves_remaining_whitespace():
    tokens = Words.of(pa.array([" a\tb\n\nc d ", None, "e f"]))
    removal_mask = np.array([False, True, False, True, True, False])
    assert tokens.without(removal_mask).to_pylist() == [" a\tc ", "", "f"]


def test_tokens_split_on_unicode_punctuation():
    tokens = Words.of(pa.array(["“Déjà-vu”, 3.5\xa0kg…読む。"]), alphanumeric)
    assert tokens.strings().to_pylist() == ["Déjà", "vu", "3", "5", "kg", "読む"]


def test_slice_batches_keeps_all_rows_intact():
    batch = pa.record_batch({"text": ["x" * 5000, None, "", "y" * 600, "z" * 600]})
    slices = list(slice_batches([batch, batch.slice(0, 0)], max_bytes=1000))
    assert [len(batch_slice) for batch_slice in slices] == [1, 3, 1]


def test_native_split_matches_reference(spark):
    texts = [None, "", " \t", "a\x0bb\x0c c\r\nd", "a\xa0b\x1c\x85c"]
    actual = rows(table(spark, enumerate(texts)).select("doc_id", words("text")))
    assert actual == list(enumerate(map(words_of, texts)))


def test_deduplicate_keeps_one_row_per_id(spark):
    values = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    docs = add_conflicting_columns(table(spark, values))
    assert deduplicate_by_id(docs).columns == docs.columns
    assert rows(deduplicate_by_id(docs).select("doc_id", "text")) == [
        (1, "b"),
        (2, None),
    ]


def test_staging_preserves_session_config(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP)
    assert rows(staged(spark.range(3).repartition(2))) == [(0,), (1,), (2,)]
    assert spark.conf.get(SHUFFLE_CLEANUP) == before


def test_arrays_are_summed_elementwise_across_partitions(spark):
    def histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy(), minlength=40_000) for batch in batches
        )

    total = sum_over_partitions(spark.range(0, 40_000, 2, 3), histogram, 40_000)
    assert total.tolist() == [1, 0] * 20_000
