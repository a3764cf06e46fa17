from __future__ import annotations

import os
from collections import defaultdict
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.support import add_conflicting_columns, random_sentence, table
from tests.support import rows
from tillhouse.llm.packing import BatchSettings, assemble_batches, plan_batches
from tillhouse.llm.token_ids import token_ids

END, END_ID = "<|endoftext|>", 50256


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json")
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


def test_batched_token_ids_decode_to_original_texts(spark, vocabulary):
    texts = {
        1: "Crème brûlée 🌾\n\tfor two",
        2: f"not the {END} yet",
        3: random_sentence(20_000, 1),
    }
    docs = add_conflicting_columns(
        table(spark, [*texts.items(), (1, texts[1]), (4, None), (5, ""), (None, "a")])
    )
    tokens = token_ids("text", vocabulary, END)
    plan = plan_batches(docs, BatchSettings(max_length=512, token_budget=2048), tokens)
    batches = {
        key: content for key, _, content in rows(assemble_batches(docs, plan, tokens))
    }
    ids_by_doc = defaultdict(list)
    for doc_id, *_, batch_id, slot in rows(plan):
        ids_by_doc[doc_id] += batches[batch_id][slot]

    assert all(ids.index(END_ID) == len(ids) - 1 for ids in ids_by_doc.values())
    tokenizer = Tokenizer.from_file(vocabulary)
    assert {key: tokenizer.decode(ids[:-1]) for key, ids in ids_by_doc.items()} == texts
    assert rows(docs.limit(0).select(tokens)) == []


def test_ignores_truncation_and_padding_in_tokenizer_file(spark, vocabulary, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = ["a", random_sentence(100, 1)]
    expected = [tokenizer.encode(text).ids for text in texts]
    tokenizer.enable_truncation(8)
    tokenizer.enable_padding(length=8)
    tokenizer.save(tokenizer_path := str(tmp_path / "fixed.json"))
    actual = rows(
        table(spark, enumerate(texts)).select(
            "doc_id", token_ids("text", tokenizer_path)
        )
    )
    assert [ids for _, ids in actual] == expected


def test_rejects_unknown_end_token(vocabulary):
    with pytest.raises(ValueError, match="has no token"):
        token_ids("text", vocabulary, "<stop>")
