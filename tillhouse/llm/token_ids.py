"""Encode text as token ids for model training, using a pretrained tokenizer file."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.arrays import slice_batches

# Bytes of text encoded at a time, which limits how many ids are held as Python ints.
ENCODE_BYTES = 256 << 10


def token_ids(
    text: Column | str, tokenizer_file: str, eos_token: str | None = None
) -> Column:
    """Encode each text as an array of token ids, appending the id of `eos_token` if given.

    `tokenizer_file` is a JSON file in the `tokenizers` library format. It is read on the driver
    and serialised with the UDF, so executors need no copy. Any truncation or padding it configures
    is disabled, so texts are always encoded in full. Special tokens that appear in the input are
    encoded as plain text, so a document cannot inject an end-of-document token. A null or empty
    text yields an empty array, without `eos_token`.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_ids = (
        []
        if eos_token is None
        else [_load_tokenizer(tokenizer_json).token_to_id(eos_token)]
    )
    if None in eos_ids:
        raise ValueError(f"{tokenizer_file} has no token {eos_token!r}")

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _load_tokenizer(tokenizer_json)
        for column in columns:
            batches = slice_batches(
                [pa.record_batch({"text": column})], max_bytes=ENCODE_BYTES
            )
            yield pa.concat_arrays(
                [_encode_texts(batch["text"], tokenizer, eos_ids) for batch in batches]
            )

    return encode(F.make_valid_utf8(text))


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer


def _encode_texts(
    texts: pa.Array, tokenizer: Tokenizer, eos_ids: list[int]
) -> pa.Array:
    """Encode texts one at a time, because the batch API would start a thread per host core."""
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids + eos_ids if text else []
        for text in texts.to_pylist()
    ]
    return pa.array(ids, pa.list_(pa.int32()))
