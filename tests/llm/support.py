"""Helpers for building small test corpora. All text is generated from random syllables."""

from __future__ import annotations

import random
import re
import string
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    words lines chunks row rank score kept count label length tokens start key blocks firsts
    n_words n_tokens digest bucket original component_id sha1 block response_id pair
""".split()


def table(spark: SparkSession, data, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a literal column for each internal column name to test for name collisions."""
    return docs.withColumns({name: F.lit(name) for name in INTERNAL_COLUMN_NAMES})


def random_words(count: int, seed: int) -> list[str]:
    """Generate `count` random words. Different seeds are unlikely to share a 4-gram."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=2)) for _ in range(count)]


def random_sentence(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds
