"""Score texts with a neural language model that supports an unbounded vocabulary.

The model is class-based (Goodman, 2001): P(word | context) = P(symbol | context) * P(word | symbol),
with the first factor given by the log-bilinear model. The most frequent words each get their own
symbol. All other words, including out-of-vocabulary ones, map to the symbol for their suffix.

The vocabulary is a Spark table that grows with the corpus. Its most frequent words (the head) are
shipped to the tasks as a bounded lookup table, which keeps them out of the shuffle. The remaining
words (the tail) are looked up with a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import log_bilinear
from tillhouse.llm.arrays import Batches, to_list_array, sizes_to_offsets, slice_batches
from tillhouse.llm.corpus import staged, texts
from tillhouse.llm.log_bilinear import END, SYMBOL_TYPE, LogBilinear, Trigrams
from tillhouse.llm.words import Words

# Additive smoothing for every word count, including the unseen word reserved for each symbol.
SMOOTHING = 0.5
SUFFIX_LENGTH = 2
# Bytes of text per batch when counting and looking up words.
LOOKUP_BYTES = 8 << 20
# Longer words always go through the join, so the head is bounded in bytes as well as rows.
MAX_HEAD_WORD_BYTES = 32

PARTIAL_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, in_context double, known_in_head long, head_gain double, "
    "tail_words array<string>"
)


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for model size and training duration.

    `head_words` caps the lookup table shipped to the tasks and does not affect scores. The model
    has `word_symbols + ending_symbols + 2` symbols, and memory use is quadratic in that number.
    """

    word_symbols: int = 128
    ending_symbols: int = 254
    dimensions: int = 24
    averagings: int = 4
    epochs: int = 1
    head_words: int = 250_000


@dataclass(frozen=True)
class Vocabulary:
    """Word counts and symbol tables built from the training texts.

    `counts` holds each `word` with its `count`, and `head` holds the most frequent of them. The
    symbols are, in order, `END`, the `words`, the suffixes in `endings`, and a fallback for all
    other suffixes. `masses` holds the smoothed count of each symbol.
    """

    counts: DataFrame
    head: pa.Table
    words: pa.Array
    endings: pa.Array
    masses: np.ndarray
    n_texts: int
    n_tokens: int
    n_types: int


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    network: LogBilinear


def fit_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Build the vocabulary and train the model on the full text of every row in `docs`.

    Null texts are treated as empty. An empty input gives a uniform distribution over the
    end-of-text token and the unseen word. The weights vary slightly with partitioning, because
    each task runs its own gradient steps.
    """
    vocabulary = _build_vocabulary(texts(docs), settings)
    initial = LogBilinear.untrained(
        vocabulary.masses / vocabulary.masses.sum(), settings.dimensions
    )
    words = vocabulary.words
    suffixes = vocabulary.endings

    def encode_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            lengths, tokens = _tokenize(batch["text"])
            yield pa.record_batch(
                {"symbols": _encode_symbols(lengths, tokens, words, suffixes)}
            )

    encoded = staged(texts(docs).mapInArrow(encode_partition, "symbols binary"))
    network = log_bilinear.train(encoded, initial, settings.averagings, settings.epochs)
    return LanguageModel(vocabulary, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row, with the log10 probability of its text as `score`.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token.
    The output also has `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and `base_score`,
    the log10 probability under a smoothed unigram baseline.

    A null or empty text is scored as just the end-of-text token. Rows with null or duplicate ids
    are scored normally, identical texts get identical scores, and other columns are ignored. Texts
    are never truncated.
    """
    vocabulary = model.vocabulary
    network = model.network
    head = vocabulary.head
    words = vocabulary.words
    suffixes = vocabulary.endings
    log_masses = np.log10(vocabulary.masses)

    def score_partition(batches: Batches) -> Batches:
        normalised = network.normalised()
        for batch in slice_batches(batches, max_bytes=LOOKUP_BYTES):
            lengths, tokens = _tokenize(batch["text"])
            trigrams = Trigrams.of(_encode_symbols(lengths, tokens, words, suffixes))
            context_scores = (
                normalised.log10_probabilities(trigrams) - log_masses[trigrams.target]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths + 1,
                    "in_context": np.add.reduceat(
                        context_scores, sizes_to_offsets(lengths + 1)[:-1]
                    ),
                    **_lookup_head_words(lengths, tokens, head),
                }
            )

    partial_scores = texts(docs).mapInArrow(score_partition, PARTIAL_SCORE_SCHEMA)
    partial_scores = staged(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    tail_words = partial_scores.select("row", F.explode("tail_words").alias("word"))
    tail_scores = (
        tail_words.join(vocabulary.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("known_in_tail"),
            F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("tail_gain"),
        )
    )
    scored = partial_scores.drop("tail_words").join(tail_scores, "row", "left")
    scored = scored.fillna(0, ["known_in_tail", "tail_gain"])

    # Both scores include each token's smoothed count and differ only in how it is normalised.
    n_tokens = F.col("n_tokens")
    end_gain = math.log10(vocabulary.n_texts / SMOOTHING + 1)
    log_counts = (
        n_tokens * math.log10(SMOOTHING) + F.expr("head_gain + tail_gain") + end_gain
    )
    unigram_mass = vocabulary.n_tokens + SMOOTHING * (vocabulary.n_types + 1)
    return scored.select(
        "doc_id",
        "n_tokens",
        (F.expr("known_in_head + known_in_tail") + min(vocabulary.n_texts, 1)).alias(
            "n_known"
        ),
        (log_counts - n_tokens * math.log10(unigram_mass)).alias("base_score"),
        (log_counts + F.col("in_context")).alias("score"),
    )


def _build_vocabulary(docs: DataFrame, settings: ModelSettings) -> Vocabulary:
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word string, count long"
    )
    counts = staged(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    top_words = (
        counts.orderBy(F.desc("count"), "word").limit(settings.word_symbols).toArrow()
    )

    other_words = counts.filter(~F.col("word").isin(top_words["word"].to_pylist()))
    suffix = F.right("word", F.lit(SUFFIX_LENGTH)).alias("ending")
    by_suffix = other_words.groupBy(suffix).agg(
        F.sum(F.col("count") + SMOOTHING).alias("mass")
    )
    suffixes = (
        by_suffix.orderBy(F.desc("mass"), "ending")
        .limit(settings.ending_symbols)
        .toArrow()
    )

    n_texts = docs.count()
    n_words, n_distinct = (
        total or 0 for total in counts.agg(F.sum("count"), F.count("*")).first()
    )
    word_masses = top_words["count"].to_numpy() + SMOOTHING
    suffix_masses = suffixes["mass"].to_numpy()
    fallback_mass = (
        n_words + SMOOTHING * n_distinct - word_masses.sum() - suffix_masses.sum()
    )
    open_class_masses = np.append(suffix_masses, fallback_mass) + SMOOTHING
    return Vocabulary(
        counts=counts,
        head=_most_frequent_words(counts, settings.head_words),
        words=top_words["word"].combine_chunks(),
        endings=suffixes["ending"].combine_chunks(),
        masses=np.concatenate([[n_texts + SMOOTHING], word_masses, open_class_masses]),
        n_texts=n_texts,
        n_tokens=n_words + n_texts,
        n_types=n_distinct + min(n_texts, 1),
    )


def _most_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to `max_words` of the most frequent words, without sorting the vocabulary.

    Words longer than `MAX_HEAD_WORD_BYTES` are excluded. The unpartitioned window only covers the
    distinct counts, and a corpus of n tokens has at most sqrt(2n) of those.
    """
    counts = counts.filter(F.octet_length("word") <= MAX_HEAD_WORD_BYTES)
    histogram = counts.groupBy(F.col("count").alias("level")).count()
    running_total = (
        F.sum("count").over(Window.orderBy(F.desc("level"))).alias("as_common")
    )
    excluded = histogram.select("level", running_total).filter(
        F.col("as_common") > max_words
    )
    return counts.filter(
        F.col("count") > (excluded.agg(F.max("level")).first()[0] or 0)
    ).toArrow()


def _tokenize(text: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the number of words per text and a flat dictionary array of the lowercased words."""
    words = Words.of(pc.ascii_lower(text))
    return words.counts, words.strings().dictionary_encode()


def _count_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches, max_bytes=LOOKUP_BYTES):
        _, tokens = _tokenize(batch["text"])
        counts = np.bincount(
            tokens.indices.to_numpy(), minlength=len(tokens.dictionary)
        )
        yield pa.record_batch({"word": tokens.dictionary, "count": counts})


def _encode_symbols(
    lengths: np.ndarray, tokens: pa.DictionaryArray, words: pa.Array, suffixes: pa.Array
) -> pa.Array:
    """Encode each text as a binary string of two-byte symbols terminated by `END`."""
    word_suffixes = pc.utf8_slice_codeunits(tokens.dictionary, -SUFFIX_LENGTH)
    suffix_ids = pc.add(
        pc.index_in(word_suffixes, suffixes).fill_null(len(suffixes)), len(words)
    )
    symbol_lookup = (
        pc.coalesce(pc.index_in(tokens.dictionary, words), suffix_ids).to_numpy() + 1
    )
    symbols = symbol_lookup.astype(SYMBOL_TYPE)[tokens.indices.to_numpy()]
    symbols = np.insert(symbols, sizes_to_offsets(lengths)[1:], END)
    return pa.array(
        [
            text.tobytes()
            for text in np.split(symbols, sizes_to_offsets(lengths + 1)[1:-1])
        ]
    )


def _lookup_head_words(
    lengths: np.ndarray, tokens: pa.DictionaryArray, head: pa.Table
) -> dict:
    """Return each text's number of matches in `head`, their total gain, and its unmatched words.

    A word's gain is the log10 ratio of its smoothed count to that of an unseen word.
    """
    counts = (
        head["count"]
        .take(pc.index_in(tokens.dictionary, head["word"]))
        .fill_null(0)
        .to_numpy()
    )
    row_ids = np.repeat(np.arange(len(lengths)), lengths)
    word_ids = tokens.indices.to_numpy()
    in_tail = (counts == 0)[word_ids]
    tail_sizes = np.bincount(row_ids[in_tail], minlength=len(lengths))
    gains = np.bincount(
        row_ids, np.log10(counts / SMOOTHING + 1)[word_ids], len(lengths)
    )
    return {
        "known_in_head": lengths - tail_sizes,
        "head_gain": gains.astype(float),
        "tail_words": to_list_array(
            tokens.dictionary.take(word_ids[in_tail]), tail_sizes
        ),
    }
