"""Quality filtering with count-based heuristics and a likelihood ratio against trusted text.

The trusted texts and the raw corpus are each modelled as a multinomial over hashed n-grams (as in
Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A document is
kept if the mean log ratio of its n-grams reaches a fixed threshold; there is no random sampling.

Only built-in Spark expressions are used. Fitting shuffles one count per bucket per task. Spark
interprets array lambdas, so `assess_quality` explodes to one row per word to benefit from codegen,
and shuffles a few partial sums per text. `filter_by_quality` must return whole rows, so it computes
the same metrics within each row, which costs more CPU but avoids a shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import bind, words

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
NGRAMS_PER_WORD = 3
# Log ratios are summed as fixed-point integers so results do not depend on summation order.
UNITS_PER_NAT = 100_000
# Window start positions per bitmask cell. A cell's last window extends into two extra high bits.
CELL_WORDS = 60
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept.

    `min_log_ratio` is in nats per n-gram. Text similar to the trusted corpus scores about zero or
    above.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.15


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    n_buckets: int = 1 << 14,
    smoothing: float = 4.0,
) -> list[float]:
    """Return the log ratio of each n-gram bucket's probability in `trusted` to that in `docs`.

    The full `text` of every row is counted, including duplicate rows. The trusted counts get an
    average of `smoothing` pseudocounts per bucket, following the corpus distribution, so a small
    trusted set shrinks the ratios towards zero and an empty one makes them all zero.
    """
    raw_counts = _bucket_counts(docs, n_buckets)
    target_counts = _bucket_counts(trusted, n_buckets)
    raw_total = sum(raw_counts) + n_buckets
    prior = smoothing * n_buckets
    target_total = sum(target_counts) + prior
    return [
        math.log((target_count * raw_total / (raw_count + 1) + prior) / target_total)
        for raw_count, target_count in zip(raw_counts, target_counts)
    ]


def assess_quality(
    docs: DataFrame, log_ratios: Sequence[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the `doc_id`, quality metrics and pass/fail flags for each row of `docs`.

    - `n_words`, `word_chars`: the number of words and their total length in code points.
    - `n_symbols`: characters matching `SYMBOL_PATTERN`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in a three-word window that occurs more than once in the text.
    - `base_failed`: whether the text is too short or too repetitive.
    - `kept`: whether it passes those rules and its `log_ratio` reaches the threshold.

    A null or empty text has no words and a `log_ratio` of zero. Rows with a null or duplicate id
    are assessed normally, the threshold is inclusive, and other columns are ignored. The cost per
    text is O(n log n), even for long, repetitive texts.
    """
    # Avoid row numbers, which can change on task retry: identical rows within a partition are
    # aggregated together and exploded back out at the end.
    identity = F.xxhash64("text", F.spark_partition_id()).alias("identity")
    with_counts = _add_text_counts(docs.select("doc_id", identity, "text"))
    group_keys = with_counts.drop("words").columns
    start = F.col("start")
    repeated = F.col("repeated")
    word_score = _make_word_scorer(log_ratios)(F.col("word"), F.col("next"))
    window_mask = F.expr(f"shiftleft({2**REPEAT_WINDOW - 1}L, start % {CELL_WORDS})")
    cell = F.when(repeated, start - start % CELL_WORDS).alias("cell")

    cell_stats = (
        _explode_words(with_counts)
        .groupBy(*group_keys, cell)
        .agg(
            F.count_if(start.isNull()).alias("copies"),
            F.sum(F.when(start.isNotNull(), word_score).otherwise(0)).alias("units"),
            F.bit_or(F.when(repeated, window_mask)).alias("mask"),
        )
    )
    cell_mask = F.when(F.col("cell").isNotNull(), F.struct("cell", "mask"))
    doc_stats = cell_stats.groupBy(*group_keys).agg(
        F.sum("copies").alias("copies"),
        F.expr("sum(units) div sum(copies) AS units"),
        _count_covered_bits(F.collect_list(cell_mask)).alias("n_repeat_words"),
    )
    row_stats = doc_stats.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return row_stats.select("doc_id", *_assessment_columns(rules))


def filter_by_quality(
    docs: DataFrame, log_ratios: Sequence[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all columns regardless of name."""
    tokens = F.col("words")
    start_mask = F.col("start_mask")
    with_metrics = bind(
        _add_text_counts(docs.select(F.struct("*").alias("row"), "text")),
        # Reserve enough low bits to hold any word position.
        start_mask=F.expr("shiftleft(2L, int(log2(n_words + 1))) - 1"),
        windows=_sorted_windows(tokens, start_mask),
        repeats=_repeated_starts(tokens, F.col("windows"), start_mask),
        units=_array_sum(
            F.zip_with(tokens, _drop_first(tokens), _make_word_scorer(log_ratios))
        ),
        n_repeat_words=_count_covered_words(F.col("repeats")),
    )
    return (
        with_metrics.select("row", *_assessment_columns(rules))
        .filter("kept")
        .select("row.*")
    )


def _add_text_counts(df: DataFrame) -> DataFrame:
    """Replace `text` with its `words` and the counts that need no per-word processing."""
    text = F.coalesce("text", F.lit(""))
    with_counts = bind(
        df,
        lines=F.filter(
            F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ),
        of_text=F.struct(
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        ),
        words=words(text),
        n_words=F.size("words").cast("long"),
        word_chars=F.length(F.concat_ws("", "words")),
    )
    return with_counts.select("*", "of_text.*").drop("text", "lines", "of_text")


def _assessment_columns(rules: QualityRules) -> list[Column]:
    n_words = F.col("n_words")
    log_ratio = F.col("units") / (
        UNITS_PER_NAT * NGRAMS_PER_WORD * F.greatest(n_words, F.lit(1))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    return [
        *[F.col(name).cast("long") for name in COUNT_COLUMNS],
        base_failed.alias("base_failed"),
        (~base_failed & (log_ratio >= rules.min_log_ratio)).alias("kept"),
        log_ratio.alias("log_ratio"),
    ]


def _explode_words(df: DataFrame) -> DataFrame:
    """Explode to one row per `word`, with the `next` word, its `start` and a `repeated` flag.

    `repeated` marks words that start a duplicate window, found by sorting each text's windows so
    duplicates are adjacent. Every text also gets one sentinel row with a null `start`.
    """
    tokens = F.col("words")
    fields = ("word", "next", "third")
    shifted = [
        _drop_first(tokens, offset).alias(name) for offset, name in enumerate(fields)
    ]
    starts = F.slice(F.sequence(F.lit(0), F.size(tokens)), 1, F.size(tokens)).alias(
        "start"
    )
    rows = bind(df, here=F.sort_array(F.arrays_zip(*shifted, starts)))
    lag = F.array_prepend("here", None)
    lead = _drop_first(F.col("here"))
    keys = df.drop("words").columns
    rows = rows.select(
        *keys, F.inline(F.arrays_zip("here", lag, lead)).alias("here", "a", "b")
    )
    matches = (
        " AND ".join(f"here.{name} = {side}.{name}" for name in fields) for side in "ab"
    )
    return rows.select(*keys, "here.*", F.expr(" OR ".join(matches)).alias("repeated"))


def _count_covered_bits(cells: Column) -> Column:
    """Count the words covered by the cells' bitmasks, counting overlaps once."""

    def count_new_bits(previous: Column, current: Column) -> Column:
        is_adjacent = previous["cell"] + CELL_WORDS == current["cell"]
        carry_bits = F.when(
            is_adjacent, F.shiftright(previous["mask"], CELL_WORDS)
        ).otherwise(0)
        return F.zeroifnull(
            F.bit_count(current["mask"].bitwiseAND(F.bitwise_not(carry_bits)))
        )

    sorted_cells = F.sort_array(cells)
    return _array_sum(
        F.zip_with(F.array_prepend(sorted_cells, None), sorted_cells, count_new_bits)
    )


def _bucket_counts(docs: DataFrame, n_buckets: int) -> list[int]:
    tokenized = bind(docs.select("text"), words=words("text"))
    next_words = _drop_first(F.col("words"))
    pairs = tokenized.select(
        F.inline(F.arrays_zip("words", next_words)).alias("word", "next")
    )
    bucket_col = F.explode(
        F.array(*_ngram_buckets(F.col("word"), F.col("next"), n_buckets))
    )
    counts = dict(
        pairs.select(bucket_col.alias("bucket")).groupBy("bucket").count().collect()
    )
    return [counts.get(bucket, 0) for bucket in range(n_buckets)]


def _drop_first(values: Column, count: int = 1) -> Column:
    return F.slice(values, count + 1, F.size(values))


def _ngram_buckets(word: Column, next_word: Column, n_buckets: int) -> list[Column]:
    """Hash the unigram, bigram and two-character suffix (to catch trailing symbols) to buckets."""
    hashes = F.hash(word), F.hash(word, next_word), F.hash(F.substring(word, -2, 2))
    return [F.pmod(value, F.lit(n_buckets)) for value in hashes]


def _make_word_scorer(
    log_ratios: Sequence[float],
) -> Callable[[Column, Column], Column]:
    """Return a function that sums the fixed-point n-gram log ratios, given a word and the next."""
    scaled_ratios = [round(ratio * UNITS_PER_NAT) for ratio in log_ratios]
    # One JSON literal is constant-folded into an array; `F.lit` would send each number separately.
    lookup_table = F.from_json(F.lit(json.dumps(scaled_ratios)), "array<long>")

    def score_word(word: Column, next_word: Column) -> Column:
        buckets = _ngram_buckets(word, next_word, len(scaled_ratios))
        return reduce(add, (F.get(lookup_table, bucket) for bucket in buckets))

    return score_word


def _sorted_windows(tokens: Column, start_mask: Column) -> Column:
    """Pack each window's hash (high bits) and start (low bits), then sort to group duplicates."""

    def pack_window(third_word: Column, start: Column) -> Column:
        window_hash = F.xxhash64(
            F.get(tokens, start), F.get(tokens, start + 1), third_word
        )
        return window_hash.bitwiseAND(F.bitwise_not(start_mask)).bitwiseOR(start)

    return F.sort_array(
        F.transform(_drop_first(tokens, REPEAT_WINDOW - 1), pack_window)
    )


def _repeated_starts(tokens: Column, windows: Column, start_mask: Column) -> Column:
    """Return the ascending start positions of windows that match a neighbour in `windows`."""

    def words_at(start: Column) -> Column:
        return F.array(
            *(F.get(tokens, start + offset) for offset in range(REPEAT_WINDOW))
        )

    def match_adjacent(window: Column, next_window: Column) -> Column:
        starts = [
            packed.bitwiseAND(start_mask).cast("int")
            for packed in (window, next_window)
        ]
        same_hash = next_window <= window.bitwiseOR(start_mask)
        return F.when(
            same_hash & (words_at(starts[0]) == words_at(starts[1])), F.array(*starts)
        )

    duplicate_pairs = F.array_compact(
        F.zip_with(windows, _drop_first(windows), match_adjacent)
    )
    return F.sort_array(F.flatten(duplicate_pairs))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the ascending `starts`, counting overlaps once."""
    width = F.lit(REPEAT_WINDOW)
    increments = F.transform(
        starts, lambda start, i: F.least(start - F.get(starts, i - 1), width)
    )
    return _array_sum(increments)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
