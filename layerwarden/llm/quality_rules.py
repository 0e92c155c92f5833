"""Quality rules and a likelihood ratio against trusted text, using only DataFrame operations.

Unigrams and bigrams are hashed into a fixed number of buckets. The bucket counts define one
multinomial for trusted text and one for the raw corpus. A text's score is the mean log-likelihood
ratio of its n-grams, which is positive if it is closer to the trusted text. See Xie et al., "Data
Selection for Language Models via Importance Resampling" (2023). A fixed threshold replaces the
resampling step.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwarden.llm.frames import (
    WORD_PATTERN,
    text_of,
    unique_column_name,
    with_derived_columns,
    split_words,
)

MAX_BUCKETS = 1 << 20
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 3

# Log ratios are stored as integer multiples of this value so that their sums are exact.
_PRECISION = 1e-4


def _let(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _ngram_buckets(
    words: Column, word: Column, index: Column, buckets: int
) -> list[Column]:
    """Return a word's unigram and bigram buckets. The first bigram is left-padded with a space."""
    prev_word = F.coalesce(F.get(words, index - 1), F.lit(" "))
    return [
        F.pmod(F.hash(*ngram), F.lit(buckets)) for ngram in ([word], [prev_word, word])
    ]


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratio of trusted to raw probability, in units of 1/10,000."""

    log_ratios: tuple[int, ...]

    def score(self, words: Column) -> Column:
        """Return the mean log ratio over all unigrams and bigrams, or 0 if there are no words."""

        def lookup_ratios(table: Column) -> Column:
            def ratio_at(word: Column, index: Column) -> Column:
                unigram, bigram = _ngram_buckets(
                    words, word, index, len(self.log_ratios)
                )
                return F.get(table, unigram) + F.get(table, bigram)

            return F.transform(words, ratio_at)

        # Spark evaluates in-memory tables before constant folding, so without _let it would parse
        # the JSON once per word.
        ratios = _let(
            F.from_json(F.lit(json.dumps(self.log_ratios)), "array<int>"), lookup_ratios
        )
        total = F.aggregate(ratios, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
        return total * _PRECISION / F.greatest(2 * F.size(words), F.lit(1))


def _count_ngrams(docs: DataFrame, text_column: str, buckets: int) -> dict[int, int]:
    """Count the n-grams of all texts by bucket. Each task shuffles only one count per bucket."""
    words, word = F.col("words"), F.col("word")
    ngrams = F.array(*_ngram_buckets(words, word, F.col("at"), buckets))
    return dict(
        docs.select(split_words(text_of(text_column)).alias("words"))
        .select(words, F.posexplode_outer(words).alias("at", "word"))
        .filter(word.isNotNull())
        .select(F.explode(ngrams).alias("bucket"))
        .groupBy("bucket")
        .count()
        .collect()
    )


def fit_likelihood_ratio(
    trusted: DataFrame,
    raw: DataFrame,
    *,
    buckets: int = 1 << 15,
    smoothing: float = 25.0,
    text_column: str = "text",
) -> LikelihoodRatio:
    """Fit the model from the n-gram counts of both tables. Rows are not deduplicated.

    ``smoothing`` is added to each trusted count, and the same fraction of the raw total to each raw
    count, so rare buckets have a ratio near 1. If either table has no words, all ratios are 1. The
    model stores one value per bucket, regardless of corpus size.
    """
    if not 1 <= buckets <= MAX_BUCKETS or smoothing <= 0:
        raise ValueError(f"buckets must be 1 to {MAX_BUCKETS}, and smoothing positive")
    trusted_counts, raw_counts = (
        _count_ngrams(docs, text_column, buckets) for docs in (trusted, raw)
    )
    if not trusted_counts or not raw_counts:
        return LikelihoodRatio((0,))
    scale = sum(trusted_counts.values()) / sum(raw_counts.values())
    ratios = (
        (trusted_counts.get(bucket, 0) + smoothing)
        / (raw_counts.get(bucket, 0) * scale + smoothing)
        for bucket in range(buckets)
    )
    return LikelihoodRatio(
        tuple(round(math.log(ratio) / _PRECISION) for ratio in ratios)
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _window_keys(words: Column) -> Column:
    """Return one sorted key per window: hash in the high 32 bits, start index in the low 32."""

    def build_key(word: Column, start: Column) -> Column:
        next_words = (F.get(words, start + i) for i in range(1, _REPEAT_WINDOW))
        return F.shiftleft(F.hash(word, *next_words).cast("bigint"), 32) + start

    return F.sort_array(F.transform(words, build_key))


def _filter_adjacent_duplicates(sorted_array: Column, key_func) -> Column:
    def is_duplicate(item: Column, index: Column) -> Column:
        prev_key, next_key = (
            key_func(F.get(sorted_array, index + offset)) for offset in (-1, 1)
        )
        return (key_func(item) == prev_key) | (key_func(item) == next_key)

    return F.filter(sorted_array, is_duplicate)


def _count_repeated_words(words: Column, window_keys: Column) -> Column:
    """Count the words covered by repeated windows, comparing text only where hashes match.

    Windows truncated by the end of the text have fewer words, so they never match another window.
    """

    def decode_window(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        text = F.concat_ws(
            " ", *(F.get(words, start + i) for i in range(_REPEAT_WINDOW))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(windows: Column) -> Column:
        starts = _filter_adjacent_duplicates(windows, lambda window: window["text"])[
            "start"
        ]
        positions = F.transform(
            starts, lambda start: F.sequence(start, start + _REPEAT_WINDOW - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    candidates = _filter_adjacent_duplicates(
        window_keys, lambda key: F.shiftright(key, 32)
    )
    return _let(
        F.sort_array(F.transform(candidates, decode_window)), count_covered_words
    )


def apply_quality_rules(
    docs: DataFrame,
    model: LikelihoodRatio,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = -0.05,
    text_column: str = "text",
) -> DataFrame:
    """Add quality metrics and pass/fail flags without a shuffle. Words split on ASCII whitespace.

    Adds ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (count of ``#*$%&|<>``);
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line); ``n_repeat_words`` (words
    covered by repeated three-word windows); ``base_failed`` (too short or too repetitive);
    ``log_ratio``; and ``kept`` (not failed, and ``log_ratio`` at least ``min_log_ratio``). The
    default threshold is slightly negative because many good short texts score below 0 by chance.

    A null text is treated as empty: its metrics are 0 and it fails. The result depends only on the
    text, so duplicate rows get the same result. Other columns pass through unless they have an
    output column's name. Empty input produces empty output.
    """
    text = text_of(text_column)
    temp_column = unique_column_name(docs)
    docs = docs.withColumn(temp_column, split_words(text))
    words = F.col(temp_column)

    def build_metrics(window_keys: Column) -> dict[str, Column]:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words, window_keys),
        }
        counts = {name: count.cast("bigint") for name, count in counts.items()}
        return {**counts, "log_ratio": model.score(words)}

    metrics_df = with_derived_columns(docs, _window_keys(words), build_metrics).drop(
        temp_column
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return metrics_df.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= min_log_ratio)}
    )
