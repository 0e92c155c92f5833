"""Recover text that was stored in a single-byte code page instead of UTF-8.

A character bigram model is trained on the non-ASCII words in each column's valid values. Each
malformed value is then decoded with every candidate code page and as corrupt UTF-8, and the most
likely decoding is selected. ASCII is identical in all candidates, so it is not scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwarden.functions.columns import col, cols
from layerwarden.functions.text import (
    REPLACEMENT_CHARACTER,
    decode_code_page,
    is_malformed,
)
from layerwarden.models.features import (
    DEFAULT_SLOT_COUNT,
    count_slots,
    hash_feature,
    join_slot_counts,
)
from layerwarden.operators.validation import find_malformed_values
from layerwarden.session import materialize

# Python codec names of common Cyrillic and Western code pages.
CODE_PAGES = ("cp1251", "koi8-r", "cp866", "iso8859-5", "cp1252")
MALFORMED_UTF8 = "utf-8"

# Natural log probabilities of a bigram never seen in the column, a malformed byte in UTF-8 text,
# and a value being in a given code page. With these values, a single invalid byte is classified as
# corrupt UTF-8 even if a code page decodes it to a letter, while a whole plausible word is not.
UNSEEN_BIGRAM_LOG_PROB = -12.0
MALFORMED_BYTE_LOG_PROB = -7.0
CODE_PAGE_LOG_PRIOR = -5.0


def _explode_non_ascii_words(text: Column) -> Column:
    return F.explode(F.regexp_extract_all(text, F.lit(r"[^\x00-\x7F]+"), 0))


def _explode_bigrams(words: DataFrame) -> DataFrame:
    """Explode ``word`` into bigrams (``first``, ``second``), padding both ends with a space."""
    padding = F.lit(" ")
    bigrams = F.arrays_zip(
        F.split(F.concat(padding, "word"), "").alias("first"),
        F.split(F.concat("word", padding), "").alias("second"),
    )
    return words.select("*", F.inline(bigrams)).drop("word")


def _bigram_slots(slot_count: int) -> dict[str, Column]:
    column, first, second = cols(["column_name", "first", "second"])
    return {
        "pair_count": hash_feature(slot_count, "pair", column, first, second),
        "first_count": hash_feature(slot_count, "first", column, first),
    }


def _fit_bigram_counts(
    df: DataFrame, columns: Sequence[str], slot_count: int
) -> DataFrame:
    word_counts = (
        df.select(*(col(name).cast("string").alias(name) for name in columns))
        .unpivot([], None, "column_name", "text")
        .filter(~is_malformed(F.col("text")))
        .select("column_name", _explode_non_ascii_words(F.col("text")).alias("word"))
        .groupBy("column_name", "word")
        .count()
    )
    return count_slots(
        _explode_bigrams(word_counts),
        _bigram_slots(slot_count).values(),
        weight="count",
    )


def recover_text(
    df: DataFrame,
    columns: Sequence[str],
    passthrough_columns: Sequence[str],
    code_pages: Sequence[str] = CODE_PAGES,
    slot_count: int = DEFAULT_SLOT_COUNT,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Return one row per malformed value, with the ``passthrough_columns``, ``column_name``,
    ``raw_bytes``, ``guessed_encoding``, ``confidence`` and the ``recovered`` text.

    A guess of 'utf-8' means truncated or invalid bytes, which are replaced with U+FFFD. The model
    is trained on the valid values in ``examples``, which defaults to ``df``.
    """
    original = F.col("original")
    encoding = F.col("guessed_encoding")
    score = F.col("score")
    decodings = {
        code_page: decode_code_page(original, code_page) for code_page in code_pages
    }
    malformed_df = materialize(
        find_malformed_values(df, columns, passthrough_columns).withColumn(
            "_id", F.monotonically_increasing_id()
        )
    )

    bigram_log_prob = F.log(
        F.col("pair_count") / F.greatest("first_count", "pair_count")
    )
    # Code page bytes often form a valid but unseen UTF-8 character. Penalize it even when it is
    # followed by a malformed byte.
    is_unseen_char = (F.col("first_count") == 0) & ~F.col("first").isin(
        " ", REPLACEMENT_CHARACTER
    )
    malformed_score = MALFORMED_BYTE_LOG_PROB + F.when(
        is_unseen_char, UNSEEN_BIGRAM_LOG_PROB
    ).otherwise(0.0)
    bigram_score = (
        F.when(F.col("second") == REPLACEMENT_CHARACTER, malformed_score)
        .when(F.col("first") == REPLACEMENT_CHARACTER, 0.0)
        .when(F.col("pair_count") == 0, UNSEEN_BIGRAM_LOG_PROB)
        .otherwise(F.greatest(bigram_log_prob, F.lit(UNSEEN_BIGRAM_LOG_PROB)))
    )
    candidates = {
        **decodings,
        MALFORMED_UTF8: F.make_valid_utf8(original.cast("string")),
    }
    words = (
        malformed_df.select(
            "_id",
            "column_name",
            *(text.alias(name) for name, text in candidates.items()),
        )
        .unpivot(["_id", "column_name"], None, "guessed_encoding", "text")
        .select(
            "_id",
            "column_name",
            encoding,
            _explode_non_ascii_words(F.col("text")).alias("word"),
        )
    )
    log_prior = F.when(encoding == MALFORMED_UTF8, 0.0).otherwise(CODE_PAGE_LOG_PRIOR)
    tiebreaker = -F.array_position(F.lit(list(candidates)), encoding)
    max_score = F.max(score)
    normalizer = F.aggregate(
        F.collect_list(score), F.lit(0.0), lambda acc, x: acc + F.exp(x - max_score)
    )
    model = _fit_bigram_counts(
        df if examples is None else examples, columns, slot_count
    )
    predictions = (
        join_slot_counts(_explode_bigrams(words), model, _bigram_slots(slot_count))
        .groupBy("_id", encoding)
        .agg((F.sum(bigram_score) + log_prior).alias("score"))
        .groupBy("_id")
        .agg(
            F.max_by(encoding, F.struct(score, tiebreaker)).alias("guessed_encoding"),
            F.round(1 / normalizer, 4).alias("confidence"),
        )
    )
    decoded = [
        F.when(encoding == code_page, text) for code_page, text in decodings.items()
    ]
    return malformed_df.join(predictions, "_id").select(
        *cols(
            [
                *passthrough_columns,
                "column_name",
                "raw_bytes",
                "guessed_encoding",
                "confidence",
            ]
        ),
        F.coalesce(*decoded, "repaired").alias("recovered"),
    )


def transcode_table(
    df: DataFrame,
    columns: Sequence[str],
    code_pages: Sequence[str] = CODE_PAGES,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Return all rows with ``columns`` converted to valid UTF-8 strings (see ``recover_text``).

    The encoding is detected per value, so code pages may differ within a row. For each column, adds
    ``<name>_encoding``, ``<name>_confidence`` and ``<name>_original`` (the raw bytes); all three
    are null if the value is null or already valid. No key is required, duplicate rows are
    preserved, and only rows with a malformed value are shuffled.
    """
    has_malformed = F.array_contains(
        F.array(*(is_malformed(col(name)) for name in columns)), True
    )
    malformed_df = materialize(
        df.filter(has_malformed).withColumn("_row", F.monotonically_increasing_id())
    )
    prediction = F.struct("recovered", "guessed_encoding", "confidence")
    column_aggs = (
        F.max(F.when(F.col("column_name") == name, prediction)) for name in columns
    )
    predictions = (
        recover_text(
            malformed_df,
            columns,
            ["_row"],
            code_pages,
            examples=df if examples is None else examples,
        )
        .groupBy("_row")
        .agg(F.array(*column_aggs).alias("_guesses"))
    )
    output_columns = {}
    for index, name in enumerate(columns):
        column_prediction = F.col("_guesses")[index]
        output_columns |= {
            name: F.coalesce(column_prediction["recovered"], col(name).cast("string")),
            f"{name}_encoding": column_prediction["guessed_encoding"],
            f"{name}_confidence": column_prediction["confidence"],
            f"{name}_original": F.when(
                column_prediction.isNotNull(), col(name).cast("binary")
            ),
        }
    valid_df = df.filter(~has_malformed.eqNullSafe(True))
    return (
        valid_df.unionByName(
            malformed_df.join(predictions, "_row"), allowMissingColumns=True
        )
        .withColumns(output_columns)
        .drop("_row", "_guesses")
    )
