"""Score text quality with a small set of interpretable rules learned from labels.

The rules use structural features of a text, such as how repetitive it is, so they transfer across
languages. Use ``print(model)`` to list them.
"""

from __future__ import annotations

import operator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwarden.llm.frames import text_of, with_derived_columns
from layerwarden.llm.learning import sample_labelled_docs
from layerwarden.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from layerwarden.llm.tokens import text_udf


class TextStatistics(NamedTuple):
    """Structural features of a text. Ratios with a zero denominator are 0."""

    words: float
    word_length: float
    line_words: float
    symbols_per_word: float
    exclamations_per_word: float
    stops_per_word: float
    commas_per_word: float
    digits_per_word: float
    upper_word_share: float
    repeated_word_share: float
    doubled_word_share: float
    repeated_phrase_share: float
    repeated_line_share: float


def compute_text_statistics(text: str) -> TextStatistics:
    words, encoded = text.split(), text.encode()
    lines = [line for line in text.split("\n") if line.strip()]
    num_trigrams = max(len(words) - 2, 0)

    def per_word(count: int) -> float:
        return count / max(len(words), 1)

    def chars_per_word(characters: bytes) -> float:
        return per_word(len(encoded) - len(encoded.translate(None, characters)))

    return TextStatistics(
        words=len(words),
        word_length=per_word(sum(map(len, words))),
        line_words=len(words) / max(len(lines), 1),
        symbols_per_word=chars_per_word(b"#*$%&|<>{}[]^~=_\\"),
        exclamations_per_word=chars_per_word(b"!?"),
        stops_per_word=chars_per_word(b"."),
        commas_per_word=chars_per_word(b",;"),
        digits_per_word=chars_per_word(b"0123456789"),
        upper_word_share=per_word(sum(map(str.isupper, words))),
        repeated_word_share=per_word(len(words) - len(set(words))),
        doubled_word_share=per_word(sum(map(operator.eq, words, words[1:]))),
        repeated_phrase_share=per_word(
            num_trigrams - len(set(zip(words, words[1:], words[2:])))
        ),
        repeated_line_share=(len(lines) - len(set(lines))) / max(len(lines), 1),
    )


def text_statistics(text: Column) -> Column:
    """Return ``TextStatistics`` as a struct. Malformed UTF-8 counts as replacement characters."""
    fields = ", ".join(f"{name}: double" for name in TextStatistics._fields)
    return_type = f"struct<{fields}>"
    stats_udf = text_udf(
        lambda texts: list(map(compute_text_statistics, texts.to_pylist())), return_type
    )
    return stats_udf(F.make_valid_utf8(text))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    max_examples: int = 30_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents whose id is labelled 1 (good) or 0 in ``labels``.

    Features of at most ``max_examples`` labelled documents are deduplicated and collected to the
    driver. Null ids and null or conflicting labels are ignored. With no training examples the
    model scores everything 0.5, and with a single class it predicts that class.
    """
    sample = sample_labelled_docs(
        docs, labels, label_column, max_examples, id_column, text_column
    )
    examples = (
        sample.select("label", text_statistics(F.col("text")).alias("statistics"))
        .select("label", "statistics.*")
        .distinct()
        .orderBy(F.xxhash64("label", *TextStatistics._fields))
        .limit(max_examples)
        .toArrow()
    )
    features = {name: np.array(examples[name]) for name in TextStatistics._fields}
    return fit_rule_ensemble(features, np.array(examples["label"]))


def score_quality(
    docs: DataFrame, model: RuleEnsemble, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text as a whole is good, without a shuffle.

    The score depends only on the text, so duplicates get the same score. A null text is scored as
    an empty one, whose statistics are all 0. Other columns pass through, but an existing ``score``
    column is overwritten. Empty input produces empty output.
    """
    return with_derived_columns(
        docs,
        text_statistics(text_of(text_column)),
        lambda statistics: {"score": model.probability(statistics.getField)},
    )
