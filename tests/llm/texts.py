"""Synthetic test documents, generated deterministically from syllables and a seed."""

import random

from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vä wé xi yo zu".split()


def generate_prose(seed, words):
    """Generate sentences of pseudo-words with occasional line breaks."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        parts += [word.capitalize() if is_sentence_start else word, separator]
        is_sentence_start = "." in separator
    return "".join(parts).rstrip()


def generate_low_quality_text(seed, words):
    """Generate text with excessive symbols, all-caps words or repeated words."""
    clean_words = generate_prose(seed, words).split()
    noisy_variants = (
        [f"{word}###" for word in clean_words],
        [f"{word.upper()}!!" for word in clean_words],
        [word for word in clean_words[: words // 10] for _ in range(10)],
    )
    return " ".join(noisy_variants[seed % len(noisy_variants)])


# Null, empty and blank texts, null IDs, a duplicate row, a duplicate ID, and unusual whitespace.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (None, generate_prose("nameless", 60)),
    (None, None),
    (9004, generate_prose("repeated", 60)),
    (9004, generate_prose("repeated", 60)),
    (9004, generate_prose("same id", 60)),
    (9005, "\0 ÉA b c 😀\x1c\x85d\r\ne  f\n\nf\nf"),
]


def documents(spark, rows):
    return create_df(spark, "doc_id bigint, text string", list(rows))


def add_conflicting_columns(df, *names):
    """Add string columns with the given names and with names that operators use internally."""
    internal_names = [
        "_work",
        "key",
        "id",
        "rest",
        "block",
        "place",
        "root",
        "label",
        "count",
        "a.b",
    ]
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in [*internal_names, *names]}
    )


def assert_conflicting_columns_preserved(result):
    distinct_rows = (
        result.select("_work", "key", "id", "rest", "block", "`a.b`")
        .distinct()
        .collect()
    )
    assert [tuple(row) for row in distinct_rows] == [
        ("my _work", "my key", "my id", "my rest", "my block", "my a.b")
    ]
