import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layerwarden.llm.suffix_array import build_suffix_arrays
from layerwarden.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import find_duplicate_window_positions, positions_to_spans
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import index_by_key


def assert_suffixes_sorted(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + pos
            for _, pos in sorted((text[pos:], pos) for pos in range(len(text)))
        ]
        offset += len(text)
    lengths = np.array(list(map(len, texts)), int)
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), lengths).tolist()
        == expected
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=50).map(bytes), max_size=5)
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    assert_suffixes_sorted(texts)


def test_suffix_arrays_of_highly_repetitive_texts():
    fibonacci = [b"b", b"a"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = bytes(n.bit_count() % 2 for n in range(1024))
    assert_suffixes_sorted(
        [fibonacci[-1], thue_morse, b"a" * 500, b"ab" * 300, bytes(range(256))[::-1]]
    )


def assert_matches_reference(spark, rows, width, **options):
    texts = [(text or "").encode() for _, text in rows]
    expected = Counter(
        (
            doc_id,
            len(text),
            len(removed),
            tuple(positions_to_spans(removed)),
            bytes(byte for pos, byte in enumerate(text) if pos not in removed),
        )
        for (doc_id, _), text, removed in zip(
            rows, texts, find_duplicate_window_positions(texts, width)
        )
    )
    result = remove_repeated_bytes(documents(spark, rows), width, **options).collect()
    assert expected == Counter(
        (r.doc_id, r.n_bytes, r.n_removed, tuple(r.removed_spans), bytes(r.kept or b""))
        for r in result
    )


@pytest.mark.parametrize("crowded_from", [8192, 20])
def test_duplicates_and_edge_cases_match_reference_with_and_without_hot_anchors(
    spark, crowded_from
):
    hot = generate_prose("hot", 70)
    long = generate_prose("long", 30_000)
    rows = [
        (
            n,
            generate_prose(n, 30)
            + hot * (n % 3 > 0)
            + generate_prose(-n - 999, n % 20),
        )
        for n in range(240)
    ]
    boundary_text = "".join(random.Random(0).choices("abcdefgh", k=399))
    rows += [
        (300, boundary_text),
        (301, f"<{boundary_text[:200]}>"),
        (302, f"<{boundary_text[200:]}>"),
        (303, "x" * 200),
    ]
    rows += [(304, long), (305, long[-250:]), (306, "é" * 101), (307, "z" * 50_000)]
    assert_matches_reference(
        spark, rows + EDGE_CASE_ROWS, 200, crowded_from=crowded_from
    )


@pytest.mark.parametrize("width", [1, 2, 13, 20])
def test_random_two_letter_texts_match_reference(spark, width):
    rng = random.Random(width)
    rows = [
        (n, "".join(rng.choices("ab", k=n % 90)) + chr(300 + n)) for n in range(400)
    ]
    assert_matches_reference(spark, rows, width)


def test_removal_can_split_multibyte_characters_and_preserves_nulls(spark):
    result = remove_repeated_bytes(
        documents(spark, [(1, "abcé"), (2, "abcè"), (3, None)]), 4
    )
    remaining_bytes = {
        doc_id: row.kept for doc_id, row in index_by_key(result, "doc_id").items()
    }
    assert remaining_bytes == {1: b"\xa9", 2: b"\xa8", 3: None}


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = add_conflicting_columns(documents(spark, [(1, "ababc")]), "kept", "n_bytes")
    result = remove_repeated_bytes(docs, 2)
    assert_conflicting_columns_preserved(result)
    assert tuple(result.select("kept", "n_bytes").first()) == (b"c", 5)
    empty_result = remove_repeated_bytes(docs.limit(0), 2)
    assert (empty_result.columns, empty_result.collect()) == (result.columns, [])
