import pytest

from layerwarden.operators import prefilter
from tests.support import to_multiset, create_df

ROWS = [(a, b) for a in [None, *range(-100, 100)] for b in (None, "", "x")]
MATCHING_ROWS = ROWS[::7]


@pytest.mark.parametrize(
    ("words", "most_kept"), [(1, len(ROWS)), (2**21, len(MATCHING_ROWS))]
)
def test_no_false_negatives_regardless_of_bitmap_saturation(
    spark, monkeypatch, words, most_kept
):
    monkeypatch.setattr(prefilter, "BITMAP_WORDS", words)
    probe_df = create_df(spark, "a int, b string", ROWS)
    build_df = create_df(spark, "a int, b string", MATCHING_ROWS)
    candidates, non_matches = map(
        to_multiset, prefilter.split_by_possible_match(probe_df, build_df, ["a", "b"])
    )
    assert candidates + non_matches == to_multiset(ROWS)
    assert to_multiset(MATCHING_ROWS) <= candidates
    assert candidates.total() <= most_kept
    marked_df = prefilter.mark_possible_matches(
        probe_df, build_df, ["a", "b"], "possible"
    )
    assert to_multiset(marked_df) == to_multiset(
        (*row, row in candidates) for row in ROWS
    )


def test_no_false_negatives_when_join_key_types_differ(spark):
    probe_df = create_df(spark, "a bigint, b string", ROWS)
    build_df = create_df(spark, "a int, b string", MATCHING_ROWS)
    assert to_multiset(MATCHING_ROWS) <= to_multiset(
        prefilter.filter_possible_matches(probe_df, build_df, ["a", "b"])
    )
    marked_df = prefilter.mark_possible_matches(
        probe_df, build_df, ["a", "b"], "possible"
    )
    assert to_multiset((*row, True) for row in MATCHING_ROWS) <= to_multiset(marked_df)
