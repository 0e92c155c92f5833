"""Check the default and hot-key paths of each ordered operator against a pure-Python reference."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from layerwarden.operators import skew
from layerwarden.operators.sequences import (
    fill_forward,
    add_row_numbers,
    add_running_totals,
    add_lag_lead,
)
from layerwarden.session import override_settings
from tests.support import to_multiset, create_df

KEYS = ["hot"] * 8 + [None] * 3 + list("abcdef")


@pytest.fixture(
    params=["whole", "sliced", "one row per slice", "too many hot keys"], autouse=True
)
def path(request, spark, monkeypatch):
    if request.param != "whole":
        request.getfixturevalue("hot_keys_everywhere")
    if request.param == "too many hot keys":
        monkeypatch.setattr(skew, "BROADCAST_HOT_KEYS", 1)
    shuffle_partitions = "64" if request.param == "one row per slice" else "8"
    with override_settings(spark, {"spark.sql.shuffle.partitions": shuffle_partitions}):
        yield


def events(count=70):
    rng, values = random.Random(5), [None, None, 1, 2]
    return [
        (rng.choice(KEYS), rng.randrange(30), rng.choice(values)) for _ in range(count)
    ]


def build_timelines(rows):
    """Return the (timestamp, max value) pairs for each key, sorted by timestamp."""
    values_by_key = {}
    for key, ts, value in sorted(rows, key=lambda row: (row[1], row[2] or 0)):
        values_by_key.setdefault(key, {})[ts] = value
    return {
        key: list(values_by_ts.items()) for key, values_by_ts in values_by_key.items()
    }


def test_lag_lead(spark):
    expected = []
    for key, timeline in build_timelines(events()).items():
        padded = [None, None, *timeline, None]
        expected += [(key, i + 1, *padded[i : i + 4]) for i in range(len(timeline))]
    result = add_lag_lead(
        create_df(spark, "k string, t int, v int", events()), ["k"], ["t"]
    )
    actual_df = result.select(
        "k", "_position", "_before_previous", "_previous", "_current", "_next"
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_fill_forward(spark):
    expected = []
    for key, timeline in build_timelines(events()).items():
        filled_values = accumulate(
            (value for _, value in timeline), lambda previous, value: value or previous
        )
        expected += [
            (key, ts, value) for (ts, _), value in zip(timeline, filled_values)
        ]
    df = create_df(spark, "k string, t int, v int", events())
    assert to_multiset(
        fill_forward(df, ["k"], "t", [F.max("v").alias("v")], "v")
    ) == to_multiset(expected)


def test_running_totals_and_row_numbers(spark):
    timelines = build_timelines(events())
    df = create_df(
        spark,
        "k string, t int",
        [(k, t) for k, timeline in timelines.items() for t, _ in timeline],
    )
    expected = []
    for key, timeline in timelines.items():
        timestamps = [ts for ts, _ in reversed(timeline)]
        expected += [(key, *pair) for pair in zip(timestamps, accumulate(timestamps))]
    assert to_multiset(
        add_running_totals(df, ["k"], [F.desc("t")], {"sum": F.col("t")})
    ) == to_multiset(expected)

    sorted_rows = sorted(df.collect(), key=lambda row: (-row.t, row.k or ""))
    assert to_multiset(
        add_row_numbers(df, [F.desc("t"), F.col("k")], "n")
    ) == to_multiset(
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_join_matches_regular_join(spark, how):
    events_df = create_df(spark, "k string, t int, v int", events())
    lookup_df = create_df(
        spark, "k string, w int", [("hot", 1), ("a", 2), (None, 3), ("other", 4)]
    )
    assert to_multiset(
        skew.skew_aware_join(events_df, lookup_df, ["k"], how)
    ) == to_multiset(events_df.join(lookup_df, "k", how))
