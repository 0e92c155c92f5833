import random
from collections import Counter

import numpy as np
import pytest

from layerwarden.llm import arrays, shards
from layerwarden.llm.blocks import TextBlocks
from layerwarden.llm.count_min import CountMinSketch
from layerwarden.llm.substring_dedup import remove_repeated_passages
from tests.llm.brute_force import (
    find_duplicate_window_positions,
    positions_to_spans,
    split_words,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import index_by_key


def assert_matches_reference(spark, rows, window, **options):
    texts = [tuple(split_words(text)) for _, text in rows]
    expected = Counter(
        (
            doc_id,
            len(words),
            len(removed),
            tuple(positions_to_spans(removed)),
            tuple(word for pos, word in enumerate(words) if pos not in removed),
        )
        for (doc_id, _), words, removed in zip(
            rows, texts, find_duplicate_window_positions(texts, window)
        )
    )
    result = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    assert expected == Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            tuple(r.removed_spans),
            tuple(split_words(r.text)),
        )
        for r in result
    )


@pytest.fixture(params=["direct", "through relays"])
def route(request, monkeypatch):
    if request.param != "direct":
        monkeypatch.setattr(shards, "FAN_OUT", 3)


@pytest.mark.usefixtures("route")
@pytest.mark.parametrize("cells_per_word", [8, 0.001])
def test_duplicates_and_edge_cases_match_reference_regardless_of_sketch_size(
    spark, cells_per_word
):
    hot = generate_prose("hot", 60)
    short = generate_prose("short", 34)
    long = generate_prose("long", 60_000)
    rows = [
        (
            n,
            f"{generate_prose(n, 40)} {hot if n % 3 else short} {generate_prose(-n - 99, 9)}",
        )
        for n in range(60)
    ]
    rows += [
        (70, long),
        (71, "\t".join(long.split()[-35:])),
        (72, "la " * 36),
        (73, "lo " * 35),
    ]
    assert_matches_reference(
        spark, rows + EDGE_CASE_ROWS, 35, cells_per_word=cells_per_word
    )


@pytest.mark.parametrize("window", [1, 2, 7])
def test_random_small_vocabulary_texts_match_reference(spark, window):
    rng = random.Random(window)
    # The last two words differ only in the middle, so they collide in the prefilter hash.
    vocabulary = ["a", "A", "abcdefgh-1-abcdefgh", "abcdefgh-2-abcdefgh"]
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=n % 30) + [f"own{n}"]))
        for n in range(200)
    ]
    assert_matches_reference(spark, rows, window)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " one\n\nx y  z two\tthree "),
        (2, "x\ty z"),
        (3, None),
        (4, " as  it\nwas"),
    ]
    result = index_by_key(remove_repeated_passages(documents(spark, rows), 3), "doc_id")
    assert [result[n].text for n in (1, 2, 3, 4)] == [
        " one\n\ntwo\tthree ",
        "",
        None,
        rows[3][1],
    ]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, "a b a b c")]), "N_words", "kept", "spans"
    )
    result = remove_repeated_passages(docs, 2)
    assert_conflicting_columns_preserved(result)
    assert tuple(result.select("text", "n_words", "kept").first()) == (
        "c",
        5,
        "my kept",
    )
    empty_result = remove_repeated_passages(docs.limit(0), 2)
    assert (empty_result.columns, empty_result.collect()) == (result.columns, [])


def test_packing_round_trips_large_cell_indices():
    cells = np.array([2**50, 2**50 + 1, 2**51 + 300, 2**62])
    assert (
        arrays.unpack_ascending(arrays.pack_ascending(cells)).tolist() == cells.tolist()
    )


@pytest.mark.usefixtures("route")
def test_merged_sketches_never_underestimate_and_rarely_overestimate(spark):
    items = [*range(3000), *range(100), *[7] * 500]
    blocks = TextBlocks(
        documents(spark, enumerate(map(str, items))), "doc_id", "text", 1 << 20
    )
    sketch = CountMinSketch.of_width(spark, 8 * len(items), depth=2, ceiling=300)

    def to_hashes(texts):
        return np.array([int(text) for text in texts], np.uint64)

    def estimate_counts(texts, totals):
        estimates = sketch.estimate(to_hashes(texts), totals).tolist()
        return [
            {"item": int(text), "estimate": estimate}
            for text, estimate in zip(texts, estimates)
        ]

    sketches = blocks.send(
        lambda texts, _: sketch.sketch(to_hashes(texts)), sketch.MESSAGE_FIELDS
    )
    totals = shards.query_shards(sketch, sketches)
    rows = blocks.send(estimate_counts, "item int, estimate int", totals).collect()
    counts = Counter(items)
    errors = [row.estimate - min(counts[row.item], 300) for row in rows]
    assert len(rows) == len(items) and min(errors) == 0
    assert np.count_nonzero(errors) < 0.03 * len(items)


def test_text_shuffle_is_reused_across_all_three_passes(spark, data_dir, capsys):
    result = remove_repeated_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    result.collect()
    result.explain()
    final_plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)
