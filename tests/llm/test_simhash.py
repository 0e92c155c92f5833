import random
from collections import Counter
from itertools import combinations

import pytest

from layerwarden.llm.components import connected_components
from layerwarden.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.brute_force import hamming_distance, find_components, fingerprint
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, create_df

ORIGINAL = generate_prose("original", 500)
ROWS = [
    *((n, generate_prose(n, 80)) for n in range(20)),
    *((100 + n, f"{ORIGINAL} edit{n}") for n in range(40)),
    *[(200, "Two Words"), (201, "two\twords"), (202, "É"), (203, "é")],
    (204, generate_prose("long", 30_000)),
    *EDGE_CASE_ROWS,
]


def get_fingerprint_groups(rows):
    """Return each row's fingerprint and the minimum fingerprint of its near-duplicate group."""
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = find_components(set(fingerprints), lambda a, b: hamming_distance(a, b) <= 2)
    return fingerprints, [roots[fp] for fp in fingerprints]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_bit_difference_within_radius(radius):
    for fixed_bits in (0, covering_masks(radius)[0]):
        masks = covering_masks(radius, fixed_bits)
        free_bits = [1 << bit for bit in range(64) if not fixed_bits >> bit & 1]
        assert len(masks) <= 2 ** (radius + 1) - 1
        for bits in combinations(free_bits, radius):
            assert any(mask & sum(bits) == 0 for mask in masks)


@pytest.mark.parametrize(("radius", "bucket_rows"), [(2, 256), (2, 4), (3, 16)])
def test_splitting_oversized_buckets_preserves_components(spark, radius, bucket_rows):
    rng = random.Random(radius)
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 5)))
        for center in (0, -1, -(2**63), 0x0123456789ABCDEF)
        for _ in range(120)
    }
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(fp,) for fp in fingerprints]
    )
    edges = set(
        map(
            frozenset, link_fingerprints(fingerprints_df, radius, bucket_rows).collect()
        )
    )
    expected = find_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= radius
    )
    assert (
        find_components(fingerprints, lambda *pair: frozenset(pair) in edges)
        == expected
    )
    assert 4 < len(set(expected.values())) < len(fingerprints)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((399, n) for n in range(300, 399)), (400, 400)]
    edges += [tuple(rng.sample(range(500, 800), 2)) for _ in range(220)]
    edge_set = set(map(frozenset, edges))
    expected = find_components(
        set().union(*edge_set), lambda *pair: frozenset(pair) in edge_set
    )
    result = connected_components(
        create_df(spark, "a int, b int", [*edges, *edges[:9], (1, None)])
    )
    assert to_multiset(result) == to_multiset(
        (node, root) for node, root in expected.items() if node != root
    )


def test_fingerprints_and_components_match_brute_force(spark):
    fingerprints, groups = get_fingerprint_groups(ROWS)
    group_id_pairs = [
        (group, doc_id)
        for group, (doc_id, _) in zip(groups, ROWS)
        if doc_id is not None
    ]
    min_id_by_group = dict(sorted(group_id_pairs, reverse=True))
    assert len(set(groups)) < len(set(fingerprints)) < len(ROWS)
    result = near_duplicate_groups(
        add_conflicting_columns(documents(spark, ROWS), "fingerprint")
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    ) == (
        Counter(
            (row[0], fp, min_id_by_group.get(group))
            for row, fp, group in zip(ROWS, fingerprints, groups)
        )
    )


def test_deduplication_keeps_one_row_per_group(spark):
    ranked = sorted(
        zip(get_fingerprint_groups(ROWS)[1], ROWS),
        key=lambda r: (r[1][0] is None, r[1][0] or 0),
    )
    docs = add_conflicting_columns(documents(spark, ROWS), "fingerprint", "wins")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_conflicting_columns_preserved(deduped_df)
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        dict(reversed(ranked)).values()
    )


def test_handles_empty_input(spark):
    groups = near_duplicate_groups(documents(spark, []))
    assert (groups.columns, groups.collect()) == (
        ["doc_id", "fingerprint", "component_id"],
        [],
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []
