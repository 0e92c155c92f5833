import random

import pytest

from layerwarden.operators.graphs import (
    find_connected_components,
    group_duplicate_entities,
    resolve_parent_chains,
)
from tests.support import to_multiset, create_df


def trace_to_root(parents, start):
    node, visited = start, set()
    while parents[node] in parents:
        if node in visited:
            return (start, "cycle", None, None)
        visited.add(node)
        node = parents[node]
    return (
        start,
        "rooted" if parents[node] is None else "dangling",
        node,
        len(visited),
    )


def components(edges):
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def test_resolves_long_chains_cycles_and_dangling_parents(spark):
    rng = random.Random(2)
    parents = {0: None, **{node: node - 1 for node in range(1, 300)}}
    parents |= {node: node + 1 for node in range(1000, 1065)}
    parents |= {node: 2000 + (node + 1) % 64 for node in range(2000, 2064)}
    parents |= {3000: 3000, 3001: 3000, 3002: 2005}
    parents |= {
        node: rng.choice([None, *range(4000, 4110)]) for node in range(4000, 4100)
    }
    result = resolve_parent_chains(
        create_df(spark, "id int, parent int", parents.items()), "id", "parent"
    )
    assert to_multiset(result) == to_multiset(
        trace_to_root(parents, node) for node in parents
    )


@pytest.mark.parametrize("parents", [{}, {"a": None}, {"a": "a"}, {"a": "gone"}])
def test_resolves_empty_and_single_node_chains(spark, parents):
    nodes_df = create_df(spark, "id string, parent string", parents.items())
    result = resolve_parent_chains(nodes_df, "id", "parent")
    assert to_multiset(result) == to_multiset(
        trace_to_root(parents, node) for node in parents
    )


def test_finds_connected_components_in_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1150), 150)
    edges = [(node, node + 1) for node in range(100)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(2999, node) for node in range(2000, 2050)] * 2 + [(5000, 5000)]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(110)
    ]
    assert to_multiset(
        find_connected_components(create_df(spark, "a int, b int", edges))
    ) == to_multiset(components(edges))


def test_empty_edge_list_has_no_components(spark):
    assert (
        find_connected_components(create_df(spark, "a int, b int", [])).collect() == []
    )


def test_identifiers_match_only_within_the_same_column(spark):
    # Synthetic tax IDs and email addresses.
    rows = [
        (1, " tx-1", None),
        (2, "TX-1 ", "b@x.example"),
        (3, "000", "B@X.example"),
        (4, "000", ""),
        (5, "b@x.example", " "),
        (6, None, "000"),
        (7, None, "000"),
    ]
    holders_df = create_df(spark, "id int, tax string, email string", rows)
    groups_df = group_duplicate_entities(
        holders_df, "id", {"tax": ["000"], "email": []}
    )
    assert to_multiset(groups_df) == to_multiset(
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (6, 6, 2), (7, 6, 2)]
    )
