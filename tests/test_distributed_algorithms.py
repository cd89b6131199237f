"""Test graph traversals and order statistics against brute-force implementations."""

import random
from decimal import Decimal
from statistics import median_low

import pytest

from loanflow.operators import graphs, ordering
from loanflow.operators.graphs import (
    find_ancestors,
    find_roots,
    find_connected_components,
)
from tests.support import make_dataframe, count_rows_by_value

PARENTS_SCHEMA = {"node": "bigint", "parent": "bigint"}


def build_parent_graph(chain_length):
    """Build a graph with a long chain, an orphaned chain, a hub, and cycles with inbound paths."""
    parents = {node: node - 1 for node in range(1, chain_length)} | {
        0: None,
        -1: 9999,
        -2: -1,
    }
    parents |= dict.fromkeys(range(1000, 1030), 5)
    for start, size in ((2000, 1), (2100, 2), (2200, 7), (2300, 8)):
        parents |= {
            start + offset: start + (offset + 1) % size for offset in range(size)
        }
        parents |= {start + 50: start, start + 51: start + 50}
    return parents


def get_ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_find_roots_matches_brute_force(spark):
    parents = build_parent_graph(300)
    roots = {
        node: (path[-1], len(path) - 1)
        for node in parents
        if (path := get_ancestor_path(parents, node))
    }
    expected = [
        (node, None, None) if parents[root] in parents else (node, root, hops)
        for node, (root, hops) in roots.items()
    ]
    assert count_rows_by_value(
        find_roots(make_dataframe(spark, PARENTS_SCHEMA, parents.items()))
    ) == dict.fromkeys(expected, 1)


def test_find_ancestors_matches_brute_force(spark):
    parents = build_parent_graph(40)
    expected = [
        (node, ancestor)
        for node in parents
        for ancestor in get_ancestor_path(parents, node)
    ]
    assert count_rows_by_value(
        find_ancestors(make_dataframe(spark, PARENTS_SCHEMA, parents.items()))
    ) == dict.fromkeys(expected, 1)


@pytest.mark.parametrize("hub_links", [graphs.HUB_LINKS, 100])
def test_connected_components_with_and_without_salting(spark, monkeypatch, hub_links):
    monkeypatch.setattr(graphs, "HUB_LINKS", hub_links)
    rng = random.Random(5)
    random_nodes = rng.sample(range(-500, 500), 400)
    edges = list(zip(random_nodes, random_nodes[1:], strict=False))
    edges += [(node, node + 1) for node in range(1000, 1300)]
    edges += [(2500, node) for node in range(2400, 2600)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]

    null_and_duplicate_edges = [(7000, None), (None, None), *edges[:20]]
    actual_df = find_connected_components(
        make_dataframe(
            spark, {"a": "bigint", "b": "bigint"}, edges + null_and_duplicate_edges
        )
    )
    assert count_rows_by_value(actual_df) == dict.fromkeys(expected, 1)


def test_long_chains_converge_in_few_iterations(spark):
    chain_df = spark.range(50_000).selectExpr("id AS node", "id - 1 AS parent")
    assert count_rows_by_value(find_roots(chain_df), "root", "node - hops") == {
        (0, 0): 50_000
    }
    assert count_rows_by_value(
        find_connected_components(chain_df.toDF("a", "b")), "root"
    ) == {(-1,): 50_000}


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, monkeypatch, accuracy):
    monkeypatch.setattr(ordering, "SKETCH_ACCURACY", accuracy)
    rng = random.Random(2)
    groups = {size: [rng.randrange(1000) for _ in range(size)] for size in range(1, 60)}
    groups[None] = [rng.randrange(-(10**9), 10**9) for _ in range(60_000)]
    groups[100] = [rng.choice((0, 0, 0, 1, -1)) for _ in range(5_000)]
    groups[101] = [0, 1] * 2_500
    groups[102] = [2**60 + offset for offset in range(100)]
    rows = [(group, value) for group, values in groups.items() for value in values]
    values_df = make_dataframe(
        spark, {"peer": "int", "value": "decimal(30,6)"}, rows
    ).repartition(7)
    expected = {
        (group, len(values), median_low(values)) for group, values in groups.items()
    }
    assert (
        set(
            count_rows_by_value(
                ordering.compute_lower_medians(values_df, ["peer"], "value")
            )
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_systematic_sampling_uses_inclusive_upper_bounds(spark):
    schema = {"ccy": "string", "cust": "int", "gca": "decimal(18,2)"}
    cent = Decimal("0.01")
    loans_df = make_dataframe(
        spark, schema, [(None, cust, 1) for cust in range(1, 41)] + [("eur", 1, cent)]
    )
    sample_df = ordering.sample_systematic(loans_df, ["ccy"], ["cust"], "gca", points=4)
    expected = {(None, cust, cust, 1) for cust in (5, 15, 25, 35)} | {
        ("eur", 1, cent, 4)
    }
    assert (
        set(count_rows_by_value(sample_df, "ccy", "cust", "running", "hits"))
        == expected
    )
