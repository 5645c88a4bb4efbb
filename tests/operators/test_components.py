"""Tests for connected components against a set-based reference implementation."""

from collections import defaultdict
from itertools import pairwise
from random import Random

from clickmill.operators import components
from tests.builders import make_df


def compute_expected_components(edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    groups: set[frozenset[int]] = set()
    for edge in edges:
        overlapping = {group for group in groups if not group.isdisjoint(edge)}
        groups = groups - overlapping | {frozenset(edge).union(*overlapping)}
    return {group for group in groups if len(group) > 1}


def compute_spark_components(
    spark, edges: list[tuple[int, int]]
) -> set[frozenset[int]]:
    labels = components.connected_components(
        make_df(spark, edges, "node long, neighbour long")
    )
    members = defaultdict(list)
    for node, component in labels.collect():
        members[component].append(node)
    assert all(nodes.count(label) == 1 for label, nodes in members.items())
    return set(map(frozenset, members.values()))


def test_star_graph_and_small_components_match_reference(spark, as_on_a_cluster):
    rng = Random(5)
    edges = [(1100, leaf) for leaf in range(1000, 1200)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(90)]
    edges += [(2000, 2000), edges[0], edges[0][::-1]]
    assert compute_spark_components(spark, edges) == compute_expected_components(edges)


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    calls, original_shrink = [], components._shrink

    def shrink_spy(graph, seed):
        calls.append(seed)
        return original_shrink(graph, seed)

    monkeypatch.setattr(components, "_shrink", shrink_spy)
    assert compute_spark_components(spark, list(pairwise(range(1000)))) == {
        frozenset(range(1000))
    }
    assert len(calls) < 20


def test_empty_graph_has_no_components(spark):
    assert compute_spark_components(spark, []) == set()
