import random
from collections import Counter, defaultdict

import pytest

from tests.support import create_df, collect_sorted_rows
from tidings.operators import graphs
from tidings.scaling.sizes import Sized

pytestmark = pytest.mark.usefixtures("both_join_ways")


def test_find_roots_resolves_long_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 70)]
    star = [(node, 100) for node in range(101, 200)]
    cycles = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 201)]
    edges_df = create_df(spark, "node long, parent long", chain + star + cycles)
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, 100, 1) for node, _ in star
    ]
    assert collect_sorted_rows(graphs.find_roots(edges_df)) == expected


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(3)
    edges = [tuple(rng.sample(range(60), 2)) for _ in range(30)]
    edges += [(node, node + 1) for node in range(100, 120)]
    expected = []
    for edge in map(set, edges):
        overlapping = [members for members in expected if members & edge]
        expected = [members for members in expected if not members & edge] + [
            edge.union(*overlapping)
        ]

    nodes_by_component = defaultdict(list)
    components_df = graphs.connected_components(
        create_df(spark, "a long, b long", edges)
    )
    for node, component in collect_sorted_rows(components_df, "node", "component"):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))


def test_finds_shortest_paths_in_cyclic_graph(spark):
    cycle = zip("sabcde", "abcdes", [1, 1, 4, 4, 1, 1])
    edges_df = create_df(
        spark, "a string, b string, weight long", [*cycle, ("a", "e", 9), ("x", "y", 1)]
    )
    assert collect_sorted_rows(graphs.find_shortest_paths(edges_df, "s")) == [
        ("a", 1, "s", 1),
        ("b", 2, "a", 1),
        ("c", 3, "b", 4),
        ("d", 2, "e", 1),
        ("e", 1, "s", 1),
    ]


def test_page_rank_matches_reference_implementation(spark):
    rng = random.Random(4)
    num_nodes = 30
    iterations = 7
    edge_weights = Counter((0, target) for target in range(1, 20))
    edge_weights.update(tuple(rng.sample(range(15), 2)) for _ in range(40))
    out_degree = Counter(source for source, _ in edge_weights.elements())
    scores = [1 / num_nodes] * num_nodes
    for _ in range(iterations):
        contribs = [
            sum(scores[node] for node in range(num_nodes) if node not in out_degree)
            / num_nodes
        ] * num_nodes
        for (source, target), weight in edge_weights.items():
            contribs[target] += scores[source] * weight / out_degree[source]
        scores = [0.15 / num_nodes + 0.85 * contrib for contrib in contribs]

    weighted_edges = [(*edge, weight) for edge, weight in edge_weights.items()]
    sized_edges = Sized.measure(
        create_df(spark, "source long, target long, weight long", weighted_edges)
    )
    ranks_df = graphs.page_rank(
        spark.range(num_nodes).toDF("node"), sized_edges, iterations, 0.85
    )
    assert [score for _, score in collect_sorted_rows(ranks_df)] == pytest.approx(
        scores, rel=1e-12
    )


def test_shortest_paths_match_for_small_and_large_frontiers(spark, monkeypatch):
    tree = [(str(node // 3), str(node), node) for node in range(1, 30)]
    edges_df = create_df(
        spark, "a string, b string, weight long", [*tree, ("4", "5", 1), ("2", "29", 1)]
    )
    expected = collect_sorted_rows(graphs.find_shortest_paths(edges_df, "0"))
    monkeypatch.setattr(graphs, "_NAMED_NODES", 2)
    assert (
        collect_sorted_rows(graphs.find_shortest_paths(edges_df, "0")) == expected
        and len(expected) == 29
    )
