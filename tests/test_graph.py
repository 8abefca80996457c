import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.helpers import create_df, collect_rows
from tillroll.operators.graph import connected_components, pagerank
from tillroll.operators.joins import choose_lookup
from tillroll.reports.affinity import artist_centrality


def solve_exact_pagerank(edges, damping=0.85) -> dict[int, tuple[int, float]]:
    """Return each node's degree and exact PageRank score by solving the linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[index[a], index[b]] = weights[index[b], index[a]] = weight
    system = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(nodes), (1 - damping) / len(nodes)))
    return dict(zip(nodes, zip((weights > 0).sum(axis=0), scores)))


def assert_close_to_solution(ranks_df, edges, tolerance):
    expected = solve_exact_pagerank(edges)
    rows = collect_rows(ranks_df)
    assert sorted(node for node, _, _ in rows) == list(expected)
    assert sum(score for _, _, score in rows) == pytest.approx(1)
    for node, degree, score in rows:
        assert degree == expected[node][0]
        assert score == pytest.approx(expected[node][1], rel=tolerance)


def test_connected_components_handles_long_chains_rings_and_stars(spark):
    ids = random.Random(1).sample(range(-200, 400), 400)
    chain = ids[:300]
    ring = ids[300:340]
    star = ids[340:]
    edges = [
        *pairwise(chain),
        *pairwise(ring + ring[:2]),
        *((star[0], node) for node in star),
    ]

    roots_df = connected_components(create_df(spark, edges, "item_1 long, item_2 long"))

    groups = (chain, ring, star)
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert sorted(collect_rows(roots_df)) == sorted(expected)


@pytest.mark.parametrize("tolerance", [1e-3, 1e-6])
def test_pagerank_converges_within_tolerance_on_slowly_mixing_graphs(spark, tolerance):
    star = [(0, leaf, 1 + leaf % 3 * 500) for leaf in range(1, 60)]
    chain = [(a, b, 2 ** (a % 9)) for a, b in pairwise(range(100, 160))]
    edges = [*star, *chain, (200, 201, 1)]
    edges_df = create_df(spark, edges, "item_1 long, item_2 long, weight long")
    assert_close_to_solution(pagerank(edges_df, 0.85, tolerance), edges, tolerance)


def test_pagerank_joins_bounded_adjacency_lists_instead_of_individual_edges(
    spark, monkeypatch
):
    adjacency_rows = []

    def choose_lookup_spy(facts_df, *args, **kwargs):
        adjacency_rows.extend(facts_df.collect())
        return choose_lookup(facts_df, *args, **kwargs)

    monkeypatch.setattr("tillroll.operators.graph.choose_lookup", choose_lookup_spy)
    monkeypatch.setattr("tillroll.operators.graph.LIST_ARCS", 40)
    edges = [(a, b, 1 + a * b % 5) for a, b in combinations(range(1, 40), 2)]
    edges += [(0, leaf, 1) for leaf in range(1, 200)]
    edges_df = create_df(spark, edges, "item_1 long, item_2 long, weight long")

    assert_close_to_solution(pagerank(edges_df, 0.85, 1e-3), edges, 1e-3)
    assert len(adjacency_rows) == 199 + 5
    assert max(len(row.target) for row in adjacency_rows) < 80
