"""Check graph algorithms against directly computed reference results."""

import random
from collections import Counter

import numpy as np
import pytest

from postpulse.analytics.authors import rank_authors_by_influence
from postpulse.operators.graphs import connected_components, find_roots
from postpulse.operators.page_rank import page_rank
from tests.support import make_dataframe, collect_sorted_rows


def solve_exact_pagerank(weights: dict[tuple[str, str], int]) -> dict[str, float]:
    """Compute exact PageRank scores by solving the linear system."""
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights.get((src, dst), 0) for src in nodes] for dst in nodes], float
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15))))


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 199))]
    edges += [(200, 201), (201, 202), (202, 200), (201, 200), (300, 300)]
    components = connected_components(make_dataframe(spark, edges, "src int, dst int"))
    assert collect_sorted_rows(components) == [
        (node, node // 100 * 100) for node in [*range(60), *range(100, 203)]
    ]


def test_long_chain_is_single_component(spark):
    chain = spark.range(20_000).selectExpr("id AS src", "id + 1 AS dst")
    assert collect_sorted_rows(
        connected_components(chain).groupBy("component").count()
    ) == [(0, 20_001)]


def test_find_roots_handles_deep_threads_orphans_and_cycles(spark):
    deep = [(node, node - 1 if node else None) for node in range(70)]
    orphaned = [(100, 999), (101, 100)]
    rootless = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 201), (205, 204)]
    roots = find_roots(
        make_dataframe(spark, deep + orphaned + rootless, "id int, parent int")
    )
    expected = [(node, 0, node) for node in range(70)] + [(100, 100, 0), (101, 100, 1)]
    assert collect_sorted_rows(roots, "id", "root", "depth") == expected


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["broadcast", "joined"])
def test_page_rank_matches_exact_solution(spark, broadcast_rows):
    rng = random.Random(4)
    weights = Counter(
        (f"n{rng.randrange(25)}", f"n{rng.randrange(40)}") for _ in range(70)
    )
    weights.update({("n1", "trap"): 2, ("trap", "door"): 1, ("door", "trap"): 5})
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = make_dataframe(spark, rows, "src string, dst string, weight bigint")
    ranks = dict(page_rank(edges, broadcast_rows=broadcast_rows).collect())
    assert ranks == pytest.approx(solve_exact_pagerank(weights), rel=1e-7)


def test_influence_ignores_deleted_authors_missing_targets_and_self_replies(spark):
    posts = make_dataframe(
        spark, [("p", "ana"), ("q", "None"), ("c1", "cy")], "id string, author string"
    )
    replies = [
        ("c1", None, "p", "bo"),
        ("c2", None, "p", "bo"),
        ("c3", "c1", "p", "cy"),
        ("c4", None, "p", "ana"),
        ("c5", None, "p", "None"),
        ("c6", "c5", "p", "bo"),
        ("c7", "missing", "p", "di"),
        ("c8", None, "q", "di"),
        ("c9", None, None, None),
    ]
    comments = make_dataframe(
        spark, replies, "id string, parent_id string, post_id string, author string"
    )
    ranks = solve_exact_pagerank({("bo", "ana"): 2, ("cy", "bo"): 1})
    assert collect_sorted_rows(rank_authors_by_influence(posts, comments)) == [
        (author, reply_count, pytest.approx(ranks[author]))
        for author, reply_count in [("ana", 2), ("bo", 1), ("cy", 0)]
    ]
