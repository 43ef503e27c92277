"""Tests comparing the iterative graph algorithms with a reference breadth-first search."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from rostersync.operators import graph, nesting
from rostersync.sources import schemas
from tests.support import assert_same_rows, create_df, capture_writes


def generate_edge_case_graph():
    """Return an edge list covering difficult graph shapes.

    Includes a long chain, a long cycle with a tail, chained cycles, a hub, a self-loop, duplicate edges
    and a random subgraph.
    """
    rng = random.Random(5)
    chain, cycle = ([f"{name}{n:03d}" for n in range(70)] for name in ("chain", "ring"))
    rng.shuffle(cycle)
    edges = [
        *pairwise(chain),
        *pairwise([*cycle, cycle[0], "tail"]),
        ("loop", "loop"),
        ("loop", "loop"),
    ]
    for n in range(4):
        edges += [
            (f"left{n}", f"right{n}"),
            (f"right{n}", f"left{n}"),
            (f"right{n}", f"left{n + 1}"),
        ]
    edges += [(f"spoke{n}", "zhub") for n in range(100)] + [
        ("zhub", f"spoke{n}") for n in range(50)
    ]
    return edges + [
        (f"node{rng.randrange(60)}", f"node{rng.randrange(60)}") for _ in range(80)
    ]


def distances(edges):
    neighbours, path_lengths = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
    for start in list(neighbours):
        frontier, hops = {start}, 0
        while frontier:
            hops += 1
            frontier = {
                dst
                for node in frontier
                for dst in neighbours[node]
                if (start, dst) not in path_lengths
            }
            path_lengths |= {(start, node): hops for node in frontier}
    return path_lengths


def compute_reference_scc_labels(edges):
    reachable, labels = distances(edges), {}
    for src, dst in reachable:
        if (dst, src) in reachable:
            labels[src] = min(dst, labels.get(src, dst))
    return labels.items()


@pytest.fixture(params=[generate_edge_case_graph(), []], ids=["awkward", "empty"])
def edges(request):
    return request.param


def test_shortest_distances_match_bfs(spark, edges):
    edges_df = create_df(spark, edges, "src string, dst string")
    actual = graph.compute_shortest_distances(edges_df.toDF("origin", "node"), edges_df)
    assert_same_rows(
        actual, [(*endpoints, hops - 1) for endpoints, hops in distances(edges).items()]
    )


def test_hub_node_does_not_inflate_intermediate_tables(spark):
    spokes = [
        pair
        for n in range(300)
        for pair in ((f"spoke{n}", "hub"), ("hub", f"spoke{n}"))
    ]
    edges = create_df(
        spark, [*spokes, *pairwise([*"abcde", "hub"])], "src string, dst string"
    )
    with capture_writes() as written_tables:
        actual = graph.compute_shortest_distances(
            create_df(spark, [("a", "a")], "origin string, node string"), edges
        )
    assert actual.count() == 306
    assert (
        max(spark.read.parquet(table.path).count() for table in written_tables)
        == edges.count()
    )


def test_large_cycle_with_one_member_does_not_materialize_all_group_pairs(spark):
    cycle = [f"cn=g{n}" for n in range(2000)]
    group_members = create_df(
        spark,
        [*pairwise([*cycle, cycle[0]]), (cycle[-1], "cn=ann")],
        schemas.GROUP_MEMBERS,
    )
    with capture_writes() as written_tables:
        actual = nesting.effective_members(group_members)
    assert_same_rows(
        actual, [(group, "cn=ann", len(cycle) - n) for n, group in enumerate(cycle)]
    )
    row_counts = [spark.read.parquet(table.path).count() for table in written_tables]
    assert max(row_counts) <= len(cycle) + 1 and len(row_counts) < 30


def test_cycle_with_shared_member_does_not_materialize_all_group_pairs(spark):
    cycle = [f"cn=g{n}" for n in range(100)]
    memberships = [
        *pairwise([*cycle, cycle[0]]),
        *((group, "cn=ann") for group in cycle),
        (cycle[-1], "cn=bob"),
    ]
    with capture_writes() as written_tables:
        actual = nesting.effective_members(
            create_df(spark, memberships, schemas.GROUP_MEMBERS)
        )
    expected = [
        row
        for n, group in enumerate(cycle)
        for row in ((group, "cn=ann", 1), (group, "cn=bob", len(cycle) - n))
    ]
    assert_same_rows(actual, expected)
    assert max(
        spark.read.parquet(table.path).count() for table in written_tables
    ) <= 2 * len(expected)


def test_cyclic_components(spark, edges):
    assert_same_rows(
        graph.find_cyclic_components(create_df(spark, edges, "src string, dst string")),
        compute_reference_scc_labels(edges),
    )


def test_connected_components(spark, edges):
    undirected_edges = [
        pair for src, dst in edges if src != dst for pair in ((src, dst), (dst, src))
    ]
    actual = graph.connected_components(
        create_df(spark, edges, "src string, dst string")
    )
    assert_same_rows(actual, compute_reference_scc_labels(undirected_edges))
