"""Test articulation points against a brute-force search that removes each node in turn."""

import random
from collections import defaultdict

import pytest
from tests.support import assert_same_rows
from tripweave.operators.cut_nodes import find_articulation_points


def brute_force_cut_nodes(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    for removed_node, neighbours in adjacency.items():
        visited, component_sizes = {removed_node}, []
        for start in neighbours:
            component = [] if start in visited else [start]
            visited.add(start)
            for node in component:
                component += adjacency[node] - visited
                visited |= adjacency[node]
            component_sizes += [len(component)] if component else []
        if len(component_sizes) > 1:
            yield removed_node, len(component_sizes), len(visited), sum(
                component_sizes
            ) - max(component_sizes)


def test_finds_articulation_points_in_cycles_paths_and_sparse_graphs(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(170)]
    edges += [(200 + node, 200 + (node + 1) % 9) for node in range(9)] + [
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    edges += [(node, node + 1) for node in range(500, 540)] + [
        (500, 510),
        (510, 520),
        (515, 530),
    ]
    actual_df = find_articulation_points(
        spark.createDataFrame([*edges, (1, None)], "src int, dst int")
    )
    assert_same_rows(actual_df, list(brute_force_cut_nodes(edges)))
