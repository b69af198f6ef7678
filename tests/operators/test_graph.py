"""Tests for connected components and shortest paths against pure-Python reference implementations."""

import numpy as np

from landweave.operators.graph import connected_components, find_nearest_source
from landweave.settings import TASK_EDGES
from tests.register import assert_rows, frame, group_rows, collect_rows


def get_connected_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return set(map(frozenset, component_by_node.values()))


def test_connected_components_of_chain_star_and_random_graphs(spark, configure):
    configure(TASK_EDGES, 100)
    chain = [(n, n + 1) for n in range(1000)]
    star = [(-1, -n) for n in range(1, 900)]
    edges = (
        chain
        + star
        + chain[:5]
        + np.random.default_rng(6).integers(2000, 2600, (300, 2)).tolist()
    )
    labels = collect_rows(connected_components(frame(spark, edges, "a long, b long")))
    actual = {
        frozenset(row["node"] for row in rows)
        for rows in group_rows(labels, "component").values()
    }
    assert actual == get_connected_components(edges)
    assert len(labels) == sum(map(len, actual))


def test_nearest_source_along_paths_that_leave_and_reenter_regions(spark):
    rng, side = np.random.default_rng(7), 16
    grid = [
        (n, n + step)
        for n in range(side * (side - 1))
        for step in (1, side)
        if step > 1 or (n + 1) % side
    ]
    edges = [
        (a % side // 8 + a // 128 * 2, a, b) for a, b in grid if rng.random() < 0.65
    ]
    seeds = [(3, 1, 70), (200, 1, 50), (201, 4, 10), (999, 1, 60)]
    nearest = {node: (steps, source) for node, steps, source in seeds}
    for _ in edges:
        for src, dst in (
            pair for _, a, b in edges for pair in ((a, b), (b, a)) if pair[0] in nearest
        ):
            nearest[dst] = min(
                nearest.get(dst, (np.inf,)), (nearest[src][0] + 1, nearest[src][1])
            )
    edges_df = frame(spark, edges, "region long, a long, b long")
    actual_df = find_nearest_source(
        edges_df, frame(spark, seeds, "node long, steps int, source long")
    )
    expected = [
        {"node": node, "steps": steps, "source": source}
        for node, (steps, source) in nearest.items()
    ]
    assert_rows(actual_df, expected, "node")
