"""Connected components and shortest paths on tables of undirected edges between ids ``a`` and ``b``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landweave.functions import tiles
from landweave.operators.relational import union_by_name
from landweave.operators.skew import join_lookup
from landweave.session import attach, register_pickle_by_value
from landweave.settings import TASK_EDGES
from landweave.sources.buckets import cluster_by_bucket, prune_buckets
from landweave.sources.scratch import materialize

register_pickle_by_value(__name__)

REGION_SCHEMA = "region bigint, nodes array<bigint>, lists array<int>, bounds array<int>, neighbours array<int>"
REACHED_NODE_SCHEMA = "region bigint, node bigint, steps int, source bigint"
UNREACHED = 2**62


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, the id of one of the component's nodes.

    Each iteration contracts every node into its lowest-priority neighbour, which shrinks the graph by
    a constant factor regardless of its diameter (Lacki, Mirrokni and Wlodarczyk, 2018). The first
    iteration uses ids as priorities, so a star centred on its lowest id collapses in one step. Once
    the remaining edges fit in a single task, they are resolved there.
    """
    max_edges = TASK_EDGES.of(attach(edges.sparkSession))
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while edges.count() > max_edges:
        priority = f"xxhash64(other, {len(mappings)})" if mappings else "other"
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        mappings.append(
            materialize(
                adjacency.groupBy("node").agg(
                    F.expr(f"min_by(other, {priority}) AS component")
                )
            )
        )
        merged = _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        edges = materialize(
            merged.where("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
    endpoints = edges.coalesce(1).agg(
        F.flatten(F.collect_list(F.array("a", "b").cast("array<bigint>"))).alias("ends")
    )
    labels = endpoints.select(F.inline(tiles.linked_groups("ends")))
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def add_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node forms its own component."""
    return _relabel(
        df.withColumn("component", F.col(node_col)),
        "component",
        connected_components(edges),
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = join_lookup(
        df, labels.selectExpr(f"node AS {column}", "component AS _label"), [column]
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def find_nearest_source(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the minimum ``steps`` to each reachable ``node`` and the lowest ``source`` at that distance.

    ``seeds`` has the same three columns. Every edge belongs to a ``region`` of bounded size. Each
    iteration searches regions to completion and then exchanges labels at shared boundary nodes, so
    it takes one iteration per region crossed rather than per hop, and only changed regions are revisited.
    """
    adjacency = (
        edges.select("region", "a", "b")
        .groupBy("region")
        .applyInArrow(_build_adjacency_lists, REGION_SCHEMA)
    )
    regions = materialize(cluster_by_bucket(adjacency, ["region"]))
    region_nodes = regions.select("region", F.explode("nodes").alias("node"))
    shared_nodes = (
        region_nodes.groupBy("node").count().where("count > 1").select("node")
    )
    boundary_nodes = join_lookup(region_nodes, shared_nodes, ["node"], "left_semi")
    frontier = materialize(join_lookup(region_nodes, seeds, ["node"], "inner"))
    results = [seeds]
    while True:
        starts = frontier.groupBy("region").agg(
            F.collect_list(F.struct("node", "steps", "source")).alias("starts")
        )
        active_regions = prune_buckets(regions, frontier, ["region"]).join(
            starts, "region"
        )
        results.append(
            materialize(active_regions.mapInArrow(_search_regions, REACHED_NODE_SCHEMA))
        )
        updates = join_lookup(
            results[-1], boundary_nodes.select("node"), ["node"], "left_semi"
        )
        boundary_nodes = materialize(
            _select_min_labels(union_by_name(boundary_nodes, updates), "region", "node")
        )
        known_labels = boundary_nodes.selectExpr(
            "region", "node", "struct(steps, source) AS known"
        )
        frontier = join_lookup(
            known_labels, _select_min_labels(boundary_nodes, "node"), ["node"], "inner"
        )
        frontier = materialize(
            frontier.where("known <> struct(steps, source)").drop("known")
        )
        if frontier.isEmpty():
            return _select_min_labels(union_by_name(*results), "node")


def _select_min_labels(labels: DataFrame, *keys: str) -> DataFrame:
    min_label = F.expr(
        "min(struct(steps, source)) FILTER (WHERE steps IS NOT NULL) AS best"
    )
    return labels.groupBy(*keys).agg(min_label).select(*keys, "best.*")


def _build_adjacency_lists(edges: pa.Table) -> pa.Table:
    """Pack a region into one row of deduplicated adjacency lists, so stacked geometries need only one or two lists."""
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    (a, b), node_hashes = endpoints.reshape(2, -1), np.random.default_rng(0).integers(
        2**63, size=len(nodes)
    )
    layouts = []
    # Nodes in a clique have identical neighbours only when self-loops are included.
    for loops in (a[:0], np.arange(len(nodes))):
        src = np.concatenate([a, b, loops])
        dst = np.concatenate([b, a, loops])
        fingerprints = np.zeros_like(node_hashes)
        np.add.at(fingerprints, src, node_hashes[dst])
        _, first_idx, list_ids = np.unique(
            fingerprints, return_index=True, return_inverse=True
        )
        edge_idx = np.flatnonzero(first_idx[list_ids[src]] == src)
        edge_idx = edge_idx[np.argsort(list_ids[src[edge_idx]])]
        layouts.append(
            (
                list_ids,
                np.searchsorted(list_ids[src[edge_idx]], np.arange(len(first_idx) + 1)),
                dst[edge_idx],
            )
        )
    smallest = [
        [column.astype(np.int32)]
        for column in min(layouts, key=lambda layout: len(layout[2]))
    ]
    return pa.table(
        [edges["region"][:1], [nodes], *smallest],
        ["region", "nodes", "lists", "bounds", "neighbours"],
    )


def _search_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            nodes, *graph = (
                row[name].values.to_numpy()
                for name in ("nodes", "lists", "bounds", "neighbours")
            )
            start_nodes, steps, sources = (
                column.to_numpy() for column in row["starts"].values.flatten()
            )
            sources, ranks = np.unique(sources, return_inverse=True)
            labels = np.full(len(nodes), UNREACHED)
            labels[np.searchsorted(nodes, start_nodes)] = (
                steps.astype(np.int64) * len(sources) + ranks
            )
            reached = np.flatnonzero(
                _propagate_labels(labels, len(sources), *graph) < UNREACHED
            )
            steps, ranks = np.divmod(labels[reached], len(sources))
            columns = [
                pa.repeat(row["region"], len(reached)),
                nodes[reached],
                steps.astype(np.int32),
                sources[ranks],
            ]
            yield pa.record_batch(columns, ["region", "node", "steps", "source"])


def _propagate_labels(
    labels: np.ndarray,
    step: int,
    list_ids: np.ndarray,
    offsets: np.ndarray,
    neighbours: np.ndarray,
) -> np.ndarray:
    """Relax each label to its minimum neighbouring label plus ``step``, one breadth-first level at a time."""
    queue = np.flatnonzero(labels < UNREACHED)
    while len(queue):
        queue = queue[np.argsort(labels[queue])]
        frontier, queue = np.split(
            queue, [np.count_nonzero(labels[queue] // step == labels[queue[0]] // step)]
        )
        active_lists, best_idx = np.unique(list_ids[frontier], return_index=True)
        sizes = offsets[active_lists + 1] - offsets[active_lists]
        targets = neighbours[
            np.arange(sizes.sum())
            + np.repeat(offsets[active_lists + 1] - np.cumsum(sizes), sizes)
        ]
        previous_labels = labels[targets]
        np.minimum.at(
            labels, targets, np.repeat(labels[frontier[best_idx]] + step, sizes)
        )
        queue = np.union1d(queue, targets[labels[targets] < previous_labels])
    return labels
