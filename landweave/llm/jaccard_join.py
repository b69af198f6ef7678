"""Self-join documents on the Jaccard similarity of their word shingles.

Identical shingle sets are counted and deduplicated first. Chosen-path search then generates candidate
clusters, and each link is verified against the full sets of 64-bit shingle hashes. Pairs are never
materialized: each task emits a link count and one edge per set, which is enough to preserve connectivity.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landweave.llm.arrays import (
    to_list_array,
    flatten_list_array,
    sizes_to_offsets,
    slice_batches,
)
from landweave.llm.chosen_path import (
    ChosenPathSearch,
    find_candidate_clusters,
    build_signature_columns,
)
from landweave.llm.frames import (
    DOCUMENT_KEY,
    join_documents,
    select_key_and_text,
    map_groups,
    materialize_result,
    exclude_documents,
)
from landweave.llm.overlaps import label_components, count_shared_tokens
from landweave.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    build_translation_table,
    hash_padded_shingles,
)
from landweave.operators.graph import connected_components
from landweave.operators.relational import union_by_name
from landweave.operators.skew import broadcast_if_small, join_lookup
from landweave.session import register_pickle_by_value
from landweave.settings import Limit
from landweave.sources.scratch import materialize

register_pickle_by_value(__name__)

# Number of sets per block; each task compares two blocks at a time. Large sets count as multiple sets.
MAX_SETS_PER_BLOCK = Limit("spark.landweave.llm.blockSets", 512)
SHINGLES_PER_SET = 1024
CENTROID_SAMPLE_SIZE = 16

TRANSLATION_TABLE = build_translation_table(NON_SPACE, lower=True)
SKETCH_SCHEMA = (
    "doc_id long, text_hash long, digest binary, signature binary, extension binary"
)
LINK_SCHEMA = "node long, anchor long, links long"


def cluster_near_duplicates(
    documents: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
) -> DataFrame:
    """Cluster near-duplicates and return doc_id, class_id, n_links and kept for each row of ``documents``.

    Two rows are linked if their similarity meets the threshold; ``n_links`` counts a row's links, including
    exact duplicates. Each cluster is a connected component. ``class_id`` is its smallest id (nulls last), and
    ``kept`` flags one row with that id. Clusters can share a ``class_id`` if dissimilar texts share an id.
    Text is split on whitespace and A-Z is lowercased.
    A text shorter than a shingle forms a single shingle, so all texts without words are exact duplicates.
    """
    return materialize_result(
        documents.sparkSession,
        lambda: _assign_clusters(documents, search, shingle_words).drop("text_hash"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
) -> DataFrame:
    """Return the ``kept`` row of each ``cluster_near_duplicates`` cluster once, even if the input repeats it."""

    def find_duplicate_keys() -> DataFrame:
        linked = _assign_clusters(documents, search, shingle_words).where("n_links > 0")
        keep_flags = linked.groupBy(DOCUMENT_KEY).agg(
            F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
        )
        return keep_flags.where("NOT all_stay")

    duplicate_keys = materialize_result(documents.sparkSession, find_duplicate_keys)
    retained_docs = exclude_documents(documents, duplicate_keys)
    repeated_keys = duplicate_keys.where("one_stays").select(DOCUMENT_KEY)
    if repeated_keys.isEmpty():
        return retained_docs
    return retained_docs.union(
        join_documents(documents, repeated_keys, "left_semi")
        .dropDuplicates(DOCUMENT_KEY)
        .select("document.*")
    )


def _assign_clusters(
    documents: DataFrame, search: ChosenPathSearch, width: int
) -> DataFrame:
    texts = select_key_and_text(documents)
    sketches = texts.mapInArrow(
        partial(_compute_sketches, search, width), SKETCH_SCHEMA
    )
    sketches = materialize(sketches.withColumn("node", F.monotonically_increasing_id()))
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("no_id"), *DOCUMENT_KEY, "node")
    ).alias("first")
    distinct_sets = sketches.groupBy("digest").agg(
        first_doc, F.count("*").alias("copies")
    )
    distinct_sets = materialize(distinct_sets.withColumn("node", F.col("first.node")))

    clusters = find_candidate_clusters(
        sketches.drop(*DOCUMENT_KEY, "digest"), distinct_sets.select("node"), search
    )
    members = _assign_comparison_groups(clusters).join(distinct_sets, "node")
    members = materialize(
        members.select(
            "node", "copies", "groups", "whole", "first.doc_id", "first.text_hash"
        )
    )
    candidates = join_documents(
        texts, members.select(*DOCUMENT_KEY, "node"), "inner"
    ).select("node", "document.text")
    candidates = candidates.dropDuplicates(["node"]).join(
        members.drop(*DOCUMENT_KEY), "node"
    )
    schema = "node long, copies long, groups array<long>, whole boolean, size long, tokens array<long>"
    shingle_sets = materialize(
        candidates.mapInArrow(partial(_add_tokens, width), schema)
    )
    links = materialize(_find_similarity_links(shingle_sets, search.threshold))

    components = _find_anchor_components(links)
    linked = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
        .join(distinct_sets, "node")
    )
    linked = materialize(linked.select("digest", "component", "links", "first"))
    representatives = linked.groupBy("component").agg(F.min("first").alias("leader"))
    linked = join_lookup(linked, representatives, ["component"], "inner").select(
        "digest", "links", "leader"
    )
    set_assignments = distinct_sets.join(linked, "digest", "left").selectExpr(
        "digest",
        "coalesce(leader, first) AS leader",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    doc_assignments = join_lookup(
        sketches.select(*DOCUMENT_KEY, "digest", "node"),
        set_assignments,
        ["digest"],
        "inner",
    )
    return doc_assignments.selectExpr(
        *DOCUMENT_KEY,
        "leader.doc_id AS class_id",
        "n_links",
        "node = leader.node AS kept",
    )


def _find_anchor_components(anchor_edges: DataFrame) -> DataFrame:
    """Find connected components, linking each node and its anchors to its minimum anchor.

    This keeps large groups at about one edge per node.
    """
    anchors_by_node = anchor_edges.groupBy("node").agg(
        F.collect_set("anchor").alias("anchors")
    )
    edges = anchors_by_node.selectExpr(
        "array_min(anchors) AS a", "explode(array_append(anchors, node)) AS b"
    )
    return connected_components(edges.where("a <> b").distinct())


def _assign_comparison_groups(clusters: DataFrame) -> DataFrame:
    """Assign each candidate a sorted array of ``groups`` for all-pairs comparison.

    Search runs return largely the same clusters, so overlapping clusters are merged into one group, flagged
    ``whole``. They stay separate only when they form a long chain, where per-cluster comparison is cheaper.
    """
    block_size = MAX_SETS_PER_BLOCK.of(clusters.sparkSession)
    members = clusters.groupBy("node").agg(
        F.collect_list("cluster").alias("clusters"), F.sum("size").alias("work")
    )
    members = materialize(members.join(_find_anchor_components(clusters), "node"))
    merge_flags = members.groupBy("component").agg(
        F.expr(f"count(*) <= greatest({block_size}, 2 * avg(work)) AS whole")
    )
    members = join_lookup(members, merge_flags, ["component"], "inner")
    return members.selectExpr(
        "node", "whole", "if(whole, array(component), array_sort(clusters)) AS groups"
    )


def _find_similarity_links(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return rows with a node, a connected ``anchor``, and a partial count of the node's ``links`` to other texts."""
    block_size = MAX_SETS_PER_BLOCK.of(shingle_sets.sparkSession)
    memberships = shingle_sets.select(
        "*", F.posexplode("groups").alias("rank", "group")
    ).withColumns(
        {
            "earlier": F.expr("slice(groups, 1, rank)"),
            "blocks": F.expr(
                f"least(1, greatest(1, size / {SHINGLES_PER_SET}) / {block_size})"
            ),
        }
    )
    large_groups = memberships.groupBy("group").agg(
        F.sum("blocks").alias("blocks"), F.count("*").alias("crowd")
    )
    large_groups = materialize(large_groups.where("blocks > 2").drop("blocks"))
    n_large_groups = large_groups.count()
    memberships = join_lookup(
        memberships, broadcast_if_small(large_groups, n_large_groups), ["group"]
    )
    columns = ["group", "node", "copies", "earlier", "tokens"]
    tiles = memberships.where("crowd IS NULL").selectExpr(
        *columns, "0L AS block", "0L AS other"
    )
    guaranteed_links = []
    if n_large_groups:
        block_members = _split_into_blocks(
            memberships.where("crowd IS NOT NULL"), threshold, n_large_groups
        )
        other_blocks_expr = "explode(sequence(0, if(tight, loose_blocks, loose_blocks + tight_blocks) - 1)) AS other"
        tiles = union_by_name(
            tiles,
            block_members.where("loose_blocks > 0").selectExpr(
                *columns, "block", other_blocks_expr
            ),
        )
        guaranteed_links = [
            block_members.where("tight").selectExpr(
                "node", "anchor", "tight_copies - copies AS links"
            )
        ]
    tiles = tiles.selectExpr(
        *columns,
        "block",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )
    return union_by_name(
        map_groups(
            tiles,
            ["group", "low", "high"],
            partial(_count_block_links, threshold),
            LINK_SCHEMA,
        ),
        *guaranteed_links,
    )


def _split_into_blocks(
    group_members: DataFrame, threshold: float, n_large_groups: int
) -> DataFrame:
    """Hash-partition large groups into blocks, with separate blocks for members near the centroid (``tight``).

    If two sets together miss ``a`` shingles of a centroid ``C`` and have ``e`` extra, their similarity is at
    least ``(|C| - a) / (|C| + e)``. All tight members are therefore linked and are counted without comparison.
    The centroid does not affect the result; the shingles shared by most of a small sample work well.
    """
    sample = group_members.where(
        f"whole AND pmod(xxhash64(node), ceil(crowd / {CENTROID_SAMPLE_SIZE})) = 0"
    )
    centroids = (
        sample.select("group", "tokens")
        .groupBy("group")
        .applyInArrow(_compute_centroid, "group long, centre array<long>")
    )
    distance_expr = f"size(centre) + {threshold} * size - {1 + threshold} * size(array_intersect(tokens, centre))"
    is_near_centroid = F.expr(
        f"centre IS NOT NULL AND 2 * ({distance_expr}) < {1 - threshold} * size(centre) - 1e-6"
    )
    group_members = materialize(
        join_lookup(group_members, centroids, ["group"])
        .withColumn("tight", is_near_centroid)
        .drop("centre")
    )
    group_stats = group_members.groupBy("group").agg(
        F.expr("ceil(sum(if(tight, 0, blocks))) AS loose_blocks"),
        F.expr("ceil(sum(if(tight, blocks, 0))) AS tight_blocks"),
        F.expr("sum(copies) FILTER (WHERE tight) AS tight_copies"),
        F.expr("min(node) FILTER (WHERE tight) AS anchor"),
    )
    block_expr = "if(tight, loose_blocks + pmod(xxhash64(node), tight_blocks), pmod(xxhash64(node), loose_blocks))"
    members_with_stats = join_lookup(
        group_members,
        broadcast_if_small(group_stats, n_large_groups),
        ["group"],
        "inner",
    )
    return members_with_stats.withColumn("block", F.expr(block_expr))


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    hashes, sizes = hash_padded_shingles(
        TokenizedTexts(texts, TRANSLATION_TABLE), width
    )
    sorted_hashes = (
        np.sort(hashes[start:stop]) for start, stop in pairwise(sizes_to_offsets(sizes))
    )
    return [
        tokens[np.append(True, tokens[1:] != tokens[:-1])] for tokens in sorted_hashes
    ]


def _compute_sketches(
    search: ChosenPathSearch, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = _build_shingle_sets(batch["text"], width)
        digests = [
            hashlib.blake2b(tokens, digest_size=16).digest() for tokens in shingle_sets
        ]
        samples = search.samples(
            np.concatenate(shingle_sets), [len(tokens) for tokens in shingle_sets]
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOCUMENT_KEY},
                "digest": digests,
                **build_signature_columns(samples),
            }
        )


def _add_tokens(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = _build_shingle_sets(batch["text"], width)
        sizes = [len(tokens) for tokens in shingle_sets]
        tokens = to_list_array(np.concatenate(shingle_sets).view(np.int64), sizes)
        yield batch.drop_columns("text").append_column(
            "size", pa.array(sizes)
        ).append_column("tokens", tokens)


def _compute_centroid(voters: pa.Table) -> pa.Table:
    tokens, frequencies = np.unique(
        flatten_list_array(voters["tokens"].combine_chunks())[0], return_counts=True
    )
    centroid = tokens[2 * frequencies > len(voters)]
    return pa.table(
        {
            "group": voters["group"][:1],
            "centre": to_list_array(centroid, [len(centroid)]),
        }
    )


def _count_block_links(
    threshold: float, members: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Count links within a block or between two blocks. Each pair is counted only in its first shared group."""
    nodes, copies, block, low, high = (
        members[name].to_numpy() for name in ("node", "copies", "block", "low", "high")
    )
    (tokens, token_offsets), (prev_groups, prev_offsets) = flatten_list_array(
        members["tokens"]
    ), flatten_list_array(members["earlier"])
    anchors = nodes.copy()
    link_counts = np.zeros(len(members), np.int64)
    for start, stop in pairwise(bounds):
        tile = slice(start, stop)
        tile_token_offsets = token_offsets[start : stop + 1]
        tile_prev_offsets = prev_offsets[start : stop + 1]
        sizes = np.diff(tile_token_offsets)
        intersection_sizes = count_shared_tokens(
            tokens[tile_token_offsets[0] : tile_token_offsets[-1]], sizes
        )
        adjacency = (
            intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
            >= threshold
        )
        if low[start] != high[start]:
            adjacency &= block[tile, None] != block[tile]
        if tile_prev_offsets[-1] > tile_prev_offsets[0]:
            adjacency &= (
                count_shared_tokens(
                    prev_groups[tile_prev_offsets[0] : tile_prev_offsets[-1]],
                    np.diff(tile_prev_offsets),
                )
                == 0
            )
        anchors[tile], link_counts[tile] = (
            nodes[tile][label_components(adjacency)],
            adjacency @ copies[tile],
        )
    return pa.record_batch(
        {"node": nodes, "anchor": anchors, "links": link_counts}
    ).filter(pa.array(link_counts > 0))
