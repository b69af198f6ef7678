"""Candidate generation for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a fixed-length MinHash signature. A bucket samples ``1 / threshold``
signature positions on average and, for each one, partitions its members into child buckets by their
MinHash value at that position. Two similar sets are therefore expected to collide on at least one path.
Small buckets are compared by brute force. Members with a high mean similarity to a large bucket would
never be split off, so they leave the recursion and are clustered with all their potential matches.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landweave.llm.arrays import (
    to_list_array,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_bounds,
    to_uint64,
)
from landweave.llm.frames import map_groups
from landweave.llm.overlaps import label_components, count_shared_tokens
from landweave.operators.relational import union_by_name
from landweave.operators.skew import join_lookup
from landweave.session import register_pickle_by_value
from landweave.settings import Limit
from landweave.sources.scratch import materialize

register_pickle_by_value(__name__)

# Buckets up to this size are fully processed within one task; larger ones are split by another shuffle.
MAX_SETS_PER_TASK = Limit("spark.landweave.llm.taskSets", 8192)

NUM_MINHASHES = 128
MINHASH_TAGS = np.arange(NUM_MINHASHES, dtype=np.uint64) << np.uint64(32)
# Recursion depth assumed when planning the initial runs; deeper recursion requires more runs.
EXPECTED_DEPTH = 6
# A member is in a bucket's core if its mean similarity to the others is at least this fraction of the threshold.
CORE_SHARE = 0.75
FRINGE_MARGIN = 0.1

# Per-member outcomes of a bucket traversal. An extra DEPTH row stores the recursion depth in its size column.
MOVES_ON, PAIRED, CORE, FRINGE, DEPTH = range(5)
VISIT_SCHEMA = (
    "outcome long, path long, node long, anchor long, size long, signature binary"
)


@dataclass(frozen=True)
class ChosenPathSearch:
    """Search that finds a pair of sets with Jaccard similarity exactly ``threshold`` with probability ``recall``.

    Recall is higher for more similar pairs. Buckets of up to ``bucket_limit`` sets are not split further.
    """

    threshold: float = 0.8
    recall: float = 0.998
    bucket_limit: int = 512
    seed: int = 1

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_limit >= 2
        ):
            raise ValueError(
                "Needs a threshold in (0, 1], a recall in (0, 1) and buckets of two sets or more"
            )

    def samples(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute a row of 32-bit MinHash values for each of the non-empty sets concatenated in ``tokens``."""
        multipliers = mix64(
            np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64) + self._salt()
        ) | np.uint64(1)
        offsets = sizes_to_offsets(sizes)[:-1]
        permuted = np.empty_like(tokens)
        minima = [
            np.minimum.reduceat(np.multiply(tokens, multiplier, out=permuted), offsets)
            for multiplier in multipliers
        ]
        return mix64(np.column_stack(minima)).astype(np.uint32)

    def least_agreement(self) -> int:
        """Return the minimum matching MinHashes for a candidate pair, using a tenth of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 10)
        )

    def recall_after(self, depths: Sequence[int]) -> float:
        """Return a lower bound on recall for pairs at the threshold after runs of the given depths."""
        match_rate = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        extra_prob, branches = math.modf(1 / self.threshold)
        collision_probs = [np.ones_like(match_rate)]
        for _ in range(max(depths, default=0)):
            split_prob = 1 - match_rate * collision_probs[-1]
            collision_probs.append(
                1 - split_prob**branches * (1 - extra_prob + extra_prob * split_prob)
            )
        miss_prob = math.prod(
            (1 - collision_probs[depth] for depth in depths),
            start=np.ones_like(match_rate),
        )
        return float(
            (self._agreement_odds() * (1 - miss_prob))[self.least_agreement() :].sum()
        )

    def runs_to_add(self, depths: Sequence[int]) -> int:
        """Return how many more runs the target recall requires, assuming they go as deep as earlier ones."""
        if not self.least_agreement():
            raise ValueError(
                f"{NUM_MINHASHES} samples cannot reach a recall of {self.recall} at {self.threshold}"
            )
        planned_depths = list(depths)
        while self.recall_after(planned_depths) < self.recall:
            planned_depths.append(max([EXPECTED_DEPTH, *depths]))
        return len(planned_depths) - len(depths)

    def roots(self, runs: range) -> np.ndarray:
        """Return the ID of each run's root bucket, which contains all sets."""
        return mix64(mix64(np.array(runs, np.uint64)) ^ self._salt())

    def split(
        self, paths: np.ndarray, minhashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the buckets in ``paths``, returning row indices and their child bucket IDs."""
        extra_prob, branches = math.modf(1 / self.threshold)
        counts = int(branches) + (paths / 2.0**64 < extra_prob)
        rows = parent_indices(counts)
        branch_hashes = mix64(
            paths[rows] + concat_ranges(np.ones_like(counts), counts).view(np.uint64)
        )
        return rows, mix64(
            branch_hashes ^ minhashes[rows, branch_hashes % np.uint64(NUM_MINHASHES)]
        )

    def _salt(self) -> np.ndarray:
        return mix64(np.array([self.seed], np.int64).view(np.uint64) + np.uint64(1))

    def _agreement_odds(self) -> np.ndarray:
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(NUM_MINHASHES, k) * p**k * q ** (NUM_MINHASHES - k)
                for k in range(NUM_MINHASHES + 1)
            ]
        )


def build_signature_columns(minhashes: np.ndarray) -> dict[str, list[bytes]]:
    """Encode the low 16 bits of each MinHash as ``signature`` and the high 16 bits as ``extension``.

    Only the first split, which must distinguish all sets, reads the extension; it is never shuffled.
    """
    halves = {"signature": minhashes, "extension": minhashes >> 16}
    return {
        name: [row.tobytes() for row in half.astype("<u2")]
        for name, half in halves.items()
    }


def find_candidate_clusters(
    signatures: DataFrame, nodes: DataFrame, search: ChosenPathSearch
) -> DataFrame:
    """Group ``nodes`` into candidate clusters of similar sets: cluster, node, anchor (a representative) and size.

    ``signatures`` is a materialized table of node and the ``build_signature_columns`` output. Runs execute
    in parallel, and more are added until their observed depths achieve the target recall.
    """
    results, depths = [], []
    while n_new_runs := search.runs_to_add(depths):
        levels, depth = _run_searches(
            signatures, nodes, search, range(len(depths), len(depths) + n_new_runs)
        )
        results += levels
        depths += [depth] * n_new_runs
    outcomes = union_by_name(*results)
    core_and_fringe = outcomes.where(F.col("outcome").isin(CORE, FRINGE))
    cores = core_and_fringe.groupBy("path").agg(
        F.expr(f"min(node) FILTER (WHERE outcome = {CORE}) AS anchor"),
        F.count("*").alias("size"),
    )
    core_clusters = join_lookup(
        core_and_fringe.select("path", "node"),
        cores.where("anchor IS NOT NULL"),
        ["path"],
        "inner",
    )
    paired_clusters = outcomes.where(f"outcome = {PAIRED}").select(
        core_clusters.columns
    )
    return materialize(
        union_by_name(paired_clusters, core_clusters).withColumnRenamed(
            "path", "cluster"
        )
    )


def _run_searches(
    signatures: DataFrame, nodes: DataFrame, search: ChosenPathSearch, runs: range
) -> tuple[list[DataFrame], int]:
    """Return the per-level results and maximum depth of ``runs``. Singleton buckets are dropped before shuffling signatures."""
    limit = max(MAX_SETS_PER_TASK.of(signatures.sparkSession), search.bucket_limit)
    initial_paths = signatures.mapInArrow(
        partial(_split_roots, search, runs), "node long, paths array<long>"
    )
    assignments = initial_paths.join(nodes, "node", "left_semi").select(
        "node", F.explode("paths").alias("path")
    )
    levels, depth = [], 0
    while True:
        bucket_sizes = (
            assignments.groupBy("path")
            .agg(F.count("*").alias("size"))
            .where("size > 1")
        )
        members = join_lookup(assignments, bucket_sizes, ["path"], "inner")
        members = (
            members
            if levels
            else members.join(signatures.select("node", "signature"), "node")
        )
        salt_expr = f"pmod(xxhash64(path, node), ceil(size / {limit}))"
        members = members.selectExpr(
            "*", f"size > {limit} AS parted", f"{salt_expr} AS part"
        )
        levels.append(
            materialize(
                map_groups(
                    members,
                    ["path", "part"],
                    partial(_traverse_buckets, search),
                    VISIT_SCHEMA,
                )
            )
        )
        summary = levels[-1].selectExpr(
            f"count_if(outcome = {MOVES_ON})", f"max(if(outcome = {DEPTH}, size, 0))"
        )
        n_pending, local_depth = summary.first()
        depth = max(depth, len(levels) + (local_depth or 0))
        if not n_pending:
            return levels, depth
        assignments = (
            levels[-1]
            .where(f"outcome = {MOVES_ON}")
            .select("node", "path", "signature")
        )


def _decode_minhashes(encoded: pa.Array) -> np.ndarray:
    return (
        np.frombuffer(b"".join(encoded.to_pylist()), "<u2")
        .reshape(-1, NUM_MINHASHES)
        .astype(np.uint32)
    )


def _split_roots(
    search: ChosenPathSearch, runs: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        minhashes = (
            _decode_minhashes(batch["signature"])
            | _decode_minhashes(batch["extension"]) << 16
        )
        paths_by_run = (
            search.split(np.full(len(batch), root), minhashes)[1]
            for root in search.roots(runs)
        )
        paths = np.hstack(
            [run_paths.reshape(len(batch), -1) for run_paths in paths_by_run]
        ).view(np.int64)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "paths": to_list_array(paths.ravel(), [paths.shape[1]] * len(batch)),
            }
        )


def _traverse_buckets(
    search: ChosenPathSearch, members: pa.RecordBatch, _: np.ndarray
) -> pa.RecordBatch:
    """Traverse buckets and their descendants. Only members of salted (``parted``) buckets are emitted for another shuffle."""
    paths = to_uint64(members["path"])
    nodes = members["node"].to_numpy()
    minhashes = _decode_minhashes(members["signature"])
    is_salted = members["parted"].to_numpy(zero_copy_only=False)
    sort_seeds = minhashes.sum(axis=1, dtype=np.uint64)
    rows, results = np.arange(len(members)), []

    def emit(
        outcome: int, path: np.ndarray, indices: np.ndarray, anchor=0, size=0
    ) -> None:
        numeric_columns = map(
            np.array,
            np.broadcast_arrays(
                outcome, path.view(np.int64), nodes[indices], anchor, size
            ),
        )
        signature = (
            members["signature"].take(indices)
            if outcome == MOVES_ON
            else pa.nulls(len(indices))
        )
        names = ["outcome", "path", "node", "anchor", "size", "signature"]
        results.append(
            pa.record_batch([*numeric_columns, signature.cast(pa.binary())], names)
        )

    for depth in count():
        order = np.lexsort([mix64(paths ^ sort_seeds[rows]), paths])
        rows, paths = rows[order], paths[order]
        labels, similarity = _evaluate_buckets(
            search, find_run_bounds(paths), minhashes[rows], is_salted[rows]
        )
        paired = np.flatnonzero(labels >= 0)
        anchors = nodes[rows[labels[paired]]]
        sizes = np.bincount(labels[paired])[labels[paired]]
        emit(
            PAIRED,
            mix64(paths[paired] ^ anchors.view(np.uint64)),
            rows[paired],
            anchors,
            sizes,
        )
        emit(DEPTH, paths[:1], rows[:1], size=depth)

        is_core = similarity >= CORE_SHARE * search.threshold
        is_active = similarity < CORE_SHARE * search.threshold
        # Jaccard distance obeys the triangle inequality, so a core member's match cannot be much less similar to the bucket.
        is_fringe = is_active & (
            similarity
            >= CORE_SHARE * search.threshold - (1 - search.threshold) - FRINGE_MARGIN
        )
        emit(CORE, paths[is_core], rows[is_core])
        emit(FRINGE, paths[is_fringe], rows[is_fringe])

        parent_rows, paths = search.split(paths[is_active], minhashes[rows[is_active]])
        rows = rows[is_active][parent_rows]
        emit(MOVES_ON, paths[is_salted[rows]], rows[is_salted[rows]])
        rows, paths = rows[~is_salted[rows]], paths[~is_salted[rows]]
        if not len(rows):
            return pa.concat_batches(results)


def _evaluate_buckets(
    search: ChosenPathSearch,
    bounds: np.ndarray,
    minhashes: np.ndarray,
    is_salted: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's component label in small buckets (the component's first row, or -1) and similarity in large ones.

    Similarity is averaged over a random subset of the bucket, and is NaN in small buckets.
    """
    labels = np.full(len(minhashes), -1)
    similarity = np.full(len(minhashes), np.nan)
    min_matches = search.least_agreement()

    def count_matches(signatures: np.ndarray) -> np.ndarray:
        return count_shared_tokens(
            (signatures | MINHASH_TAGS).ravel(), np.full(len(signatures), NUM_MINHASHES)
        )

    for start, stop in pairwise(bounds.tolist()):
        if stop - start > search.bucket_limit or is_salted[start]:
            for subset in np.array_split(
                np.arange(start, stop), math.ceil((stop - start) / search.bucket_limit)
            ):
                similarity[subset] = count_matches(minhashes[subset]).sum(axis=1) / (
                    NUM_MINHASHES * max(len(subset) - 1, 1)
                )
        elif (
            stop - start > 1
            and (adjacency := count_matches(minhashes[start:stop]) >= min_matches).any()
        ):
            local_labels = label_components(adjacency)
            labels[start:stop] = np.where(local_labels < 0, -1, start + local_labels)
    return labels, similarity
