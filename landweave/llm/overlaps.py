"""All-pairs set comparison within a single bucket of bounded size."""

import numpy as np

from landweave.llm.arrays import parent_indices, concat_ranges, find_run_bounds
from landweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Tokens in more sets than this are counted by matrix multiplication, in chunks of MATRIX_COLUMNS tokens.
MAX_RARE_TOKEN_SETS = 6
MATRIX_COLUMNS = 2048


def count_shared_tokens(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for the sets concatenated in ``tokens``; the diagonal is 0."""
    n_sets = len(sizes)
    if n_sets == 2:
        sorted_tokens = np.sort(tokens)
        n_shared = np.count_nonzero(sorted_tokens[1:] == sorted_tokens[:-1])
        return np.array([[0, n_shared], [n_shared, 0]])
    order = np.argsort(tokens)
    set_ids = parent_indices(sizes)[order]
    bounds = find_run_bounds(tokens[order])
    starts, frequencies = bounds[:-1], np.diff(bounds)
    overlaps = np.zeros((n_sets, n_sets), np.int32)
    rare_threshold = MAX_RARE_TOKEN_SETS if n_sets > 16 * MAX_RARE_TOKEN_SETS else 1
    for frequency in range(2, rare_threshold + 1):
        postings = set_ids[
            starts[frequencies == frequency, None] + np.arange(frequency)
        ]
        np.add.at(
            overlaps.ravel(),
            (postings[:, :, None] * n_sets + postings[:, None, :]).ravel(),
            np.int32(1),
        )
    frequent_tokens = np.flatnonzero(frequencies > rare_threshold)
    for offset in range(0, len(frequent_tokens), MATRIX_COLUMNS):
        chunk = frequent_tokens[offset : offset + MATRIX_COLUMNS]
        incidence = np.zeros((n_sets, len(chunk)), np.float32)
        incidence[
            set_ids[concat_ranges(starts[chunk], frequencies[chunk])],
            parent_indices(frequencies[chunk]),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, 0)
    return overlaps


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label the connected components of a symmetric adjacency matrix by lowest node index; isolated nodes get -1."""
    labels = np.full(len(adjacency), -1)
    for node in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
