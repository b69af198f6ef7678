"""Tests for the Chosen Path Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from landweave.llm.chosen_path import MAX_SETS_PER_TASK, ChosenPathSearch
from landweave.llm.jaccard_join import (
    MAX_SETS_PER_BLOCK,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from landweave.llm.overlaps import count_shared_tokens
from landweave.llm.queries import jaccard_join, read_corpus_table
from landweave.settings import BROADCAST_ROWS
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    prose,
    table,
    with_clashing_columns,
    words,
)


def brute_force(rows: list[tuple]) -> Counter:
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    clusters = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if 5 * min_size >= 4 * max_size and 9 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 4 * (min_size + max_size):
            degrees.update((a, b))
            if clusters[a] is not clusters[b]:
                for member in (merged := clusters[a] | clusters[b]):
                    clusters[member] = merged
    representatives = [
        min(members, key=lambda i: (rows[i][0] is None, rows[i][0], i))
        for members in clusters
    ]
    return Counter(
        (rows[i][0], rows[rep][0], degrees[i], i == rep)
        for i, rep in enumerate(representatives)
    )


def make_near_duplicate(base_words: list[str], seed: int, num_changes: int) -> str:
    changed_positions = set(
        random.Random(seed).sample(range(len(base_words)), num_changes)
    )
    return " ".join(
        f"new{seed}" if position in changed_positions else word
        for position, word in enumerate(base_words)
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Build near-duplicates of varying similarity, a long transitive chain, a shared passage and pairs at the threshold."""
    base_words = words(1, 200)
    chain_words = words(2, 1500)
    passage = prose(3, 60)
    texts = [make_near_duplicate(base_words, seed, seed % 7) for seed in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 1400, 4)]
    texts += [f"{passage} {prose(100 + seed, 10 + seed)}" for seed in range(80)]
    texts += [
        prose(4, 54),
        prose(4, 44),
        prose(5, 54),
        prose(5, 43),
        "Two words",
        "two\nWORDS",
        "words two",
    ]
    return list(enumerate(texts)) + EDGE_CASE_DOCUMENTS


@pytest.mark.parametrize(
    "limit", [512, 12], ids=["whole buckets", "recursion and blocks"]
)
def test_clusters_and_degrees_match_brute_force(spark, configure, limit):
    configure(MAX_SETS_PER_BLOCK, limit)
    configure(MAX_SETS_PER_TASK, 5 * limit)
    configure(BROADCAST_ROWS, 0 if limit < 512 else 10_000)
    rows = make_near_duplicate_rows()
    clusters_df = cluster_near_duplicates(
        table(spark, rows), ChosenPathSearch(recall=0.9999, bucket_limit=2 * limit)
    )
    assert to_multiset(clusters_df) == brute_force(rows)


def test_query_matches_brute_force_on_corpus(spark, corpus_dir):
    rows = [
        tuple(row)
        for row in read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
    assert to_multiset(jaccard_join(spark, corpus_dir)) == brute_force(rows)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, make_near_duplicate(words(1, 200), 1, 1)),
        (2, prose(1, 200)),
        (None, prose(1, 200)),
        *EDGE_CASE_DOCUMENTS,
    ]
    documents_df = with_clashing_columns(table(spark, rows))
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns and to_multiset(
        deduped_df
    ) <= to_multiset(documents_df)
    assert to_multiset(deduped_df.select("doc_id")) == Counter(
        (doc_id,) for doc_id in (2, 900, 903, 904, None, 906, 907, 907, -5)
    )


def test_empty_table(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_collision_rate_at_threshold_matches_predicted_recall():
    search = ChosenPathSearch()
    rng = np.random.default_rng(0)
    num_pairs = 2000
    num_runs = 2
    depth = 3
    tokens = rng.integers(2**63, size=(num_pairs, 100), dtype=np.uint64)
    leaves = []
    for side_tokens in (tokens[:, :90], tokens[:, 10:]):
        samples = search.samples(side_tokens.ravel(), [90] * num_pairs)
        pair_ids = np.repeat(np.arange(num_pairs), num_runs)
        paths = np.tile(search.roots(range(num_runs)), num_pairs)
        for _ in range(depth):
            parent_indices, paths = search.split(paths, samples[pair_ids])
            pair_ids = pair_ids[parent_indices]
        leaves.append(set(zip(pair_ids, paths)))
    collision_rate = len({pair_id for pair_id, _ in leaves[0] & leaves[1]}) / num_pairs
    assert collision_rate == pytest.approx(
        search.recall_after([depth] * num_runs), abs=0.07
    )


def test_deeper_recursion_requires_more_runs():
    search = ChosenPathSearch()
    initial_runs = search.runs_to_add([])
    assert (
        search.runs_to_add([4] * initial_runs)
        == 0
        < search.runs_to_add([9] * initial_runs)
    )


@pytest.mark.parametrize("count", [1, 2, 9, 130])
def test_shared_token_counts_match_set_intersections(count):
    rng = random.Random(count)
    token_sets = [
        {*rng.sample(range(9000), rng.randint(0, 99)), *rng.sample(range(20), 5)}
        for _ in range(count)
    ]
    actual = count_shared_tokens(
        np.array([token for tokens in token_sets for token in tokens]),
        np.array(list(map(len, token_sets))),
    )
    assert actual.tolist() == [
        [len(a & b) * (a is not b) for b in token_sets] for a in token_sets
    ]
