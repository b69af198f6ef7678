"""Tests that source targets match a reference water-filling implementation and that sampled word counts meet them."""

import random
from collections import Counter, defaultdict

import pytest

from landweave.llm.mixing import (
    weights_from_table,
    plan_mixture,
    cyclic_weights,
    water_fill,
)
from landweave.llm.queries import read_corpus_table, source_mix
from landweave.settings import BROADCAST_ROWS
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    prose,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        water_level = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * water_level > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * water_level for source, weight in weights.items()
            }
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


@pytest.mark.parametrize(
    ("budget", "expected"),
    [(40, [20, 10, 10]), (200, [20, 60, 120]), (9999, [20, 60, 2000])],
)
def test_water_fill_redistributes_excess_from_capped_sources(spark, budget, expected):
    rows = [
        ("a", 10, 2.0),
        ("b", 30, 1.0),
        ("c", 1000, 1.0),
        ("d", 0, 5.0),
        ("e", 50, None),
    ]
    targets_df = water_fill(
        table(spark, rows, "source string, size long, weight double"), budget, 2
    )
    assert [
        row.target for row in targets_df.orderBy("source").collect()
    ] == pytest.approx([*expected, 0, 0])


def test_query_meets_source_targets(spark, corpus_dir):
    documents_by_id = {
        row.doc_id: row
        for row in read_corpus_table(spark, corpus_dir, "documents").collect()
    }
    sizes = Counter()
    sampled_words = Counter()
    report_rows = source_mix(spark, corpus_dir).collect()
    for document in documents_by_id.values():
        sizes[document.source] += len(document.text.encode().split())
    targets = compute_expected_targets(sizes)
    for row in report_rows:
        source = documents_by_id.pop(row.doc_id).source
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[source] += row.taken
    assert not documents_by_id and sampled_words == pytest.approx(targets, rel=0.01)


def test_skewed_and_edge_case_sources_mix_identically_with_and_without_broadcast(
    spark, configure
):
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["Z", "é", "", None, "🙂", "￿"]
    rows = [
        (1000 + i, prose(i, rng.randint(1, 60)), rng.choice(sources))
        for i in range(4000)
    ]
    rows += [(*row, "odd") for row in EDGE_CASE_DOCUMENTS] + [(1, None, "wordless")]
    documents_df = with_clashing_columns(table(spark, rows, SCHEMA))

    def build_mixture(df, seed=0):
        return plan_mixture(
            df, cyclic_weights([5, 2, 1]), volume=1.5, max_epochs=2, seed=seed
        )

    rows_by_source = defaultdict(list)
    report_df = build_mixture(documents_df).report()
    for row in report_df.collect():
        rows_by_source[row.source].append(row)
    targets = compute_expected_targets(
        {
            source: sum(row.size for row in group)
            for source, group in rows_by_source.items()
        }
    )
    for source, group in rows_by_source.items():
        assert (
            abs(sum(row.size * row.repeats for row in group) - targets[source])
            <= max(row.size for row in group) / 2
        )
        assert max(row.repeats for row in group) <= min(
            2, min(row.repeats for row in group) + 1
        )
    assert sum(map(len, rows_by_source.values())) == len(rows)
    assert to_multiset(build_mixture(documents_df, seed=1).report()) != to_multiset(
        report_df
    )

    configure(BROADCAST_ROWS, 0)
    mixed_df = build_mixture(documents_df.repartition(5)).rows()
    assert mixed_df.columns == [*documents_df.columns, "epoch"]
    expected_epochs = Counter(
        (row.doc_id, epoch + 1)
        for row in report_df.collect()
        for epoch in range(row.repeats)
    )
    assert to_multiset(mixed_df.select("doc_id", "epoch")) == expected_epochs


def test_sources_without_weights_are_not_sampled(spark):
    weights = weights_from_table(
        table(
            spark,
            [("a", 1.0), (None, 1.0), (None, 1.0)],
            "source string, weight double",
        )
    )
    documents_df = table(
        spark, [(1, "w w", "a"), (2, "w w", None), (3, "w w", "b")], SCHEMA
    )
    assert to_multiset(plan_mixture(documents_df, weights).rows().select("doc_id")) == {
        (1,): 1,
        (2,): 2,
    }


def test_empty_table(spark):
    assert plan_mixture(table(spark, [], SCHEMA), cyclic_weights([1])).rows().isEmpty()
