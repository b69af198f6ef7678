"""Tests for text statistics against a pure-Python reference, and for learned quality rules on held-out rows."""

import random
from collections import Counter

import numpy as np

from landweave.llm.quality_rules import (
    DecisionList,
    Threshold,
    fit_sequential_covering,
    drop_low_quality,
    evaluate_quality,
)
from landweave.llm.queries import quality_rules, read_corpus_table
from landweave.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    prose,
    table,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols, num_adjacent_repeats = sum(map((text or "").count, "#*$%&|<>")), sum(
        a == b for a, b in zip(words, words[1:])
    )
    base_stats = (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (
        doc_id,
        *base_stats,
        num_adjacent_repeats,
        len(set(words)),
        max(Counter(words).values(), default=0),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "A ", "é#\n", "\n", "a\r\n", "|  "]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 80))))
        for doc_id in range(300)
    ] + EDGE_CASE_DOCUMENTS
    stats_df = text_statistics(with_clashing_columns(table(spark, rows)))
    counts_df = stats_df.select(
        *BASE_COLUMNS, "n_echo_words", "n_distinct_words", "n_top_word"
    )
    assert to_multiset(counts_df) == Counter(brute_force(*row) for row in rows)


def test_query_reports_base_filter_results(spark, corpus_dir):
    texts_by_id = dict(
        read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    for row in quality_rules(spark, corpus_dir).collect():
        assert row[:6] == brute_force(row.doc_id, texts_by_id.pop(row.doc_id))[:6]
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.rejected_by is None)
    assert not texts_by_id


def test_rules_generalize_to_held_out_labels(spark, corpus_dir):
    documents_df, labels_df = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        documents_df, labels_df.where("doc_id % 2 = 0")
    ).where("NOT base_failed")
    confusion_matrix = to_multiset(
        evaluated_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").select(
            "quality", "kept"
        )
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
    )


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    rows = np.rec.fromarrays(rng.random((4, 8000)), names=list("abcd"))
    is_low_quality = ((rows.a > 0.7) & (rows.b <= 0.4)) | (rows.c > 0.9)
    model = fit_sequential_covering(
        rows[:6000], (is_low_quality ^ (rng.random(8000) < 0.03))[:6000]
    )
    assert {
        frozenset(condition.feature for condition in rule) for rule in model.rules[:2]
    } == {frozenset("ab"), frozenset("c")}
    assert len(model.rules) <= 4
    held_out_df = table(
        spark, rows[6000:].tolist(), "a double, b double, c double, d double"
    )
    is_rejected = [
        row[0] is not None for row in held_out_df.select(model.rejected_by()).collect()
    ]
    assert np.mean(is_rejected == is_low_quality[6000:]) > 0.99


def test_drops_rejected_rows_and_preserves_columns(spark):
    rows = list(
        enumerate(
            [
                prose(1, 50),
                prose(2, 50).replace(" ", "### "),
                prose(3, 19),
                prose(4, 10) * 5,
                None,
            ],
            1,
        )
    )
    documents_df = with_clashing_columns(table(spark, rows))
    filtered_df = drop_low_quality(
        documents_df, DecisionList(((Threshold("symbols_per_word", True, 0.5),),))
    )
    assert to_multiset(filtered_df) == to_multiset(documents_df.where("doc_id = 1"))


def test_uninformative_labels_cause_no_rejections(spark):
    documents_df = table(spark, [(doc_id, prose(doc_id, 50)) for doc_id in range(5)])
    labels_df = table(
        spark, [(0, None), (None, 0), (1, 0), (1, 1), (2, 1), (99, 0)], LABEL_SCHEMA
    )
    assert to_multiset(evaluate_quality(documents_df, labels_df).select("kept")) == {
        (True,): 5
    }
    assert evaluate_quality(table(spark, []), table(spark, [], LABEL_SCHEMA)).isEmpty()
