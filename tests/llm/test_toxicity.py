"""Tests for the label model on simulated labeling functions and the toxicity classifier on held-out texts.

All abusive text here is synthetic.
"""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from landweave.llm.label_model import fit_label_model
from landweave.llm.queries import (
    HOLDOUT_EXPR,
    read_corpus_table,
    fit_default_toxicity_model,
    toxicity,
)
from landweave.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    prose,
    table,
    with_clashing_columns,
)


def test_label_model_recovers_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.25
    true_positive_rates = np.array([0.7, 0.6, 0.5, 0.6, 0.5])
    false_positive_rates = np.array([0.02, 0.05, 0.1, 0.03, 0.25])
    votes = rng.random((len(true_labels), 5)) < np.where(
        true_labels[:, None], true_positive_rates, false_positive_rates
    )
    # Add two labeling functions that are noisy copies of the least accurate one.
    votes = np.column_stack(
        [votes, votes[:, [4, 4]] ^ (rng.random((len(true_labels), 2)) < 0.03)]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    polarities = np.ones(7, bool)
    model = fit_label_model(
        patterns, counts.astype(float), polarities, np.full(len(counts), np.nan)
    )
    assert model.prior == pytest.approx(0.25, abs=0.02)
    assert model.accuracies(patterns, counts, polarities) == pytest.approx(
        [true_labels[mask].mean() for mask in votes.T], abs=0.03
    )
    assert (
        4 in model.parents[5] and 4 in model.parents[6] and not any(model.parents[:5])
    )


def test_classifier_learns_words_not_covered_by_labeling_functions(spark):
    rng = random.Random(0)
    toxic_words = ["idiot", "loser", "scum", "pathetic", "grobnak", "snivlet"]
    rows = [
        (n, f"{prose(n, 80)} {' '.join(rng.sample(toxic_words, 3)) * (n % 5 == 0)}")
        for n in range(600)
    ]
    model = fit_toxicity(table(spark, rows + EDGE_CASE_DOCUMENTS))
    unseen_rows = [
        (1, f"{prose(7001, 80)} grobnak snivlet grobnak snivlet"),
        (2, prose(7002, 80)),
        *EDGE_CASE_DOCUMENTS,
    ]
    documents_df = with_clashing_columns(table(spark, unseen_rows))
    assert to_multiset(model.drop_toxic(documents_df)) == to_multiset(
        documents_df.where("NOT doc_id <=> 1")
    )
    assert to_multiset(
        model.score(documents_df).selectExpr("score BETWEEN 0 AND 1")
    ) == {(True,): len(unseen_rows)}


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir):
    documents_df, labels_df = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    scored_rows = toxicity(spark, corpus_dir).collect()
    true_labels = dict(labels_df.select("doc_id", "toxic").collect())
    assert len(scored_rows) == documents_df.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert outcomes.count((0, 1)) <= 1 and outcomes.count((1, 1)) >= 4 * outcomes.count(
        (1, 0)
    )

    flipped_labels_df = labels_df.withColumn(
        "toxic", F.expr(f"if({HOLDOUT_EXPR}, 1 - toxic, toxic)")
    )
    negated_ids_df = documents_df.selectExpr("-doc_id AS doc_id", "text")
    rescored_rows = (
        fit_default_toxicity_model(documents_df.repartition(3), flipped_labels_df)
        .score(negated_ids_df)
        .collect()
    )
    expected = {-row.doc_id: row.score for row in scored_rows}
    assert {row.doc_id: row.score for row in rescored_rows} == pytest.approx(
        expected, abs=1e-6
    )


def test_model_fit_on_empty_corpus_predicts_non_toxic(spark):
    labels_df = table(
        spark, [(1, None), (None, 1), (2, 0), (2, 1)], "doc_id long, toxic int"
    )
    model = fit_toxicity(table(spark, []), labels_df)
    assert model.score(table(spark, [])).isEmpty()
    assert to_multiset(
        model.score(table(spark, [(1, None), (2, prose(2, 30))])).selectExpr(
            "score < 0.5"
        )
    ) == {(True,): 2}
