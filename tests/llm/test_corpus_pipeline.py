"""Test that each pipeline stage removes only its target records. The toxic text and benchmark are synthetic."""

from collections import Counter

import corpus_pipeline
from landweave.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    prose,
    table,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "This line is at the foot of three documents."


def write_tables(
    spark, folder, texts: list[tuple], benchmark_items: list[tuple]
) -> None:
    rows = [
        (doc_id, text, None, ("a", "b", None)[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    with_clashing_columns(table(spark, rows, DOCUMENT_SCHEMA)).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    table(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_removes_only_expected_records(spark, tmp_path):
    texts = [(doc_id, prose(doc_id, 150)) for doc_id in range(60)]
    texts += [
        (doc_id, f"{prose(doc_id, 60)} pathetic idiot, scum, loser")
        for doc_id in range(100, 108)
    ]
    texts += [(doc_id, f"{prose(doc_id, 150)}\n{FOOTER}") for doc_id in (200, 201, 202)]
    texts += [
        (300, prose(1, 150)),
        (301, prose(2, 148)),
        (400, f"{prose(400, 99)} {prose(5000, 12)}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    write_tables(spark, tmp_path, texts, [(1, prose(5000, 30))])
    expected_removed_ids = {
        "toxicity": range(100, 108),
        "line_dedup": [],
        "jaccard_join": [300, 301, 901, 902, 906],
        "decontamination": [400],
    }

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        removed_ids = to_multiset(input_docs.select("doc_id")) - to_multiset(
            docs.select("doc_id")
        )
        assert removed_ids == Counter(
            (doc_id,) for doc_id in expected_removed_ids[name]
        )
    assert to_multiset(docs.where(docs.text.contains(FOOTER)).select("doc_id")) == {
        (202,): 1
    }
    assert docs.where("n_chars <> length(text)").isEmpty()

    mixed_docs = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert set(to_multiset(mixed_docs.drop("epoch"))) <= set(to_multiset(docs)) and set(
        to_multiset(mixed_docs.select("epoch"))
    ) == {(1,), (2,)}


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
