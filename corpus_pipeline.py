"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and source mixing.

Each stage takes a session, the previous stage's output, and the input table directory. Its result
is materialized as Parquet, so completed stages are not recomputed after a failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landweave.llm.decontamination import decontaminate
from landweave.llm.frames import materialize_result
from landweave.llm.jaccard_join import drop_near_duplicates
from landweave.llm.line_dedup import dedup_lines
from landweave.llm.queries import (
    read_corpus_table,
    plan_default_mixture,
    fit_default_toxicity_model,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept, and duplicate rows get the same result."""
    return fit_default_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by at least three documents from all but the last one. No rows are dropped.

    ``n_chars`` is the length of the new text. A document may end up empty, and a null text stays null.
    """
    return dedup_lines(docs, counted=False).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per group of exact or near duplicates. Texts without words form one group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Texts without words are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with the default mixture, numbering copies by ``epoch``. Null counts as a separate source."""
    return plan_default_mixture(docs).rows()


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each stage's output is freed once the next one is written."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_result(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
