"""Predefined queries on the corpus tables. Each applies one operator to a whole table and reports on every row.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landweave.llm.chat_format import (
    INSTRUCTION_TEMPLATE,
    format_chats,
    extract_loss_text,
)
from landweave.llm.decontamination import build_contamination_report
from landweave.llm.frames import text_column
from landweave.llm.html_extraction import fit_block_labeller
from landweave.llm.jaccard_join import cluster_near_duplicates
from landweave.llm.line_dedup import dedup_lines
from landweave.llm.mixing import Mixture, plan_mixture, cyclic_weights
from landweave.llm.quality_rules import evaluate_quality
from landweave.llm.toxicity import ToxicityModel, fit_toxicity
from landweave.operators.skew import ensure_min_partitions
from landweave.sources.scratch import scratch_path

# Hold out 20% of the labels from training to measure accuracy.
HOLDOUT_EXPR = "crc32(cast(doc_id AS string)) % 5 <=> 0"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def duckdb_sql(query_name: str) -> str:
    """Load a query's reference DuckDB SQL, which runs on views of the tables. Tests compare its result with Spark's."""
    return (
        resources.files(__package__)
        .joinpath(f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )


def fit_default_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Train the toxicity classifier on the labels outside the holdout set."""
    return fit_toxicity(documents, labels.where(f"NOT ({HOLDOUT_EXPR})"))


def plan_default_mixture(documents: DataFrame) -> Mixture:
    """Plan a mixture 1.5 times the corpus size, with round-robin weights 5, 2, 1 and at most two epochs per source."""
    return plan_mixture(documents, cyclic_weights([5, 2, 1]), volume=1.5, max_epochs=2)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document fall in a 10-gram from a benchmark item, and which items match."""
    report = build_contamination_report(
        _read_documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster and links, at a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(_read_documents(spark, folder))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents; report per-document line counts and a cleaned-text hash."""
    cleaned = dedup_lines(_read_documents(spark, folder))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_column(), 256).alias("kept_sha256"),
    )


def summarize_formatted_chats(conversations: DataFrame, **options) -> DataFrame:
    """Format conversations and summarize each one's formatted text and loss mask with counts and hashes."""
    parts = format_chats(conversations, **options).withColumn(
        "turns", INSTRUCTION_TEMPLATE.parse(F.col("text"))
    )
    serialized_turns = F.expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    )
    parts = parts.withColumns(
        {"listing": serialized_turns, "loss": extract_loss_text()}
    )

    def hash_parts(column: str) -> Column:
        # Per-part SHA-256 digests cannot be merged, so multi-part conversations are concatenated before hashing.
        # Single-part conversations are hashed directly.
        piece = (
            F.when(F.col("n_parts") > 1, F.col(column))
            .otherwise(F.sha2(column, 256))
            .alias("piece")
        )
        concatenated = F.array_join(
            F.sort_array(F.collect_list(F.struct("part", piece)))["piece"], ""
        )
        return F.when(F.count("*") > 1, F.sha2(concatenated, 256)).otherwise(
            concatenated
        )

    return parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        hash_parts("listing").alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        hash_parts("loss").alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum("n_escaped").alias("n_escaped"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the default mixture, with its source's size and target."""
    report = plan_default_mixture(_read_documents(spark, folder, "source")).report()
    return report.selectExpr(
        "doc_id", "size", "source_size", "target", "size * repeats AS taken", "repeats"
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text from each web page."""
    pages = read_corpus_table(spark, folder, "pages")
    articles = fit_block_labeller(pages).extract(ensure_min_partitions(pages))
    return articles.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_kept",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's basic statistics and whether it passes the base filter and the learned rules."""
    evaluated = evaluate_quality(
        _read_documents(spark, folder), read_corpus_table(spark, folder, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score, its prediction at a 0.5 threshold, and whether it was held out."""
    documents = _read_documents(spark, folder)
    scored = fit_default_toxicity_model(
        documents, read_corpus_table(spark, folder, "labels")
    ).score(documents)
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_EXPR} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return ensure_min_partitions(
        read_corpus_table(spark, folder, "documents").select(
            "doc_id", "text", *extra_columns
        )
    )
