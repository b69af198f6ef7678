"""DataFrame helpers for running operators on narrow projections and joining the results back to the documents."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landweave.llm.arrays import rebatch_by_group
from landweave.operators.skew import broadcast_if_small, join_lookup
from landweave.session import register_pickle_by_value
from landweave.sources.scratch import scratch_path, scratch_scope

register_pickle_by_value(__name__)

# Composite key that distinguishes documents even when an ID is null or shared by several texts.
DOCUMENT_KEY = ["doc_id", "text_hash"]
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def key_columns() -> list[Column]:
    """Return the column expressions that compute ``DOCUMENT_KEY``."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_column()).alias("text_hash"),
    ]


def text_column(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``DOCUMENT_KEY`` and ``text`` for processing in Python workers.

    Lowers the Arrow batch size unless the session already sets it, because executors hold several copies of each batch.
    """
    conf = documents.sparkSession.conf
    conf.set(ARROW_BATCH_BYTES_CONF, conf.get(ARROW_BATCH_BYTES_CONF, None) or "4m")
    return documents.select(*key_columns(), text_column().alias("text"))


def join_documents(
    documents: DataFrame, results: DataFrame, how: str, size_hint: int | None = None
) -> DataFrame:
    """Join documents to materialized results on ``DOCUMENT_KEY``, nesting the original columns in the ``document`` struct.

    Document text is not shuffled if ``results`` is small enough to broadcast. ``size_hint`` gives its
    number of fixed-width entries when that differs from its row count.
    """
    keyed_documents = documents.select(*key_columns(), F.struct("*").alias("document"))
    lookup = broadcast_if_small(
        results, results.count() if size_hint is None else size_hint
    )
    return join_lookup(keyed_documents, lookup, DOCUMENT_KEY, how, nulls_match=True)


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``DOCUMENT_KEY`` is not in the materialized table ``excluded_keys``."""
    return join_documents(
        documents, excluded_keys.select(DOCUMENT_KEY), "left_anti"
    ).select("document.*")


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate scratch tables."""
    path = scratch_path(spark)
    with scratch_scope():
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def bounded_sample(df: DataFrame, hash_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows based on the hash in ``hash_col``.

    Rows are filtered within each partition first; a plain top-k would collect ``max_rows`` rows from every partition.
    """
    return (
        df.where(F.pmod(hash_col, F.lit(max(df.count(), 1))) < max_rows)
        .orderBy(hash_col)
        .limit(max_rows)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to bounded-size groups like ``applyInArrow``, but pass many groups and their bounds per call.

    Most groups have two or three rows, so the overhead of one Python call per group would dominate.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, keys):
            yield func(batch, bounds)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(map_partition, schema)
    )
