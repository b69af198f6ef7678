"""Predefined queries. Each takes a SparkSession and the input table folder, and returns a DataFrame.

Queries that write data also take an output folder ``out``. If it is omitted, they write to a new
folder under ``spark.checkpoint.dir``, which is cleaned up on exit.
"""

from importlib import resources

from pyspark.sql import SparkSession

from landweave.sources.scratch import scratch_path


def output_folder(spark: SparkSession, out: str | None) -> str:
    """Return ``out`` if set, otherwise a new scratch path."""
    return out or scratch_path(spark)


def duckdb_sql(query_name: str) -> str:
    """Return a query's equivalent DuckDB SQL over views of the input tables; tests compare the two results."""
    return (
        resources.files(__name__)
        .joinpath(f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )
