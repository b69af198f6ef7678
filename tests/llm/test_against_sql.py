"""Compare queries that can be expressed in SQL against their reference SQL on DuckDB."""

from collections import Counter

import duckdb
import pytest

from landweave.llm import queries
from tests.llm.corpus import to_multiset


@pytest.mark.parametrize("query", [queries.benchmark_contamination, queries.line_dedup])
def test_query_matches_reference_sql(spark, corpus_dir, query):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    expected = conn.sql(queries.duckdb_sql(query.__name__))
    actual = query(spark, corpus_dir)
    assert actual.columns == expected.columns
    assert to_multiset(actual) == Counter(expected.fetchall())
