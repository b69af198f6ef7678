"""Tests that each query with a companion SQL file matches the result of running that SQL in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest

from landweave import queries
from landweave.cli import find_query
from landweave.schemas import TABLES
from tests.register import collect_rows

SQL_QUERY_NAMES = sorted(
    path.stem for path in Path(queries.__file__).parent.glob("*.sql")
)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, data_dir, name):
    conn = duckdb.connect()
    for table in TABLES:
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    expected = conn.sql(queries.duckdb_sql(name))
    actual_df = find_query(name)(spark, data_dir)
    assert actual_df.columns == expected.columns
    assert Counter(tuple(row.values()) for row in collect_rows(actual_df)) == Counter(
        expected.fetchall()
    )
