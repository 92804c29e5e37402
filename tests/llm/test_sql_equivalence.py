"""Tests that corpus queries expressible in SQL match their reference SQL."""

import duckdb
import pytest

from cairnwatch.llm import queries, queries_sql
from cairnwatch.llm.tables import SCHEMAS
from tests.comparison import assert_same_rows

SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.exact_neighbours: queries_sql.EXACT_NEIGHBOURS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql_on_sample_tables(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
