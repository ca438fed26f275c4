"""Compare each catalog query with its reference SQL on sample data, edge-case data and empty tables."""

import pytest

from shoptrail.queries.catalog import all_queries, duckdb_statement
from tests.support import assert_same_rows, connect_duckdb

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if duckdb_statement(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]
SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


@pytest.mark.parametrize("shop", ["odd_shop", "sample_shop", "empty_shop"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, shop):
    data_dir = request.getfixturevalue(shop)
    connection = connect_duckdb(data_dir)
    expected = connection.sql(duckdb_statement(QUERIES[name]))

    result_df = QUERIES[name](spark, data_dir)

    assert result_df.dtypes == [
        (col, SPARK_TYPES[str(dtype)])
        for col, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, empty_shop, name):
    assert QUERIES[name](spark, empty_shop).collect() == []
