"""Check that corpus jobs return the same rows and types as their SQL equivalents in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from fareloom.llm import queries, sql
from tests.comparing import to_sorted_tuples

SQL_BY_QUERY = {
    queries.run_top_inner_products: sql.TOP_INNER_PRODUCTS_SQL,
    queries.run_near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    expected = pa.table(connection.sql(SQL_BY_QUERY[job]))
    actual = job(spark, corpus_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
