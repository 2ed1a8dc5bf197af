import duckdb
import pytest


@pytest.fixture(scope="session")
def over_documents(small_dir):
    """Return a function that runs a DuckDB query against the small ``documents`` table."""

    def run_query(query):
        with duckdb.connect() as conn:
            conn.execute(
                f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'"
            )
            result = conn.sql(query)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]

    return run_query
