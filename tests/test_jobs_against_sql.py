"""Compare each job that has reference SQL against DuckDB on typical, edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tabwarden.cli import discover_jobs
from tests.support import assert_same_rows, run_duckdb_query


def get_reference_sql(job):
    """Return the SQL constant named after the job from its sibling ``_sql`` module, if any."""
    module_name = f"{job.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), job.__name__.upper(), None
    )


parametrize_jobs_with_sql = pytest.mark.parametrize(
    "job",
    [job for job in discover_jobs().values() if get_reference_sql(job)],
    ids=lambda job: job.__name__,
)


@parametrize_jobs_with_sql
def test_typical_tables(spark, small_dir, job):
    assert_same_rows(
        job(spark, small_dir), run_duckdb_query(small_dir, get_reference_sql(job))
    )


@parametrize_jobs_with_sql
def test_edge_case_tables_with_hot_keys(spark, awkward_dir, as_if_huge, job):
    assert_same_rows(
        job(spark, awkward_dir), run_duckdb_query(awkward_dir, get_reference_sql(job))
    )


@parametrize_jobs_with_sql
def test_empty_tables(spark, empty_dir, job):
    assert_same_rows(
        job(spark, empty_dir), run_duckdb_query(empty_dir, get_reference_sql(job))
    )
