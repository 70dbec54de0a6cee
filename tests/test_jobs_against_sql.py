"""Check each job that has a reference SQL query against that query's result in DuckDB."""

import inspect

import duckdb
import pytest

from stillwatch.plans import discover_jobs
from tests import fleet
from tests.compare import assert_rows_equal, run_and_check_schema


def get_job_sql(job):
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)


@pytest.fixture(scope="session")
def database(tables):
    with duckdb.connect() as connection:
        for name in fleet.SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
        yield connection


@pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if get_job_sql(job)]
)
def test_job_matches_reference_sql(spark, tables, database, job):
    expected = database.sql(get_job_sql(job)).to_arrow_table()
    result = run_and_check_schema(job, spark, tables)
    assert result.columns == expected.column_names
    assert_rows_equal(result, fleet.to_dicts(expected))
