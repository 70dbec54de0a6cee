"""Check that jobs with a reference SQL query return the same result as that query."""

import duckdb
import pytest

from stillwatch.llm import jobs
from tests.llm import naive


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.deduplicated_lines, jobs.DEDUPLICATED_LINES_SQL),
        (jobs.benchmark_overlap, jobs.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["lines", "benchmark"],
)
def test_job_matches_reference_sql(spark, sample_tables, job, sql):
    with duckdb.connect() as conn:
        for table_name in "documents", "benchmark":
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{sample_tables}/{table_name}.parquet'"
            )
        expected = conn.sql(sql)
        result = job(spark, sample_tables)
        assert result.columns == expected.columns
        naive.assert_rows_equal(result, expected.fetchall())
