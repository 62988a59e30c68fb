"""Test jobs that have a SQL equivalent against their reference queries in DuckDB."""

import duckdb

from tallyhouse.llm import jobs
from tallyhouse.sql_text import get_job_sql
from tests.llm.corpus import SCHEMAS
from tests.support import sort_rows, collect_sorted_rows


def test_benchmark_overlap_matches_reference_sql(shuffling_spark, corpus):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet'")
        expected = sort_rows(
            conn.execute(get_job_sql(jobs.benchmark_overlap)).fetchall()
        )
    assert (
        collect_sorted_rows(jobs.benchmark_overlap(shuffling_spark, corpus)) == expected
    )
