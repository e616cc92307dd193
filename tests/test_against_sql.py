"""Each job with expected SQL returns exactly the rows DuckDB computes from that SQL."""

import pytest

from starloom.jobs import  streaming
from starloom.jobs.sql import expected_sql
from tests.compare import TABLES, rows_of_duckdb, rows_of_spark


def test_backfilled_observations_match_expected_sql(spark, data_dir):
    """The single-pass observations equal the SQL statement of the backfilled fact (the per-load
    replay itself is tested equal to them in test_pipeline)."""
    from starloom.jobs.context import raw_models
    from starloom.plans.fact import FACT_COLUMNS, fact_observations

    tables = f"{data_dir}/odd"
    got = rows_of_spark(fact_observations(raw_models(spark, tables)).select(*FACT_COLUMNS))
    want = rows_of_duckdb(expected_sql("backfill_fact_by_load"), tables, TABLES)
    assert got == want


def test_streamed_fact_matches_expected_sql(spark, data_dir):
    tables = f"{data_dir}/odd"
    got = rows_of_spark(streaming.stream_models_to_fact(spark, tables))
    want = rows_of_duckdb(expected_sql("stream_models_to_fact"), tables, TABLES)
    assert got == want
