"""Check that every query expressible in SQL exactly matches its DuckDB reference result."""

import pytest

from tallyhouse.cli import QUERIES, adopt
from tallyhouse.plans.daily import duckdb_sql as daily_sql
from tallyhouse.plans.feeds import duckdb_sql as feeds_sql
from tallyhouse.plans.identity import duckdb_sql as identity_sql
from tallyhouse.plans.personnel import duckdb_sql as personnel_sql
from tallyhouse.schemas import TABLES
from tallyhouse.sources.data_folder import table_path
from tallyhouse.streaming import duckdb_sql as streams_sql
from tests.comparing import assert_results_equal, run_sql

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (personnel_sql, identity_sql, feeds_sql, daily_sql, streams_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]

TESTED_BY_OTHER_MEANS = {
    "case_curve_clusters",
    "case_forecast",
    "feed_delay_quantiles",
    "feed_http_fetch",
    "hr_distinct_estimates",
    "hr_frequent_values",
    "person_match_model",
    "personnel_leaver_risk",
}


def test_every_query_has_test_coverage():
    assert set(QUERIES) - set(REFERENCE_SQL) == TESTED_BY_OTHER_MEANS


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    expected = run_sql(sample_dir, REFERENCE_SQL[name])
    assert expected.num_rows > 0
    assert_results_equal(QUERIES[name](spark, sample_dir), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_large_table_code_paths_match_sql_on_edge_cases(spark, odd_dir, name):
    expected = run_sql(odd_dir, REFERENCE_SQL[name])
    assert expected.num_rows > 0
    assert_results_equal(QUERIES[name](spark, odd_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in REFERENCE_SQL:
        assert_results_equal(result, run_sql(empty_dir, REFERENCE_SQL[name]))
    else:
        assert result.collect() == []


@pytest.fixture(scope="module")
def adopted_dir(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("adopted"))
    for name in TABLES:
        adopt(spark, name, table_path(odd_dir, name), table_path(folder, name))
    return folder
