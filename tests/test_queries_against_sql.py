"""Test that every query with a SQL equivalent returns the same rows as DuckDB."""

import sys

import pytest

from corkboard.queries.catalog import all_queries
from tests.support import assert_equals_sql

QUERIES = all_queries()


def get_query_sql(name: str) -> str | None:
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
def test_query_matches_sql_on_sample_and_edge_cases(spark, odd_data, name):
    assert_equals_sql(QUERIES[name](spark, odd_data), get_query_sql(name), odd_data)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_data, name):
    result_df = QUERIES[name](spark, empty_data)
    if get_query_sql(name):
        assert_equals_sql(result_df, get_query_sql(name), empty_data)
    elif name == "approx_distinct_pins":
        assert result_df.collect() == [("all", None, None, 0, 0)]
    else:
        assert result_df.collect() == []
